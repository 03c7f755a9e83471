"""Insight queries against SQL statements of the same results."""

from __future__ import annotations

import pytest

from matchlens.plans import insight_queries as iq
from matchlens.plans import report_queries as rq
from tests.oracle import assert_same, rows_of_sql

CASES = [
    ("party_stacks", iq.party_stacks, iq.PARTY_STACKS_SQL),
    ("hero_splits", iq.hero_splits, iq.HERO_SPLITS_SQL),
    ("lane_outcomes", rq.lane_outcomes, rq.LANE_OUTCOMES_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, odd, name, run, sql):
    for base in (sf001, odd):
        assert_same(run(spark, base), base, sql)


def test_opponent_sketch_within_five_percent(spark, sf001):
    exact = dict(rows_of_sql(sf001, iq.DISTINCT_OPPONENTS_SQL).keys())
    got = {r.account_id: r.opponents for r in iq.approx_distinct_opponents(spark, sf001).collect()}
    assert set(got) == set(exact)
    for account, e in exact.items():
        assert abs(got[account] - e) <= 0.05 * e
        if e == 0:
            assert got[account] == 0
