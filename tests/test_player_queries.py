"""Player-centred queries against SQL statements of the same results."""

from __future__ import annotations

import pytest

from matchlens.plans import player_queries as q
from tests.oracle import assert_same

CASES = [
    ("match_selection", q.MATCH_SELECTION_SQL),
    ("co_presence_matches", q.CO_PRESENCE_MATCHES_SQL),
    ("hero_presence_matches", q.HERO_PRESENCE_MATCHES_SQL),
    ("match_page", q.MATCH_PAGE_SQL),
    ("match_summary", q.MATCH_SUMMARY_SQL),
    ("hero_stats", q.HERO_STATS_SQL),
    ("top_heroes", q.TOP_HEROES_SQL),
    ("teammate_stats", q.TEAMMATE_STATS_SQL),
    ("daily_activity", q.DAILY_ACTIVITY_SQL),
    ("team_scores", q.TEAM_SCORES_SQL),
    ("winrate_by_time", q.WINRATE_BY_TIME_SQL),
    ("saved_view_summaries", q.SAVED_VIEW_SUMMARIES_SQL),
    ("dataset_counts", q.DATASET_COUNTS_SQL),
    ("shared_matches", q.SHARED_MATCHES_SQL),
    ("account_frequency", q.ACCOUNT_FREQUENCY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(q, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_same(getattr(q, name)(spark, odd), odd, sql)
