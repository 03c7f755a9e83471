"""Stored tables in buckets: merges give the same rows and shuffle only what arrives."""

from __future__ import annotations

import pytest

from matchlens.operators import merge
from matchlens.sources import details as det
from matchlens.sources import outcomes as oc
from matchlens.sources import summaries as sm
from matchlens.sources.tables import KEYS, Tables, table_path, write_version


def shuffled_stored_scans(df) -> list[str]:
    """Scans of bucketed tables in the plan of ``df`` that have an exchange above them."""
    found, above = [], []
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-*(0123456789)"))
        above = [(d, text) for d, text in above if d < depth] + [(depth, line)]
        if "SelectedBucketsCount" in line and any("Exchange" in text for _, text in above):
            found.append(line)
    return found


@pytest.fixture(scope="module")
def stored(spark, sf0001, tmp_path_factory):
    """The stored tables in 5 buckets each."""
    plain, folder = Tables(spark, sf0001), str(tmp_path_factory.mktemp("stored"))
    paths = {name: table_path(folder, name, 5) for name in KEYS}
    for name, path in paths.items():
        write_version(getattr(plain, name), name, path)
    return Tables(spark, sf0001, paths)


def test_merges_leave_stored_tables_where_they_are(spark, sf0001, stored):
    plain = Tables(spark, sf0001)
    docs = det.landed_documents(plain.detail_docs)
    summaries = sm.accepted_summaries(plain.summary_pages)
    merges = {
        "documents into matches": lambda t: merge.merge_match_details(t.game_matches, merge.classify_documents(docs, t.game_matches)),
        "documents into seats": lambda t: merge.upsert_seats(t.match_players, docs),
        "summaries into matches": lambda t: merge.load_summary_matches(t.game_matches, summaries),
        "summaries into seats": lambda t: merge.load_summary_seats(t.match_players, summaries),
        "outcomes into matches": lambda t: merge.merge_outcomes(t.game_matches, oc.distinct_answers(plain.outcome_tags)),
        "second source into seats": lambda t: merge.merge_second_seats(t.match_players, plain.secondary_stats),
        "second source into matches": lambda t: merge.merge_second_matches(t.game_matches, plain.secondary_stats),
        "cursors": lambda t: merge.advance_cursors(t.ingest_cursors, summaries),
        "players": lambda t: merge.mark_tracked(t.players, plain.summary_pages),
    }
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        for name, run in merges.items():
            assert shuffled_stored_scans(run(stored)) == [], name
        # Not its key; Spark would otherwise hide the buckets that a shuffle undoes.
        spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
        assert shuffled_stored_scans(stored.match_players.groupBy("account_id").agg({"match_id": "max", "player_slot": "max"}))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
    for name, run in merges.items():
        a, b = run(stored), run(plain)
        assert a.exceptAll(b).count() == 0 and a.count() == b.count(), name
