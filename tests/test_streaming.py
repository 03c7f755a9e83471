"""Checkpointed loads: input landing in several parts, with a restart between, ends equal to the batch load."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.operators import merge
from matchlens.sources import details as det
from matchlens.sources import summaries as sm
from matchlens.sources.tables import Tables, align, table_path
from matchlens.streaming import detail_stream, summary_stream
from matchlens.streaming.common import BucketStore
from matchlens.plans import detail_queries


def _stage(spark, src, dst, landed, parts):
    """Copy the stored tables, and write the landed table as ``parts`` files, the first ones only."""
    t = Tables(spark, src)
    for name in ("game_matches", "match_players", "ingest_cursors", "players", "game_constants"):
        getattr(t, name).write.mode("overwrite").parquet(table_path(dst, name))
    rows = getattr(t, landed).withColumn("_part", F.abs(F.hash("fetched_at", "payload")) % parts)
    return rows


def _land(rows, dst, landed, part):
    (rows.where(F.col("_part") == part).drop("_part").coalesce(1)
     .write.mode("append").parquet(table_path(dst, landed)))


def test_summary_stream_with_restart_equals_batch(spark, sf0001, scratch_dir):
    base = os.path.join(scratch_dir, "base")
    out = os.path.join(scratch_dir, "out")
    rows = _stage(spark, sf0001, base, "summary_pages", 3)
    _land(rows, base, "summary_pages", 0)
    _land(rows, base, "summary_pages", 1)
    summary_stream.incremental_summary_load(spark, base, out_dir=out, max_files_per_trigger=1)
    _land(rows, base, "summary_pages", 2)
    got = summary_stream.incremental_summary_load(spark, base, out_dir=out)
    t = Tables(spark, sf0001)
    want = merge.load_summary_seats(t.match_players, sm.accepted_summaries(t.summary_pages))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    loaded = summary_stream.loaded_tables(spark, base, out)
    summaries = sm.accepted_summaries(t.summary_pages)
    for name, table in (("game_matches", merge.load_summary_matches(t.game_matches, summaries)),
                        ("ingest_cursors", merge.advance_cursors(t.ingest_cursors, summaries))):
        assert loaded[name].exceptAll(table).count() == 0 and table.exceptAll(loaded[name]).count() == 0, name
    again = summary_stream.incremental_summary_load(spark, base, out_dir=out)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_a_late_page_changes_its_run_and_matches_only(spark, scratch_dir):
    """Made-up pages: run b's page 1 lands last and repeats page 0, so page 2 no longer counts."""
    base, out, when = os.path.join(scratch_dir, "base"), os.path.join(scratch_dir, "out"), dt.datetime(2024, 5, 1)
    for name in ("game_matches", "match_players", "ingest_cursors"):
        spark.createDataFrame([], schemas.STORED_TABLES[name]).write.parquet(table_path(base, name))

    def load(*pages):
        rows = [(when + dt.timedelta(hours=hour), 7, run, page, json.dumps([{"match_id": m, "player_slot": 0, "kills": hour} for m in ids]))
                for hour, run, page, ids in pages]
        spark.createDataFrame(rows, schemas.SUMMARY_PAGES).coalesce(1).write.mode("append").parquet(table_path(base, "summary_pages"))
        found = summary_stream.incremental_summary_load(spark, base, out_dir=out)
        return {r["match_id"]: r["kills"] for r in found.collect()}

    assert load((5, "a", 0, [9, 8]), (6, "a", 1, [7]), (5, "b", 0, [9, 6]), (6, "b", 2, [5, 4])) == {9: 5, 8: 5, 7: 6, 6: 5, 5: 6, 4: 6}
    assert load((1, "b", 1, [9, 6])) == {9: 5, 8: 5, 7: 6, 6: 5}
    assert load((0, "c", 0, [7])) == {9: 5, 8: 5, 7: 0, 6: 5}
    touched = spark.read.parquet(os.path.join(out, "_landed", "matches"))
    assert {(r["_batch"], r["match_id"]) for r in touched.where("_batch > 0").collect()} == {(1, 9), (1, 6), (1, 5), (1, 4), (2, 7)}
    assert summary_stream.loaded_tables(spark, base, out)["ingest_cursors"].first()["last_seen_match_id"] == 6


def test_detail_stream_with_restart_equals_batch(spark, sf0001, scratch_dir):
    base = os.path.join(scratch_dir, "base")
    out = os.path.join(scratch_dir, "out")
    rows = _stage(spark, sf0001, base, "detail_docs", 2)
    _land(rows, base, "detail_docs", 1)
    detail_stream.incremental_detail_load(spark, base, out_dir=out)
    _land(rows, base, "detail_docs", 0)
    got = detail_stream.incremental_detail_load(spark, base, out_dir=out)
    want = detail_queries.detail_match_merge(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    seats = BucketStore(spark, out).read("match_players")
    want_seats = detail_queries.detail_seat_upsert(spark, sf0001)
    assert seats.exceptAll(want_seats).count() == 0 and want_seats.exceptAll(seats).count() == 0


def test_detail_stream_rewrites_touched_matches_only(spark, sf0001, scratch_dir):
    base, out = os.path.join(scratch_dir, "base"), os.path.join(scratch_dir, "out")
    rows = _stage(spark, sf0001, base, "detail_docs", 1)
    one = rows.where("payload IS NOT NULL").agg(F.min("match_id")).first()[0]
    rows.where(F.col("match_id") != one).drop("_part").write.parquet(table_path(base, "detail_docs"))
    files = lambda: set(BucketStore(spark, out).read("match_players").where("player_slot >= 0").inputFiles())
    stored = lambda: spark.read.parquet(table_path(out, "match_players")).groupBy("_version").agg(
        F.count_distinct("_bucket").alias("n")).orderBy("_version").collect()
    detail_stream.incremental_detail_load(spark, base, out_dir=out)
    before = files()
    rows.where(F.col("match_id") == one).drop("_part").write.mode("append").parquet(table_path(base, "detail_docs"))
    got = detail_stream.incremental_detail_load(spark, base, out_dir=out)
    assert before <= files() and [r["n"] == 1 for r in stored()] == [False, True]
    want = detail_queries.detail_match_merge(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_bucket_is_one_file_however_many_tasks_write(spark, scratch_dir):
    rows = spark.range(0, 2000, numPartitions=8).select(F.col("id").alias("match_id"), F.lit(1).alias("time"))
    store = BucketStore(spark, scratch_dir)
    store.replace({"match_objectives": align(rows, schemas.MATCH_OBJECTIVES)}, list(range(store.BUCKETS)))
    written = store.read("match_objectives")
    assert written.count() == 2000
    assert len([f for f in written.inputFiles() if "_bucket=" in f]) == store.BUCKETS


def test_judged_documents_mark_the_newest_parsed_one(spark):
    """Documents made up for the test: match 1 ends with an unparsed one, match 2 has two copies but for a flag."""
    at = lambda hour: dt.datetime(2024, 1, 1, hour)
    doc = lambda match, version: json.dumps({"match_id": match, "version": version})
    rows = [(at(1), 1, True, doc(1, 20)), (at(2), 1, True, doc(1, 21)), (at(3), 1, True, doc(1, None)), (at(4), 1, True, "{broken"),
            (at(1), 2, True, doc(2, 20)), (at(1), 2, False, doc(2, 20)), (at(1), 3, True, None)]
    docs = det.judged_documents(spark.createDataFrame(rows, schemas.DETAIL_DOCS)).collect()
    assert sorted((r["match_id"], r["doc"]["version"]) for r in docs if r["newest"]) == [(1, 21), (2, 20)]
    assert [r["payload"] for r in docs if not r["accepted"]] == ["{broken"]
    assert [r["match_id"] for r in docs if r["payload"] is None] == [3]
