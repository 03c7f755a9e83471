"""Loads that run again, over late, odd or more input.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.functions.graph import connected_components
from matchlens.functions.ranking import global_position
from matchlens.operators import insights, merge, models
from matchlens.plans import detail_queries, insight_queries, load_queries, sync
from matchlens.sources import details as det
from matchlens.sources import summaries as sm
from matchlens.sources.tables import Tables, align, table_path
from matchlens.streaming import digests

T0 = dt.datetime(2024, 12, 1, 12)


def _write(spark, base, name, rows, columns, mode="overwrite"):
    align(spark.createDataFrame(rows, columns), schemas.STORED_TABLES[name]).write.mode(mode).parquet(table_path(base, name))


def _equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_mistyped_value_reads_as_null_and_stray_text_is_rejected(spark):
    texts = ['{"match_id": 1, "version": 2, "players": [{"player_slot": 0, "kills": "5", "deaths": 4}]}',
             '{"match_id": 2} trailing', '{"match_id": 3', '[{"match_id": 4}]', '{"match_id": 5}, {"match_id": 5}', "", " {} ",
             '{"match_id": 8}] text', '{"match_id": 9}} text', '{"match_id": 10},0] text', '\n{"match_id": 11}\n']
    docs = det.landed_documents(spark.createDataFrame([(T0, i + 1, True, t) for i, t in enumerate(texts)], schemas.DETAIL_DOCS))
    assert {r["match_id"]: r["reason"] for r in docs.collect()} == {
        1: None, **dict.fromkeys([*range(2, 7), 8, 9, 10], "unreadable"), 7: "id_mismatch", 11: None}
    kept = det.doc_players(det.latest_parsed(docs)).select("p.player_slot", "p.kills", "p.deaths").collect()
    assert [tuple(r) for r in kept] == [(0, None, 4)]


def test_pages_are_arrays_and_nothing_else(spark):
    page = '[{"match_id": 5, "player_slot": 1}]'
    texts = [page, page + " text", "[1, 2]", "[]", " [] ", '{"match_id": 5}', None, page + "]"]
    rows = [(T0, 7, f"run{i}", 0, t) for i, t in enumerate(texts)]
    later = [(T0 + dt.timedelta(1), 7, "run0", 0, page)] * 2
    audited = sm.audit_pages(spark.createDataFrame([*rows, *later], schemas.SUMMARY_PAGES))
    found = {r["run_id"]: (r["status"], r["n_summaries"], r["copies"]) for r in sm.page_report(audited).collect()}
    assert [found[f"run{i}"] for i in range(8)] == [
        ("accepted", 1, 3), ("unreadable", None, 1), ("accepted", 2, 1), ("empty", 0, 1), ("empty", 0, 1),
        *[("unreadable", None, 1)] * 3]
    assert [r["match_id"] for r in sm.summary_rows(audited).collect() if r["run_id"] != "run2"] == [5]


def test_long_chains_of_accounts_are_one_cluster(spark):
    chain = [(i, i + 1) for i in range(130)] + [(500, 501), (501, 500), (600, 600), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 131)}, 501: 500}
    seats = [(m, 0, a, 1, True, 30) for i in range(20) for m in (3 * i, 3 * i + 1, 3 * i + 2) for a in (i + 1, i + 2)]
    table = spark.createDataFrame(seats, "match_id long, player_slot int, account_id long, party_id long, is_radiant boolean, rank_tier int")
    assert {(r["cluster_id"], r["size"]) for r in insights.linked_accounts(table).collect()} == {(1, 21)}


def test_positions_do_not_depend_on_reused_exchanges(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(5000).select(F.xxhash64("id").alias("k"))
        assert [r["pos"] for r in global_position(rows, [F.col("k").asc()]).orderBy("k").collect()] == list(range(1, 5001))
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_archive_drops_what_left_a_month(spark, scratch_dir):
    base, out = os.path.join(scratch_dir, "base"), os.path.join(scratch_dir, "out")
    columns = "match_id long, start_time timestamp"
    _write(spark, base, "game_matches", [(1, dt.datetime(2024, 1, 5)), (2, dt.datetime(2024, 2, 5)), (3, None)], columns)
    months = lambda df: {r["match_id"]: r["month"] for r in df.collect()}
    assert months(insight_queries.monthly_archive(spark, base, out_dir=out)) == {1: "2024-01", 2: "2024-02", 3: None}
    _write(spark, base, "game_matches", [(1, dt.datetime(2024, 1, 5)), (2, dt.datetime(2024, 1, 6)), (3, None)], columns)
    assert months(insight_queries.monthly_archive(spark, base, ["2024-01", "2024-02"], out)) == {1: "2024-01", 2: "2024-01", 3: None}
    assert months(insight_queries.monthly_archive(spark, base, [None], out)) == {1: "2024-01", 2: "2024-01", 3: None}


def test_sessions_close_by_time_and_wait_for_matches(spark, scratch_dir):
    base, out = os.path.join(scratch_dir, "base"), os.path.join(scratch_dir, "out")
    _write(spark, base, "match_players", [(m, 0, 7, 1, True) for m in (1, 2)],
           "match_id long, player_slot int, account_id long, hero_id int, is_radiant boolean")
    _write(spark, base, "game_matches", [(1, T0, 600, True)], "match_id long, start_time timestamp, duration int, radiant_win boolean")
    run = lambda as_of: [r["games"] for r in digests.session_digests(spark, base, out_dir=out, as_of=as_of).collect()]
    assert run("2024-12-01 12:15:00") == []
    assert run("2024-12-01 13:00:00") == [1]
    _write(spark, base, "game_matches", [(2, T0 + dt.timedelta(minutes=15), 600, True)],
           "match_id long, start_time timestamp, duration int, radiant_win boolean", "append")
    assert run("2024-12-02 00:00:00") == [2]


def test_a_job_takes_new_input_into_the_same_folder(spark, sf0001, scratch_dir):
    base, out = os.path.join(scratch_dir, "base"), os.path.join(scratch_dir, "out")
    t = Tables(spark, sf0001)
    for name in ("game_matches", "match_players", "players", "ingest_cursors"):
        getattr(t, name).write.parquet(table_path(base, name))
    half = F.pmod(F.xxhash64("run_id"), F.lit(2)) == 0
    t.summary_pages.where(half).write.parquet(table_path(base, "summary_pages"))
    first = load_queries.seed_job(spark, base, out_dir=out)
    files = sorted(first.inputFiles())
    assert sorted(load_queries.seed_job(spark, base, out_dir=out).inputFiles()) == files
    t.summary_pages.where(~half).write.mode("append").parquet(table_path(base, "summary_pages"))
    assert _equal(load_queries.seed_job(spark, base, out_dir=out), load_queries.summary_seat_load(spark, sf0001))


def test_child_rows_of_other_matches_stay(spark, sf0001, scratch_dir):
    chat = spark.createDataFrame([(-5, 1, "chat", 0, "kept")], "match_id long, time int, type string, slot int, text string")
    old = os.path.join(scratch_dir, "old_chat")
    align(chat, schemas.MATCH_CHAT).write.parquet(old)
    detail_queries.enrich_job(spark, sf0001, out_dir=os.path.join(scratch_dir, "out"), current={"match_chat": old})
    loaded = spark.read.parquet(table_path(os.path.join(scratch_dir, "out"), "match_chat"))
    assert loaded.where("match_id = -5").count() == 1 and loaded.count() == detail_queries.detail_chat(spark, sf0001).count() + 1


def test_sync_publishes_once_and_then_changes_nothing(spark, sf0001, scratch_dir):
    store = os.path.join(scratch_dir, "store")
    first = {r["table_name"]: r for r in sync.sync_job(spark, sf0001, store=store).collect()}
    assert all(r["rows_after"] == r["rows_before"] + r["added"] for r in first.values()) and first["match_players"]["added"] > 0
    current = sync.published_tables(spark, store)
    assert len(current) == 4 + 6 + 3 + 1 and all(spark.read.parquet(p) is not None for p in current.values())
    second = sync.sync_job(spark, sf0001, store=store).collect()
    assert [(r["added"], r["changed"]) for r in second] == [(0, 0)] * 4
    assert {r["table_name"]: r["rows_before"] for r in second} == {n: r["rows_after"] for n, r in first.items()}


def test_second_source_fills_gaps_only(spark):
    seats = align(spark.createDataFrame([(1, 0, 10, 5, None)], "match_id long, player_slot int, account_id long, kills int, imp float"),
                  schemas.MATCH_PLAYERS)
    second = align(spark.createDataFrame([(1, 0, 11, 9, 2.0, True), (1, 128, 12, 3, None, True), (2, 130, 13, 1, 1.0, False)],
                                         "match_id long, player_slot int, account_id long, kills int, imp float, radiant_win boolean"),
                   schemas.SECONDARY_STATS)
    found = merge.merge_second_seats(seats, second).select("match_id", "player_slot", "account_id", "kills", "imp", "is_radiant")
    assert sorted(tuple(r) for r in found.collect()) == [(1, 0, 10, 5, 2.0, None), (1, 128, 12, 3, None, False), (2, 130, 13, 1, 1.0, False)]
    second = second.unionByName(second.where("player_slot = 130").withColumn("player_slot", F.lit(3)).withColumn("radiant_win", F.lit(None).cast("boolean")))
    matches = align(spark.createDataFrame([(1, None, "parsed")], "match_id long, radiant_win boolean, parse_status string"), schemas.GAME_MATCHES)
    found = merge.merge_second_matches(matches, second).select("match_id", "radiant_win", "parse_status")
    assert sorted(tuple(r) for r in found.collect()) == [(1, True, "parsed"), (2, False, "unparsed")]


def test_regret_names_the_bad_pick(spark):
    # Whoever picks hero 9 loses; all other picks are even.
    other = random.Random(3)
    drafts = [(m, i, True, i % 2 == 0, 9 if i == 2 * (m % 3) + m % 2 else other.randint(20, 29), None) for m in range(600) for i in range(6)]
    rows = spark.createDataFrame(drafts, "match_id long, order_idx int, is_pick boolean, is_radiant boolean, hero_id int, player_slot int")
    winners = spark.createDataFrame([(m, m % 2 == 1) for m in range(600)], "match_id long, radiant_win boolean")
    lost = winners.select(F.lit(1).alias("me_account_id"), "match_id", (~F.col("radiant_win")).alias("is_radiant"), F.lit(False).alias("won"))
    found = models.draft_regret(models.draft_prefixes(rows, winners), lost).collect()
    assert len(found) == 600 and {r["regret_hero_id"] for r in found} == {9}


def test_win_curves_beat_the_base_rate(spark, sf001):
    curves = insight_queries.win_probability_curves(spark, sf001)
    docs = det.latest_parsed(det.landed_documents(Tables(spark, sf001).detail_docs)).select("match_id", "doc.radiant_win")
    known = curves.join(docs.where("radiant_win IS NOT NULL"), "match_id")
    p = F.when(F.col("radiant_win"), F.col("radiant_win_prob")).otherwise(1 - F.col("radiant_win_prob"))
    loss, share = known.select(F.avg(-F.log(p)), F.avg(F.col("radiant_win").cast("int"))).first()
    base = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert loss < 0.8 * base and curves.where("radiant_win_prob <= 0 OR radiant_win_prob >= 1").count() == 0
    assert curves.count() == insight_queries.advantage_series(spark, sf001).count()
