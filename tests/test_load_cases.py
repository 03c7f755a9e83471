"""Loads of landed documents, pages and constants on small hand-written inputs.

All documents, pages and constants here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.operators import merge, normalize
from matchlens.sources import constants as const
from matchlens.sources import details as det
from matchlens.sources import summaries as sm
from matchlens.sources.tables import align

T0 = dt.datetime(2024, 12, 20, 12)


def _player(slot, **kw):
    p = {"player_slot": slot, "account_id": 1000 + slot, "hero_id": 5, "kills": 1, "net_worth": 100}
    p.update(kw)
    return p


def _doc(mid, **kw):
    d = {"match_id": mid, "start_time": 1734000000, "duration": 1800, "version": 21, "patch": 57,
         "region": 3, "cluster": 120, "players": [_player(0), _player(128)], "picks_bans": [],
         "objectives": [], "chat": [], "teamfights": []}
    d.update(kw)
    return json.dumps(d)


def _docs(spark, rows):
    df = spark.createDataFrame(rows, schemas.DETAIL_DOCS)
    return det.landed_documents(df)


def test_document_fields(spark):
    p0 = _player(0, net_worth=0, total_gold=900, hero_variant=0, facet="2",
                 ability_upgrades=[], ability_upgrades_arr=[7, 8, 7],
                 item_0=0, item_1=5, item_neutral=6)
    p1 = _player(128, hero_variant="x", facet=2)
    doc = _doc(1, region=0, cluster=5, players=[p0, p1],
               objectives=[{"time": 1, "type": "a", "value": 3}, {"time": 2, "type": "a", "value": "3"},
                           {"time": 3, "type": "a", "value": 3.0}, {"time": 4, "type": "a", "value": True}])
    docs = _docs(spark, [(T0, 1, True, doc)])
    latest = det.latest_parsed(docs)
    players = det.doc_players(latest)
    seats = {r.player_slot: r for r in normalize.detail_seats(players).collect()}
    assert seats[0].net_worth == 900 and seats[0].facet_id == 2 and seats[128].facet_id is None
    abil = sorted((r.level, r.ability_id, r.time) for r in normalize.detail_abilities(players).collect())
    assert abil == [(1, 7, None), (2, 8, None), (3, 7, None)]
    items = sorted((r.player_slot, r.slot_idx, r.item_id) for r in normalize.detail_items(players).collect())
    assert items == [(0, 1, 5), (0, 9, 6)]
    values = [r.value for r in normalize.detail_objectives(latest).orderBy("time").collect()]
    assert values == [3, None, None, 1]
    header = normalize.detail_header(latest).first()
    assert header.region == 5


def test_quarantine_reasons(spark):
    dup = _doc(2, picks_bans=[{"order": 1, "hero_id": 3}, {"order": 1, "hero_id": 4}])
    rows = [(T0, 2, True, dup), (T0, 3, True, '{"match_id": 3, "players": ['),
            (T0, 4, True, _doc(5)), (T0, 6, True, None), (T0, 7, True, _doc(7, players=[{"hero_id": 1}])),
            (T0, 8, True, _doc(8)), (T0, 8, True, _doc(8))]
    got = {r.match_id: r.reason for r in det.quarantine_report(_docs(spark, rows)).collect()}
    assert got == {2: "duplicate_key", 3: "unreadable", 4: "id_mismatch", 6: None, 7: "null_key", 8: None}


def test_match_merge_order_and_status(spark):
    stored = align(spark.createDataFrame(
        [(10, dt.datetime(2024, 12, 25), 54, "unparsed", "opendota", "none"),
         (13, dt.datetime(2024, 12, 25), 54, "unparsed", "opendota", None)],
        "match_id bigint, start_time timestamp, patch int, parse_status string, source string, "
        "analysis_outcome string"), schemas.GAME_MATCHES)
    rows = [(T0, 10, True, _doc(10, patch=None, version=None)),
            (T0 - dt.timedelta(days=1), 10, True, _doc(10, patch=58)),
            (T0, 11, True, _doc(11, version=None)),
            (T0, 12, False, None), (T0, 13, True, _doc(13, version=None))]
    docs = _docs(spark, rows)
    nxt = {r.match_id: r for r in merge.merge_match_details(
        stored, merge.classify_documents(docs, stored, "2025-01-01 00:00:00")).collect()}
    assert set(nxt) == {10, 13}
    # The older parsed document applies first and moves the start back to 12 December,
    # so the later unparsed one finds a match older than 14 days.
    assert nxt[10].patch == 58 and nxt[10].parse_status == "unparseable" and nxt[10].analysis_outcome == "none"
    assert nxt[13].parse_status == "pending" and nxt[13].patch == 54


def test_seat_upsert_keeps_imp_and_overwrites_with_null(spark):
    stored = align(spark.createDataFrame([(20, 0, 1020, 3, 1.5)], "match_id bigint, player_slot int, "
                                         "account_id bigint, kills int, imp float"), schemas.MATCH_PLAYERS)
    docs = _docs(spark, [(T0, 20, True, _doc(20, players=[_player(0, kills=None)]))])
    row = merge.upsert_seats(stored, docs).where("player_slot = 0").first()
    assert row.kills is None and row.imp == 1.5 and row.account_id == 1000


def test_newest_document_replaces_child_rows(spark):
    chat = [{"time": 1, "slot": 0, "type": "chat", "key": "hi"}]
    rows = [(T0 - dt.timedelta(days=1), 30, True, _doc(30, chat=chat)), (T0, 30, True, _doc(30, chat=[]))]
    assert normalize.detail_chat(det.latest_parsed(_docs(spark, rows))).count() == 0


def test_ability_ids_first_occurrence_wins(spark):
    rows = [(T0, "ability_ids", '{"9": "a", "10, 9,": "b"}'),
            (T0, "abilities", '{"a": {"is_ultimate": true}, "b": {}}')]
    gc = spark.createDataFrame(rows, schemas.GAME_CONSTANTS)
    got = {r.ability_id: (r.name, r.is_ultimate) for r in const.ability_catalog(gc).collect()}
    assert got == {9: ("a", True), 10: ("b", False)}


def _pages(spark, rows):
    return spark.createDataFrame(rows, schemas.SUMMARY_PAGES)


def _summary(mid, slot=0, **kw):
    s = {"match_id": mid, "player_slot": slot, "start_time": 1734000000, "version": 0}
    s.update(kw)
    return s


def test_run_stop_rule_and_cursor(spark):
    page = lambda *ids: json.dumps([_summary(i) for i in ids])
    rows = [(T0, 7, "r1", 0, page(49, 45)), (T0, 7, "r1", 1, page(44, 40)), (T0, 7, "r1", 2, page(46)),
            (T0, 7, "r1", 3, page(30)), (T0, 8, "r2", 0, "[]"), (T0, 8, "r2", 1, page(10)),
            (T0, 9, "r3", 0, "[{"), (T0, 7, "r1", 1, page(44, 40))]
    audit = {(r.run_id, r.page_no): (r.status, r.copies) for r in sm.page_report(sm.audit_pages(_pages(spark, rows))).collect()}
    assert audit == {("r1", 0): ("accepted", 1), ("r1", 1): ("accepted", 2), ("r1", 2): ("not_older", 1),
                     ("r1", 3): ("after_stop", 1), ("r2", 0): ("empty", 1), ("r2", 1): ("after_stop", 1),
                     ("r3", 0): ("unreadable", 1)}
    summaries = sm.accepted_summaries(_pages(spark, rows))
    cursors = align(spark.createDataFrame([(7, "opendota", 50)], "account_id bigint, source string, "
                                          "last_seen_match_id bigint"), schemas.INGEST_CURSORS)
    row = merge.advance_cursors(cursors, summaries).where("account_id = 7").first()
    assert row.last_seen_match_id == 40


def test_summary_loads_stored_rows_win_and_rerun_adds_nothing(spark):
    rows = [(T0, 1, "r1", 0, json.dumps([_summary(100, 0, version=21), _summary(101, 128)])),
            (T0, 2, "r2", 0, json.dumps([_summary(100, 1)]))]
    summaries = sm.accepted_summaries(_pages(spark, rows))
    stored = align(spark.createDataFrame([(101, 128, 99)], "match_id bigint, player_slot int, account_id bigint"),
                   schemas.MATCH_PLAYERS)
    nxt = merge.load_summary_seats(stored, summaries)
    got = {(r.match_id, r.player_slot): r.account_id for r in nxt.collect()}
    assert got == {(101, 128): 99, (100, 0): 1, (100, 1): 2}
    again = merge.load_summary_seats(nxt, summaries)
    assert again.count() == nxt.count()
    matches = merge.load_summary_matches(align(spark.createDataFrame([], "match_id bigint"), schemas.GAME_MATCHES),
                                         summaries)
    status = {r.match_id: r.parse_status for r in matches.collect()}
    assert status == {100: "parsed", 101: "unparsed"}
    new = merge.new_match_summaries(summaries, stored)
    assert sorted((r.account_id, r.match_id) for r in new.collect()) == [(1, 100), (1, 101), (2, 100)]
