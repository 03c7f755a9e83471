"""Every report and insight over one small league whose right answers are worked out by hand.

All matches, players, chat lines and documents here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.operators.selection import MatchFilter
from matchlens.plans import detail_queries as dq
from matchlens.plans import insight_queries as iq
from matchlens.plans import load_queries as lq
from matchlens.plans import player_queries as pq
from matchlens.plans import report_queries as rq
from matchlens.sources.tables import align, table_path

T0 = dt.datetime(2024, 12, 1, 12)

HEROES = {"a": {"id": 1, "name": "npc_axe", "localized_name": "Axe"}, "b": {"id": 2, "name": "npc_bane", "localized_name": "Bane"},
          "c": {"id": 3, "name": "npc_cm", "localized_name": "Émile"}}
ITEMS = {"item_blink": {"id": 1, "cost": 2250}, "wand": {"id": 2, "cost": None}, "boots": {"id": 3}, "noid": {"cost": 5}}


def player(slot, hero, account, **kw):
    return {"player_slot": slot, "hero_id": hero, "account_id": account, "kills": 1} | kw


DOC_1 = {
    "match_id": 1, "version": 21, "start_time": 1733054400, "duration": 1000, "radiant_win": True,
    "players": [
        player(0, 1, 10, item_0=1, item_2=99, backpack_0=2, item_neutral=3,
               purchase_log=[{"time": 300, "key": "blink"}, {"time": 200, "key": "item_blink"}, {"time": -30, "key": "wand"},
                             {"time": 500, "key": "boots"}, {"time": 1, "key": "unknown"}],
               ability_upgrades=[{"ability": 7, "level": 2, "time": 9}, {"ability": 8, "level": 1, "time": 5}],
               kills_log=[{"time": 3, "key": "npc_bane"}, {"time": 4, "key": "npc_bane"}, {"time": 9, "key": "tower"}],
               gold_t=[0, 700, 900], xp_t=[0, 100, 300]),
        player(128, 2, 20, kills_log=[{"time": 8, "key": "npc_axe"}], gold_t=[0, 500], xp_t=[0, 150, 100])],
    "picks_bans": [{"order": 2, "is_pick": True, "team": 0, "hero_id": 1}, {"order": 0, "is_pick": False, "team": 0, "hero_id": 3},
                   {"order": 1, "is_pick": True, "team": 1, "hero_id": 2}, {"order": 3, "is_pick": True, "team": None, "hero_id": 3}],
    "objectives": [{"time": -45, "type": "CHAT_MESSAGE_TOWER_KILL", "value": 2, "slot": 0},
                   {"time": 725, "type": "CHAT_MESSAGE_New_Thing", "value": "x"}],
    "chat": [{"time": 65, "slot": 0, "type": "chat", "key": "GG ÉMILE"}, {"time": 66, "slot": 9, "type": "chatwheel", "key": "gg"}],
    "teamfights": [{"start": 10, "end": 40, "deaths": 3}, {"start": 10, "end": 40, "deaths": 3}]}

# match, slot, account, hero, party; Radiant (slots under 128) wins matches 1 to 3, Dire wins 4, nobody 5.
SEATS = [(1, 0, 10, 1, 5), (1, 1, 11, 2, 5), (1, 128, 20, 2, None), (2, 0, 10, 1, 5), (2, 1, 11, 2, 5), (2, 128, 21, 3, None),
         (3, 0, 10, 1, None), (3, 128, 11, 2, None), (4, 0, 10, 1, None), (4, 1, 12, 2, None), (4, 128, 20, 3, None),
         (5, 0, 10, 1, None), (5, 1, 0, 2, None)]


def write(spark, base, name, rows, columns):
    frame = spark.createDataFrame(rows, columns)
    align(frame, schemas.STORED_TABLES[name]).write.mode("overwrite").parquet(table_path(base, name))


@pytest.fixture(scope="module")
def league(spark):
    base = tempfile.mkdtemp(prefix="matchlens-league-")
    winners = {1: True, 2: True, 3: True, 4: False, 5: None}
    write(spark, base, "game_matches",
          [(m, T0 - dt.timedelta(days=40 * (m == 3), hours=m), 1000, 23 if m == 2 else 22, w, "parsed" if m == 1 else "unparsed",
            "comeback" if m == 4 else None) for m, w in winners.items()],
          "match_id long, start_time timestamp, duration int, game_mode int, radiant_win boolean, parse_status string, "
          "analysis_outcome string")
    write(spark, base, "match_players", [(m, s, a, h, p, s < 128, 7) for m, s, a, h, p in SEATS],
          "match_id long, player_slot int, account_id long, hero_id int, party_id long, is_radiant boolean, kills int")
    write(spark, base, "players", [(10, "Ann", True), (20, None, True), (11, "Bo", False)],
          "account_id long, persona string, is_tracked boolean")
    write(spark, base, "account_tags", [(10, 11, " Muted "), (10, 11, "muted"), (10, 12, "commended"), (20, 21, "reported")],
          "account_id long, target_account_id long, tag string")
    write(spark, base, "game_constants", [(T0, "heroes", json.dumps(HEROES)), (T0, "items", json.dumps(ITEMS))],
          schemas.GAME_CONSTANTS)
    write(spark, base, "detail_docs", [(T0, 1, True, json.dumps(DOC_1)), (T0, 1, True, json.dumps(DOC_1)), (T0, 9, True, None),
                                       (T0, 2, False, json.dumps({"match_id": 2, "start_time": 1733054400})),
                                       (T0, 4, True, json.dumps({"match_id": 4})), (T0, 3, None, '{"match_id": 3')],
          schemas.DETAIL_DOCS)
    answer = {"m1": {"id": 1, "analysisOutcome": "STOMPED", "topLaneOutcome": "TIE", "midLaneOutcome": None,
                     "bottomLaneOutcome": "DIRE_STOMP"}, "m2": None}
    later = {"m1": {"id": 1, "analysisOutcome": "CLOSE_GAME", "topLaneOutcome": None}}
    write(spark, base, "outcome_tags", [(T0, [1, 2, 4, 77], json.dumps(answer)), (T0 + dt.timedelta(hours=1), [1], json.dumps(later))],
          schemas.OUTCOME_TAGS)
    return base


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def same(df, expected, *columns):
    assert rows(df, *columns) == sorted(expected, key=repr)


def test_items_with_purchase_times(spark, league):
    same(rq.purchase_times(spark, league), [(1, 0, 0, 1, 200), (1, 0, 2, 99, None), (1, 0, 6, 2, -30), (1, 0, 9, 3, 500)])
    same(rq.inventory_layout(spark, league), [(1, 0, [1, None, None, None, None, None], [2, None, None], 3),
                                              (1, 128, [None] * 6, [None] * 3, None)])


def test_builds(spark, league):
    same(rq.player_builds(spark, league), [(1, 0, [8, 7], [2, 1], True, True)],
         "match_id", "player_slot", "skills", "timed_items", "match_has_upgrades", "match_has_timed_items")
    same(iq.build_filter_matches(spark, league, item_ids=[1, 2], ability_at_level=[(7, 2)]), [(10, 1)], "me_account_id", "match_id")
    assert iq.build_filter_matches(spark, league, item_ids=[1, 4]).count() == 0


@pytest.mark.parametrize("report", [rq.player_builds, rq.purchase_times, rq.inventory_layout, dq.enrich_report])
def test_reports_read_what_was_parsed_once(spark, league, report):
    assert "detail_docs" not in report(spark, league)._jdf.queryExecution().toString()


def test_document_events(spark, league):
    same(dq.detail_draft(spark, league), [(1, 0, False, True, 3, None), (1, 1, True, False, 2, None), (1, 2, True, True, 1, None),
                                          (1, 3, True, None, 3, None)])
    same(rq.draft_by_side(spark, league), [(1, True, [1], [3]), (1, False, [2], [])])
    same(dq.detail_teamfights(spark, league), [(1, 10, 40, 3)] * 2)
    same(rq.objective_timeline(spark, league), [(1, -45, "Tower", 0.0, "-0:45"), (1, 725, "new_thing", 0.725, "12:05")],
         "match_id", "time", "label", "progress", "clock")
    same(rq.chat_transcript(spark, league), [(1, "1:05", "GG ÉMILE", "Axe", True), (1, "1:06", "gg", "Slot 9", None)],
         "match_id", "clock", "text", "speaker", "is_radiant")
    same(rq.chat_search(spark, league, "émile"), [(10, 1, 65, 0, "GG ÉMILE"), (20, 1, 65, 0, "GG ÉMILE")])


def test_kills_by_hero(spark, league):
    same(rq.kill_matrix(spark, league), [(1, 2, 2), (1, None, 1), (2, 1, 1)])


def test_leads_and_openings(spark, league):
    same(iq.advantage_series(spark, league), [(1, 0, 0, 0), (1, 1, 200, -50), (1, 2, 900, 200)])
    same(iq.build_orders_by_mode(spark, league), [("other", [2, 1, 3], 1, 1.0)])
    curve = {(r["item_id"], r["minute"]): r["share"] for r in iq.item_curves_by_mode(spark, league).collect()}
    assert (curve[2, 0], curve[1, 3], curve[1, 4], curve[3, 60]) == (1.0, 0.0, 1.0, 1.0)
    same(iq.item_timing_benchmarks(spark, league).where("item_id = 1"), [(10, 1, 1, 1, 200, 200.0, 200.0, 0.0, 0.0)])


def test_catalogues_and_search(spark, league):
    same(dq.hero_catalog(spark, league), [(1, "Axe"), (2, "Bane"), (3, "Émile")], "hero_id", "localized_name")
    same(dq.hero_search(spark, league, "éM"), [(3, "Émile")])
    same(dq.item_catalog(spark, league), [(1, 2250), (2, None), (3, None)], "item_id", "cost")
    same(dq.named_seats(spark, league).where("match_id = 1"), [(0, "Axe"), (1, "Bane"), (128, "Bane")], "player_slot", "hero_name")


def test_detail_load_report(spark, league):
    # One parsed and one missing match, one accepted but unparsed request, one refused, one truncated document.
    same(dq.enrich_report(spark, league, as_of="2024-12-05 00:00:00"), [(1, 1, 1, 1, 1)],
         "parsed", "requested", "unparseable", "unavailable", "errors")


def test_outcome_tags_apply_in_order(spark, league):
    merged = lq.outcome_tag_merge(spark, league, as_of="2025-01-01 00:00:00")
    stamp = dt.datetime(2025, 1, 1)
    same(merged, [(1, "close_game", None, None, stamp), (2, None, None, None, stamp), (3, None, None, None, None),
                  (4, "comeback", None, None, stamp), (5, None, None, None, None)],
         "match_id", "analysis_outcome", "top_lane_outcome", "bot_lane_outcome", "stratz_fetched_at")


def test_tagged_teammates(spark, league):
    # Ann muted 11: two wins together; one win and one loss without.  20 never plays beside 21.
    found = {r[0]: tuple(r)[1:] for r in iq.tagged_account_effect(spark, league).collect()}
    assert found[10][:6] == (2, 2, 2, 1, 1.0, 0.5) and found[10][6] == pytest.approx(0.5 / (0.75 * 0.25) ** 0.5)
    assert found[20] == (0, 0, 2, 1, None, 0.5, None)


def test_synergy_against_all_pairs(spark, league):
    # Axe beside Bane: won, won, lost over all accounts.
    row = iq.hero_synergy(spark, league).where("me_account_id = 10").first()
    assert tuple(row)[1:5] == (1, 2, 3, 2)
    assert row["global"] == pytest.approx(2 / 3) and row["smoothed"] == pytest.approx((2 + 20 / 3) / 13)
    assert row["z"] == pytest.approx(0)


def test_adjusted_winrates(spark, league):
    # All of Ann's seats as Axe in mode 22 form a stratum with two wins of three; mode 23 has one win of one.
    found = {(r["relation"], r["account_id"]): (r["games"], r["wins"], r["expected_wins"])
             for r in iq.adjusted_winrates(spark, league).where("me_account_id = 10").collect()}
    assert found["ally", 11] == (2, 2, pytest.approx(5 / 3)) and found["enemy", 11] == (1, 1, pytest.approx(2 / 3))
    assert found["ally", 12] == (1, 0, pytest.approx(2 / 3))


def test_parties(spark, league):
    same(iq.party_stacks(spark, league), [([10, 11], 2, 2, 2, 1.0)])


def test_calendar_covers_players_without_recent_games(spark, league):
    base = pq.activity_calendar(spark, league, as_of="2025-08-01 00:00:00")
    assert base.select("me_account_id").distinct().count() == 5 and base.count() == 700
    assert base.agg(F.sum("games")).first()[0] == 0
    assert {r["label"] for r in pq.activity_intensity(spark, league, as_of="2025-08-01 00:00:00").collect()} == {"Light"}


def test_listed_ids_reach_the_scan(spark, league):
    found = pq.match_selection(spark, league, MatchFilter(accounts=(10,), with_accounts=(11,), against_hero_ids=(3,)))
    same(found, [(10, 2)], "me_account_id", "match_id")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(account_id,11)" in plan and "EqualTo(hero_id,3)" in plan and "Window" not in plan


def test_scoreboard_labels(spark, league):
    found = {r["match_id"]: r["outcome_label"] for r in rq.scoreboard_report(spark, league).collect()}
    assert found[4] == "Comeback" and found[1] is None


def test_audit(spark, league):
    found = rows(lq.store_audit(spark, league))
    assert found == [("partial_roster", 1, None)]


def test_similar_drafts(spark, league):
    # Match 1: allies Axe and Bane against Bane; the wanted draft has Axe and Bane
    # against Émile, as matches 2 and 4 had; of equals the later match comes first.
    found = iq.similar_drafts(spark, league, ally_heroes=[1, 2], enemy_heroes=[3], k=2).where("me_account_id = 10")
    same(found, [(2, 1, 1.0, True), (4, 2, 1.0, False)], "match_id", "rank", "similarity", "won")
    far = iq.similar_drafts(spark, league, ally_heroes=[1, 2], enemy_heroes=[3], k=9).where("me_account_id = 10 AND match_id = 1")
    same(far, [(0.5,)], "similarity")


def test_outcome_rows_and_report(spark, league):
    same(lq.outcome_tag_rows(spark, league), [(1, "stomped", "tie", None, "dire_stomp"), (1, "close_game", None, None, None)],
         "match_id", "analysis_outcome", "top_lane_outcome", "mid_lane_outcome", "bot_lane_outcome")
    same(lq.outcome_tag_report(spark, league), [(5, 2, 3)])


def test_match_documents(spark, league):
    found = {r["match_id"]: r for r in rq.match_documents(spark, league).collect()}
    assert len(found) == 5 and [len(found[m]["players"]) for m in (1, 5)] == [3, 2]
    first = found[1]["players"][0]
    assert [(i["slot_idx"], i["item_id"], i["ts_purchased"]) for i in first["items"]] == [
        (0, 1, 200), (2, 99, None), (6, 2, -30), (9, 3, 500)]
    assert [u["ability_id"] for u in first["upgrades"]] == [8, 7] and found[2]["draft"] == []
    assert [d["hero_id"] for d in found[1]["draft"]] == [3, 2, 1, 3] and len(found[1]["teamfights"]) == 2


def test_account_search(spark, league):
    same(pq.account_search(spark, league, pivot=10), [(10, 5), (11, 3), (12, 1), (20, 2), (21, 1)], "account_id", "match_count")
    same(pq.account_search(spark, league, pivot=10, query="1", tracked_only=False), [(10,), (11,), (12,), (21,)], "account_id")
    same(pq.account_search(spark, league, pivot=10, tracked_only=True), [(10,), (20,)], "account_id")


def test_impact_and_leavers(spark):
    from matchlens.operators import insights, selection

    seats = align(spark.createDataFrame(
        [(1, 0, 7, True, 2.0, 0), (1, 1, 8, True, -1.0, 0), (2, 0, 7, True, 3.0, 0), (2, 1, 8, True, 1.0, None), (3, 0, 7, True, None, 0)],
        "match_id long, player_slot int, account_id long, is_radiant boolean, imp float, leaver_status int"), schemas.MATCH_PLAYERS)
    matches = align(spark.createDataFrame([(1, True), (2, True), (3, True)], "match_id long, radiant_win boolean"), schemas.GAME_MATCHES)
    picked = selection.select_matches(seats, matches)
    same(insights.performance_filter(picked, seats, 0.0, True), [(7, 1, 2.0, True)])
    same(insights.performance_filter(picked, seats, 0.0, False), [(7, 1, 2.0, True), (7, 2, 3.0, True), (8, 2, 1.0, True)])


def test_lanes_by_patch(spark):
    from matchlens.operators import insights

    seats = align(spark.createDataFrame(
        [(1, 0, 5, True, 1), (2, 0, 5, True, 3), (2, 128, 5, False, 2), (3, 128, 5, False, 3), (3, 0, 5, True, 4)],
        "match_id long, player_slot int, hero_id int, is_radiant boolean, lane int"), schemas.MATCH_PLAYERS)
    matches = align(spark.createDataFrame(
        [(1, 50, "dire_victory", "tie", "RADIANT_STOMP"), (2, 52, "dire_victory", "tie", None), (3, 52, None, None, "dire_stomp")],
        "match_id long, patch int, top_lane_outcome string, mid_lane_outcome string, bot_lane_outcome string"), schemas.GAME_MATCHES)
    third = pytest.approx(1 / 3)
    found = {r["patch"]: tuple(r)[2:] for r in insights.lane_shift_by_patch(seats, matches).collect()}
    assert found == {50: (1, 1.0, 0.0, 0.0, None), 52: (3, third, third, third, pytest.approx(-2 / 3))}


def test_impact_weights_follow_the_winning_share(spark):
    from matchlens.operators import models

    # Five even seats a side, but of winners only the richest has all statistics, so only it is trained on.
    seats = []
    for m in range(40):
        for s in range(10):
            star, winner = s % 5 == 0, (s < 5) == (m % 2 == 0)
            seats.append((m, s if s < 5 else 123 + s, s < 5, 500 + 300 * (winner and star), 400, 10 if star or not winner else None, 0))
    table = align(spark.createDataFrame(
        seats, "match_id long, player_slot int, is_radiant boolean, gpm int, xpm int, hero_damage int, tower_damage int"), schemas.MATCH_PLAYERS)
    matches = align(spark.createDataFrame([(m, m % 2 == 0) for m in range(40)], "match_id long, radiant_win boolean"), schemas.GAME_MATCHES)
    found = models.impact_scores(models.impact_features(table, matches)).collect()
    assert len(found) == 240 and found[0]["w_gpm"] > 0 and abs(found[0]["w_xpm"]) < 1e-3
    assert abs(sum(r["impact"] for r in found)) < 1e-6
