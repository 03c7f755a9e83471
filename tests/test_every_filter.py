"""Each predicate of a selection, the sort keys of a page and the options of a backlog against plain Python, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.operators import merge, stats
from matchlens.operators.selection import ORDER_KEYS, MatchFilter, match_page, select_matches
from matchlens.sources.tables import align

T0 = dt.datetime(2024, 3, 1)


def day(n):
    return T0 + dt.timedelta(n)


@pytest.fixture(scope="module")
def league():
    draw = random.Random(4)
    pick = lambda *values: draw.choice([None, *values])
    matches = [{"match_id": m, "start_time": pick(day(m % 9)), "duration": pick(0, 900, 1800, 2700), "game_mode": pick(22, 23),
                "lobby_type": pick(0, 7), "patch": pick(55, 56), "radiant_win": pick(True, False), "avg_rank_tier": pick(0, 35, 54),
                "parse_status": pick("parsed", "unparsed", "unparseable", "pending"), "analysis_outcome": pick("none", "stomped"),
                "stratz_fetched_at": pick(T0)} for m in range(60)]
    seats = [{"match_id": m, "player_slot": s, "account_id": pick(0, 1, 2, 3), "hero_id": pick(7, 8, 9), "is_radiant": pick(True, False),
              "party_size": pick(1, 2), "lane_role": pick(1, 2), "facet_id": pick(0, 1), "leaver_status": pick(0, 1, 3),
              "kills": pick(0, 4, 11), "deaths": pick(1, 2), "assists": pick(3, 5), "gpm": pick(300, 500), "xpm": pick(400, 600),
              "net_worth": pick(9000, 12000), "imp": pick(-3.5, 0.0, 8.25)} for m in range(62) for s in (0, 1, 128)]
    return seats, matches


@pytest.fixture(scope="module")
def tables(spark, league):
    def table(rows, schema):
        columns = [f for f in schema.fields if f.name in rows[0]]
        made = spark.createDataFrame([tuple(r[f.name] for f in columns) for r in rows], type(schema)(columns))
        return align(made, schema).cache()

    return table(league[0], schemas.MATCH_PLAYERS), table(league[1], schemas.GAME_MATCHES)


def known(test):
    """A predicate that fails on NULL."""
    return lambda value: value is not None and test(value)


def won(seat, match):
    sides = seat["is_radiant"], match["radiant_win"]
    return None if None in sides else sides[0] == sides[1]


CASES = {
    "no filter": (MatchFilter(), lambda s, m: True),
    "empty lists": (MatchFilter(accounts=(), hero_ids=(), game_modes=()), lambda s, m: True),
    "accounts": (MatchFilter(accounts=(1, 3)), lambda s, m: s["account_id"] in (1, 3)),
    "own heroes": (MatchFilter(hero_ids=(7, 9)), lambda s, m: s["hero_id"] in (7, 9)),
    "party sizes": (MatchFilter(party_sizes=(2,)), lambda s, m: s["party_size"] == 2),
    "positions": (MatchFilter(positions=(1,)), lambda s, m: s["lane_role"] == 1),
    "facets": (MatchFilter(facet_ids=(0,)), lambda s, m: s["facet_id"] == 0),
    "leavers": (MatchFilter(leaver_only=True), lambda s, m: known(lambda v: v > 0)(s["leaver_status"])),
    "game modes": (MatchFilter(game_modes=(23,)), lambda s, m: m["game_mode"] == 23),
    "lobby types": (MatchFilter(lobby_types=(0,)), lambda s, m: m["lobby_type"] == 0),
    "patches": (MatchFilter(patches=(55, 57)), lambda s, m: m["patch"] == 55),
    "outcomes": (MatchFilter(analysis_outcomes=("none",)), lambda s, m: m["analysis_outcome"] == "none"),
    "dates": (MatchFilter(date_from=day(2), date_to=day(5)), lambda s, m: known(lambda v: day(2) <= v <= day(5))(m["start_time"])),
    "durations": (MatchFilter(duration_min_s=0, duration_max_s=1800), lambda s, m: known(lambda v: v <= 1800)(m["duration"])),
    "shortest duration": (MatchFilter(duration_min_s=900), lambda s, m: known(lambda v: v >= 900)(m["duration"])),
    "lowest rank of 0": (MatchFilter(rank_tier_min=0), lambda s, m: m["avg_rank_tier"] is not None),
    "ranks": (MatchFilter(rank_tier_min=35, rank_tier_max=53), lambda s, m: m["avg_rank_tier"] == 35),
    "parsed": (MatchFilter(parsed_only=True), lambda s, m: m["parse_status"] == "parsed"),
    "wins": (MatchFilter(result="win"), lambda s, m: won(s, m) is True),
    "losses": (MatchFilter(result="loss"), lambda s, m: won(s, m) is False),
}


def test_each_predicate(tables, league):
    seats, matches = league
    by_id = {m["match_id"]: m for m in matches}
    for name, (flt, test) in CASES.items():
        found = {(r["match_id"], r["player_slot"]) for r in select_matches(*tables, flt).select("match_id", "player_slot").collect()}
        assert found == {(s["match_id"], s["player_slot"]) for s in seats
                         if s["account_id"] and s["match_id"] in by_id and test(s, by_id[s["match_id"]])}, name


def test_pages_in_every_order(tables):
    selection = select_matches(*tables, MatchFilter(accounts=(1,)))
    rows = selection.collect()
    for key in ORDER_KEYS:
        for direction in ("asc", "desc"):
            present = sorted((r for r in rows if r[key] is not None), key=lambda r: r["match_id"])
            present.sort(key=lambda r: r[key], reverse=direction == "desc")
            missing = sorted((r for r in rows if r[key] is None), key=lambda r: r["match_id"])
            page = match_page(selection, key, direction, limit=15, offset=5).orderBy("pos").collect()
            assert [r["pos"] for r in page] == list(range(6, 6 + len(page)))
            assert [(r["match_id"], r[key]) for r in page] == [(r["match_id"], r[key]) for r in [*present, *missing][5:20]], (key, direction)


def test_backlogs(tables, league):
    order = lambda m: (m["start_time"] is None, -(m["start_time"] or T0).timestamp(), m["match_id"])
    waiting = lambda m: m["parse_status"] not in ("parsed", "unparseable")
    recent = lambda m: m["start_time"] is not None and m["start_time"] >= day(20) - dt.timedelta(14)
    unasked = lambda m: m["stratz_fetched_at"] is None
    games = tables[1]
    for found, test, limit in (
            (merge.enrich_backlog(games), waiting, None), (merge.enrich_backlog(games, limit=4), waiting, 4),
            (merge.enrich_backlog(games, limit=0), waiting, None), (merge.enrich_backlog(games, include_parsed=True), lambda m: True, None),
            (merge.enrich_backlog(games, as_of=day(20), recent_only=True), lambda m: waiting(m) and recent(m), None),
            (merge.outcome_backlog(games), unasked, None), (merge.outcome_backlog(games, limit=3), unasked, 3),
            (merge.outcome_backlog(games, refetch=True), lambda m: True, None)):
        want = sorted(filter(test, league[1]), key=order)[:limit]
        assert [(r["pos"], r["match_id"]) for r in found.orderBy("pos").collect()] == [(i, m["match_id"]) for i, m in enumerate(want, 1)]


def test_calendar_bands_and_months(spark):
    """One made-up player with 0 to 7 games a day, the first of them won."""
    days = [(dt.date(2024, 12, 20) + dt.timedelta(i), games, wins) for i, (games, wins) in enumerate(
        [(1, 0), (1, 1), (2, 1), (3, 2), (4, 1), (5, 1), (6, 6), (7, 1)])]
    played = [(1, dt.datetime.combine(d, dt.time(10, i)), i < wins) for d, games, wins in days for i in range(games)]
    rows = spark.createDataFrame(played, "me_account_id long, start_time timestamp, won boolean")
    grid = {r["day"]: r for r in stats.activity_calendar(rows, "2024-12-31 12:00:00").collect()}
    assert [(grid[d]["volume_band"], grid[d]["winrate_band"]) for d, *_ in days] == [
        (1, 0), (1, 4), (2, 2), (3, 3), (4, 1), (4, 0), (5, 4), (5, 0)]
    assert grid[dt.date(2024, 12, 19)]["winrate_band"] is None and len(grid) == 140
    sundays = sorted(d for d in grid if d.isoweekday() == 7)
    starts = [d for i, d in enumerate(sundays) if i == 0 or d.month != sundays[i - 1].month]
    assert sorted(d for d, r in grid.items() if r["month_start"]) == starts
    labels = {n: stats.activity_intensity(stats.activity_calendar(rows.limit(1).select(
        "me_account_id", "start_time", "won", F.explode(F.sequence(F.lit(1), F.lit(n)))), "2024-12-31 12:00:00")).first()["label"]
        for n in (41, 42, 140, 280)}
    assert labels == {41: "Light", 42: "Steady", 140: "Active", 280: "Intense"}
