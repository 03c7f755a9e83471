"""Co-presence, hero presence and result filters on a small hand-built roster.

Seats are written slot:account:hero; "me" is account 1.  Match 3 has an
unknown winner, an anonymous (0) and a NULL account.
"""

from __future__ import annotations

import datetime as dt

import pytest

from matchlens import schemas
from matchlens.operators import selection as sel
from matchlens.operators import stats
from matchlens.sources.tables import align

ROSTERS = {
    1: (True, "0:1:10 1:2:11 2:3:12 128:4:13"),
    2: (True, "128:1:10 129:2:12 0:3:11 1:4:13"),
    3: (None, "0:1:11 1:2:10 2:3:13 3:0:12 4:NULL:14"),
    4: (False, "128:1:12"),
    5: (False, "0:2:10 1:3:11"),
}


@pytest.fixture(scope="module")
def tables(spark):
    matches, seats = [], []
    for mid, (rw, roster) in ROSTERS.items():
        matches.append((mid, dt.datetime(2024, 1, mid, 12), 1800, 23, 0, rw))
        for seat in roster.split():
            slot, acc, hero = seat.split(":")
            slot = int(slot)
            seats.append((mid, slot, None if acc == "NULL" else int(acc), int(hero), slot < 128, mid, 1, 2))
    m = spark.createDataFrame(matches, "match_id bigint, start_time timestamp, duration int, game_mode int, "
                                       "lobby_type int, radiant_win boolean")
    s = spark.createDataFrame(seats, "match_id bigint, player_slot int, account_id bigint, hero_id int, "
                                     "is_radiant boolean, kills int, deaths int, assists int")
    return align(s, schemas.MATCH_PLAYERS), align(m, schemas.GAME_MATCHES)


def _ids(tables, **kw):
    mp, gm = tables
    df = sel.select_matches(mp, gm, sel.MatchFilter(accounts=(1,), **kw))
    return sorted(r.match_id for r in df.collect())


@pytest.mark.parametrize("kw,expected", [
    ({"with_accounts": (2,)}, [1, 2, 3]),
    ({"with_accounts": (2, 3)}, [1, 3]),
    ({"with_accounts": (2, 2)}, []),
    ({"with_accounts": (1,)}, []),
    ({"against_accounts": (4,)}, [1, 2]),
    ({"against_accounts": (3, 4)}, [2]),
    ({"with_hero_ids": (10,)}, [3]),
    ({"with_hero_ids": (11, 14)}, [1, 3]),
    ({"against_hero_ids": (11, 13)}, [1, 2]),
    ({"result": "win"}, [1, 4]),
    ({"result": "loss"}, [2]),
])
def test_presence_and_result(tables, kw, expected):
    assert _ids(tables, **kw) == expected


def test_summary_counts_unknown_result_as_loss(tables):
    mp, gm = tables
    row = stats.match_summary(sel.select_matches(mp, gm, sel.MatchFilter(accounts=(1,))), pinned=1).first()
    assert (row.matches, row.wins, row.losses, row.winrate) == (4, 2, 2, 0.5)


def test_empty_pinned_summary_is_one_row(tables):
    mp, gm = tables
    rows = stats.match_summary(sel.select_matches(mp, gm, sel.MatchFilter(accounts=(99,))), pinned=99).collect()
    assert len(rows) == 1 and rows[0].matches == 0 and rows[0].wins is None and rows[0].winrate is None


def test_teammates_with_min_games_one(tables, spark):
    mp, gm = tables
    s = sel.select_matches(mp, gm, sel.MatchFilter(accounts=(1,)), keep_roster=True)
    players = spark.createDataFrame([(2, True)], "account_id bigint, is_tracked boolean")
    got = {r.account_id: (r.games, r.wins, r.tracked)
           for r in stats.teammate_stats(s, players, min_games=1).collect()}
    assert got == {2: (3, 1, True), 3: (2, 1, False)}


def test_account_frequency_around_pivot(tables, spark):
    mp, _ = tables
    players = spark.createDataFrame([], "account_id bigint, is_tracked boolean")
    got = {r.account_id: r.match_count for r in stats.account_frequency(mp, players, tracked=1).collect()}
    assert got == {1: 4, 2: 3, 3: 3, 4: 2}


def test_all_accounts_equals_pinned(tables):
    mp, gm = tables
    everyone = sel.select_matches(mp, gm, sel.MatchFilter(with_accounts=(2,)))
    pinned = sel.select_matches(mp, gm, sel.MatchFilter(accounts=(1,), with_accounts=(2,)))
    cut = everyone.where("me_account_id = 1")
    assert cut.exceptAll(pinned).count() == 0 and pinned.exceptAll(cut).count() == 0


def test_adding_a_predicate_never_adds_rows(tables):
    mp, gm = tables
    base = sel.select_matches(mp, gm, sel.MatchFilter())
    narrowed = sel.select_matches(mp, gm, sel.MatchFilter(with_hero_ids=(11,)))
    assert narrowed.exceptAll(base).count() == 0
