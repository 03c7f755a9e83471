"""Stored totals against a full count, over corrected, moved and reassigned matches made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.operators import stats, totals
from matchlens.operators.selection import select_matches
from matchlens.plans import player_totals
from matchlens.plans.sync import published_tables
from matchlens.sources.tables import Tables, align, table_path

T0 = dt.datetime(2024, 5, 1, 12)
SEAT = "match_id long, player_slot int, account_id long, hero_id int, is_radiant boolean, kills int, imp float"


def document(match, day, radiant_win, players):
    start = int((T0 + dt.timedelta(day)).replace(tzinfo=dt.timezone.utc).timestamp())
    seats = [{"player_slot": s, "account_id": a, "hero_id": 9, "kills": k} for s, a, k in players]
    return json.dumps({"match_id": match, "version": 1, "start_time": start, "radiant_win": radiant_win, "players": seats})


def rows(df):
    keep = df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    return sorted(map(tuple, keep.collect()), key=str)


def test_totals_equal_a_full_count_after_every_load(spark, scratch_dir):
    base, store = os.path.join(scratch_dir, "base"), os.path.join(scratch_dir, "store")
    seats = [(m, s, a, 5, s < 128, m + s, 1.5) for m in range(1, 5) for s, a in ((0, 10), (1, 11), (128, 12), (129, 0))]
    matches = [(m, T0 + dt.timedelta(m), True) for m in range(1, 5)]
    align(spark.createDataFrame(seats, SEAT), schemas.MATCH_PLAYERS).write.parquet(table_path(base, "match_players"))
    align(spark.createDataFrame(matches, "match_id long, start_time timestamp, radiant_win boolean"),
          schemas.GAME_MATCHES).write.parquet(table_path(base, "game_matches"))

    def load(hour, *documents):
        landed = [(T0 + dt.timedelta(99, hours=hour), m, True, text) for m, text in documents]
        spark.createDataFrame(landed, schemas.DETAIL_DOCS).write.mode("append").parquet(table_path(base, "detail_docs"))
        found = player_totals.player_totals_job(spark, base, store=store)
        t = Tables(spark, base, published_tables(spark, store))
        everyone = select_matches(t.match_players, t.game_matches)
        assert rows(found.where("matches > 0").drop("changed")) == rows(stats.match_summary(everyone))
        heroes = stats.hero_stats(everyone, limit=None).drop("rank")
        assert rows(totals.hero_stats_of(t.player_hero_totals)) == rows(heroes)
        days = stats.daily_activity(everyone, as_of="2030-01-01", days=9999)
        assert rows(t.player_day_totals.select("me_account_id", "day", "games", "wins")) == rows(days)
        return {r["me_account_id"]: r["changed"] for r in found.collect()}

    # Match 1, everybody's first, was lost after all; nothing else moves.
    assert load(1, (1, document(1, 1, False, [(0, 10, 1), (1, 11, 2), (128, 12, 129)]))) == {10: True, 11: True, 12: True}
    # Match 2 moves before all others and match 4's seat of player 12 goes to player 13, who is new.
    assert load(2, (2, document(2, -9, True, [(0, 10, 2)])), (4, document(4, 4, True, [(128, 13, 7)]))) == {
        10: True, 11: True, 12: True, 13: True}
    # Player 13 loses the only match again.
    assert load(3, (4, document(4, 4, True, [(128, 12, 7)]))) == {10: False, 11: False, 12: True, 13: True}
    assert load(4) == {10: False, 11: False, 12: False}
