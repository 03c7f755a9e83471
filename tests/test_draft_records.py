"""Records with similar drafts against every pair of matches compared."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from matchlens.operators import draft_records as drafts
from matchlens.operators.draft_records import draft_records

SEAT = "match_id long, player_slot int, account_id long, hero_id int, is_radiant boolean"


def made_up_seats(matches):
    """Matches of players 1 and 2 on few heroes, some of them missing, and matches with nine seats."""
    draw, seats = random.Random(11), []
    for m in range(matches):
        heroes = draw.sample(range(1, 19), 10)
        for i in range(9 if m % 50 == 7 else 10):
            account = 1 if i == m % 10 else 2 if i == (m + 3) % 10 else None
            hero = None if draw.random() < 0.02 else 3 if draw.random() < 0.03 else heroes[i]
            seats.append((m, i if i < 5 else 123 + i, account, hero, None if m % 40 == 9 and i == 4 else i < 5))
    return seats


@pytest.mark.parametrize("min_similarity", [0.0, 0.25, 0.6])
def test_records_equal_comparing_all_pairs(spark, min_similarity):
    seats = made_up_seats(1000 if min_similarity == 0.25 else 150)
    table = spark.createDataFrame(seats, SEAT)
    # Three matches start at a time; equal starts are not earlier.
    mine = table.where("account_id IS NOT NULL").select(
        F.col("account_id").alias("me_account_id"), "match_id", "player_slot", "is_radiant",
        F.timestamp_seconds(F.floor(F.col("match_id") / 3)).alias("start_time"),
        F.when(F.col("match_id") % 11 != 0, F.col("match_id") % 2 == 0).alias("won"))
    found = {(r["match_id"], r["player_slot"]): r for r in draft_records(mine, table, min_similarity).collect()}

    rosters = {}
    for m, slot, account, hero, radiant in seats:
        rosters.setdefault(m, []).append((slot, account, hero, radiant))
    drafts = []
    for m, roster in rosters.items():
        for slot, account, _, radiant in roster:
            if account and len(roster) == 10 and radiant is not None:
                tokens = {(side == radiant, hero) for _, _, hero, side in roster if hero is not None and side is not None}
                drafts.append((account, m // 3, m, slot, tokens))
    assert len(found) == len(drafts)
    for account, time, m, slot, tokens in drafts:
        alike = [(len(tokens & other) / len(tokens | other), n % 11 != 0 and n % 2 == 0)
                 for a, t, n, _, other in drafts if a == account and t < time]
        alike = [x for x in alike if x[0] >= min_similarity]
        row, wins = found[m, slot], sum(w for _, w in alike)
        assert (row["neighbours"], row["wins"]) == (len(alike), wins)
        assert row["best_similarity"] == (max(alike)[0] if alike else None)
        assert row["winrate"] == (wins / len(alike) if alike else None)


def test_many_matches_are_compared_in_parts(spark, monkeypatch):
    """One player's 2,600 matches, made up: the same records in one part as in 16, and few copies of a draft."""
    seats = [(m, slot, 1 if account == 1 else None, hero, radiant) for m, slot, account, hero, radiant in made_up_seats(2600)]
    table = spark.createDataFrame(seats, SEAT)
    mine = table.where("account_id = 1").select(
        F.col("account_id").alias("me_account_id"), "match_id", "player_slot", "is_radiant",
        F.timestamp_seconds(F.floor(F.col("match_id") / 3)).alias("start_time"), (F.col("match_id") % 2 == 0).alias("won"))
    whole = draft_records(mine, table, 0.6).collect()
    monkeypatch.setattr(drafts, "_PART_DRAFTS", 100)
    assert sorted(draft_records(mine, table, 0.6).collect()) == sorted(whole)
    assert sum(r["neighbours"] for r in whole) > 0
    copies = drafts.paired_parts(mine.select("*", F.lit(0).alias("_time"), F.col("won").alias("_won"), F.array().alias("_draft")))
    assert copies.count() == 16 * mine.count()
