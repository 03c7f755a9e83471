"""Stored totals of players that a load brings up to date from the seats it changed.

A total is kept as sums and counts, which can be added and taken away: a changed
seat takes away what it gave before and adds what it gives now.  Impact scores
are summed as decimals, so nothing is lost however often totals are updated.
Only the first and last match cannot be taken away; players who lose one of
them are looked up in the seats again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.functions.columns import ratio
from matchlens.operators.stats import STAT_COLUMNS, SUMMARY_COLUMNS

#: Keys of the stored totals: all matches of a player, those on one hero, those of one UTC day.
TOTALS = {"player_totals": ["me_account_id"], "player_hero_totals": ["me_account_id", "hero_id"],
          "player_day_totals": ["me_account_id", "day"]}
ENDS = ["first_match", "last_match"]
_EXACT = "decimal(38,6)"


def contributions(selection: DataFrame, sign: int = 1) -> DataFrame:
    """What each selected seat adds to (or, with ``sign`` -1, takes from) its player's totals."""
    stats = [column for c in STAT_COLUMNS for column in (
        (F.coalesce(F.col(c).cast("decimal(28,6)"), F.lit(0)) * sign).cast(_EXACT).alias(f"sum_{c}"),
        F.when(F.col(c).isNotNull(), sign).otherwise(0).cast("long").alias(f"n_{c}"))]
    return selection.select("me_account_id", "hero_id", F.to_date("start_time").alias("day"), "start_time",
                            F.lit(sign).cast("long").alias("games"),
                            F.when(F.col("won"), sign).otherwise(0).cast("long").alias("wins"), *stats)


def _sums() -> list[str]:
    return ["games", "wins", *(f"{part}_{c}" for c in STAT_COLUMNS for part in ("sum", "n"))]


def add_up(parts: list[DataFrame], keys: list[str]) -> DataFrame:
    """The sum of totals and contributions per key; keys without a game left have none."""
    rows = reduce(DataFrame.unionByName, (p.select(*keys, *_sums()) for p in parts))
    if "day" in keys:
        rows = rows.where(F.col("day").isNotNull())
    return rows.groupBy(*keys).agg(*[F.sum(c).cast(_EXACT if c.startswith("sum_") else "long").alias(c) for c in _sums()]
                                   ).where(F.col("games") != 0)


def first_and_last(selection: DataFrame) -> DataFrame:
    return selection.groupBy("me_account_id").agg(F.min("start_time").alias("first_match"), F.max("start_time").alias("last_match"))


def moved_ends(stored: DataFrame, removed: DataFrame, added: DataFrame, selection: DataFrame) -> DataFrame:
    """First and last match per player after contributions were taken away and added.

    ``selection`` holds all seats as they are now; of them only those of players
    who lost their first or last match are looked at.
    """
    gone = first_and_last(removed).toDF("me_account_id", "_first_gone", "_last_gone")
    new = first_and_last(added).toDF("me_account_id", "_first_new", "_last_new")
    rows = stored.select("me_account_id", *ENDS).join(gone, "me_account_id", "full_outer").join(new, "me_account_id", "full_outer")
    lost = (((F.col("_first_gone") <= F.col("first_match")) & F.coalesce(F.col("_first_new") > F.col("first_match"), F.lit(True)))
            | ((F.col("_last_gone") >= F.col("last_match")) & F.coalesce(F.col("_last_new") < F.col("last_match"), F.lit(True))))
    rows = rows.select("me_account_id", F.least("first_match", "_first_new").alias("first_match"),
                       F.greatest("last_match", "_last_new").alias("last_match"), F.coalesce(lost, F.lit(False)).alias("_lost"))
    again = first_and_last(selection.join(rows.where("_lost").select("me_account_id"), "me_account_id", "left_semi"))
    return rows.where("NOT _lost").drop("_lost").unionByName(again)


def _averages() -> list[Column]:
    return [ratio(f"sum_{c}", f"n_{c}").alias(f"avg_{c}") for c in STAT_COLUMNS]


def summary_of(totals: DataFrame) -> DataFrame:
    """The columns of a match summary from player totals."""
    return totals.select("me_account_id", F.col("games").alias("matches"), "wins", (F.col("games") - F.col("wins")).alias("losses"),
                         ratio("wins", "games").alias("winrate"), *_averages(), *ENDS)


def hero_stats_of(totals: DataFrame) -> DataFrame:
    """Record and averages per player and own hero from hero totals."""
    return totals.select("me_account_id", "hero_id", "games", "wins", ratio("wins", "games").alias("winrate"), *_averages())


def compared(before: DataFrame, after: DataFrame) -> DataFrame:
    """The summary of every player in either table as it is now, and whether it ``changed``, beyond rounding."""
    old = summary_of(before).toDF("me_account_id", *(f"_old_{c}" for c in SUMMARY_COLUMNS))
    both = summary_of(after).join(old, "me_account_id", "full_outer")

    def same(c: str) -> Column:
        a, b = F.col(c), F.col(f"_old_{c}")
        close = F.abs(a - b) <= F.greatest(F.abs(a), F.lit(1.0)) * 1e-9 if c == "winrate" or c.startswith("avg_") else a == b
        return F.coalesce(close, a.isNull() & b.isNull())

    changed = ~reduce(lambda x, y: x & y, map(same, SUMMARY_COLUMNS))
    return both.select("me_account_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), *SUMMARY_COLUMNS[1:],
                       changed.alias("changed"))
