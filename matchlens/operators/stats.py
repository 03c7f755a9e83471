"""Aggregates over a selection, per player ("me") and for the whole data set.

Every aggregate groups by ``me_account_id`` so one job answers for all
players; Spark plans each as a partial (map-side) plus a final aggregate, so a
player holding a large share of all seats is combined before the shuffle.
Per-player top-k lists rank small grouped results (one row per hero or
teammate), never raw seats.
"""

from __future__ import annotations

import datetime as dt
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.columns import is_named, ratio, win_count
from matchlens.operators.selection import (
    MatchFilter, match_predicate, roster_predicate, seat_predicate, with_roster,
    MATCH_COLUMNS, SEAT_COLUMNS,
)

DEFAULT_AS_OF = "2025-01-01 00:00:00"
STAT_COLUMNS = ("kills", "deaths", "assists", "gpm", "xpm", "imp")


def _averages() -> list[Column]:
    return [F.avg(F.col(c).cast("double")).alias(f"avg_{c}") for c in STAT_COLUMNS]


def _summary_aggs() -> list[Column]:
    wins = win_count("won")
    return [
        F.count(F.lit(1)).alias("matches"),
        wins.alias("wins"),
        *_averages(),
        F.min("start_time").alias("first_match"),
        F.max("start_time").alias("last_match"),
    ]


SUMMARY_COLUMNS = [
    "matches", "wins", "losses", "winrate", "avg_kills", "avg_deaths", "avg_assists", "avg_gpm",
    "avg_xpm", "avg_imp", "first_match", "last_match",
]


def _finish_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(
        *keys, "matches", "wins",
        (F.col("matches") - F.col("wins")).alias("losses"),
        ratio("wins", "matches").alias("winrate"),
        *[f"avg_{c}" for c in STAT_COLUMNS], "first_match", "last_match",
    )


def match_summary(selection: DataFrame, pinned: int | None = None) -> DataFrame:
    """Counts, wins, losses, win rate, six averages and first and last match per player.

    An unknown result counts as a loss.  With one ``pinned`` account the
    result is always one row, even when nothing is selected (``matches`` 0,
    everything else NULL).
    """
    if pinned is not None:
        agg = selection.agg(*_summary_aggs()).withColumn("me_account_id", F.lit(int(pinned)).cast("bigint"))
        agg = agg.withColumn("wins", F.when(F.col("matches") > 0, F.col("wins")))
    else:
        agg = selection.groupBy("me_account_id").agg(*_summary_aggs())
    return _finish_summary(agg, ["me_account_id"])


def hero_stats(selection: DataFrame, limit: int | None = 50) -> DataFrame:
    """Per player and own hero: games, wins, win rate and averages, most played first.

    ``rank`` orders a player's heroes by games (descending), then hero id
    (ascending, NULL last); only ranks up to ``limit`` are kept.
    """
    grouped = selection.groupBy("me_account_id", "hero_id").agg(
        F.count(F.lit(1)).alias("games"), win_count("won").alias("wins"), *_averages())
    w = Window.partitionBy("me_account_id").orderBy(F.col("games").desc(), F.col("hero_id").asc_nulls_last())
    ranked = grouped.withColumn("rank", F.row_number().over(w))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= int(limit))
    return ranked.select(
        "me_account_id", "hero_id", "rank", "games", "wins",
        F.coalesce(ratio("wins", "games"), F.lit(0.0)).alias("winrate"),
        *[f"avg_{c}" for c in STAT_COLUMNS])


def winrate_band(rate: Column, high_inclusive: bool) -> Column:
    """'high', 'mid' or 'low' around an even record; heroes count exactly .52 as high, teammates do not."""
    high = rate >= 0.52 if high_inclusive else rate > 0.52
    return F.when(high, "high").when(rate < 0.48, "low").otherwise("mid")


def top_heroes(selection: DataFrame, k: int = 6) -> DataFrame:
    """A player's ``k`` most played heroes with a banded win rate."""
    stats = hero_stats(selection, limit=k)
    return stats.select("me_account_id", "hero_id", "rank", "games", "wins", "winrate",
                        winrate_band(F.col("winrate"), True).alias("band"))


def teammate_pairs(selection_with_roster: DataFrame) -> DataFrame:
    """One row per selected seat and named teammate (same match and side, not me)."""
    mates = F.filter(
        F.col("roster"),
        lambda s: (s["is_radiant"] == F.col("is_radiant")) & s["account_id"].isNotNull()
        & (s["account_id"] != 0) & (s["account_id"] != F.col("me_account_id")))
    return selection_with_roster.select(
        "me_account_id", "match_id", "won", F.explode(mates).alias("mate")
    ).select("me_account_id", "match_id", "won", F.col("mate.account_id").alias("account_id"))


def tracked_flags(players: DataFrame) -> DataFrame:
    """``account_id`` with ``tracked`` = is_tracked is true (one row per account)."""
    return players.groupBy("account_id").agg(
        F.bool_or(F.coalesce(F.col("is_tracked"), F.lit(False))).alias("tracked"))


def flag_tracked(df: DataFrame, players: DataFrame, on: str = "account_id") -> DataFrame:
    """Add ``tracked``, never NULL: false for accounts absent from ``players``."""
    flags = tracked_flags(players).withColumnRenamed("account_id", on)
    return df.join(flags, on, "left").withColumn("tracked", F.coalesce(F.col("tracked"), F.lit(False)))


def teammate_stats(selection_with_roster: DataFrame, players: DataFrame, min_games: int = 3,
                   limit: int = 30) -> DataFrame:
    """Per player, the named accounts most often on their side, with record and tracked flag."""
    pairs = teammate_pairs(selection_with_roster)
    grouped = pairs.groupBy("me_account_id", "account_id").agg(
        F.count(F.lit(1)).alias("games"), win_count("won").alias("wins")
    ).where(F.col("games") >= int(min_games))
    w = Window.partitionBy("me_account_id").orderBy(F.col("games").desc(), F.col("account_id").asc())
    ranked = grouped.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= int(limit))
    flagged = flag_tracked(ranked, players)
    return flagged.select(
        "me_account_id", "account_id", "rank", "games", "wins",
        ratio("wins", "games").alias("winrate"), "tracked",
        winrate_band(ratio("wins", "games"), False).alias("band"))


def _as_of(as_of) -> Column:
    return F.lit(as_of if as_of is not None else DEFAULT_AS_OF).cast("timestamp")


def daily_activity(selection: DataFrame, as_of=DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    """Per player and UTC day since ``as_of`` minus ``days``: games and wins (days without games absent)."""
    since = _as_of(as_of) - F.make_dt_interval(F.lit(int(days)))
    return (selection.where(F.col("start_time") >= since)
            .groupBy("me_account_id", F.to_date("start_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("games"), win_count("won").alias("wins")))


GRID_DAYS = 140


def activity_calendar(selection: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """A zero-filled 20-week grid per player, Sunday-first, ending in the week of ``as_of``.

    Bands: volume 0, 1, 2, 3, 4-5 and 6+ games; win rate from .25, .45, .55
    and .75.  ``month_start`` marks the first week and each week whose Sunday
    falls in another month than the previous Sunday.
    """
    today = F.to_date(_as_of(as_of))
    back = F.date_sub(today, 133)
    start = F.date_sub(back, F.dayofweek(back) - 1)
    daily = daily_activity(selection, as_of, GRID_DAYS)
    players = selection.select("me_account_id").distinct()
    grid = players.select(
        "me_account_id",
        F.explode(F.sequence(start, F.date_add(start, GRID_DAYS - 1))).alias("day"))
    cal = grid.join(daily, ["me_account_id", "day"], "left")
    offset = F.datediff(F.col("day"), start)
    games = F.coalesce(F.col("games"), F.lit(0)).cast("bigint")
    wins = F.coalesce(F.col("wins"), F.lit(0)).cast("bigint")
    rate = ratio(wins, games)
    volume = (F.when(games >= 6, 5).when(games >= 4, 4).otherwise(games)).cast("int")
    rate_band = (F.when(games == 0, F.lit(None))
                 .when(rate >= 0.75, 4).when(rate >= 0.55, 3).when(rate >= 0.45, 2)
                 .when(rate >= 0.25, 1).otherwise(0)).cast("int")
    week = (offset / 7).cast("int")
    weekday = (offset % 7).cast("int")
    month_start = (weekday == 0) & ((week == 0) | (F.month("day") != F.month(F.date_sub(F.col("day"), 7))))
    return cal.select(
        "me_account_id", "day", week.alias("week"), weekday.alias("weekday"),
        games.alias("games"), wins.alias("wins"), (games - wins).alias("losses"),
        (F.col("day") <= today).alias("in_range"), volume.alias("volume_band"),
        rate_band.alias("winrate_band"), month_start.alias("month_start"))


def activity_intensity(calendar: DataFrame) -> DataFrame:
    """Average games per day over the 140-day grid and its label."""
    agg = calendar.groupBy("me_account_id").agg(
        F.sum(F.when(F.col("in_range"), F.col("games")).otherwise(0)).cast("bigint").alias("games_in_range"))
    avg = F.col("games_in_range").cast("double") / F.lit(float(GRID_DAYS))
    return agg.select(
        "me_account_id", "games_in_range", avg.alias("avg_per_day"),
        F.when(avg >= 2, "Intense").when(avg >= 1, "Active").when(avg >= 0.3, "Steady")
        .otherwise("Light").alias("label"))


def team_scores(match_players: DataFrame, game_matches: DataFrame) -> DataFrame:
    """Per match and side: total kills (NULL as 0) and whether that side won.

    A seat with unknown side counts as Dire; an unknown winner leaves ``won`` NULL.
    """
    seats = match_players.select(
        "match_id", F.coalesce(F.col("is_radiant"), F.lit(False)).alias("is_radiant"),
        F.coalesce(F.col("kills"), F.lit(0)).alias("kills"))
    per_side = seats.groupBy("match_id", "is_radiant").agg(F.sum("kills").cast("bigint").alias("kills"))
    m = game_matches.select("match_id", "radiant_win")
    return per_side.join(m, "match_id", "inner").select(
        "match_id", "is_radiant", "kills", (F.col("is_radiant") == F.col("radiant_win")).alias("won"))


def winrate_by_time(selection: DataFrame) -> DataFrame:
    """Per player: record by UTC hour of day (0-23) and by ISO weekday (1 Monday to 7 Sunday).

    Both breakdowns come out of one aggregate over a two-element array, so the
    seats are shuffled once.
    """
    dims = F.array(
        F.struct(F.lit("hour").alias("dimension"), F.hour("start_time").alias("value")),
        F.struct(F.lit("weekday").alias("dimension"), (F.weekday("start_time") + 1).alias("value")))
    exploded = selection.where(F.col("start_time").isNotNull()).select(
        "me_account_id", "won", F.inline(dims))
    agg = exploded.groupBy("me_account_id", "dimension", "value").agg(
        F.count(F.lit(1)).alias("games"), win_count("won").alias("wins"))
    return agg.select("me_account_id", "dimension", F.col("value").cast("int"), "games", "wins",
                      ratio("wins", "games").alias("winrate"))


DEFAULT_VIEWS: Mapping[str, MatchFilter] = {
    "all": MatchFilter(),
    "turbo": MatchFilter(game_modes=(23,)),
    "ranked": MatchFilter(lobby_types=(7,)),
    "parsed": MatchFilter(parsed_only=True),
}


def _result_predicate(f: MatchFilter) -> Column:
    if f.result == "win":
        return F.coalesce(F.col("won"), F.lit(False))
    if f.result == "loss":
        return F.coalesce(~F.col("won"), F.lit(False))
    return F.lit(True)


def evaluate_views(match_players: DataFrame, game_matches: DataFrame,
                   views: Mapping[str, MatchFilter] | None = None) -> DataFrame:
    """The match summary of several named filters at once, per view and player.

    Seats and matches are scanned and joined once; each view is a boolean
    column on the joined rows, the rows are tagged with the views they pass
    and one aggregate groups by view and player.
    """
    views = dict(views or DEFAULT_VIEWS)
    if not views:
        raise ValueError("at least one view is needed")
    pins = [v.accounts for v in views.values()]
    seats = match_players.select("match_id", *SEAT_COLUMNS)
    if all(pins):
        wanted = sorted({int(a) for p in pins for a in p})
        seat_scope = F.col("account_id").isin(wanted)
    else:
        seat_scope = is_named("account_id")
    joined = seats.join(game_matches.select(*MATCH_COLUMNS), "match_id", "inner")
    if any(v.needs_roster for v in views.values()):
        joined = with_roster(joined)
    joined = joined.where(seat_scope).withColumn("won", F.col("is_radiant") == F.col("radiant_win"))
    tags = [F.when(F.coalesce(seat_predicate(v) & match_predicate(v)
                              & (roster_predicate(v) if v.needs_roster else F.lit(True))
                              & _result_predicate(v), F.lit(False)), F.lit(name))
            for name, v in views.items()]
    tagged = joined.select(
        F.col("account_id").alias("me_account_id"), "won", "start_time", *STAT_COLUMNS,
        F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("view"))
    agg = tagged.groupBy("view", "me_account_id").agg(*_summary_aggs())
    return _finish_summary(agg, ["view", "me_account_id"])


def dataset_counts(game_matches: DataFrame, players: DataFrame) -> DataFrame:
    """One row: stored matches, parsed matches and tracked players (one global aggregate, no join)."""
    z = F.lit(0).cast("bigint")
    m = game_matches.select(F.lit(1).cast("bigint").alias("m"),
                            F.when(F.col("parse_status") == "parsed", 1).otherwise(0).cast("bigint").alias("p"),
                            z.alias("t"))
    p = players.select(z.alias("m"), z.alias("p"),
                       F.when(F.col("is_tracked"), 1).otherwise(0).cast("bigint").alias("t"))
    u = m.unionByName(p)
    return u.agg(F.coalesce(F.sum("m"), z).alias("matches"), F.coalesce(F.sum("p"), z).alias("parsed"),
                 F.coalesce(F.sum("t"), z).alias("tracked_players"))


def tracked_accounts(players: DataFrame) -> DataFrame:
    return players.where(F.col("is_tracked")).select("account_id").distinct()


def shared_matches(match_players: DataFrame, pivots: DataFrame) -> DataFrame:
    """Every seat, both sides, of the matches each pivot account played (``pivots``: one ``account_id`` column)."""
    pivot_matches = (match_players.join(pivots.select("account_id").distinct(), "account_id", "left_semi")
                     .select(F.col("account_id").alias("pivot_account_id"), "match_id").distinct())
    seats = match_players.select("match_id", "player_slot", "account_id", "hero_id", "is_radiant")
    return pivot_matches.join(seats, "match_id", "inner").select(
        "pivot_account_id", "match_id", "player_slot", "account_id", "hero_id", "is_radiant")


def account_frequency(match_players: DataFrame, players: DataFrame, min_matches: int = 1,
                      tracked: int | None = None) -> DataFrame:
    """Named accounts by number of stored seats, optionally only in matches shared with one pivot account."""
    seats = match_players.where(is_named("account_id")).select("match_id", "account_id")
    if tracked is not None:
        pivot = match_players.where(F.col("account_id") == int(tracked)).select("match_id")
        seats = seats.join(pivot, "match_id", "left_semi")
    counts = seats.groupBy("account_id").agg(F.count(F.lit(1)).alias("match_count")).where(
        F.col("match_count") >= int(min_matches))
    return flag_tracked(counts, players).select("account_id", "match_count", "tracked")


def account_search(match_players: DataFrame, players: DataFrame, pivot: int, query: str = "",
                   tracked_only: bool = False) -> DataFrame:
    """Accounts met with ``pivot`` whose decimal id contains ``query``; optionally tracked ones only."""
    df = account_frequency(match_players, players, 1, pivot)
    if query:
        df = df.where(F.col("account_id").cast("string").contains(query))
    if tracked_only:
        df = df.where(F.col("tracked"))
    return df
