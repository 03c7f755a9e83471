"""Ordered per-player sequences (play sessions, loss streaks) without one task per player.

A player's matches form one ordered sequence, and a heavy player may hold a
large share of all rows, so a window partitioned by player alone would put
that share into one task.  Instead every window here is partitioned by player
*and hour*; what a hour needs from all earlier hours (the latest match end so
far, the current session start, the trailing run of losses) is computed on a
small per-(player, hour) summary table with a window over hours and joined
back.  The results are exact.

Input rows need ``me_account_id``, ``match_id``, ``start_time``, ``duration``
and ``won``; rows with NULL ``start_time`` are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("start_time", "match_id")


def _prepared(seats: DataFrame) -> DataFrame:
    return (seats.where(F.col("start_time").isNotNull())
            .withColumn("end_time", F.col("start_time")
                        + F.make_dt_interval(secs=F.coalesce(F.col("duration"), F.lit(0)).cast("decimal(18,6)")))
            .withColumn("_hour", F.date_trunc("hour", F.col("start_time"))))


def _in_hour() -> Window:
    return Window.partitionBy("me_account_id", "_hour").orderBy(*ORDER)


def _earlier_hours() -> Window:
    return (Window.partitionBy("me_account_id").orderBy("_hour")
            .rowsBetween(Window.unboundedPreceding, -1))


def sessionize(seats: DataFrame, gap_minutes: float, inclusive_gap: bool) -> DataFrame:
    """Add ``session_start`` and ``latest_end_before`` to each seat.

    A seat starts a new session when its start is at least (``inclusive_gap``)
    or more than (otherwise) ``gap_minutes`` after the latest end of all
    earlier seats of the same player.
    """
    rows = _prepared(seats)
    before = _in_hour().rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_local_max_end", F.max("end_time").over(before))
    hours = rows.groupBy("me_account_id", "_hour").agg(F.max("end_time").alias("_hr_end"))
    carry = hours.select("me_account_id", "_hour", F.max("_hr_end").over(_earlier_hours()).alias("_carry_end"))
    rows = rows.join(carry, ["me_account_id", "_hour"], "left")
    latest = F.greatest(F.col("_local_max_end"), F.col("_carry_end"))
    threshold = latest + F.make_dt_interval(mins=F.lit(int(gap_minutes)),
                                            secs=F.lit(float(gap_minutes - int(gap_minutes)) * 60))
    starts_new = latest.isNull() | ((F.col("start_time") >= threshold) if inclusive_gap
                                    else (F.col("start_time") > threshold))
    rows = rows.withColumn("latest_end_before", latest).withColumn("_new", starts_new)
    upto = _in_hour().rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local_start", F.max(F.when(F.col("_new"), F.col("start_time"))).over(upto))
    wk_start = rows.groupBy("me_account_id", "_hour").agg(
        F.max(F.when(F.col("_new"), F.col("start_time"))).alias("_hr_start"))
    carry_start = wk_start.select("me_account_id", "_hour",
                                  F.max("_hr_start").over(_earlier_hours()).alias("_carry_start"))
    rows = rows.join(carry_start, ["me_account_id", "_hour"], "left")
    return (rows.withColumn("session_start", F.coalesce(F.col("_local_start"), F.col("_carry_start")))
            .drop("_local_max_end", "_carry_end", "_new", "_local_start", "_carry_start"))


def loss_streaks(seats: DataFrame) -> DataFrame:
    """Add ``streak``: the number of immediately preceding seats of the player that were lost.

    Counting back stops at a seat whose ``won`` is true or NULL.
    """
    rows = _prepared(seats)
    w = _in_hour()
    is_break = F.coalesce(~F.col("won"), F.lit(False)) == F.lit(False)
    rows = rows.withColumn("_rn", F.row_number().over(w)).withColumn("_break", is_break)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_last_break", F.max(F.when(F.col("_break"), F.col("_rn"))).over(before))
    hours = rows.groupBy("me_account_id", "_hour").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(F.col("_break"), F.col("_rn"))).alias("_hr_last_break"))
    hours = (hours.withColumn("_trail", F.col("_n") - F.coalesce(F.col("_hr_last_break"), F.lit(0)))
             .withColumn("_all_loss", F.col("_hr_last_break").isNull()))
    ew = _earlier_hours()
    n_before = F.coalesce(F.sum("_n").over(ew), F.lit(0))
    cum_incl = F.sum("_n").over(Window.partitionBy("me_account_id").orderBy("_hour")
                                .rowsBetween(Window.unboundedPreceding, 0))
    hours = hours.withColumn("_cum_incl", cum_incl)
    last_mixed = F.last(F.when(~F.col("_all_loss"), F.struct(F.col("_cum_incl").alias("c"),
                                                             F.col("_trail").alias("t"))),
                        ignorenulls=True).over(ew)
    hours = hours.withColumn("_n_before", n_before).withColumn("_lm", last_mixed)
    carry = hours.select(
        "me_account_id", "_hour",
        F.when(F.col("_lm").isNull(), F.col("_n_before"))
        .otherwise(F.col("_n_before") - F.col("_lm.c") + F.col("_lm.t")).alias("_carry"))
    rows = rows.join(carry, ["me_account_id", "_hour"], "left")
    streak = F.when(F.col("_last_break").isNull(), F.col("_rn") - 1 + F.coalesce(F.col("_carry"), F.lit(0))) \
        .otherwise(F.col("_rn") - 1 - F.col("_last_break"))
    return rows.withColumn("streak", streak.cast("int")).drop("_rn", "_break", "_last_break", "_carry")


def session_lengths(sessionized: DataFrame) -> DataFrame:
    """Per player and session length: sessions, games, wins and win rate."""
    per_session = sessionized.groupBy("me_account_id", "session_start").agg(
        F.count(F.lit(1)).alias("length"), F.sum(F.when(F.col("won"), 1).otherwise(0)).alias("wins"))
    g = per_session.groupBy("me_account_id", F.col("length").cast("int").alias("length")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("wins").cast("bigint").alias("wins"))
    games = (F.col("sessions") * F.col("length")).cast("bigint")
    return g.select("me_account_id", "length", "sessions", games.alias("games"), "wins",
                    (F.col("wins") / games).cast("double").alias("winrate"))


def session_digest(sessionized: DataFrame, idle_minutes: float, as_of: Column) -> DataFrame:
    """One digest per closed session: record, best and worst hero, and a tilt flag.

    A session is closed when its latest end plus the idle time is before
    ``as_of``.  Tilt: the session lasted over six hours, or its last three
    seats were all lost.  The latter reads the loss streak of the session's
    last seat (losses counted back from it, itself included), so no list of
    a session's seats is ever built.
    """
    idle = F.make_dt_interval(mins=F.lit(int(idle_minutes)))
    s = loss_streaks(sessionized)
    trailing = F.col("streak") + F.when(F.coalesce(~F.col("won"), F.lit(False)), 1).otherwise(0)
    s = s.withColumn("_trailing", F.when(F.coalesce(~F.col("won"), F.lit(False)), trailing).otherwise(0))
    sess = s.groupBy("me_account_id", "session_start").agg(
        F.max("end_time").alias("session_end"), F.count(F.lit(1)).alias("games"),
        F.sum(F.when(F.col("won"), 1).otherwise(0)).cast("bigint").alias("wins"),
        F.max_by("_trailing", F.struct("start_time", "match_id")).alias("_last_run"))
    closed = sess.where(F.col("session_end") + idle < as_of)
    heroes = s.groupBy("me_account_id", "session_start", "hero_id").agg(
        F.count(F.lit(1)).alias("_g"), F.sum(F.when(F.col("won"), 1).otherwise(0)).alias("_w"))
    heroes = heroes.withColumn("_rate", F.col("_w") / F.col("_g"))
    hw = heroes.groupBy("me_account_id", "session_start").agg(
        F.max_by("hero_id", F.struct(F.col("_rate"), F.col("_g"), -F.col("hero_id"))).alias("best_hero"),
        F.max_by("hero_id", F.struct(-F.col("_rate"), F.col("_g"), -F.col("hero_id"))).alias("worst_hero"))
    j = closed.join(hw, ["me_account_id", "session_start"], "left")
    last3_lost = (F.col("games") >= 3) & (F.col("_last_run") >= 3)
    long = (F.unix_seconds("session_end") - F.unix_seconds("session_start")) > 6 * 3600
    return j.select("me_account_id", "session_start", "session_end", "games", "wins",
                    (F.col("wins") / F.col("games")).cast("double").alias("winrate"),
                    "best_hero", "worst_hero", (long | last3_lost).alias("tilt"))
