"""Session digests written as seats and matches arrive.

Both are read as streams.  A seat that newly has its match may start a session,
extend one, or join several; those sessions are made anew from their own seats,
and all others stay as written.  Open sessions are stored too, and whether one is
closed is decided on reading, so those that close by time alone appear.

The store holds sessions, their seats, and which sessions others have taken
over, each under the number of the change that wrote it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.operators import selection as sel
from matchlens.operators import sequences
from matchlens.session import new_run_dir, use_utc, written
from matchlens.sources.tables import Tables, read_if_exists, table_path
from matchlens.streaming.common import append_batch, read_log, run_available

LOG = "match_players"
DEFAULT_AS_OF = "2025-01-01 00:00:00"
END_OF_TIME = "9999-12-01 00:00:00"
_KEY = ["me_account_id", "session_start"]
# What a digest needs of a seat.
_SEAT = ["me_account_id", "match_id", "player_slot", "start_time", "duration", "won", "hero_id"]
_SEATS = ("me_account_id long, match_id long, player_slot int, start_time timestamp, duration int, won boolean, hero_id int, "
          "session_start timestamp, _change long")
_SESSIONS = ("me_account_id long, session_start timestamp, session_end timestamp, games long, wins long, winrate double, "
             "best_hero int, worst_hero int, tilt boolean, _change long")


def digests_of(seats: DataFrame, idle_minutes: float = 30, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Digest of every closed session of selected seats: a gap of more than ``idle_minutes`` ends a session."""
    sessions = sequences.sessionize(seats, idle_minutes, inclusive_gap=False)
    return sequences.session_digest(sessions, idle_minutes, F.lit(as_of).cast("timestamp"))


class SessionStore:
    """The sessions of a load and their seats."""

    def __init__(self, spark: SparkSession, out_dir: str, idle_minutes: float):
        self.spark, self.out_dir, self.idle_minutes = spark, out_dir, idle_minutes

    def _path(self, name: str) -> str:
        return os.path.join(self.out_dir, name)

    def _current(self, name: str, schema: str) -> DataFrame:
        """Rows of the sessions that no later change has taken over."""
        rows = read_if_exists(self.spark, self._path(name), schema)
        changes = read_if_exists(self.spark, self._path("changes"), "me_account_id long, session_start timestamp, _change long")
        if rows is None or changes is None:
            return self.spark.createDataFrame([], schema)
        return rows.join(changes.groupBy(*_KEY).agg(F.max("_change").alias("_change")), [*_KEY, "_change"], "left_semi")

    def sessions(self) -> DataFrame:
        return self._current("sessions", _SESSIONS).drop("_change")

    def add(self, seats: DataFrame) -> None:
        """Take in selected seats; those it has already change nothing."""
        known = self._current("seats", _SEATS)
        new = written(seats.where("start_time IS NOT NULL").select(*_SEAT).join(
            known.select("match_id", "player_slot"), ["match_id", "player_slot"], "left_anti"), "new_seats")
        if new.isEmpty():
            return
        # A stored session takes part as one long seat, so the seats of other sessions are not looked at.
        players = new.select("me_account_id").distinct()
        stored = self.sessions().join(players, "me_account_id", "left_semi").select(
            "me_account_id", F.lit(None).cast("long").alias("match_id"), F.col("session_start").alias("start_time"),
            (F.unix_seconds("session_end") - F.unix_seconds("session_start")).cast("int").alias("duration"), F.lit(False).alias("_arrived"))
        spans = new.select("me_account_id", "match_id", "start_time", "duration", F.lit(True).alias("_arrived")).unionByName(stored)
        joined = sequences.sessionize(spans, self.idle_minutes, inclusive_gap=False)
        moved = joined.groupBy(*_KEY).agg(F.max("_arrived").alias("_moved")).where("_moved").drop("_moved")
        taken = written(joined.where("NOT _arrived").join(moved, _KEY, "left_semi").select(
            "me_account_id", F.col("start_time").alias("session_start")), "taken_sessions")

        theirs = written(new.unionByName(known.join(taken, _KEY, "left_semi").select(*new.columns)), "session_seats")
        changes = read_if_exists(self.spark, self._path("changes"), "_change long")
        change = F.lit(1 + (0 if changes is None else changes.agg(F.max("_change")).first()[0])).cast("long").alias("_change")
        sessions = written(digests_of(theirs, self.idle_minutes, END_OF_TIME), "sessions")
        seats = sequences.sessionize(theirs, self.idle_minutes, inclusive_gap=False).select(*_SEAT, "session_start")
        seats.select("*", change).write.mode("append").parquet(self._path("seats"))
        sessions.select("*", change).write.mode("append").parquet(self._path("sessions"))
        # Readers see the change from here on.
        sessions.select(*_KEY).unionByName(taken).distinct().select("*", change).coalesce(1).write.mode("append").parquet(
            self._path("changes"))


def session_digests(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                    checkpoint: str | None = None, idle_minutes: float = 30, as_of=DEFAULT_AS_OF,
                    flt: sel.MatchFilter | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the stored seats and matches, keep all sessions current and return the digests of the closed ones."""
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "session_digests")
    ckpt = checkpoint or os.path.join(out, "_checkpoint")
    store = SessionStore(spark, out, idle_minutes)
    seats_of = lambda seats, matches: sel.select_matches(seats, matches, flt)

    def on_seats(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, out, LOG)
        store.add(seats_of(batch, Tables(spark, base_dir).game_matches))

    def on_matches(batch: DataFrame, batch_id: int) -> None:
        # A match may arrive after its seats.
        store.add(seats_of(read_log(spark, out, LOG, schemas.MATCH_PLAYERS), batch))

    run_available(spark, table_path(base_dir, LOG), schemas.MATCH_PLAYERS, ckpt, on_seats, max_files_per_trigger)
    run_available(spark, table_path(base_dir, "game_matches"), schemas.GAME_MATCHES, f"{ckpt}-matches", on_matches)
    idle = F.make_dt_interval(mins=F.lit(int(idle_minutes)), secs=F.lit(float(idle_minutes - int(idle_minutes)) * 60))
    return store.sessions().where(F.col("session_end") + idle < F.lit(as_of).cast("timestamp"))
