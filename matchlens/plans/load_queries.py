"""Runnable queries and jobs over landed match-list pages and outcome-tag answers.

Merges return the next version of a stored table; the runners write it to a
fresh folder under the session's shared root (or ``out_dir``) and return the
written table.  A job given the same ``out_dir`` and input again
after a stop skips the tables it already finished.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import audit, merge
from matchlens.session import new_run_dir, use_utc
from matchlens.sources import constants as const
from matchlens.sources import outcomes as oc
from matchlens.sources import summaries as sm
from matchlens.sources.tables import (KEYS, Tables, read_if_exists, read_path, table_path, write_table,
                                      write_version)


def _summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return sm.accepted_summaries(Tables(spark, base_dir).summary_pages)


class _Run:
    """Tables of one job in one folder, each written once for the same input.

    In a folder that the caller names, a list of the input files stands beside
    each finished table.  A run into the same folder over the same files goes on
    at the first unfinished table; over other files it writes every table anew.
    With ``buckets``, keyed tables are written in that many buckets.
    """

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None, inputs: list[DataFrame],
                 parameters: object = None, buckets: int = 0):
        self.spark, self.out_dir, self.buckets = spark, out_dir or new_run_dir(spark, job), buckets
        self.covers = out_dir and repr(([_files(df) for df in inputs], str(parameters), buckets))

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = table_path(self.out_dir, name, self.buckets if name in KEYS else 0)
        if not self.covers:
            return write_version(df, name, path)
        mark = os.path.join(self.out_dir, "_covered", name)
        done = read_if_exists(self.spark, mark, "covers string")
        if done is not None and [r["covers"] for r in done.collect()] == [self.covers]:
            return read_path(self.spark, name, path) if name in KEYS else self.spark.read.schema(df.schema).parquet(path)
        written = write_version(df, name, path)
        self.spark.range(1).select(F.lit(self.covers).alias("covers")).write.mode("overwrite").parquet(mark)
        return written


def _files(table: DataFrame) -> tuple:
    """Number and checksum of a table's files by name, size and time; no row is read."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return tuple(files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first())


# ------------------------------------------------------------ match lists

def summary_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summaries of every run up to its stop point, one row each."""
    return _summaries(spark, base_dir)


def summary_page_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct landed page with its copies, size and verdict."""
    use_utc(spark)
    return sm.page_report(sm.audit_pages(Tables(spark, base_dir).summary_pages))


def summary_match_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next match table with the matches of new summaries inserted; written and returned."""
    t = Tables(spark, base_dir)
    nxt = merge.load_summary_matches(t.game_matches, _summaries(spark, base_dir))
    return write_table(nxt, table_path(out_dir or new_run_dir(spark, "summary_match_load"), "game_matches"))


def summary_seat_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next seat table with the requesting accounts' new seats inserted; written and returned."""
    t = Tables(spark, base_dir)
    nxt = merge.load_summary_seats(t.match_players, _summaries(spark, base_dir))
    return write_table(nxt, table_path(out_dir or new_run_dir(spark, "summary_seat_load"), "match_players"))


def new_match_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed summaries whose match is not yet stored for the account that fetched them."""
    t = Tables(spark, base_dir)
    return merge.new_match_summaries(_summaries(spark, base_dir), t.match_players)


def refresh_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tracked account: new matches, newest stored match, overall total."""
    t = Tables(spark, base_dir)
    new = merge.new_match_summaries(_summaries(spark, base_dir), t.match_players)
    return merge.refresh_report(new, t.match_players, t.players)


def advance_cursors(spark: SparkSession, base_dir: str, as_of=merge.DEFAULT_AS_OF,
                    out_dir: str | None = None) -> DataFrame:
    """Next cursors: lowest loaded match id per account; written and returned."""
    t = Tables(spark, base_dir)
    nxt = merge.advance_cursors(t.ingest_cursors, _summaries(spark, base_dir), as_of)
    return write_table(nxt, table_path(out_dir or new_run_dir(spark, "advance_cursors"), "ingest_cursors"))


def mark_tracked(spark: SparkSession, base_dir: str, as_of=merge.DEFAULT_AS_OF,
                 out_dir: str | None = None) -> DataFrame:
    """Next players: every loaded account tracked and stamped; written and returned."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    nxt = merge.mark_tracked(t.players, t.summary_pages, as_of)
    return write_table(nxt, table_path(out_dir or new_run_dir(spark, "mark_tracked"), "players"))


def seed_job(spark: SparkSession, base_dir: str, as_of=merge.DEFAULT_AS_OF,
             out_dir: str | None = None, current: Mapping[str, str] | None = None, buckets: int = 0) -> DataFrame:
    """Backfill: players, matches, seats and cursors from all landed pages; returns the next seats.

    Every output is a function of the inputs alone, so a rerun changes
    nothing; with the same ``out_dir`` a stopped run resumes at the first
    table it had not finished.
    """
    t = Tables(spark, base_dir, current)
    run = _Run(spark, "seed_job", out_dir,
               [t.summary_pages, t.game_matches, t.match_players, t.players, t.ingest_cursors], as_of, buckets)
    summaries = run.write(_summaries(spark, base_dir), "_accepted_summaries")
    run.write(merge.mark_tracked(t.players, t.summary_pages, as_of), "players")
    run.write(merge.load_summary_matches(t.game_matches, summaries), "game_matches")
    seats = run.write(merge.load_summary_seats(t.match_players, summaries), "match_players")
    run.write(merge.advance_cursors(t.ingest_cursors, summaries, as_of), "ingest_cursors")
    return seats


def refresh_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pull newly landed matches for tracked accounts: store them and report how many were new.

    The report is computed against the tables as they were before the run;
    only summaries of (account, match) pairs new to that account are loaded.
    Cursors are not moved.
    """
    t = Tables(spark, base_dir)
    run = _Run(spark, "refresh_job", out_dir,
               [t.summary_pages, t.game_matches, t.match_players, t.players])
    summaries = run.write(_summaries(spark, base_dir), "_accepted_summaries")
    new = merge.new_match_summaries(summaries, t.match_players)
    report = run.write(merge.refresh_report(new, t.match_players, t.players), "refresh_report")
    fresh = summaries.join(new.select("account_id", "match_id"), ["account_id", "match_id"], "left_semi")
    run.write(merge.load_summary_matches(t.game_matches, fresh), "game_matches")
    run.write(merge.load_summary_seats(t.match_players, fresh), "match_players")
    return report


# ------------------------------------------------------------ outcome tags

def _answers(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return oc.distinct_answers(Tables(spark, base_dir).outcome_tags)


def outcome_tag_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per answered match of each landed answer, with lower-cased tags."""
    return oc.tag_rows(_answers(spark, base_dir))


def outcome_tag_merge(spark: SparkSession, base_dir: str, as_of=merge.DEFAULT_AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Next match table with outcome tags applied and requested matches stamped; written and returned."""
    t = Tables(spark, base_dir)
    nxt = merge.merge_outcomes(t.game_matches, _answers(spark, base_dir), as_of)
    return write_table(nxt, table_path(out_dir or new_run_dir(spark, "outcome_tag_merge"), "game_matches"))


def outcome_backlog(spark: SparkSession, base_dir: str, limit: int | None = None,
                    refetch: bool = False) -> DataFrame:
    """Stored matches whose tags were never requested, newest first."""
    use_utc(spark)
    return merge.outcome_backlog(Tables(spark, base_dir).game_matches, limit, refetch)


OUTCOME_BACKLOG_SQL = """
SELECT match_id, start_time,
       row_number() OVER (ORDER BY start_time DESC NULLS LAST, match_id ASC) AS pos
FROM game_matches WHERE stratz_fetched_at IS NULL
"""


def outcome_tag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: requested, tagged and missing matches of the landed answers."""
    return oc.tag_report(_answers(spark, base_dir))


def outcome_backfill_job(spark: SparkSession, base_dir: str, as_of=merge.DEFAULT_AS_OF,
                         out_dir: str | None = None, current: Mapping[str, str] | None = None,
                         buckets: int = 0) -> DataFrame:
    """Apply landed outcome answers to stored matches and return the counts."""
    t = Tables(spark, base_dir, current)
    run = _Run(spark, "outcome_backfill_job", out_dir, [t.outcome_tags, t.game_matches], as_of, buckets)
    answers = _answers(spark, base_dir)
    run.write(merge.merge_outcomes(t.game_matches, answers, as_of), "game_matches")
    return run.write(oc.tag_report(answers), "outcome_tag_report")


# ----------------------------------------------------------- second source

def secondary_source_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill seats and matches from the second statistics source; write both next tables and return the seats."""
    use_utc(spark)
    t = Tables(spark, base_dir)
    out = out_dir or new_run_dir(spark, "secondary_source_merge")
    write_table(merge.merge_second_matches(t.game_matches, t.secondary_stats), table_path(out, "game_matches"))
    return write_table(merge.merge_second_seats(t.match_players, t.secondary_stats), table_path(out, "match_players"))


def store_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored seat or match that would make later statistics wrong, with the rule it breaks."""
    t = Tables(spark, base_dir)
    return audit.store_audit(t.game_matches, t.match_players, const.hero_catalog(t.game_constants))
