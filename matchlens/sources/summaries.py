"""Landed match-list pages: de-duplication, the per-run stop rule and summary rows.

A run walks an account's match list back in time, one page at a time.  It
ends before the first page that is empty, unreadable, or not older than the
page before it (its lowest match id is not below the previous page's
lowest); that page and all later pages of the run are dropped.  All of this
is a window over the pages of one run (``run_id``), which is small whatever
the size of the account's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens import schemas
from matchlens.functions.columns import is_json_value

_PAGE_SCHEMA = T.ArrayType(schemas.SUMMARY)
SUMMARY_FIELDS = [f.name for f in schemas.SUMMARY.fields]


def distinct_pages(summary_pages: DataFrame) -> DataFrame:
    """Landed pages with exact copies removed; ``copies`` is the number of all landed rows of the run and page."""
    rows = summary_pages.select(
        "fetched_at", "account_id", "run_id", "page_no", "payload",
        F.md5(F.coalesce(F.col("payload"), F.lit(""))).alias("_digest"),
        F.col("payload").isNull().alias("_no_payload"))
    order = ["page_no", "fetched_at", "account_id", "_digest", "_no_payload"]
    w = Window.partitionBy("run_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    same = F.lit(True)
    for c in order:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    rows = rows.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy("run_id", "page_no")))
    flagged = rows.withColumn("_keep", (F.row_number().over(w) == 1) | ~F.coalesce(same, F.lit(False)))
    return flagged.where(F.col("_keep")).drop("_keep", "_no_payload")


def audit_pages(summary_pages: DataFrame) -> DataFrame:
    """Every distinct (run, page) with its parsed summaries and its ``status``.

    Status is ``accepted``, ``empty``, ``unreadable`` (not a JSON array),
    ``not_older`` or ``after_stop``.  Of several copies of one page number
    the earliest landed one counts.  Elements that are no summaries count in
    ``n_summaries`` but give no rows.
    """
    first_copy = Window.partitionBy("run_id", "page_no").orderBy("fetched_at", "_digest")
    pages = distinct_pages(summary_pages).withColumn("_copy", F.row_number().over(first_copy))
    chosen = pages.where(F.col("_copy") == 1).drop("_copy")
    chosen = chosen.withColumn("n_summaries", F.when(is_json_value("payload", "["), F.json_array_length("payload")))
    chosen = chosen.withColumn("summaries", F.when(F.col("n_summaries").isNotNull(), F.from_json("payload", _PAGE_SCHEMA)))
    lowest = F.array_min(F.transform("summaries", lambda s: s["match_id"]))
    chosen = chosen.withColumn("lowest", lowest)
    run = Window.partitionBy("run_id").orderBy("page_no")
    prev_lowest = F.lag("lowest").over(run)
    has_prev = F.row_number().over(run) > 1
    reason = (F.when(F.col("n_summaries").isNull(), "unreadable")
              .when(F.col("n_summaries") == 0, "empty")
              .when(has_prev & ~F.coalesce(F.col("lowest") < prev_lowest, F.lit(False)), "not_older"))
    judged = chosen.withColumn("_reason", reason)
    earlier_fail = F.max(F.col("_reason").isNotNull().cast("int")).over(
        run.rowsBetween(Window.unboundedPreceding, -1))
    status = (F.when(F.coalesce(earlier_fail, F.lit(0)) == 1, "after_stop")
              .otherwise(F.coalesce(F.col("_reason"), F.lit("accepted"))))
    return judged.withColumn("status", status).drop("_reason")


def page_report(audited: DataFrame) -> DataFrame:
    """One row per distinct (run, page): account, copies, number of summaries and status."""
    return audited.select("run_id", "page_no", "account_id", "copies", "n_summaries", "status")


SUMMARY_ROW_COLUMNS = [
    "account_id", "run_id", "page_no", "pos", "fetched_at", "match_id", "player_slot", "start_time",
    "duration", "game_mode", "lobby_type", "radiant_win", "version", "hero_id", "kills", "deaths",
    "assists", "average_rank", "leaver_status", "party_size", "cluster", "gold_per_min", "xp_per_min",
    "last_hits", "denies", "hero_damage", "tower_damage", "hero_healing", "level", "lane", "lane_role",
]


def summary_rows(audited: DataFrame) -> DataFrame:
    """One row per summary of an accepted page, with its envelope and 0-based place ``pos``."""
    kept = audited.where(F.col("status") == "accepted")
    rows = kept.select("account_id", "run_id", "page_no", "fetched_at",
                       F.posexplode("summaries").alias("pos", "s"))
    return rows.select(
        "account_id", "run_id", "page_no", F.col("pos").cast("int").alias("pos"), "fetched_at",
        F.col("s.match_id").alias("match_id"), F.col("s.player_slot").alias("player_slot"),
        F.timestamp_seconds(F.col("s.start_time")).alias("start_time"),
        *[F.col(f"s.{c}").alias(c) for c in SUMMARY_ROW_COLUMNS[8:]])


def accepted_summaries(summary_pages: DataFrame) -> DataFrame:
    """The summary rows of all accepted pages, in the column order of the summary table."""
    return summary_rows(audit_pages(summary_pages)).select(*SUMMARY_ROW_COLUMNS)
