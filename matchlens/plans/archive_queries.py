"""Jobs that keep results of landed documents by month: the documents themselves, and item timings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import timings
from matchlens.session import new_run_dir, use_utc, written
from matchlens.sources import constants as const
from matchlens.sources import details as det
from matchlens.sources.tables import Tables, read_if_exists

ARCHIVE = "match_id long, fetched_at timestamp, payload string, month string"


def archived_documents(spark: SparkSession, archive: str) -> DataFrame | None:
    """The latest archived document of each match, or None if nothing was archived."""
    rows = read_if_exists(spark, archive, ARCHIVE)
    if rows is None:
        return None
    latest = rows.groupBy("match_id").agg(F.max("fetched_at").alias("fetched_at"))
    return rows.join(latest, ["match_id", "fetched_at"], "left_semi").select("match_id", "month", "fetched_at", "payload")


def detail_archive_job(spark: SparkSession, base_dir: str, archive: str | None = None) -> DataFrame:
    """Add the newest parsed documents to an archive by month and return the whole archive, one row per match.

    Only documents newer than the archived one of their match are written, as
    new files of their month; nothing is ever rewritten or removed, and a match
    that its source has dropped stays.  Rejected, unparsed and missing answers
    change nothing.
    """
    use_utc(spark)
    archive = archive or new_run_dir(spark, "detail_archive")
    month = F.date_format(F.timestamp_seconds("doc.start_time"), "yyyy-MM")
    found = det.latest_parsed(det.landed_documents(Tables(spark, base_dir).detail_docs)).select(
        "match_id", "fetched_at", "payload", month.alias("month"))
    known = read_if_exists(spark, archive, ARCHIVE)
    if known is not None:
        known = known.groupBy("match_id").agg(F.max("fetched_at").alias("_archived"))
        found = found.join(known, "match_id", "left").where("_archived IS NULL OR fetched_at > _archived").drop("_archived")
    # Written apart first: a job that stops half way leaves the archive as it was.
    found = written(found, "archive_additions")
    if known is None or not found.isEmpty():
        found.repartition("month").write.mode("append").partitionBy("month").parquet(archive)
    return archived_documents(spark, archive)


def item_timing_trends(spark: SparkSession, base_dir: str, span: int = 3, store: str | None = None) -> DataFrame:
    """How early each item was bought over the last ``span`` months, per month, in turbo and other matches.

    ``store`` keeps the monthly summaries.  A run writes new ones for the months
    whose purchases have changed; ``stored_timing_trends`` answers any other span.
    """
    use_utc(spark)
    store = store or new_run_dir(spark, "item_timings")
    t = Tables(spark, base_dir)
    latest = det.latest_parsed(det.landed_documents(t.detail_docs))
    purchases = written(timings.monthly_purchases(latest, const.item_catalog(t.game_constants)), "purchases")
    content = purchases.groupBy("month").agg(F.sum(F.xxhash64(*purchases.columns).cast("decimal(38,0)")).alias("content"))
    log = read_if_exists(spark, os.path.join(store, "months"), "month string, content decimal(38,0), version long")
    version = 1
    if log is not None:
        version += log.agg(F.max("version")).first()[0]
        current = log.groupBy("month").agg(F.max_by("content", "version").alias("content"))
        content = content.select("month", content["content"].cast("decimal(38,0)").alias("content")).join(current, ["month", "content"], "left_anti")
    changed = written(content.select("month", F.col("content").cast("decimal(38,0)"), F.lit(version).cast("long").alias("version")), "months")
    if log is None or not changed.isEmpty():
        summaries = timings.summarise_months(purchases.join(changed, "month", "left_semi"))
        summaries.withColumn("version", F.lit(version).cast("long")).write.mode("append").partitionBy("version").parquet(
            os.path.join(store, "summaries"))
        changed.coalesce(1).write.mode("append").parquet(os.path.join(store, "months"))
    return stored_timing_trends(spark, store, span)


def stored_timing_trends(spark: SparkSession, store: str, span: int = 3) -> DataFrame:
    """The trends over ``span`` months from the stored monthly summaries alone."""
    latest = spark.read.parquet(os.path.join(store, "months")).groupBy("month").agg(F.max("version").alias("version"))
    summaries = spark.read.schema(f"{timings.SUMMARIES}, version long").parquet(os.path.join(store, "summaries"))
    return timings.timing_trends(summaries.join(latest, ["month", "version"], "left_semi"), span)
