"""Checkpointed load of landed match-list pages.

Whether a page counts depends on the other pages of its run, and of several
summaries of a match the first by arrival wins, even if it lands later.  So a
trigger judges the runs it has new pages of again, from all their pages, and
then makes anew the rows of the matches in those runs, from all accepted
summaries of these matches.  Other runs and matches are left alone; the result
equals the batch load over everything taken so far.

Each trigger appends what it found to logs, under its number.  Of a run or
match the latest entry counts, and entries count only once their trigger has
finished, so readers always see seats, matches and cursors of the same moment.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens import schemas
from matchlens.operators import merge
from matchlens.session import new_run_dir, use_utc, written
from matchlens.sources import summaries as sm
from matchlens.sources.tables import Tables, read_if_exists, table_path
from matchlens.streaming.common import append_batch, log_path, run_available

LOG = "summary_pages"
# Runs are stored in so many folders, of which a trigger reads only its own.
_FOLDERS = 64
_SUMMARY = ("account_id long, run_id string, page_no int, pos int, fetched_at timestamp, match_id long, player_slot int, "
            "start_time timestamp, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.SUMMARY.fields
                                                 if f.name not in ("match_id", "player_slot", "start_time")))


def _folder() -> Column:
    return F.pmod(F.xxhash64("run_id"), F.lit(_FOLDERS)).cast("int")


class _Logs:
    """What the finished triggers of a load, and the one now running, have found."""

    def __init__(self, spark: SparkSession, out_dir: str, now: int | None = None):
        self.spark, self.out_dir = spark, out_dir
        done = read_if_exists(spark, os.path.join(out_dir, "_finished"), "batch long")
        self.batches = {r["batch"] for r in done.collect()} if done is not None else set()  # one number per trigger
        self.finished = now in self.batches
        self.batches |= set() if now is None else {now}

    def read(self, name: str, schema: str) -> DataFrame:
        """All entries, with the number of their trigger as ``_batch``."""
        rows = self.spark.read.schema(f"{schema}, _batch long").parquet(log_path(self.out_dir, name))
        return rows.where(F.col("_batch").isin(sorted(self.batches)))

    def latest(self, name: str, schema: str, touched: str, key: str) -> DataFrame:
        """The entries of each ``key`` from the last trigger that touched it."""
        last = self.read(touched, f"{key} {'string' if key == 'run_id' else 'long'}").groupBy(key).agg(F.max("_batch").alias("_batch"))
        return self.read(name, schema).join(last, [key, "_batch"], "left_semi").drop("_batch")


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def take_pages(batch: DataFrame, batch_id: int, base_dir: str, out_dir: str) -> None:
    """One trigger: store its pages and log the runs, matches and seats they change."""
    spark = batch.sparkSession
    logs = _Logs(spark, out_dir, batch_id)
    if logs.finished:
        return  # replayed after a stop
    append_batch(batch.withColumn("_folder", _folder()), batch_id, out_dir, LOG, "_folder")
    runs = written(batch.select("run_id").distinct(), "touched_runs")
    folders = [r[0] for r in runs.select(_folder()).distinct().collect()]
    pages = logs.read(LOG, f"{_ddl(schemas.SUMMARY_PAGES)}, _folder int").where(F.col("_folder").isin(folders))
    append_batch(sm.accepted_summaries(pages.join(runs, "run_id", "left_semi")), batch_id, out_dir, "summaries")
    append_batch(runs, batch_id, out_dir, "runs")

    # A match counts as touched also where its run no longer reaches it.
    matches = written(logs.read("summaries", _SUMMARY).join(runs, "run_id", "left_semi").where("match_id IS NOT NULL")
                      .select("match_id").distinct(), "touched_matches")
    summaries = written(logs.latest("summaries", _SUMMARY, "runs", "run_id").join(matches, "match_id", "left_semi"), "summaries")
    t = Tables(spark, base_dir)
    for name, rows, keys in (("game_matches", merge.summary_matches(summaries), ["match_id"]),
                             ("match_players", merge.summary_seats(summaries), ["match_id", "player_slot"])):
        append_batch(rows.join(getattr(t, name).select(*keys), keys, "left_anti"), batch_id, out_dir, name)
    append_batch(matches, batch_id, out_dir, "matches")
    spark.createDataFrame([(batch_id,)], "batch long").coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "_finished"))


def loaded_tables(spark: SparkSession, base_dir: str, out_dir: str, as_of=merge.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Next matches, seats and cursors after all finished triggers: the stored rows and those the pages add."""
    t, logs = Tables(spark, base_dir), _Logs(spark, out_dir)
    if not logs.batches:
        return {name: getattr(t, name) for name in ("game_matches", "match_players", "ingest_cursors")}
    found = {name: getattr(t, name).unionByName(logs.latest(name, _ddl(schemas.STORED_TABLES[name]), "matches", "match_id"))
             for name in ("game_matches", "match_players")}
    summaries = logs.latest("summaries", "account_id long, run_id string, match_id long", "runs", "run_id")
    return found | {"ingest_cursors": merge.advance_cursors(t.ingest_cursors, summaries, as_of)}


def incremental_summary_load(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             checkpoint: str | None = None, as_of=merge.DEFAULT_AS_OF,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Take every newly landed page and return the next seat table; ``loaded_tables`` has the others.

    ``out_dir`` and ``checkpoint`` identify the load; running again with the
    same ones picks up only unseen input, and with nothing new changes nothing.
    """
    use_utc(spark)
    out = out_dir or new_run_dir(spark, "incremental_summary_load")
    ckpt = checkpoint or os.path.join(out, "_checkpoint")
    run_available(spark, table_path(base_dir, LOG), schemas.SUMMARY_PAGES, ckpt,
                  lambda batch, batch_id: take_pages(batch, batch_id, base_dir, out), max_files_per_trigger)
    return loaded_tables(spark, base_dir, out, as_of)["match_players"]
