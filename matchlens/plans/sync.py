"""The whole load: run every job over all landed responses and make the results current together.

A store is a folder with one small table, ``published``, that names the folder of
each current table.  A run writes its tables to new folders and then adds one
version to ``published`` in a single commit, so readers see all old or all new
tables, and a run that stops earlier changes nothing for them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import merge
from matchlens.plans import detail_queries, load_queries
from matchlens.session import new_run_dir, shuffle_partitions, use_utc
from matchlens.sources.tables import KEYS, Tables, buckets_of, read_if_exists, table_path

_PUBLISHED = "version long, table_name string, path string"


def published_tables(spark: SparkSession, store: str) -> dict[str, str]:
    """Folder of each current table of a store; empty if nothing was published."""
    log = read_if_exists(spark, f"{store}/published", _PUBLISHED)
    if log is None:
        return {}
    latest = log.groupBy("table_name").agg(F.max_by("path", "version").alias("path"))
    return {r["table_name"]: r["path"] for r in latest.collect()}


def publish(spark: SparkSession, store: str, tables: dict[str, str]) -> None:
    """Make the given tables current, all at once."""
    log = read_if_exists(spark, f"{store}/published", _PUBLISHED)
    last = 0 if log is None else log.agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]
    rows = spark.createDataFrame([(last + 1, name, path) for name, path in sorted(tables.items())], _PUBLISHED)
    rows.coalesce(1).write.mode("append").parquet(f"{store}/published")


def changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: rows before and after, keys only in the new table, and keys whose other columns differ."""
    keys = KEYS[name]
    rest = [c for c in before.columns if c not in keys]
    old = before.select(*[F.col(k).alias(f"_{k}") for k in keys], F.struct(*rest).alias("_old"))
    new = after.select(*keys, F.struct(*rest).alias("_new"))
    both = new.join(old, reduce(lambda a, b: a & b, (F.col(k) == F.col(f"_{k}") for k in keys)), "full_outer")
    count = lambda condition: F.count_if(condition).alias
    return both.agg(
        count(F.col("_old").isNotNull())("rows_before"), count(F.col("_new").isNotNull())("rows_after"),
        count(F.col("_old").isNull())("added"),
        count(F.col("_old").isNotNull() & F.col("_new").isNotNull() & ~F.col("_old").eqNullSafe(F.col("_new")))("changed"),
    ).select(F.lit(name).alias("table_name"), "rows_before", "rows_after", "added", "changed")


def sync_job(spark: SparkSession, base_dir: str, as_of=merge.DEFAULT_AS_OF, store: str | None = None,
             buckets: int | None = None) -> DataFrame:
    """Load constants, match lists, match documents and outcome tags, publish the results and report the changes.

    Each job reads the tables the one before left.  A store with published
    tables is carried on from those, a new one from the stored tables of
    ``base_dir``.  Tables with a key are kept in buckets of it, so a run shuffles
    what has landed but no stored table, the first run apart.  ``buckets``
    defaults to those of the store, or the session's shuffle partitions; a store
    that has outgrown its buckets takes more at any run.
    """
    use_utc(spark)
    store = store or new_run_dir(spark, "store")
    start = published_tables(spark, store)
    buckets = buckets or buckets_of(start.get("game_matches", "")) or shuffle_partitions(spark)
    run, tables = new_run_dir(spark, "sync_job"), dict(start)

    def left_by(job: str, *names: str) -> None:
        tables.update({n: table_path(f"{run}/{job}", n, buckets if n in KEYS else 0) for n in names})

    detail_queries.constants_load_job(spark, base_dir, out_dir=f"{run}/constants")
    left_by("constants", "heroes", "items", "abilities")
    load_queries.seed_job(spark, base_dir, as_of, f"{run}/seed", tables, buckets)
    left_by("seed", *KEYS)
    detail_queries.enrich_job(spark, base_dir, as_of, f"{run}/enrich", tables, buckets)
    left_by("enrich", "game_matches", "match_players", "detail_quarantine", *detail_queries.CHILD_TABLES)
    load_queries.outcome_backfill_job(spark, base_dir, as_of, f"{run}/outcomes", tables, buckets)
    left_by("outcomes", "game_matches")
    publish(spark, store, tables)
    before, after = Tables(spark, base_dir, start), Tables(spark, base_dir, tables)
    return reduce(DataFrame.unionByName, (changes(n, getattr(before, n), getattr(after, n)) for n in KEYS))
