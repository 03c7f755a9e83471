"""Shared plumbing of the checkpointed loads: landed rows in, next tables out.

A load reads a landed table as a file stream and, in ``foreachBatch``,
appends each micro-batch to a landed log partitioned by batch id
(overwriting that batch's partition, so a replayed batch changes nothing),
then brings the next tables up to date from the stored tables it started from
plus the log.  The stream checkpoint records which input files were taken, so a
restart resumes without loss or duplicates, and the result equals the batch
load whatever the trigger boundaries.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from matchlens import schemas
from matchlens.sources.tables import read_if_exists, table_path


def stream_path(path: str) -> str:
    """A pattern that only this table matches; streams take a lone file by pattern only."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def log_path(out_dir: str, name: str) -> str:
    return os.path.join(out_dir, "_landed", name)


def append_batch(df: DataFrame, batch_id: int, out_dir: str, name: str, *folders: str) -> None:
    """Store rows of one micro-batch in a log; replaying the same batch id rewrites the same partition."""
    (df.withColumn("_batch", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_batch", *folders).parquet(log_path(out_dir, name)))


def read_log(spark: SparkSession, out_dir: str, name: str, schema: StructType) -> DataFrame:
    """All landed rows taken so far (without the batch column)."""
    path = log_path(out_dir, name)
    return spark.read.schema(schema).parquet(path)


def run_available(spark: SparkSession, source: str, schema: StructType, checkpoint: str,
                  on_batch: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None) -> None:
    """Process everything landed so far in one or more micro-batches, then stop."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    query = (reader.parquet(stream_path(source)).writeStream
             .foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


class BucketStore:
    """Tables of a load, kept in buckets of matches so that a trigger rewrites only those it touches.

    A trigger writes its buckets of every table, one file each, under a new
    version and then logs which buckets that version replaces; only then do
    readers see them, all tables at once.  A trigger that is replayed writes a
    newer version with the same rows.
    """

    BUCKETS = 64

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out_dir = spark, out_dir

    @classmethod
    def bucket(cls) -> Column:
        return F.pmod(F.xxhash64("match_id"), F.lit(cls.BUCKETS)).cast("int")

    def _latest(self) -> DataFrame | None:
        log = read_if_exists(self.spark, os.path.join(self.out_dir, "_versions"), "_bucket int, _version long")
        return None if log is None else log.groupBy("_bucket").agg(F.max("_version").alias("_version"))

    def is_new(self) -> bool:
        return self._latest() is None

    def replace(self, tables: dict[str, DataFrame], buckets: list[int]) -> None:
        latest = self._latest()
        version = 1 + (0 if latest is None else latest.agg(F.max("_version")).first()[0])
        for name, df in tables.items():
            (df.withColumn("_version", F.lit(version)).withColumn("_bucket", self.bucket()).repartition("_bucket")
             .write.mode("append").partitionBy("_version", "_bucket").parquet(table_path(self.out_dir, name)))
        rows = self.spark.createDataFrame([(b, version) for b in buckets], "_bucket int, _version long")
        rows.coalesce(1).write.mode("append").parquet(os.path.join(self.out_dir, "_versions"))

    def read(self, name: str) -> DataFrame | None:
        """The table as it stands, or None before the first trigger."""
        latest, schema = self._latest(), schemas.STORED_TABLES[name]
        if latest is None:
            return None
        keys = StructType([*schema.fields, StructField("_version", LongType()), StructField("_bucket", IntegerType())])
        rows = self.spark.read.schema(keys).parquet(table_path(self.out_dir, name))
        return rows.join(F.broadcast(latest), ["_bucket", "_version"], "left_semi").select(*schema.names)
