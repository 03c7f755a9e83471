"""Session settings the operators rely on, and where jobs keep their output."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Calendar days, hours and weekdays are UTC throughout.
UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone so that days and hours are UTC days and hours."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables a job writes and for checkpoints.

    It is the cluster's ``spark.checkpoint.dir`` when set, else the checkpoint
    folder of the context, else the SQL warehouse folder of the session.  On a
    cluster a warehouse on a local disk will not do, as executors do not share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if not spark.sparkContext.master.startswith("local") and root.startswith(("/", "file:")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return root.rstrip("/")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: what reads the table later survives the loss of any
    executor, and the planner knows the table's size.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_buckets(df: DataFrame, path: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """Write ``df`` to a fresh ``path`` with the rows of equal ``keys`` in one of ``buckets`` sets of files.

    Joins and groupings of the returned table on ``keys`` shuffle only their
    other side.
    """
    name = f"matchlens_{uuid.uuid4().hex}"
    (df.write.format("parquet").option("compression", "zstd").option("path", path)
     .bucketBy(buckets, *keys).saveAsTable(name))
    return _without_name(df.sparkSession, name)


def read_buckets(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], buckets: int) -> DataFrame:
    """The table that ``write_buckets`` wrote to ``path``, in this or another session."""
    name = f"matchlens_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(keys)}) INTO {buckets} BUCKETS "
              f"LOCATION '{place}'")
    return _without_name(spark, name)


def _without_name(spark: SparkSession, name: str) -> DataFrame:
    """A table of the catalogue as a DataFrame; its name goes, its files stay."""
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def written_in_buckets(df: DataFrame, job: str, *keys: str) -> DataFrame:
    """As ``written``, in as many buckets of ``keys`` as the session has shuffle partitions."""
    return write_buckets(df, new_run_dir(df.sparkSession, job), keys, shuffle_partitions(df.sparkSession))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so a run never overwrites what it reads."""
    return os.path.join(shared_root(spark), "matchlens-runs", job, uuid.uuid4().hex)
