"""Reading and writing the stored tables.

A table is a Parquet folder (or file) named ``<name>.parquet`` under a base
folder.  Reads declare the current schema, so files written before a column
existed read that column as NULL; writes go to a new folder and are read back,
which also cuts the lineage of the plan that produced them.

Large tables that merges replace again and again can stand in buckets of their
key.  The number of buckets is part of the folder's name
(``<name>.64-buckets.parquet``), so a later session reads them as buckets too,
and a merge shuffles only the rows that arrive.
"""

from __future__ import annotations

import os
import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from matchlens import schemas
from matchlens.session import read_buckets, write_buckets

#: Keys of the stored tables that merges keep up to date.
KEYS = {"game_matches": ["match_id"], "match_players": ["match_id", "player_slot"], "players": ["account_id"],
        "ingest_cursors": ["account_id", "source"]}


def table_path(base_dir: str, name: str, buckets: int = 0) -> str:
    return os.path.join(base_dir, f"{name}.{buckets}-buckets.parquet" if buckets else f"{name}.parquet")


def buckets_of(path: str) -> int:
    """The number of buckets that a table's folder holds, 0 for a plain table."""
    found = re.search(r"\.(\d+)-buckets\.parquet$", path)
    return int(found[1]) if found else 0


def read_path(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Scan a version of a stored table, in buckets if its folder's name says so."""
    schema, buckets = schemas.STORED_TABLES[name], buckets_of(path)
    return read_buckets(spark, path, schema, KEYS[name], buckets) if buckets else spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one stored or landed table with its declared schema."""
    schema = schemas.STORED_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Scan the table at ``path`` on any file system Spark reads, or None if there is none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class Tables:
    """Lazy access to the tables of one base folder: ``Tables(spark, d).game_matches``.

    ``current`` names the folders of tables that newer versions have replaced.
    """

    def __init__(self, spark: SparkSession, base_dir: str, current: Mapping[str, str] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.current = current or {}

    def find(self, name: str) -> DataFrame | None:
        """The table, or None if it was never written."""
        path = self.current.get(name, table_path(self.base_dir, name))
        return read_if_exists(self.spark, path, schemas.STORED_TABLES[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.STORED_TABLES:
            raise AttributeError(name)
        if name in self.current:
            return read_path(self.spark, name, self.current[name])
        return read_table(self.spark, self.base_dir, name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh ``path`` and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_version(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write a version of a stored table to a fresh ``path``, in buckets if the folder's name says so."""
    buckets = buckets_of(path)
    return write_buckets(df, path, KEYS[name], buckets) if buckets else write_table(df, path)


def align(df: DataFrame, schema) -> DataFrame:
    """Project ``df`` onto ``schema``: its columns in order and type; missing ones NULL."""
    from pyspark.sql import functions as F

    cols = []
    present = set(df.columns)
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
