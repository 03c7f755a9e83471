"""Exact positions in a total order without funnelling all rows through one task."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.session import written


def global_position(df: DataFrame, order: Sequence[Column], name: str = "pos",
                    partitions: int | None = None) -> DataFrame:
    """Add the 1-based place of each row in ``order`` (which must be a total order).

    The rows are range-partitioned on the order, numbered within each range,
    and shifted by the number of rows in all earlier ranges.  Only the
    per-range counts (one row per partition) are combined in one place, and
    that small table is broadcast back.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, so that counts and numbers agree on which range holds a row.
    ranged = written(df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id()), "positions")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(
            Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0))).select("_part", "_before")
    return (local.join(F.broadcast(before), "_part", "left")
            .withColumn(name, (F.col("_before") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_before"))
