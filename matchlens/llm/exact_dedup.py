"""Exact duplicates by sorting normalised text.

Texts are equal when they are identical after each run of ASCII white space
becomes one space.  Rows are range-partitioned on the start of the normalised
text and a hash of all of it, sorted within each range, and each text is
compared in full with its neighbour.  The few largest groups of copies would
fill whole ranges, so they are summed before any shuffle instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Runs of white space that are not already one space.
_LONG_RUN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_PREFIX_CHARS = 32
# Groups set apart from the sort: at most this many, each of at least this many rows.
_LARGE_GROUPS = 1000
_LARGE_ROWS = 100


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _LONG_RUN, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the copies of each text and choose the one with the smallest id.

    Returns one row per input row: ``row`` (a struct of all input columns,
    whatever their names), ``norm`` (normalised text), ``keep_id`` (smallest id
    among equal texts), ``group_size`` (rows with the text) and ``kept`` (true
    on exactly one row of each text, also where rows repeat an id).  A NULL text
    equals an empty one; a NULL id is kept only if no equal text has an id.  An
    empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keyed = rows.withColumn("hash", F.xxhash64(normalised(F.col("text"))))
    large = [r["hash"] for r in keyed.groupBy("hash").count().where(F.col("count") >= _LARGE_ROWS)
             .orderBy(F.desc("count"), "hash").limit(_LARGE_GROUPS).collect()]

    cold = keyed.where(~F.col("hash").isin(large)) if large else keyed
    cold = cold.withColumn("prefix", F.substring(normalised(F.col("text")), 1, _PREFIX_CHARS))
    ranged = cold.repartitionByRange("prefix", "hash").withColumn("norm", normalised(F.col("text")))
    same = Window.partitionBy("prefix", "hash", "norm")
    first = same.orderBy(F.asc_nulls_last("id"))
    sorted_rows = ranged.select(
        "row", "norm", F.first("id").over(first).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size"),
        (F.row_number().over(first) == 1).alias("kept"))
    if not large:
        return sorted_rows

    hot = keyed.where(F.col("hash").isin(large)).withColumn("norm", normalised(F.col("text"))).withColumn(
        "digest", F.sha2("norm", 256))
    groups = hot.groupBy("norm").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).select(
        F.sha2("norm", 256).alias("digest"), "keep_id", "group_size")
    # At most _LARGE_GROUPS hashes, so about as many short rows.
    hot = hot.join(F.broadcast(groups), "digest")
    lead = F.col("id").eqNullSafe(F.col("keep_id"))
    spread = Window.partitionBy("digest", F.when(lead, -1).otherwise(F.pmod(F.xxhash64("id"), F.lit(4096))))
    return sorted_rows.unionByName(hot.select(
        "row", "norm", "keep_id", "group_size",
        (lead & (F.row_number().over(spread.orderBy("id")) == 1)).alias("kept")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one row of each text, unchanged and with all its columns."""
    return exact_duplicates(docs, id_col, text_col).where("kept").select("row.*")


def exact_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the document kept for its text, the number of copies and the text's digest."""
    found = exact_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select(F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.sha2("norm", 256).alias("text_sha256"))
