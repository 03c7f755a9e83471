"""Mixing sources to target weights by Poisson replication.

A source's target share of all text, divided by its present share, is the mean
number of times each of its documents should appear.  Each document draws its
own count from the Poisson distribution with that mean, by inverting the
distribution at a number hashed from the document, is repeated that often, and
all copies are shuffled globally.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Poisson means above this are drawn as a sum of equal smaller draws.
_LARGEST_MEAN = 16.0
# A draw with the largest mean exceeds this with a chance under 2**-53.
_LARGEST_DRAW = 80
_BROADCAST_SOURCES = 20_000


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.7,
                     source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per source: its bytes of text and the mean number of copies that reaches its target share.

    ``weights`` maps sources to relative target weights; sources it lacks get
    none.  Without it, a source's target is its present share to the power
    ``temperature``, so large sources shrink and small ones grow.  The total
    amount of text stays as it is.  NULL is a source of its own.  A source with
    no text keeps each document once, as it has no share to change, unless
    ``weights`` leaves it out.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)).alias("bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow(F.col("bytes").cast("double"), F.lit(float(temperature))))
        listed = F.lit(True)
    else:
        weight = F.lit(0.0)
        for source, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(source)), float(value)).otherwise(weight)
        sizes = sizes.withColumn("weight", weight)
        listed = F.col("weight") > 0
    totals = sizes.agg(F.sum("bytes").alias("all_bytes"),
                       F.sum(F.when(F.col("bytes") > 0, F.col("weight"))).alias("all_weight"))
    share = F.try_divide(F.col("weight"), F.col("all_weight"))
    return sizes.join(F.broadcast(totals)).select(
        "source", "bytes",
        F.when(F.col("bytes") > 0, F.coalesce(share * F.col("all_bytes") / F.col("bytes"), F.lit(0.0)))
        .otherwise(listed.cast("double")).alias("rate"))


def poisson_steps(mean: Column) -> Column:
    """The cumulative Poisson distribution with this mean at 0, 1, ... ``_LARGEST_DRAW``."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("steps"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_LARGEST_DRAW)), start,
        lambda acc, k: F.struct(
            (acc["p"] * mean / k).alias("p"),
            F.concat(acc["steps"], F.array(F.element_at(acc["steps"], -1) + acc["p"] * mean / k)).alias("steps")),
        lambda acc: acc["steps"])


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.7, seed: int = 17,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights, and shuffle all copies.

    Returns ``row`` (a struct of all input columns, whatever their names) and
    ``copy_no`` (from 1).  The same input and seed give the same copies; rows
    that repeat id and text draw the same count.  NULL ids and texts are
    hashed like any other value; an empty table gives an empty result.
    """
    rates = repetition_rates(docs, weights, temperature, source_col, text_col)
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / _LARGEST_MEAN)).cast("int")
    rates = rates.select(F.col("source").alias("_source"), draws.alias("draws"),
                         poisson_steps(F.col("rate") / draws).alias("steps"))
    if rates.limit(_BROADCAST_SOURCES + 1).count() <= _BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                       F.xxhash64(F.lit(seed), id_col, text_col).alias("hash"))

    def draw(i: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64("hash", i), 11) * F.lit(2.0 ** -53)
        return F.size(F.filter("steps", lambda c: c <= uniform))

    count = F.aggregate(F.sequence(F.lit(1), F.col("draws")), F.lit(0), lambda acc, i: acc + draw(i))
    copies = (rows.join(rates, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("copies", count).where(F.col("copies") > 0)
              .select("row", "hash", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy_no")))
    place = copies.withColumn("place", F.xxhash64(F.lit(seed + 1), "hash", "copy_no"))
    return place.repartition("place").sortWithinPartitions("place").select("row", "copy_no")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents mixed towards more even sources, in random order."""
    mixed = mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return mixed.select("row.doc_id", "copy_no", "row.source", "row.lang", "row.text")
