"""Near-duplicate documents by SimHash fingerprints.

Each text becomes a 64-bit fingerprint.  Two fingerprints that differ in at
most two bits agree in one of their halves but for one bit at most.  So each
half is indexed under its 32 variants with one bit masked, fingerprints that
share a variant are joined on equality, and the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.graph import connected_components
from matchlens.session import written

_SEED = 42
# Shingles whose bits are counted at a time.
_COUNTED = 1 << 14
# Fingerprints of one variant that are compared in pairs; larger groups link through shared neighbours.
_PAIRED = 64


def fingerprint(text: str | None, words: int = 3) -> int:
    """SimHash of the ``words``-word shingles of a text, ASCII letters in lower case, as an unsigned integer.

    Words are split at ASCII white space.  A text with fewer words is one
    shingle; one without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(b" ".join(tokens), _SEED)
    join, digest = b" ".join, xxhash.xxh64_intdigest
    total = len(tokens) - words + 1
    hashes = np.fromiter((digest(join(s), _SEED) for s in zip(*(tokens[i:] for i in range(words)))), "<u8", total)
    counts = np.zeros(64, np.int64)
    for i in range(0, total, _COUNTED):
        part = hashes[i:i + _COUNTED].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``id, fp`` per document; ``fp`` is the fingerprint as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, words) for t in batch], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), fingerprints(text_col).alias("fp"))


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` differing in at most two bits.

    Every such pair is connected, directly or through other fingerprints that
    are; no link joins fingerprints that the pairs would leave apart.
    """
    bits = F.array(*(F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)))
    half = F.when(F.col("bit") < 32, F.lit(0xFFFFFFFF)).otherwise(F.lit(~0xFFFFFFFF))
    variants = fingerprints.select("fp", F.posexplode(bits).alias("bit", "mask")).select(
        "fp", "bit", F.col("fp").bitwiseAND(half).bitwiseAND(F.bitwise_not("mask")).alias("variant"))
    shared = variants.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("bit", "variant"))).where("size > 1")
    groups = shared.where(F.col("size") <= _PAIRED).groupBy("bit", "variant").agg(F.collect_list("fp").alias("fps"))
    pairs = groups.select("fps", F.explode("fps").alias("a")).select("a", F.explode(F.filter(
        "fps", lambda b: (b > F.col("a")) & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= 2))).alias("b")).distinct()

    # Fingerprints two bits apart are both one bit from a common neighbour, and any two next to it are at most two apart.
    crowded = shared.where(F.col("size") > _PAIRED).select("fp").distinct()
    near = crowded.select("fp", F.explode(F.concat(F.array(F.lit(0).cast("long")), bits)).alias("mask")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("spot"))
    lowest = near.groupBy("spot").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    starred = near.join(lowest, "spot").where("fp > low").select(
        F.col("low").alias("a"), F.col("fp").alias("b")).distinct()
    return pairs.unionByName(starred)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """Group documents whose fingerprints link at two or fewer differing bits.

    Returns ``id, fp, component_id`` per row; the component is the smallest id
    reachable through links.  NULL and blank texts share fingerprint 0 and link
    like any other; a NULL id never names a component that has another id.
    """
    found = written(with_fingerprints(docs, id_col, text_col, words), "simhash")
    groups = written(found.groupBy("fp").agg(F.min("id").alias("first_id")), "simhash")
    reach = connected_components(fingerprint_links(groups.select("fp")))
    members = groups.join(reach, groups["fp"] == reach["node"], "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return found.join(members.join(smallest, "component").select("fp", "component_id"), "fp").select(
        "id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of each group, the one with the smallest id, with all its columns.

    Rows that share an id are one document, which goes only if each of them is
    in a group led by another id.  Rows without an id stay.
    """
    groups = near_duplicates(docs, id_col, text_col)
    gone = groups.groupBy("id").agg(F.max(F.col("id") == F.col("component_id")).alias("leads")).where(~F.col("leads"))
    return docs.join(gone.select(F.col("id").alias(id_col)), id_col, "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: fingerprint in hexadecimal and the smallest document of its near-duplicate group."""
    groups = near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")
