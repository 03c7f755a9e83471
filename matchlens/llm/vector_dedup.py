"""Near-duplicate vectors by randomised-rotation binary codes.

Unit vectors are rotated at random and reduced to the signs of their
components.  With each code goes a correction factor, the product of the vector
and its code.  The product of another vector with the code, divided by the
factor, estimates the cosine without bias, within bounds that the factor also
gives.  Only pairs whose bounds reach the threshold are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions.graph import connected_components
from matchlens.session import written

# Vectors of one group that are compared at a time; a task holds two such blocks.
_BLOCK = 2048
_ROWS = 512


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random rotation, the same wherever it is computed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of the rotated unit vectors, packed in bytes, and their correction factors."""
    turned = vectors @ turn
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def upper_bounds(turned: np.ndarray, codes: np.ndarray, factors: np.ndarray, deviations: float) -> np.ndarray:
    """Highest cosine, within so many standard deviations, of each rotated vector with each coded one."""
    size = turned.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.sqrt(size)
    spread = np.sqrt(np.maximum(1 - factors ** 2, 0)) / factors / np.sqrt(max(size - 1, 1))
    return turned.astype(np.float32) @ signs.T / factors + deviations * spread


def linked_pairs(a: np.ndarray, b: np.ndarray, codes: np.ndarray, factors: np.ndarray, turn: np.ndarray, threshold: float,
                 deviations: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of pairs of unit vectors from ``a`` and the coded ``b`` with at least the threshold's cosine."""
    for start in range(0, len(a), _ROWS):
        rows = a[start:start + _ROWS]
        i, j = np.nonzero(upper_bounds(rows @ turn, codes, factors, deviations) >= threshold)
        for k in range(0, len(i), 1 << 16):
            x, y = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
            exact = np.einsum("nd,nd->n", rows[x], b[y]) >= threshold
            yield x[exact] + start, y[exact]


def smallest_linked(labels: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Per node the smallest label it reaches through the pairs."""
    while True:
        before = labels.copy()
        for i, j in pairs:
            low = np.minimum(labels[i], labels[j])
            np.minimum.at(labels, i, low)
            np.minimum.at(labels, j, low)
        if np.array_equal(labels, before):
            return labels


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, deviations: float = 5.0, id_col: str = "vec_id",
                    vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """Link vectors of one group whose cosine reaches the threshold, computed in double precision.

    Returns per row ``id``, ``n_links`` (other rows linked directly) and
    ``component_id`` (smallest id reachable through links).  Vectors that are
    NULL, empty, zero, or hold NULL or non-finite components link with nothing,
    nor do rows without a group or vectors of different lengths.  Equal
    vectors are compared once and counted as often as they occur.

    Within a group all pairs of blocks are compared, so the arithmetic grows
    with the square of a group; what leaves a task is one row per vector.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(group_col).alias("grp"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = F.col("grp").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    usable = rows.where(F.col("id").isNotNull() & F.coalesce(sound, F.lit(False)))
    distinct = written(usable.groupBy("grp", "vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")),
                       "vectors")

    group = ["grp", F.size("vector").alias("dims")]
    blocks = distinct.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("blocks"))
    placed = distinct.withColumn("dims", F.size("vector")).join(blocks, ["grp", "dims"]).withColumn(
        "own", F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
    sent = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "grp", "dims", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own",
        "first", "copies", "vector")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("first", kind="stable")
        unit = np.stack(frame["vector"].to_numpy())
        unit = unit / np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        turn = rotation(unit.shape[1])
        codes, factors = encode(unit, turn)
        copies, ids = frame["copies"].to_numpy(), frame["first"].to_numpy()
        same = frame["low"].iloc[0] == frame["high"].iloc[0]
        left = np.arange(len(frame)) if same else np.flatnonzero(frame["own"] == frame["low"])
        right = left if same else np.flatnonzero(frame["own"] == frame["high"])
        links, pairs = np.zeros(len(frame), np.int64), []
        for i, j in linked_pairs(unit[left], unit[right], codes[right], factors[right], turn, threshold, deviations):
            i, j = left[i], right[j]
            if same:
                i, j = i[i < j], j[i < j]
            links += np.bincount(i, copies[j], len(frame)).astype(np.int64) + np.bincount(j, copies[i], len(frame)).astype(np.int64)
            pairs.append((i.astype(np.int32), j.astype(np.int32)))
        found = links > 0
        reached = smallest_linked(np.arange(len(frame)), pairs)
        return pd.DataFrame({"first": ids[found], "links": links[found], "near": ids[reached[found]]})

    kind = rows.schema["id"].dataType.simpleString()
    found = written(sent.groupBy("grp", "dims", "low", "high").applyInPandas(compare, f"first {kind}, links long, near {kind}"),
                    "vectors")
    reach = connected_components(found, "first", "near")
    totals = found.groupBy("first").agg(F.sum("links").alias("links"))
    classes = distinct.join(totals, "first", "left").join(reach, F.col("first") == F.col("node"), "left").select(
        "grp", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    members = usable.join(classes, ["grp", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(F.col("id").isNull() | ~F.coalesce(sound, F.lit(False))).select(
        "id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return members.unionByName(alone)


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per vector: number of links, its group of near-duplicates, and whether it is the one to keep."""
    found = similar_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
