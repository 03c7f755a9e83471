"""Ranked lexical search: the documents that score highest for each text of a query set.

A term's impact on a document grows with its frequency there and falls with the
document's length.  Every partition of documents is searched on its own: each
posting list gets a sparse table of range maxima, so the highest impact of a
term within any interval of documents is two lookups.  Summed over a query's
terms they bound the scores of the interval.  The search takes the intervals
with the highest bounds first, splits each at its document of maximum impact,
and ends when no bound reaches the scores already found.  Results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.session import written

# ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates terms.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Postings searched together; their tables take about 100 bytes each.
_SHARD_POSTINGS = 1_000_000
# Intervals split at a time.
_STEP = 256


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A to Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document ``id``, ``n`` (all its terms) and the packed places and frequencies of the vocabulary's terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text").to_pylist():
                words = terms_of(text)
                known = np.fromiter(map(vocabulary.get, words, repeat(-1)), "<i4", len(words))
                term, n = np.unique(known[known >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(term.tobytes())
                counts.append(n.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                ["id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "id long, n long, terms binary, counts binary")


def _document_frequencies(postings: DataFrame, size: int) -> np.ndarray:
    """Number of documents that hold each term of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<i4"), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "df"])

    found = postings.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    frequencies = np.zeros(size, np.int64)
    for row in found.collect():  # one row per term of the queries at most
        frequencies[row["term"]] = row["df"]
    return frequencies


class Shard:
    """Posting lists of some documents, with a sparse table of range maxima over each."""

    def __init__(self, ids: np.ndarray, terms: list[bytes], impacts: np.ndarray, vocabulary: int):
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        term = np.frombuffer(b"".join(terms), "<i4").astype(np.int64)
        doc = np.repeat(place, [len(t) // 4 for t in terms])
        self.ids, self.width = ids[order], len(ids) + 1
        keys = term * self.width + doc
        order = np.argsort(keys)
        # The lists follow each other, each in order of document; a key holds the term and the document.
        self.keys, self.impact = keys[order], np.append(impacts[order], 0)
        self.start = np.searchsorted(self.keys, np.arange(vocabulary + 1) * self.width)
        # Row k holds the place of the highest impact among the 2**k postings from each place on.
        self.best = [np.arange(len(keys), dtype=np.int32)]
        while 1 << len(self.best) <= np.diff(self.start).max(initial=0):
            row, half = self.best[-1], 1 << len(self.best) - 1
            left, right = row[:-half], row[half:]
            self.best.append(np.append(np.where(self.impact[left] >= self.impact[right], left, right), row[-half:]))
        self.best = np.stack(self.best)

    def highest(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Place of the highest impact in each range of one list; of an impact of 0 where the range is empty."""
        level = np.frexp(np.maximum(b - a, 1).astype(np.float64))[1] - 1
        left, right = self.best[level, np.minimum(a, self.best.shape[1] - 1)], self.best[level, np.maximum(b - (1 << level), 0)]
        return np.where(b > a, np.where(self.impact[left] >= self.impact[right], left, right), len(self.impact) - 1)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, found: np.ndarray) -> np.ndarray:
        """The ``k`` best of ``found`` and this shard's documents, as rows of score and id, best first."""
        low, high = np.zeros(1, np.int64), np.full(1, len(self.ids))
        a, b = self.start[terms][None], self.start[terms + 1][None]
        top = self.highest(a, b)
        while True:
            parts = weights * self.impact[top]
            bound = parts.sum(axis=1)
            # An equal score counts only with a smaller id, and the first document of an interval has its smallest.
            worst, last = found[-1] if len(found) == k else (0, -1)
            open_ = np.flatnonzero((bound > worst) | (bound == worst) & (bound > 0) & (self.ids[np.minimum(low, len(self.ids) - 1)] < last))
            if not len(open_):
                return found
            if len(open_) > _STEP:
                open_ = open_[np.lexsort((low[open_], -bound[open_]))]
            now, later = open_[:_STEP], open_[_STEP:]
            heaviest = top[now, parts[now].argmax(axis=1)]
            doc = self.keys[heaviest] % self.width
            key = terms * self.width + doc[:, None]
            middle = np.searchsorted(self.keys, key)
            hit = np.take(self.keys, middle, mode="clip") == key
            hit &= middle < len(self.keys)
            scores = (weights * np.where(hit, self.impact[middle], 0)).sum(axis=1)
            found = np.concatenate([found, np.stack([scores, self.ids[doc]], axis=1)])
            found = found[np.lexsort((found[:, 1], -found[:, 0]))][:k]
            new_a, new_b = np.concatenate([a[now], middle + hit]), np.concatenate([middle, b[now]])
            low, high = np.concatenate([low[later], low[now], doc + 1]), np.concatenate([high[later], doc, high[now]])
            a, b = np.concatenate([a[later], new_a]), np.concatenate([b[later], new_b])
            top = np.concatenate([top[later], self.highest(new_a, new_b)])


def _search(postings: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], n_docs: int, n_terms: int,
            vocabulary: int, k: int) -> DataFrame:
    """The best documents of each partition for every query, as ``query, id, score``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros((0, 2), np.int64)] * len(queries)

        def take(rows: pa.Table) -> None:
            terms = rows.column("terms").to_pylist()
            counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), "<u4").astype(np.int64)
            length = 75 + 25 * rows.column("n").to_numpy() * n_docs // n_terms
            length = np.repeat(length, [len(t) // 4 for t in terms])
            shard = Shard(rows.column("id").to_numpy(), terms, 1_000_000_000 * counts // (1000 * counts + 12 * length), vocabulary)
            for i, (query, weights) in enumerate(queries):
                found[i] = shard.search(query, weights, k, found[i])

        waiting, size = [], 0
        for batch in batches:
            sizes = np.cumsum([len(t) // 4 for t in batch.column("terms").to_pylist()]) + size
            cuts = [0, *(np.flatnonzero(np.diff(sizes // _SHARD_POSTINGS)) + 1).tolist(), batch.num_rows]
            for i, j in zip(cuts, cuts[1:]):
                if i:
                    take(pa.Table.from_batches(waiting))
                    waiting = []
                waiting.append(batch.slice(i, j - i))
            size = int(sizes[-1]) % _SHARD_POSTINGS if len(sizes) else size
        if waiting:
            take(pa.Table.from_batches(waiting))
        rows = np.concatenate(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])), pa.array(rows[:, 1]), pa.array(rows[:, 0])],
            ["query", "id", "score"])

    return postings.where(F.length("terms") > 0).mapInArrow(search, "query long, id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                     query_id_col: str = "item_id", query_text_col: str = "text", queries_per_pass: int = 1000) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: ``query_id, rank, id, score``.

    Equal scores rank by ascending id.  Equal rows of ``queries`` count once;
    NULL and blank texts match nothing.  Rows that share a document id are
    ranked one by one, rows without an id after all others of their score.
    Queries are taken some ``queries_per_pass`` at a time, each pass over all
    documents, so any number of them runs in bounded memory.
    """
    spark, none = docs.sparkSession, (1 << 63) - 1
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(none)).alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("text")).distinct()
    schema = asked.select(F.monotonically_increasing_id().alias("query"), "query_id").schema
    passes, results = -(-asked.count() // queries_per_pass), None
    for i in range(passes):
        block = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(passes)) == i).collect()
        counted = [Counter(terms_of(q["text"])) for q in block]
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*counted)))}
        postings = written(_postings(rows, vocabulary), "postings")
        n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                  for df in _document_frequencies(postings, len(vocabulary)).tolist()]
        terms = [np.array([vocabulary[t] for t in c], np.int64) for c in counted]
        weights = [np.array([n * weight[vocabulary[t]] for t, n in c.items()], np.int64) for c in counted]
        found = _search(postings, list(zip(terms, weights)), n_docs, max(n_terms, 1), len(vocabulary), k)
        names = spark.createDataFrame([(i, q["query_id"]) for i, q in enumerate(block)], schema)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked = ranked.join(F.broadcast(names), "query").select(
            "query_id", "rank", F.nullif("id", F.lit(none)).alias("id"), "score")
        results = ranked if results is None else results.unionByName(ranked)
    if results is None:
        return spark.createDataFrame([], f"query_id {schema['query_id'].dataType.simpleString()}, rank int, id long, score long")
    return results


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each benchmark item, the 20 documents that hold most of its wording, best first."""
    found = search_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
