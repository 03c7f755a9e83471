"""Ranked search against scores computed for every document and query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from matchlens.llm import ranked_search
from tests.llm.conftest import ODD_TEXTS

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranking(docs, query, k):
    """Every document scored from the definition."""
    counts = [(i, Counter(words(t))) for i, t in docs]
    n_docs = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    scores = []
    for i, c in counts:
        score, n = 0, sum(c.values())
        for t in words(query):
            df = sum(1 for _, other in counts if t in other)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * (75 + 25 * n * n_docs // length))) if c[t] else 0
        if score:
            scores.append((-score, i))
    return [(i, -s) for s, i in sorted(scores)[:k]]


@pytest.fixture()
def texts():
    """Made-up documents with common and rare words, copies and odd rows."""
    draw = random.Random(3)
    names = [f"w{i}" for i in range(40)] + ["É", "naïve", "Zeta"]
    made = [" ".join(draw.choices(names, [1 / (i + 1) for i in range(43)], k=draw.randrange(1, 40))) for _ in range(150)]
    return [*made, *[made[0]] * 30, *made[:20], *ODD_TEXTS, "same TEXT here, twice!"]


def test_results_equal_scores_of_all_documents(spark, make_docs, texts):
    queries = ["w1 w2 w3 w30", "w0", "w0 w0 w5 zeta É", "é", "same text here twice", "no such term", "", None, texts[0], "x" * 60_000]
    asked = spark.createDataFrame([*enumerate(queries), (0, queries[0])], "item_id long, text string")
    found = ranked_search.search_documents(make_docs(texts), asked, k=7, queries_per_pass=4)
    got = {}
    for r in found.collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    for i, query in enumerate(queries):
        want = ranking(list(enumerate(texts)), query, 7)
        assert sorted(got.get(i, [])) == [(rank, *row) for rank, row in enumerate(want, 1)], query


def test_search_over_several_shards_carries_results_on():
    draw = np.random.default_rng(5)
    terms, docs = 12, 900
    held = draw.random((docs, terms)) < np.linspace(0.02, 0.9, terms)
    impact = draw.integers(1, 6, (docs, terms)) * held
    ids, weights = draw.permutation(docs), np.arange(terms, 0, -1)
    found = np.zeros((0, 2), np.int64)
    for part in np.array_split(np.arange(docs), 7):
        lists = [np.flatnonzero(held[d]).astype("<i4").tobytes() for d in part]
        shard = ranked_search.Shard(ids[part], lists, impact[part][held[part]], terms)
        found = shard.search(np.arange(terms), weights, 25, found)
    scores = impact @ weights
    want = sorted(zip((-scores).tolist(), ids.tolist()))[:25]
    assert found.tolist() == [[-s, i] for s, i in want]


def test_empty_tables(spark, make_docs):
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search_documents(make_docs([]), asked).collect() == []
    assert ranked_search.search_documents(make_docs(["a b"]), asked.limit(0)).collect() == []
