"""Exact, SimHash and vector duplicates against plain comparisons of all rows."""

import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from matchlens.llm import exact_dedup, simhash, vector_dedup


def components(ids, linked):
    """Smallest id reachable from each, by search over all pairs."""
    reach = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(reach[a], reach[b])
            changed |= reach[a] != low or reach[b] != low
            reach[a] = reach[b] = low
    return reach


@pytest.mark.parametrize("large_rows", [100, 2])
def test_exact_duplicates(make_docs, monkeypatch, large_rows):
    monkeypatch.setattr(exact_dedup, "_LARGE_ROWS", large_rows)
    texts = [None, "", " ", "\n\t ", "a b", "a\n\nb", "a  b", " a b", "A b", "a\x0bb", "a b", "long " * 5000, "long " * 5000]
    texts += ["copy"] * 40 + [f"{'shared start ' * 5}{i % 7}" for i in range(30)]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    found = exact_dedup.exact_duplicates(make_docs(texts)).select("row.doc_id", "norm", "keep_id", "group_size", "kept").collect()
    assert len(found) == len(texts)
    for r in found:
        own = groups[r["norm"]]
        assert r["doc_id"] in own and (r["keep_id"], r["group_size"], r["kept"]) == (own[0], len(own), r["doc_id"] == own[0])


@pytest.mark.parametrize("large_rows", [100, 2])
def test_one_row_stays_where_ids_repeat(make_docs, monkeypatch, large_rows):
    monkeypatch.setattr(exact_dedup, "_LARGE_ROWS", large_rows)
    docs = make_docs([(1, "t", "en", "a")] * 5 + [(None, "t", "en", "a"), (None, "u", "en", "a")])
    assert sorted(r["text"] for r in exact_dedup.drop_exact_duplicates(docs).collect()) == ["t", "u"]


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, " ", "One", "one TWO", "É a b É a b", "a b c d", "The cat sat " * 9000, "a b c d e f g"])
def test_fingerprint(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("paired", [64, 3, 1])
def test_fingerprint_links_connect_all_pairs_within_two_bits(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "_PAIRED", paired)
    random = np.random.default_rng(4)
    values = [int(v) for v in random.integers(-2 ** 63, 2 ** 63, 40)]
    for v in values[:25]:
        for _ in range(6):
            for bit in random.choice(64, random.integers(1, 4), replace=False):
                v ^= (1 << int(bit)) if bit < 63 else -(1 << 63)
            values.append(v)
    values = sorted(set(values))
    near = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in values], "fp long")).collect()
    assert components(values, near) == components(values, [(r["a"], r["b"]) for r in links])


def test_near_duplicates_keep_one_document(make_docs):
    base = [f"w{i}" for i in range(4000)]
    texts = [" ".join(base), " ".join(base[:-1] + ["changed"]), "something else entirely, for once", None, ""]
    groups = {r["id"]: r["component_id"] for r in simhash.near_duplicates(make_docs(texts)).collect()}
    assert groups == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3}
    kept = simhash.drop_near_duplicates(make_docs(texts))
    assert kept.columns == ["doc_id", "text", "lang", "source"] and sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]


@pytest.mark.parametrize("block", [2048, 16])
def test_vectors_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "_BLOCK", block)
    random = np.random.default_rng(2)
    centres = random.standard_normal((30, 24))
    vectors = centres[random.integers(0, 30, 150)] + random.standard_normal((150, 24)) * random.choice([0, .1, .25, .4], (150, 1))
    vectors = vectors.astype(np.float32)
    labels = random.integers(0, 2, 150)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(150, dtype=bool)
    reach = components(range(150), list(zip(*np.nonzero(linked))))
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.similar_vectors(table).collect()}
    assert found == {i: (int(linked[i].sum()), reach[i]) for i in range(150)}
