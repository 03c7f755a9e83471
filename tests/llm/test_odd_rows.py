"""Every operator gives one defined result for odd rows, empty tables and clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

from matchlens.llm import (byte_bpe, exact_dedup, language_id, line_quality, lm_scoring, mixing, pieces, ranked_search, simhash,
                           token_alignment, token_files, toxicity, vector_dedup)
from tests.llm.conftest import ODD_TEXTS

CLASHES = ["row", "id", "hash", "norm", "kept", "fp", "score", "copies", "steps", "label", "ids", "tokens",
           "block", "place", "rank", "query", "n"]


def read_back(docs, folder, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(docs, path, token_files.byte_tokenizer(folder))
    return token_files.read_token_files(docs.sparkSession, path)


def labelled(docs, name):
    return docs.withColumn(name, (F.col("doc_id") % 2).cast("int"))


OPERATORS = {
    "exact": lambda d, f, s: exact_dedup.exact_duplicates(d),
    "simhash": lambda d, f, s: simhash.near_duplicates(d),
    "pieces": lambda d, f, s: pieces.encode_documents(d, pieces.piece_model(f)),
    "token files": read_back,
    "byte-level BPE": lambda d, f, s: byte_bpe.encode_documents(d, byte_bpe.rank_file(f)),
    "token alignment": lambda d, f, s: token_alignment.align_documents(d, token_files.byte_tokenizer(f), pieces.piece_model(f)),
    "language": lambda d, f, s: language_id.identify_languages(d, language_id.train_language_model(d)),
    "likelihood": lambda d, f, s: lm_scoring.score_documents(d),
    "toxicity": lambda d, f, s: toxicity.score_toxicity(d, toxicity.train_toxicity(labelled(d, "toxic"))),
    "quality": lambda d, f, s: line_quality.score_quality(d, line_quality.train_quality(labelled(d, "quality"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_each_odd_row_has_a_result(make_docs, tokenizers, scratch_dir, name):
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "a") for i, t in enumerate(ODD_TEXTS)]
    docs = make_docs([*rows, rows[6], (None, None, None, None), (None, "same text here twice", "fr", "b")])
    for c in CLASHES:
        docs = docs.withColumn(c, F.lit("clash"))
    assert len(OPERATORS[name](docs, tokenizers, scratch_dir).collect()) == len(rows) + 3


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(make_docs, tokenizers, scratch_dir, name):
    assert OPERATORS[name](make_docs([]), tokenizers, scratch_dir).collect() == []


def test_mixing_odd_rows(make_docs):
    docs = make_docs([*ODD_TEXTS, (None, None, None, None)]).withColumn("copies", F.lit(1)).withColumn("row", F.lit(2))
    assert mixing.mix_sources(docs).select("row.*").columns == docs.columns
    assert mixing.mix_sources(docs).count() >= 0
    assert mixing.mix_sources(make_docs([])).collect() == []


def test_search_odd_rows(make_docs):
    """Rows without an id come after others of their score; repeated rows are ranked one by one."""
    docs = make_docs([(None, "same text", None, None), (4, "same text", "en", "a"), (4, "same text", "en", "a"), (5, None, "en", "a")])
    docs = docs.withColumn("id", F.lit("clash")).withColumn("rank", F.lit("clash")).withColumn("score", F.lit("clash"))
    queries = make_docs([(1, "Text?", None, None), (1, "Text?", None, None), (2, None, None, None)])
    found = ranked_search.search_documents(docs, queries, query_id_col="doc_id").orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["id"]) for r in found] == [(1, 1, 4), (1, 2, 4), (1, 3, None)]


def test_vectors_without_direction_link_with_nothing(spark):
    inf, nan = float("inf"), float("nan")
    vectors = [[1.0, 0.0], [2.0, 0.0], [1.0, 0.0], None, [], [0.0, 0.0], [None, 1.0], [inf, 1.0], [nan, 1.0], [1.0, 0.0, 0.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(20, [1.0, 0.0], None), (21, [1.0, 0.0], 2), (None, [1.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in vector_dedup.similar_vectors(table).collect()}
    assert len(found) == len(rows)
    assert [found[i] for i in range(3)] == [(2, 0)] * 3
    assert all(found[i] == (0, i) for i in found if i not in (0, 1, 2))
    assert vector_dedup.similar_vectors(table.limit(0)).collect() == []
