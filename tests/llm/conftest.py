import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                          T.StructField("lang", T.StringType()), T.StructField("source", T.StringType())])


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, or from (doc_id, text, lang, source) tuples."""
    def make(rows):
        full = [r if isinstance(r, tuple) else (i, r, "en", "a") for i, r in enumerate(rows)]
        return spark.createDataFrame(full, DOCUMENTS)

    return make


#: Texts made up for the tests: missing, blank, very long, repeated, and in several scripts.
ODD_TEXTS = [None, "", " ", "\t\n", "word " * 30_000, "x" * 60_000, "same text here twice", "same text here twice",
             "ünïcödé 😀 漢字 ▁mark▁ <s> <|endoftext|>", "a  b   c ", " lead", "tab\t space \n line", "123 456", "né à"]
