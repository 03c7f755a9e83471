"""SentencePiece encoding and decoding of whole texts.

No piece of the model reaches from one word into the white-space marker of the
next, so a text's ids are those of its marked words in a row.  Each task keeps a
table of the marked words it has met, segments each new one once, and puts the
ids together by position.  Models with pieces across markers are refused.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MARK = "▁"
# Marked words a task remembers, about 200 bytes each; past this it starts a new table.
_TABLE_WORDS = 250_000
# Characters of text encoded at a time.
_BATCH_CHARS = 2_000_000


class PieceEncoder:
    """Encodes texts exactly as the model's own ``encode`` does, with begin and end ids."""

    def __init__(self, model_file: str):
        import sentencepiece

        with open(model_file, "rb") as f:
            self.model = sentencepiece.SentencePieceProcessor(model_proto=f.read())
        if any(re.search(f"[^{_MARK}]{_MARK}", self.model.id_to_piece(i)) for i in range(self.model.vocab_size())):
            raise ValueError(f"{model_file} has pieces that reach across white-space markers")
        if self.model.encode("a  b ") != self.model.encode(f"a{_MARK}{_MARK}b{_MARK}"):
            raise ValueError(f"{model_file} changes white space before it segments")
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        # A marker at the end of a text stands alone.
        self.bare = {"": np.array([self.model.piece_to_id(_MARK)], "<u4").tobytes()}
        self.table = dict(self.bare)

    @staticmethod
    def marked_words(text: str) -> list[str]:
        """Split before each run of markers; a word is given without its first marker."""
        text = text.replace(_MARK, " ")
        if "  " not in text and text[-1:] != " " and text[:1] != " ":
            return text.split(" ") if text else []
        return [w[1:] for w in re.findall(" +[^ ]*", " " + text)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        words = [self.marked_words(t) for t in texts]
        if len(self.table) > _TABLE_WORDS:
            self.table = dict(self.bare)
        new = list(set().union(*words).difference(self.table))
        self.table.update(zip(new, (np.array(ids, "<u4").tobytes() for ids in self.model.encode(new, num_threads=1))))
        return [b"".join([self.begin, *map(self.table.__getitem__, w), self.end]) for w in words]

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


def batches(texts: pd.Series, chars: int = _BATCH_CHARS) -> Iterator[slice]:
    """Slices of a series that hold about ``chars`` characters each, one row at least."""
    ends = np.cumsum([len(t) if t else 0 for t in texts]) // chars
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]) if a < b)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts and decode them again.

    Returns per row ``id``, ``ids`` (begin id, pieces, end id as packed
    little-endian unsigned 32-bit integers), ``n_tokens`` (all ids) and
    ``decoded`` (the text that the ids stand for).  A NULL text counts as
    empty: begin and end ids only.  ``model_file`` must be readable on every
    executor.
    """
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model_file)
        for frame in frames:
            for part in batches(frame["text"]):
                ids = encoder.encode([t or "" for t in frame["text"].iloc[part]])
                yield pd.DataFrame({"id": frame["id"].iloc[part].array, "ids": ids,
                                    "n_tokens": [len(i) // 4 for i in ids], "decoded": [encoder.decode(i) for i in ids]})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(encode, f"id {kind}, ids binary, n_tokens long, decoded string")


def piece_model(folder: str | None = None) -> str:
    """The SentencePiece model in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Per document: number of ids, and digests of the packed ids and of the decoded text."""
    encoded = encode_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), model_file or piece_model())
    return encoded.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
