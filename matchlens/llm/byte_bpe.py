"""Byte-level BPE: every distinct word of a corpus is encoded once.

Texts are cut into pre-tokens ("words") by the tokenizer's split pattern.
Documents stand in blocks; in a block each distinct word is listed once, and a
document is the list of its words' places in the block's table.  The words of
all blocks are shuffled by checksum, so that equal ones meet and are encoded once,
and their ids go back to the blocks, where documents are put together by place.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.session import written_in_buckets

#: Split pattern of the byte-level vocabularies: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts that are Python strings at a time.
_TEXTS = 256
# Stands between words; no byte of a UTF-8 text.
_BREAK = b"\xff"


def id_width(vocabulary: int) -> str:
    """Type code of the narrowest array that holds the ids between encoding and coding."""
    return "H" if vocabulary <= 1 << 16 else "I"


def printed_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other 68 bytes in
    turn for the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: a token in base64 and its id on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@cache
def word_encoder(ranks_file: str, pattern: str):
    import tiktoken

    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=pattern, mergeable_ranks=read_ranks(ranks_file),
                             special_tokens={})


@cache
def token_bytes(ranks_file: str) -> dict[int, bytes]:
    """The bytes of every id; as large as the vocabulary."""
    return {rank: token for token, rank in read_ranks(ranks_file).items()}


def end_mark(ranks_file: str) -> tuple[str, int]:
    """An unused id that ends a word, and the type code of the narrowest array that holds it and all others."""
    end = max(token_bytes(ranks_file)) + 1
    return id_width(end + 1), end


class WordTable:
    """The distinct words of one block and their places in it."""

    def __init__(self, pattern: str):
        import regex

        self.split = regex.compile(pattern).findall
        self.words: dict[str, int] = {}
        self.chunks: dict[str, bytes] = {}

    def _places(self, words: list[str]) -> bytes:
        table = self.words
        return array("I", [table.setdefault(w, len(table)) for w in words]).tobytes()

    def add(self, text: str) -> bytes:
        """Places of a text's words as unsigned 32-bit integers.

        No word of the split pattern reaches past a space that follows a
        letter, digit or sign, so the chunks between such spaces are split once
        each; texts with white space before a space are split whole.
        """
        if re.search(r"\s ", text):
            return self._places(self.split(text))
        first, *rest = text.split(" ")
        for chunk in set(rest).difference(self.chunks):
            self.chunks[chunk] = self._places([" " + chunk] if chunk.isalpha() else self.split(" " + chunk))
        return b"".join([self._places(self.split(first)), *map(self.chunks.__getitem__, rest)])


def _blocks(rows: DataFrame, pattern: str, parts: int, block_chars: int) -> DataFrame:
    """Rows of two kinds: documents (``block, id, places``) and words of a block (``block, part, first, words``).

    A block's distinct words are dealt to ``parts`` by a checksum, so that equal
    words of all blocks share a part; ``first`` is the place of a part's first word.
    """
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"block long, id {kind}, places binary, part int, first int, words binary"

    def close(block: int, table: WordTable, ids: list[pa.Array], places: list[bytes]) -> Iterator[pa.RecordBatch]:
        words = [w.encode() for w in table.words]
        part = np.fromiter((crc32(w) % parts for w in words), np.int32, len(words))
        order = np.argsort(part, kind="stable")
        place = np.empty(len(words), "<u4")
        place[order] = np.arange(len(words))
        used, first = np.unique(part[order], return_index=True)
        packs = [_BREAK.join(map(words.__getitem__, order[i:j].tolist())) for i, j in zip(first, [*first[1:], len(words)])]
        ids = pa.chunked_array(ids).combine_chunks()
        for n, columns in ((len(ids), {"id": ids, "places": [place[np.frombuffer(p, "<u4")].tobytes() for p in places]}),
                           (len(packs), {"part": used, "first": first, "words": packs})):
            types = pa.schema([("block", pa.int64()), ("id", ids.type), ("places", pa.binary()), ("part", pa.int32()),
                               ("first", pa.int32()), ("words", pa.binary())])
            columns["block"] = np.full(n, block)
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type)
                                              for f in types], schema=types)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, table, ids, places, chars = TaskContext.get().partitionId() << 32, WordTable(pattern), [], [], 0
        for batch in batches:
            start = 0
            texts = (t for i in range(0, batch.num_rows, _TEXTS) for t in batch.column("text").slice(i, _TEXTS).to_pylist())
            for row, text in enumerate(texts, 1):
                places.append(table.add(text or ""))
                chars += len(text or "")
                if chars > block_chars or row == batch.num_rows:
                    ids.append(batch.column("id")[start:row])
                    start = row
                if chars > block_chars:
                    yield from close(block, table, ids, places)
                    block, table, ids, places, chars = block + 1, WordTable(pattern), [], [], 0
        if places:
            yield from close(block, table, ids, places)

    return rows.mapInArrow(cut, schema)


def _encode_words(packs: DataFrame, ranks_file: str, pattern: str) -> DataFrame:
    """Ids of each pack's words, an end mark after every word; equal words meet in one part and are encoded once."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (width, end) = word_encoder(ranks_file, pattern), end_mark(ranks_file)
        part, table = None, {}
        for batch in batches:
            ids = []
            for now, pack in zip(batch.column("part").to_pylist(), batch.column("words").to_pylist()):
                if now != part:
                    part, table = now, {}
                words = pack.split(_BREAK)
                for word in set(words).difference(table):
                    table[word] = array(width, [*encoder.encode_ordinary(word.decode()), end]).tobytes()
                ids.append(b"".join(map(table.__getitem__, words)))
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("first"), pa.array(ids, pa.binary())],
                                             ["block", "first", "ids"])

    return packs.repartition("part").sortWithinPartitions("part").mapInArrow(encode, "block long, first int, ids binary")


def encode_documents(docs: DataFrame, ranks_file: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id",
                     text_col: str = "text", block_chars: int = 8_000_000) -> DataFrame:
    """Encode whole texts: ``id`` and ``ids`` (packed little-endian unsigned 32-bit integers) per row.

    Strings of special tokens in a text are ordinary text.  A NULL text counts
    as empty and has no ids; repeated ids and rows are encoded one by one.
    ``ranks_file`` must be readable on every executor.  A block of documents ends
    at ``block_chars`` characters, which bounds the memory of a task.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = written_in_buckets(_blocks(rows, pattern, parts, block_chars), "byte-bpe", "block")
    words = _encode_words(blocks.where("words IS NOT NULL").select("block", "part", "first", "words"), ranks_file, pattern)

    def put_together(key: tuple, texts: pa.Table, packs: pa.Table) -> pa.Table:
        width, end = end_mark(ranks_file)
        flat = np.frombuffer(b"".join(packs.sort_by("first").column("ids").to_pylist()), width)
        ends = np.flatnonzero(flat == end)
        size = np.diff(ends, prepend=-1) - 1
        flat, start = flat.astype("<u4"), ends - size
        ids = []
        for places in texts.column("places").to_pylist():
            words = np.frombuffer(places, "<u4")
            n = size[words]
            ids.append(flat[np.repeat(start[words] - np.cumsum(n) + n, n) + np.arange(n.sum())].tobytes())
        return pa.table([texts.column("id"), pa.array(ids, pa.binary())], ["id", "ids"])

    texts = blocks.where("places IS NOT NULL").select("block", "id", "places")
    kind = rows.schema["id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(put_together, f"id {kind}, ids binary")


def decode_ids(ids: str, ranks_file: str):
    """The bytes that a column of packed ids stands for, joined from the table of token bytes."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = token_bytes(ranks_file).__getitem__
        for batch in batches:
            yield pd.Series([b"".join(map(table, np.frombuffer(i, "<u4").tolist())) for i in batch], dtype=object)

    return decode(ids)


def rank_file(folder: str | None = None) -> str:
    """The byte-level ranks in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(spark: SparkSession, base_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Per document: number of ids, and digests of the packed ids and of the bytes they decode to."""
    ranks_file = ranks_file or rank_file()
    encoded = encode_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), ranks_file)
    return encoded.select(F.col("id").alias("doc_id"), (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decode_ids("ids", ranks_file), 256).alias("decoded_sha256"))
