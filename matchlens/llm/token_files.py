"""Token ids of a corpus in compact files.

Ids are replaced by their frequency rank, so common tokens need one byte.  Ranks
are written in as few whole bytes as they need; the lengths go apart, four to a
control byte, so a reader finds all positions by table lookup and no loop over
ids.  Files are Parquet tables in ascending order of document, which any file
system holds and Spark commits as a whole.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.byte_bpe import SPLIT_PATTERN, id_width, printed_bytes
from matchlens.llm.pieces import batches
from matchlens.session import new_run_dir, written

#: Bytes used by each of the four ranks that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
# Words a Python worker remembers, about 200 bytes each; past this it starts a new table.
_TABLE_WORDS = 1_400_000
# Parts of words, such as punctuation, whose ids it keeps at hand.
_PARTS = 1 << 16
# Signs that often follow a word; a run of them is one part.
_SIGNS = ".,;:!?)"


def pack(values: np.ndarray, sizes: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control and data bytes of runs of unsigned 32-bit values.

    ``sizes`` are the lengths of the runs; the last group of a run is filled up with zeros.
    """
    groups = -(-sizes // 4)
    padded = np.zeros(4 * groups.sum(), "<u4")
    padded[np.arange(len(values)) + np.repeat(4 * np.cumsum(groups) - 4 * groups - np.cumsum(sizes) + sizes, sizes)] = values
    extra = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes()
    data = padded.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]].tobytes()
    ends = np.cumsum(groups)
    bytes_before = np.concatenate([[0], np.cumsum(extra, dtype=np.int64)])[4 * ends] + 4 * ends
    cuts, parts = [0, *ends.tolist()], [0, *bytes_before.tolist()]
    return ([control[i:j] for i, j in zip(cuts, cuts[1:])], [data[i:j] for i, j in zip(parts, parts[1:])])


def unpack(control: bytes, data: bytes) -> np.ndarray:
    """All values, filling zeros included, that ``pack`` wrote; packed runs may follow each other."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()
    starts = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = raw[starts].astype("<u4")
    for i in (1, 2, 3):
        longer = np.flatnonzero(lengths > i)
        values[longer] |= raw[starts[longer] + i].astype("<u4") << np.uint32(8 * i)
    return values


class ByteEncoder:
    """Encodes texts exactly as the tokenizer file's own ``encode`` does, special tokens included.

    The tokenizer never joins a word with the space before the next word, so
    each distinct word is encoded once.  Texts with other white space before a
    space are encoded whole.

    A byte-level tokenizer spends most of its time on splitting, so words are
    split here and only the parts go to its model.
    """

    def __init__(self, tokenizer_file: str):
        import regex
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(tokenizer_file, encoding="utf-8") as f:
            text = f.read()
        self.model = Tokenizer.from_str(text)
        self.width = id_width(self.model.get_vocab_size())
        self.table: dict[str, bytes] = {}
        settings = json.loads(text)
        splitter = settings["pre_tokenizer"] or {}
        self.byte_level = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                           and not settings["normalizer"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in settings["added_tokens"]) or "(?!)").search
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.merge, self.printed = self.model.model.tokenize, "".join(sorted(printed_bytes(), key=printed_bytes().get))
        self.part = lru_cache(_PARTS)(self._part)

    def _splits_alike(self, word: str) -> bool:
        """Whether the split pattern surely cuts a word as the tokenizer does.

        Not with special tokens, nor with characters that Unicode may have
        assigned since: libraries differ in whether these are letters.
        """
        return self.byte_level and (word.isascii() or word.replace("\n", "").isprintable()) and not self.special(word)

    def _part(self, part: str) -> bytes:
        """Packed ids of one part of the split pattern."""
        printed, _ = codecs.charmap_decode(part.encode(), "strict", self.printed)
        return array(self.width, [t.id for t in self.merge(printed)]).tobytes()

    def _word(self, word: str) -> bytes:
        """Packed ids of a word with the space before it."""
        if not self._splits_alike(word):
            return self.whole(" " + word)
        letters = word.rstrip(_SIGNS)
        if not letters.isalpha():
            return b"".join(map(self.part, self.split(" " + word)))
        ids = self.table.get(letters) or self._part(" " + letters)
        return ids if len(letters) == len(word) else ids + self.part(word[len(letters):])

    def _learn(self, words: list[str]) -> None:
        """Encode new words; shorter ones first, as a word with a sign behind it builds on the bare one."""
        for word in sorted(words, key=len):
            self.table[word] = self._word(word)

    def whole(self, text: str) -> bytes:
        return array(self.width, self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        words = [None if re.search(r"\s ", t) else t.split(" ") for t in texts]
        if len(self.table) > _TABLE_WORDS:
            self.table = {}
        self._learn(list(set().union(*(w[1:] for w in words if w)).difference(self.table)))
        return [self.whole(t) if w is None else b"".join([self.whole(w[0]), *map(self.table.__getitem__, w[1:])])
                for t, w in zip(texts, words)]


@cache
def byte_encoder(tokenizer_file: str) -> ByteEncoder:
    """The encoder of a Python worker; its table serves all tasks the worker runs."""
    return ByteEncoder(tokenizer_file)


def encode_ids(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Per row ``id``, ``width`` (type code of the ids) and ``ids``: those of the whole text, packed, then ``end_id``."""
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_encoder(tokenizer_file)
        end = array(encoder.width, [end_id]).tobytes()
        for frame in frames:
            for part in batches(frame["text"]):
                ids = encoder.encode([t or "" for t in frame["text"].iloc[part]])
                yield pd.DataFrame({"id": frame["id"].iloc[part].array, "width": encoder.width, "ids": [i + end for i in ids]})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(encode, "id long, width string, ids binary")


def joined_ids(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch of encoded rows in a row, and the number of ids of each."""
    kind = np.dtype(frame["width"].iloc[0])
    return np.frombuffer(b"".join(frame["ids"]), kind), np.array([len(i) // kind.itemsize for i in frame["ids"]], np.int64)


def frequency_order(encoded: DataFrame) -> np.ndarray:
    """All ids in use, most frequent first (ties: smallest id).  Their number is bounded by the vocabulary."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for frame in frames:
            if len(frame):
                part = np.bincount(joined_ids(frame)[0], minlength=len(total))
                part[:len(total)] += total
                total = part
        used = np.flatnonzero(total)
        yield pd.DataFrame({"token": used, "n": total[used]})

    counts = encoded.select("width", "ids").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return np.array([r["token"] for r in counts.orderBy(F.desc("n"), "token").collect()], np.int64)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode whole texts and write their ids to a new folder in ascending order of document.

    ``path/ranks`` lists the ids by frequency; ``path/tokens`` has per document
    ``id``, ``shard`` and ``first`` (ids before it in its shard), ``n_tokens``,
    and the ``control`` and ``data`` bytes.  NULL texts count as empty and hold
    the end id only; NULL ids come first; rows that share an id stand next to
    each other.
    """
    spark = docs.sparkSession
    encoded = written(encode_ids(docs, tokenizer_file, end_id, id_col, text_col), "token-ids")
    order = frequency_order(encoded)
    ranks = np.zeros(order.max(initial=0) + 1, "<u4")
    ranks[order] = np.arange(len(order))

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, first = TaskContext.get().partitionId(), 0
        for frame in frames:
            if frame.empty:
                continue
            ids, sizes = joined_ids(frame)
            control, data = pack(ranks[ids], sizes)
            yield pd.DataFrame({"id": frame["id"].array, "shard": shard, "first": first + np.cumsum(sizes) - sizes,
                                "n_tokens": sizes, "control": control, "data": data})
            first += int(sizes.sum())

    ranged = encoded.repartitionByRange("id").sortWithinPartitions("id")
    ranged.mapInPandas(code, "id long, shard int, first long, n_tokens long, control binary, data binary").write.option(
        "compression", "zstd").parquet(f"{path}/tokens")
    spark.createDataFrame(pd.DataFrame({"rank": np.arange(len(order)), "token": order}),
                          "rank long, token long").coalesce(1).write.parquet(f"{path}/ranks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document: ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (packed as encoded)."""
    order = np.array([r["token"] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if frame.empty:
                continue
            values = order[unpack(b"".join(frame["control"]), b"".join(frame["data"]))]
            begins = np.cumsum([0, *(4 * len(c) for c in frame["control"])])
            frame["ids"] = [values[b:b + n].tobytes() for b, n in zip(begins, frame["n_tokens"])]
            yield frame[["id", "shard", "first", "n_tokens", "ids"]]

    tokens = spark.read.parquet(f"{path}/tokens")
    sizes = sorted((r["shard"], r["n"]) for r in tokens.groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect())
    starts = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    # One short row per written partition.
    offsets = spark.createDataFrame([(s, o) for (s, _), o in zip(sizes, starts)], "shard int, offset long")
    return (tokens.mapInPandas(decode, "id long, shard int, first long, n_tokens long, ids binary")
            .join(F.broadcast(offsets), "shard")
            .select("id", (F.col("offset") + F.col("first")).alias("start"), "n_tokens", "ids"))


def byte_tokenizer(folder: str | None = None) -> str:
    """The byte-level tokenizer in a folder of tokenizers, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_file_report(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and return place, length and checksum per document."""
    path = new_run_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{base_dir}/documents.parquet"), path, tokenizer_file or byte_tokenizer())
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
