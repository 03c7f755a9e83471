"""Alignment of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Tokens that overlap belong together: every
token points to the overlapping token that reaches farthest to the right, and
repeated doubling of these pointers takes each token to the last one of its
group.  A group ends where tokens of both kinds end together, and these two are
a link.  Links are counted over the whole corpus, which shows which ids of one
vocabulary stand for which of the other.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.llm.byte_bpe import SPLIT_PATTERN, printed_bytes
from matchlens.llm.pieces import PieceEncoder, piece_model
from matchlens.llm.token_files import ByteEncoder, byte_tokenizer
from matchlens.session import written_in_buckets

# Texts aligned at a time.
_TEXTS = 256
# Words of the first tokenizer that a Python worker remembers, about 200 bytes each.
_TABLE_WORDS = 300_000


class RankedByteEncoder(ByteEncoder):
    """Encodes as the tokenizer file does without special tokens, from the ranks of its vocabulary, which is faster."""

    def __init__(self, tokenizer_file: str):
        import tiktoken

        super().__init__(tokenizer_file)
        byte, special = printed_bytes(), self.model.get_added_tokens_decoder()
        self.tokens = {t: i for t, i in self.model.get_vocab().items() if i not in special}
        if not set(byte) <= set(self.tokens):
            raise ValueError(f"{tokenizer_file} is not a byte-level vocabulary")
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in self.tokens.items()}
        self.ids = tiktoken.Encoding("ranked", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.model.encode_special_tokens = True
        probe = "It's  a naïve test,\n\n\twith 12.5 漢字 words… <|endoftext|>  "
        if self.ids(probe) != self.model.encode(probe, add_special_tokens=False).ids:
            raise ValueError(f"{tokenizer_file} splits or merges in another way than byte-level BPE")

    def _learn(self, words: list[str]) -> None:
        self.table.update((w, self.whole(" " + w)) for w in words)

    def whole(self, text: str) -> bytes:
        return array(self.width, self.ids(text)).tobytes()


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For every token of A, then of B, the place of the token of A that ends its group.

    ``ends_a`` and ``ends_b`` are the ascending byte offsets at which the tokens
    of two tokenizations of the same bytes end.
    """
    def reached(ends: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The last token of ``others`` that starts before each end."""
        return np.searchsorted(others, ends, side="left")

    own = np.arange(len(ends_a))
    over = reached(ends_a, ends_b)
    farthest = np.concatenate([np.where(ends_b[over] > ends_a, len(ends_a) + over, own), reached(ends_b, ends_a)])
    while True:
        doubled = farthest[farthest]
        if np.array_equal(doubled, farthest):
            return farthest
        farthest = doubled


class Aligner:
    """Encodes texts with both tokenizers and aligns their tokens."""

    def __init__(self, tokenizer_file: str, model_file: str):
        self.first, self.second = RankedByteEncoder(tokenizer_file), PieceEncoder(model_file)
        pieces = self.second.model
        # Each character of a token stands for one byte, so its joined tokens are the text, whatever it holds.
        tokens = self.first.tokens
        self.length_a = np.zeros(max(tokens.values()) + 1, np.int64)
        self.length_a[list(tokens.values())] = list(map(len, tokens))
        self.bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                        else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.vocab_size())]
        self.length_b = np.array([len(b) for b in self.bytes_b], np.int64)
        # Every id as text, followed by what can stand after it.
        self.printed = np.array([f"{i}{end}" for end in ",|;" for i in range(max(len(self.length_a), len(self.length_b)))], object)

    def align(self, texts: list[str]) -> tuple[list[int], list[int], list[int], list[str], np.ndarray]:
        """Per text: tokens of A, tokens of B, groups, the groups printed; and the links of all texts as pairs of ids."""
        spaced = [" " + t if t else "" for t in texts]
        ids_b = [np.frombuffer(i[4:-4], "<u4") for i in self.second.encode(texts)]
        same = [b"".join(map(self.bytes_b.__getitem__, i.tolist())) == t.encode() for i, t in zip(ids_b, spaced)]
        ids_b = [i if s else i[:0] for i, s in zip(ids_b, same)]
        ids_a = [np.frombuffer(i, self.first.width) for i in self.first.encode([t if s else "" for t, s in zip(spaced, same)])]
        if len(self.first.table) > _TABLE_WORDS:
            self.first.table.clear()
        n_a, n_b = [len(i) for i in ids_a], [len(i) for i in ids_b]
        a, b = np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b).astype(np.int64)
        if not len(a):
            return n_a, n_b, [0] * len(texts), [""] * len(texts), np.zeros((0, 2), np.int64)
        ends = group_ends(np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b]))
        of_a, of_b = ends[:len(a)], ends[len(a):]
        last_a = np.flatnonzero(of_a == np.arange(len(a)))
        last_b = np.searchsorted(of_b, last_a, side="right") - 1
        groups = np.diff(np.searchsorted(last_a, np.cumsum([0, *n_a])))

        # In print, the tokens of A in a group come before those of B.
        size = len(self.printed) // 3
        mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        mark_a[last_a], mark_b[last_b] = size, 2 * size
        texts_of = np.empty(len(a) + len(b), object)
        texts_of[np.arange(len(a)) + np.searchsorted(of_b, of_a)] = self.printed[a + mark_a]
        texts_of[np.arange(len(b)) + np.searchsorted(of_a, of_b, side="right")] = self.printed[b + mark_b]
        cuts = np.cumsum([0, *np.add(n_a, n_b)]).tolist()
        printed = ["".join(texts_of[i:j])[:-1] for i, j in zip(cuts, cuts[1:])]
        return n_a, n_b, groups.tolist(), printed, np.stack([a[last_a], b[last_b]], axis=1)


@cache
def aligner(tokenizer_file: str, model_file: str) -> Aligner:
    """The aligner of a Python worker; its tables of words serve all tasks the worker runs."""
    return Aligner(tokenizer_file, model_file)


def _aligned_blocks(rows: DataFrame, tokenizer_file: str, model_file: str, block_chars: int) -> DataFrame:
    """Rows of two kinds: aligned documents, and the distinct links of a block with their number (``place, a, b, n``).

    The ``links`` of a document are places in its block's list.
    """
    kind = rows.schema["id"].dataType.simpleString()
    schema = (f"block long, id {kind}, n_a long, n_b long, n_groups long, groups string, links binary, "
              "place int, a int, b int, n long")

    def cut(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, width = aligner(tokenizer_file, model_file).align, 1 << 32
        block, table, counts, chars = TaskContext.get().partitionId() << 32, {}, [], 0

        def batch(size: int, **columns) -> pa.RecordBatch:
            columns["block"] = np.full(size, block)
            return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type)
                                               for f in fields], schema=fields)

        def links() -> pa.RecordBatch:
            pairs, n = np.fromiter(table, np.int64, len(table)), np.zeros(len(table), np.int64)
            for places, times in counts:
                n[places] += times
            return batch(len(n), place=np.arange(len(n)), a=pairs // width, b=pairs % width, n=n)

        for frame in frames:
            fields = pa.schema([("block", pa.int64()), ("id", frame.schema.field("id").type), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups")),
                                ("groups", pa.string()), ("links", pa.binary()), *((c, pa.int32()) for c in ("place", "a", "b")),
                                ("n", pa.int64())])
            for start in range(0, frame.num_rows, _TEXTS):
                part = frame.slice(start, _TEXTS)
                texts = [t or "" for t in part.column("text").to_pylist()]
                n_a, n_b, n_groups, groups, found = align(texts)
                pairs, inverse, times = np.unique(found[:, 0] * width + found[:, 1], return_inverse=True, return_counts=True)
                places = np.array([table.setdefault(p, len(table)) for p in pairs.tolist()], "<u4")
                counts.append((places, times))
                ends = np.cumsum([0, *n_groups]).tolist()
                packed = places[inverse]
                yield batch(len(groups), id=part.column("id"), n_a=n_a, n_b=n_b, n_groups=n_groups,
                            groups=groups, links=[packed[i:j].tobytes() for i, j in zip(ends, ends[1:])])
                chars += sum(map(len, texts))
                if chars > block_chars:
                    yield links()
                    block, table, counts, chars = block + 1, {}, [], 0
        if table:
            yield links()

    return rows.mapInArrow(cut, schema)


def link_counts(links: DataFrame) -> DataFrame:
    """Sum ``n`` of links ``a, b``: their ``count``, and whether it is the highest of their ``b``, ties included."""
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # An id of B is linked with no more ids than the vocabulary of A has.
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def align_documents(docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                    block_chars: int = 4_000_000) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) on whole texts.

    Both read a text with a space before it.  Returns per row ``id``, ``n_a``,
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links that are the most
    frequent of their id of B in the corpus), ``count_sum`` (the corpus counts of
    the links, summed) and ``groups`` (``a1,a2|b1;a3|b2,b3``: ids in order).
    Texts that are NULL, empty or changed by B's normalisation have no tokens:
    zeros and an empty string.  Strings of special tokens are ordinary text.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = written_in_buckets(_aligned_blocks(rows, tokenizer_file, model_file, block_chars), "token-alignment", "block")
    links = blocks.where("place IS NOT NULL").select("block", "place", "a", "b", "n")
    counted = links.join(link_counts(links), ["a", "b"]).select(
        F.col("block").alias("of_block"), "place", "count", "best")

    def total(key: tuple, texts: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found.column("place").to_numpy())
        values = np.stack([found.column("count").to_numpy()[order], found.column("best").to_numpy()[order]]).astype(np.int64)
        packed = texts.column("links").to_pylist()
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)])
        sums = np.cumsum(np.pad(values[:, np.frombuffer(b"".join(packed), "<u4")], ((0, 0), (1, 0))), axis=1)
        count, best = np.diff(sums[:, ends], axis=1)
        columns = {"id": texts.column("id"), **{c: texts.column(c) for c in ("n_a", "n_b", "n_groups")},
                   "n_links": np.diff(ends), "n_best": best, "count_sum": count, "groups": texts.column("groups")}
        return pa.table(columns)

    texts = blocks.where("links IS NOT NULL").select("block", "id", "n_a", "n_b", "n_groups", "groups", "links")
    kind = rows.schema["id"].dataType.simpleString()
    return texts.groupBy("block").cogroup(counted.groupBy("of_block")).applyInArrow(
        total, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def aligned_documents(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None,
                      model_file: str | None = None) -> DataFrame:
    """Per document: sizes of the alignment, how common its links are in the corpus, and a digest of its groups."""
    aligned = align_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), tokenizer_file or byte_tokenizer(),
                              model_file or piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return aligned.select(F.col("id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          digest.alias("groups_sha256"))
