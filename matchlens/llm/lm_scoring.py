"""Document scores from a masked language model.

A small network predicts each token from the tokens on both sides of it.  Tokens
are the frequent words of the corpus and classes of rarer words with like
endings.  A word's probability is that of its token, times the word's share of
all uses of that token in the corpus.  The sum of the log-probabilities of a
document's words, each predicted as if it were masked, is the document's
pseudo-likelihood.  Every partition trains a copy of the network on its own
documents; the copies are averaged, and training goes on from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.pieces import batches
from matchlens.session import written

_TOKENS = 128
_ENDINGS = 32
_REACH = 2
_HIDDEN = 24
_BATCH = 1024
_SCORED = 16_384
# A chunk of documents ends when it has so many distinct words, or so many words in all.
_CHUNK_VOCABULARY = 400_000
_CHUNK_WORDS = 4_000_000
_PIECE = 1 << 20
_SHAPES = ((2 * _REACH, _TOKENS, _HIDDEN), (_HIDDEN,), (_HIDDEN, _TOKENS), (_TOKENS,))


class Vocabulary(dict):
    """Word to its place in the order of first use."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


def number_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts as places in the vocabulary of their chunk, and the vocabularies.

    A document has ``chunk, id, places`` (packed unsigned 32-bit integers; NULL
    texts have none).  A word of a chunk has ``chunk, place, word, uses``.
    """
    def number(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, words, uses = TaskContext.get().partitionId() << 32, Vocabulary(), np.zeros(0, np.int64)

        def vocabulary() -> pd.DataFrame:
            return pd.DataFrame({"chunk": chunk, "id": None, "places": None, "place": np.arange(len(words)),
                                 "word": pd.Series(list(words), dtype=object), "uses": uses})

        for frame in frames:
            for part in batches(frame["text"]):
                places = [np.fromiter(map(words.__getitem__, (t or "").lower().split()), "<u4") for t in frame["text"].iloc[part]]
                grown = np.bincount(np.concatenate(places), minlength=len(words))
                grown[:len(uses)] += uses
                uses = grown
                yield pd.DataFrame({"chunk": chunk, "id": frame["id"].iloc[part].array, "places": [p.tobytes() for p in places],
                                    "place": None, "word": None, "uses": None})
                if len(words) > _CHUNK_VOCABULARY or uses.sum() > _CHUNK_WORDS:
                    yield vocabulary()
                    chunk, words, uses = chunk + 1, Vocabulary(), np.zeros(0, np.int64)
        yield vocabulary()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(number, f"chunk long, id {rows.schema['id'].dataType.simpleString()}, places binary, "
                                    "place int, word string, uses long")


def word_shares(counts: DataFrame) -> DataFrame:
    """``word, token, share`` of all words from their ``uses``; ``share`` is the log of the word's part in its token's uses.

    Token 0 is the edge of a text, then come endings of rare words, then frequent words.
    """
    top = counts.orderBy(F.desc("uses"), "word").limit(_TOKENS - _ENDINGS - 1).collect()
    frequent = counts.sparkSession.createDataFrame([(r["word"], _ENDINGS + 1 + i) for i, r in enumerate(top)], "word string, own int")
    ending = (1 + F.crc32(F.substring("word", -2, 2).cast("binary")) % _ENDINGS).cast("int")
    tokens = counts.join(F.broadcast(frequent), "word", "left").select("word", "uses", F.coalesce("own", ending).alias("token"))
    # One row per token.
    totals = tokens.groupBy("token").agg(F.sum("uses").alias("total"))
    return tokens.join(F.broadcast(totals), "token").select("word", "token", F.log(F.col("uses") / F.col("total")).alias("share"))


@dataclass
class WindowNetwork:
    """Position-wise embeddings of the neighbours, summed, through one hidden layer to all tokens."""
    inputs: np.ndarray
    shift: np.ndarray
    outputs: np.ndarray
    level: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 1) -> WindowNetwork:
        random = np.random.default_rng(seed)
        return cls(*((random.standard_normal(s) * (0.1 if len(s) > 1 else 0)).astype(np.float32) for s in _SHAPES))

    @classmethod
    def unpacked(cls, values: np.ndarray) -> WindowNetwork:
        parts = np.split(values.astype(np.float32), np.cumsum([np.prod(s) for s in _SHAPES])[:-1])
        return cls(*(p.reshape(s).copy() for p, s in zip(parts, _SHAPES)))

    def packed(self) -> np.ndarray:
        return np.concatenate([self.inputs.ravel(), self.shift, self.outputs.ravel(), self.level])

    def _forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hidden values, scores of all tokens, their exponentials and the sums of those, given the neighbours of each masked place."""
        total = self.shift + self.inputs[0][around[0]]
        for embedding, tokens in zip(self.inputs[1:], around[1:]):
            total += embedding[tokens]
        hidden = np.tanh(total)
        scores = hidden @ self.outputs
        scores += self.level
        scores -= scores.max(axis=1, keepdims=True)
        weights = np.exp(scores)
        return hidden, scores, weights, weights.sum(axis=1)

    def log_probabilities(self, tokens: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Log-probability of the token at each place, seen from its neighbours only."""
        parts = [np.zeros(0, np.float32)]
        for i in range(0, len(places), _SCORED):
            now = places[i:i + _SCORED]
            _, scores, _, sums = self._forward(neighbours(tokens, now))
            parts.append(scores[np.arange(len(now)), tokens[now]] - np.log(sums))
        return np.concatenate(parts)

    def learn(self, tokens: np.ndarray, places: np.ndarray, sums: list[np.ndarray], rate: float = 0.05) -> None:
        """One adaptive gradient step for the masked places; ``sums`` are the squared slopes so far."""
        around = neighbours(tokens, places)
        hidden, _, slope, total = self._forward(around)
        slope /= (total * len(places))[:, None]
        slope[np.arange(len(places)), tokens[places]] -= np.float32(1 / len(places))
        below = (slope @ self.outputs.T) * (1 - hidden ** 2)
        slopes = [np.stack([sums_by_token(a, below) for a in around]), below.sum(axis=0), hidden.T @ slope, slope.sum(axis=0)]
        for value, g, seen in zip((self.inputs, self.shift, self.outputs, self.level), slopes, sums):
            seen += g * g
            value -= rate * g / (np.sqrt(seen) + 1e-6)


def sums_by_token(tokens: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the rows of each token."""
    order = np.argsort(tokens, kind="stable")
    counts = np.bincount(tokens, minlength=_TOKENS)
    used = np.flatnonzero(counts)
    sums = np.zeros((_TOKENS, rows.shape[1]), rows.dtype)
    sums[used] = np.add.reduceat(rows[order], (np.cumsum(counts) - counts)[used], axis=0)
    return sums


def neighbours(tokens: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    return [tokens[places + d] for d in range(-_REACH, _REACH + 1) if d]


def joined(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens with edges between texts, the places of real tokens, and the number of them in each text."""
    edge = bytes(_REACH)
    sizes = np.array([len(t) for t in texts], np.int64)
    tokens = np.frombuffer(edge + b"".join(t + edge for t in texts), np.uint8)
    places = np.arange(sizes.sum()) + _REACH * (1 + np.repeat(np.arange(len(sizes)), sizes))
    return tokens, places, sizes


def tokenise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, tokens, shares`` per row: one byte per word of the whole text, and the sum of the words' log-shares in their tokens."""
    numbered = written(number_words(docs, id_col, text_col), "lm-words")
    words = numbered.where("word IS NOT NULL").select("chunk", "place", "word", "uses")
    shares = word_shares(written(words.groupBy("word").agg(F.sum("uses").alias("uses")), "lm-counts"))
    # The vocabulary grows with the corpus, so it is never broadcast.
    placed = words.join(shares.hint("merge"), "word").select(F.col("chunk").alias("of"), "place", "token", "share")

    def look_up(texts: pd.DataFrame, vocabulary: pd.DataFrame) -> pd.DataFrame:
        token, share = np.zeros(len(vocabulary), np.uint8), np.zeros(len(vocabulary))
        token[vocabulary["place"]] = vocabulary["token"]
        share[vocabulary["place"]] = vocabulary["share"]
        places = [np.frombuffer(p, "<u4") for p in texts["places"]]
        return pd.DataFrame({"id": texts["id"], "tokens": [token[p].tobytes() for p in places],
                             "shares": [share[p].sum() for p in places]})

    texts = numbered.where("places IS NOT NULL").select("chunk", "id", "places")
    return texts.groupBy("chunk").cogroup(placed.groupBy("of")).applyInPandas(
        look_up, f"id {texts.schema['id'].dataType.simpleString()}, tokens binary, shares double")


def pieces(tokens: pd.Series) -> Iterator[pd.Series]:
    """Runs of texts of about a million tokens, so that a batch of very long texts needs no more memory."""
    run = np.cumsum([len(t) for t in tokens]) // _PIECE
    return (part for _, part in tokens.groupby(run))


def train_network(tokenised: DataFrame, rounds: int = 2) -> WindowNetwork:
    """Train on all documents; each token is predicted in one of the rounds, drawn at random.

    Between rounds the networks of all partitions are averaged, weighted by
    the tokens they learned from.  Without any token the network stays as drawn.
    """
    network = WindowNetwork.fresh()
    for round_no in range(rounds):
        start = network.packed()

        def learn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, random, seen = WindowNetwork.unpacked(start), np.random.default_rng(round_no), 0
            turns = np.random.default_rng(rounds)  # the same in all rounds
            sums = [np.full(s, 1e-4, np.float32) for s in _SHAPES]
            for frame in frames:
                for part in pieces(frame["tokens"]):
                    tokens, places, _ = joined(part)
                    masked = places[turns.integers(rounds, size=len(places)) == round_no]
                    random.shuffle(masked)
                    for i in range(0, len(masked), _BATCH):
                        own.learn(tokens, masked[i:i + _BATCH], sums)
                    seen += len(masked)
            if seen:
                yield pd.DataFrame({"seen": [seen], "weights": [own.packed()]})

        learned = tokenised.select("tokens").mapInPandas(learn, "seen long, weights array<float>")
        mean = learned.select("seen", F.posexplode("weights").alias("place", "w")).groupBy("place").agg(
            (F.sum(F.col("w") * F.col("seen")) / F.sum("seen")).alias("w"))
        values = {r["place"]: r["w"] for r in mean.collect()}
        if values:
            network = WindowNetwork.unpacked(np.array([values[i] for i in range(len(start))]))
    return network


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the documents and score each of them whole.

    Returns per row ``id``, ``n_tokens``, ``log_likelihood`` (sum over the
    words; 0 for a text without words) and ``mean_log_likelihood`` (per token;
    NULL for a text without words).
    """
    tokenised = written(tokenise(docs, id_col, text_col), "lm-tokens")
    network = train_network(tokenised)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in pieces(frame["tokens"]):
                tokens, places, sizes = joined(part)
                sums = np.concatenate([[0.0], np.cumsum(network.log_probabilities(tokens, places), dtype=float)])
                ends = np.cumsum(sizes)
                yield pd.DataFrame({"id": frame["id"].loc[part.index], "n_tokens": sizes,
                                    "log_likelihood": sums[ends] - sums[ends - sizes] + frame["shares"].loc[part.index]})

    scored = tokenised.mapInPandas(
        score, f"id {tokenised.schema['id'].dataType.simpleString()}, n_tokens long, log_likelihood double")
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_tokens"))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: tokens, pseudo-log-likelihood and its mean per token."""
    return score_documents(spark.read.parquet(f"{base_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
