"""Document quality from the quality of its lines.

A linear-chain conditional random field labels every line good or bad from its
own features and those of the lines around it.  The chance that each line is
good, given the whole document, is weighted by the line's length and averaged;
a logistic curve turns the average into the chance that the document is good.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.learning import labelled_sample, sigmoid
from matchlens.llm.pieces import batches

#: Labelled documents per class that the model learns from.
SAMPLE_PER_CLASS = 4000
_LINE_FEATURES = 9
#: Score from which a document counts as good.
GOOD = 0.3

# Kind of each byte: 1 capital, 2 other letter, 3 digit, 4 bar, 5 other sign, 0 white space and common punctuation.
_KINDS = np.full(256, 5, np.uint8)
_KINDS[[*b" \t\r\n\v\f.,;:'\"()-?"]] = 0
_KINDS[ord("A"):ord("Z") + 1] = 1
_KINDS[ord("a"):ord("z") + 1] = 2
_KINDS[128:] = 2
_KINDS[ord("0"):ord("9") + 1] = 3
_KINDS[ord("|")] = 4


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line of the texts, and the number of lines of each text (at least one)."""
    raw = np.frombuffer("\n".join([*texts, ""]).encode("utf-8", "replace"), np.uint8)
    ends = np.flatnonzero(raw == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    kinds = _KINDS[raw]
    counts = np.column_stack([np.add.reduceat(kinds == k, starts, dtype=np.int64) for k in range(1, 6)]).astype(float)
    sizes = (ends - starts).astype(float)
    repeats, words, copies, lines = [], [], [], []
    for text in texts:
        own = text.split("\n")
        times = Counter(own)
        lines.append(len(own))
        for line in own:
            tokens = line.split()
            words.append(len(tokens))
            repeats.append(sum(map(eq, tokens, tokens[1:])))
            copies.append(times[line] > 1 and len(tokens) > 2)
    words = np.maximum(np.array(words, float), 1)
    letters, signs = counts[:, 0] + counts[:, 1], np.maximum(counts.sum(axis=1), 1)
    return np.column_stack([
        np.log1p(sizes) / 5, counts[:, 0] / np.maximum(letters, 1), counts[:, 2] / signs, counts[:, 3] / words,
        np.minimum(counts[:, 4] / words, 3), np.array(repeats) / words, np.array(copies, float), letters / words / 10,
        words <= 2]).astype(np.float32), sizes, np.array(lines, np.int64)


def with_neighbours(features: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after it in its document (or zeros), and a constant."""
    before, after = np.roll(features, 1, axis=0), np.roll(features, -1, axis=0)
    ends = np.cumsum(lines)
    before[ends - lines], after[ends - 1] = 0, 0
    return np.column_stack([features, before, after, np.ones(len(features), np.float32)])


@dataclass
class Chain:
    """A chain with states bad (0) and good (1): evidence weights for good, and scores of each step between states."""
    weights: np.ndarray
    steps: np.ndarray

    def marginals(self, inputs: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance that each line is good, and the expected number of steps between states, by forward-backward.

        All documents advance together, one line at a time.
        """
        evidence = np.exp(np.clip(inputs @ self.weights, -30, 30))
        emit = np.column_stack([np.ones_like(evidence), evidence])
        emit /= emit.sum(axis=1, keepdims=True)
        order = np.argsort(-lines, kind="stable")
        starts, lengths = (np.cumsum(lines) - lines)[order], lines[order]
        longest = int(lengths[0]) if len(lengths) else 0
        active = [starts[:np.searchsorted(-lengths, -t)] + t for t in range(longest)]
        move = np.exp(self.steps)
        forward, backward = emit.copy(), np.ones_like(emit)
        for now in active[1:]:
            forward[now] *= forward[now - 1] @ move
            forward[now] /= forward[now].sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for now in reversed(active[1:]):
            ahead = emit[now] * backward[now]
            both = forward[now - 1][:, :, None] * move * ahead[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            back = ahead @ move.T
            backward[now - 1] = back / back.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), pairs


def fit_chain(inputs: np.ndarray, lines: np.ndarray, good: np.ndarray, rounds: int = 300, rate: float = 0.2,
              penalty: float = 1e-5) -> Chain:
    """Maximise the penalised likelihood of the line labels by gradient steps with running moments."""
    chain = Chain(np.zeros(inputs.shape[1]), np.zeros((2, 2)))
    inside = np.ones(len(good), bool)
    inside[np.cumsum(lines) - lines] = False
    now = np.flatnonzero(inside)
    seen = np.zeros((2, 2))
    np.add.at(seen, (good[now - 1].astype(int), good[now].astype(int)), 1)
    first, second = np.zeros(inputs.shape[1] + 4), np.zeros(inputs.shape[1] + 4)
    for step in range(1, rounds + 1):
        chance, pairs = chain.marginals(inputs, lines)
        slope = np.concatenate([inputs.T @ (good - chance), (seen - pairs).ravel()]) / len(good)
        slope -= penalty * np.concatenate([chain.weights, chain.steps.ravel()])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        change = rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        chain.weights = chain.weights + change[:-4]
        chain.steps = chain.steps + change[-4:].reshape(2, 2)
    return chain


@dataclass
class QualityModel:
    chain: Chain
    slope: float
    level: float

    def averages(self, features: np.ndarray, sizes: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """Share of each document, by length, that lies in good lines."""
        chance, _ = self.chain.marginals(with_neighbours(features, lines), lines)
        starts = np.cumsum(lines) - lines
        return np.add.reduceat(chance * (sizes + 1), starts) / np.add.reduceat(sizes + 1, starts)

    def scores(self, texts: list[str]) -> np.ndarray:
        return sigmoid(self.slope * self.averages(*line_features(texts)) + self.level)


def fit_quality(features: np.ndarray, sizes: np.ndarray, lines: np.ndarray, good: np.ndarray, shift: float = 0.0) -> QualityModel:
    """Learn from documents labelled as a whole.

    Lines first take their document's label; then lines of bad documents that
    look good by themselves are relabelled, and the chain is fitted again.
    ``shift`` corrects the final curve for the shares of the labels in a sample.
    """
    inputs, labels = with_neighbours(features, lines), np.repeat(good, lines).astype(float)
    first = Chain(fit_chain(inputs, np.ones(len(labels), np.int64), labels).weights, np.zeros((2, 2)))
    alone, _ = first.marginals(inputs, np.ones(len(labels), np.int64))
    starts = np.cumsum(lines) - lines
    worst = np.repeat(np.minimum.reduceat(alone, starts), lines)
    model = QualityModel(fit_chain(inputs, lines, np.where((alone > 0.5) & (alone > worst), 1.0, labels)), 1.0, 0.0)
    share = model.averages(features, sizes, lines)
    slope, level = 1.0, 0.0
    columns = np.column_stack([share, np.ones(len(share))])
    for _ in range(50):
        p = sigmoid(columns @ [slope, level])
        curve = (columns * (p * (1 - p))[:, None]).T @ columns / len(p) + 1e-4 * np.eye(2)
        slope, level = np.array([slope, level]) + np.linalg.solve(
            curve, columns.T @ (good - p) / len(p) - 1e-4 * np.array([slope, level]))
    return QualityModel(model.chain, float(slope), float(level + shift))


def train_quality(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", quality_col: str = "quality",
                  per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Learn from about ``per_class`` documents of each label, 1 good and 0 bad; NULL texts count as empty.

    With one label only, every document gets the share of that label.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                           F.col(quality_col).alias("good"))
    sample, shares = labelled_sample(rows, "good", "id", per_class)

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in batches(frame["text"]):
                own = frame.iloc[part]
                found, sizes, lines = line_features(own["text"].tolist())
                cuts = np.cumsum(lines)[:-1]
                yield pd.DataFrame({"id": own["id"].array, "good": own["good"].array,
                                    "features": [f.tobytes() for f in np.split(found, cuts)],
                                    "sizes": [s.tobytes() for s in np.split(sizes, cuts)]})

    learned = sample.mapInPandas(features, f"id {rows.schema['id'].dataType.simpleString()}, good int, features binary, "
                                           "sizes binary").toPandas().sort_values("id", kind="stable")
    good = learned["good"].to_numpy(float)
    if len(set(good.tolist())) < 2:
        weights = np.zeros(3 * _LINE_FEATURES + 1)
        return QualityModel(Chain(weights, np.zeros((2, 2))), 0.0, 10.0 if good.any() else -10.0)
    sizes = [np.frombuffer(s) for s in learned["sizes"]]
    found = np.frombuffer(b"".join(learned["features"]), np.float32).reshape(-1, _LINE_FEATURES)
    return fit_quality(found, np.concatenate(sizes), np.array([len(s) for s in sizes]), good,
                       float(np.log(shares[0] / shares[1])))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """All rows as ``row`` (a struct of the input columns), with ``score``: the chance that the whole text is good.

    NULL texts are scored as empty ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.zeros(0), *(
            shared.value.scores([t or "" for t in texts.iloc[part]]) for part in batches(texts))]))

    return docs.select(F.struct("*").alias("row"), score(text_col).alias("score"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: quality score, the label it implies, and whether it was held out of training."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", held_out.alias("held_out"))
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "quality")
    scored = score_quality(docs, train_quality(docs.where(~F.col("held_out")).join(labels, "doc_id")))
    return scored.select("row.doc_id", "row.held_out", "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
