"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other.  Each link of the chain sees the
words of a text and the probabilities of the categories before it.  While
training, those probabilities come from models that did not see the document
(out of fold), so later links learn from errors like those they will meet.

The kinds of abuse come from the labelled documents: in each language, the words
that set toxic documents apart are grouped by the documents they share.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.learning import fit_ftrl, labelled_sample, sigmoid

#: Kinds of abuse told apart, the most widespread first.
KINDS = ("kind_1", "kind_2")
#: Labelled documents per class that the models learn from.
SAMPLE_PER_CLASS = 4000
_BUCKETS = 1 << 20
_TABLE_WORDS = 400_000
_FOLDS = 3
# A word tells toxic documents apart if it is so many times as common in them; the most common ones are grouped.
_TELLING = 5
_GROUPED = 500
# Inflected and compounded words also count by their first letters.
_STEMS = (5, 7)
_WORD = re.compile(r"\w+")


class WordFeatures(dict):
    """Word to its hashed feature numbers, remembered per task: the word itself and the stems of long words."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > _TABLE_WORDS:
            self.clear()
        parts = [word, *(word[:n] + "-" for n in _STEMS if len(word) > n)]
        self[word] = found = tuple(zlib.crc32(p.encode("utf-8", "replace")) % _BUCKETS for p in parts)
        return found

    def of(self, text: str | None) -> np.ndarray:
        """The distinct features of a whole text."""
        words = set(_WORD.findall((text or "").lower()))
        return np.unique(np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.int64))


@dataclass
class ToxicityChain:
    """Per category in order: word weights, and the weights of earlier categories and of the constant."""
    categories: list[str]
    words: np.ndarray
    earlier: list[np.ndarray]

    def predict(self, features: np.ndarray) -> list[float]:
        chances: list[float] = []
        totals = self.words[features].sum(axis=0)
        for k, extra in enumerate(self.earlier):
            chances.append(float(sigmoid(totals[k] + np.dot(extra, [*chances, 1.0]))))
        return chances


def _fit(rows: list[np.ndarray], extra: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word weights, and the weights of the extra columns and the constant."""
    width = extra.shape[1] + 1
    tail = np.arange(_BUCKETS, _BUCKETS + width)
    data = [(np.concatenate([r, tail]), np.concatenate([np.ones(len(r)), e, [1.0]])) for r, e in zip(rows, extra)]
    w = fit_ftrl(data, labels, 2, _BUCKETS + width, alpha=1.0, l1=5.0, l2=0.01, epochs=8)
    w = w[:, 1] - w[:, 0]
    return w[:_BUCKETS], w[_BUCKETS:]


def fit_chain(rows: list[np.ndarray], labels: Mapping[str, np.ndarray]) -> ToxicityChain:
    """Train one link per category, in the order given, on the distinct word features of each document."""
    fold = np.arange(len(rows)) % _FOLDS
    earlier = np.zeros((len(rows), 0))
    words, extras = [], []
    for y in labels.values():
        w, e = _fit(rows, earlier, y)
        words.append(w)
        extras.append(e)
        if len(words) < len(labels):
            chances = np.zeros(len(rows))
            for f in range(_FOLDS):
                fw, fe = _fit([r for r, k in zip(rows, fold) if k != f], earlier[fold != f], y[fold != f])
                for i in np.flatnonzero(fold == f):
                    chances[i] = sigmoid(fw[rows[i]].sum() + np.dot(fe, [*earlier[i], 1.0]))
            earlier = np.column_stack([earlier, chances])
    return ToxicityChain(list(labels), np.column_stack(words), extras)


def toxic_kinds(words: list[np.ndarray], toxic: np.ndarray, languages: np.ndarray) -> np.ndarray:
    """Which of the ``KINDS`` each document belongs to; every toxic document has one at least.

    In each language the first kind grows around the telling word of most toxic
    documents, the next around the one of most documents left.  Other telling
    words join the kind they share most documents with.
    """
    kinds = np.zeros((len(words), len(KINDS)), bool)
    for language in set(languages[toxic == 1]):
        rows = [np.flatnonzero((languages == language) & (toxic == t)) for t in (0, 1)]
        clean, abusive = (np.bincount(np.concatenate([np.zeros(0, np.int64), *(words[i] for i in r)]), minlength=_BUCKETS) for r in rows)
        common = abusive / len(rows[1]) >= _TELLING * (clean + 1) / (len(rows[0]) + 1)
        telling = np.flatnonzero(common & (abusive > 1))
        telling = telling[np.argsort(-abusive[telling], kind="stable")][:_GROUPED]
        if len(telling):
            held = np.array([np.isin(telling, words[i]) for i in rows[1]])
            centres: list[int] = []
            for _ in KINDS:
                centres.append(int(np.argmax(held[~held[:, centres].any(axis=1)].sum(axis=0))))
            together = held.T.astype(float) @ held[:, centres] / np.sqrt(held[:, centres].sum(axis=0))
            group = np.argmax(together, axis=1)
            kinds[rows[1]] = np.column_stack([held[:, group == k].any(axis=1) for k in range(len(KINDS))])
        kinds[rows[1], 0] |= ~kinds[rows[1]].any(axis=1)
    return kinds


def train_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic",
                   lang_col: str = "lang", per_class: int = SAMPLE_PER_CLASS) -> ToxicityChain:
    """Learn the ``KINDS`` of abuse, then ``toxic`` itself, from documents labelled 0 or 1.

    About ``per_class`` documents of each label are used; the constant of each link is
    shifted back to the shares of the whole table.  Without both labels, every
    document scores 0.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(toxic_col).alias("toxic"),
                           F.coalesce(lang_col, F.lit("")).alias("lang")).where(F.col("text").isNotNull())
    sample, shares = labelled_sample(rows, "toxic", "id", per_class)

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = WordFeatures()
        for frame in frames:
            yield pd.DataFrame({"id": frame["id"], "toxic": frame["toxic"], "lang": frame["lang"],
                                "words": [buckets.of(t).astype("<u4").tobytes() for t in frame["text"]]})

    learned = sample.mapInPandas(
        features, f"id {rows.schema['id'].dataType.simpleString()}, toxic int, lang string, words binary").toPandas()
    learned = learned.sort_values("id", kind="stable")
    toxic = learned["toxic"].to_numpy(np.int64)
    if len(set(toxic.tolist())) < 2:
        return ToxicityChain([*KINDS, "toxic"], np.zeros((_BUCKETS, len(KINDS) + 1), np.float32),
                             [np.array([0.0] * k + [-60.0]) for k in range(len(KINDS) + 1)])
    words = [np.frombuffer(w, "<u4").astype(np.int64) for w in learned["words"]]
    kinds = toxic_kinds(words, toxic, learned["lang"].to_numpy(object)).astype(np.int64)
    labels = dict(zip(KINDS, kinds.T)) | {"toxic": toxic}
    shared = np.bincount(np.concatenate(words), minlength=_BUCKETS) > 1  # what one document alone holds tells nothing
    fitted = fit_chain([w[shared[w]] for w in words], labels)
    for extra in fitted.earlier:
        extra[-1] += np.log(shares[0] / shares[1])
    return fitted


def score_toxicity(docs: DataFrame, model: ToxicityChain, text_col: str = "text") -> DataFrame:
    """All rows as ``row`` (a struct of the input columns), with the probability of each category in ``chances``.

    NULL and empty texts are scored by the constants alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = ", ".join(f"`{c}` double" for c in model.categories)

    @F.pandas_udf(fields)
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        buckets = WordFeatures()
        for texts in parts:
            yield pd.DataFrame([shared.value.predict(buckets.of(t)) for t in texts], columns=shared.value.categories)

    return docs.select(F.struct("*").alias("row"), score(text_col).alias("chances"))


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per document: the probability of each category, the overall score, and whether it is toxic."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "toxic")
    scored = score_toxicity(docs, train_toxicity(docs.join(labels, "doc_id")))
    return scored.select("row.doc_id", *(f"chances.{k}" for k in KINDS), F.col("chances.toxic").alias("toxic_score"),
                         (F.col("chances.toxic") >= threshold).alias("toxic"))
