"""Language identification by character n-grams.

Texts become TF-IDF weights of hashed one- to three-letter sequences.  A sparse
multinomial logistic regression is trained on a bounded sample of labelled
documents; document frequencies come from all of them.  Probabilities are
calibrated by a temperature fitted on a held-back part of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.learning import fit_ftrl, fit_temperature, labelled_sample, softmax

UNDETERMINED = "und"
_BUCKETS = 1 << 15
_SHIFT = np.uint32(32 - 15)
# Odd multipliers that spread n-grams over the buckets.
_MIX = np.array([0x85EBCA6B, 0xC2B2AE35, 0x9E3779B1], np.uint32)
#: Labelled documents per language that the model learns from.
SAMPLE_PER_LANGUAGE = 2000
# Characters hashed at a time.
_PART = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Code point to itself if it is a letter of the basic plane, else to 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(1 << 16)], np.uint32)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """The hashed letter n-grams of a whole text and their counts; None if it has no letters.

    Letters count in lower case, all else as a gap.
    """
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    table, counts = _letters(), np.zeros(_BUCKETS, np.int64)
    some = False
    for start in range(0, len(codes) - 2, _PART):
        part = codes[start:start + _PART + 2]
        if part.max() > 0xFFFF:
            part = np.array([c if chr(c).isalpha() else 0 for c in part], np.uint32)
            c = np.where(part > 0xFFFF, part, table[np.minimum(part, 0xFFFF)])
        else:
            c = table[part]
        some = some or bool(c[1:-1].any())
        two = (c[:-1] * _MIX[0]) ^ c[1:]
        three = (two[:-1] * _MIX[1]) ^ c[2:]
        grams = np.concatenate([c[1:-1], two[:-1], three])
        grams *= _MIX[2]
        grams >>= _SHIFT
        counts += np.bincount(grams, minlength=_BUCKETS)
    if not some:
        return None
    used = np.flatnonzero(counts)
    return used, counts[used]


def tfidf(counts: tuple[np.ndarray, np.ndarray], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text and their weights, scaled to unit length."""
    used, times = counts
    value = (1 + np.log(times)) * idf[used]
    return used, value / np.sqrt(value @ value)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 if the text has no letters or nothing was learned."""
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNDETERMINED, 0.0
        used, value = tfidf(counts, self.idf)
        chances = softmax(value @ self.weights[used] / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def document_frequencies(docs: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """In how many documents each n-gram occurs, over all rows, and the number of documents with letters."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = np.zeros(_BUCKETS, np.int64), 0
        for frame in frames:
            for text in frame["text"]:
                if (counts := ngram_counts(text)) is not None:
                    seen[counts[0]] += 1
                    total += 1
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"gram": [-1, *used], "n": [total, *seen[used]]})

    found = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "gram long, n long")
    sums = {r["gram"]: r["n"] for r in found.groupBy("gram").agg(F.sum("n").alias("n")).collect()}
    total = sums.pop(-1, 0)
    frequencies = np.zeros(_BUCKETS)
    frequencies[list(sums)] = list(sums.values())
    return frequencies, total


def train_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                         per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the rows with a language; rows without text, letters or id teach nothing.

    The regression sees about ``per_language`` rows of each language, a fifth
    of which only set the temperature.  No usable rows give a model that
    answers ``und``.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    frequencies, total = document_frequencies(known)
    idf = np.log((1 + total) / (1 + frequencies)) + 1
    sample, _ = labelled_sample(known, "lang", "id", per_language)

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(i, lang, tfidf(c, idf)) for i, t, lang in zip(frame["id"], frame["text"], frame["lang"])
                    if (c := ngram_counts(t)) is not None]
            if not rows:
                continue
            yield pd.DataFrame({"id": [i for i, _, _ in rows], "lang": [lang for _, lang, _ in rows],
                                "used": [u.astype("<u2").tobytes() for _, _, (u, _) in rows],
                                "value": [v.astype("<f4").tobytes() for _, _, (_, v) in rows]})

    learned = sample.mapInPandas(features, f"id {sample.schema['id'].dataType.simpleString()}, lang string, "
                                           "used binary, value binary").toPandas()
    learned = learned.sort_values(["id", "lang"], kind="stable")
    languages = sorted(learned["lang"].unique())
    if not languages:
        return LanguageModel([], idf, np.zeros((_BUCKETS, 0), np.float32), 1.0)
    rows = [(np.frombuffer(u, "<u2").astype(np.int64), np.frombuffer(v, "<f4").astype(float))
            for u, v in zip(learned["used"], learned["value"])]
    labels = np.array([languages.index(x) for x in learned["lang"]])
    held = np.arange(len(rows)) % 5 == 4
    weights = fit_ftrl([r for r, h in zip(rows, held) if not h], labels[~held], len(languages), _BUCKETS)
    scores = np.array([rows[i][1] @ weights[rows[i][0]] for i in np.flatnonzero(held)]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(scores, labels[held]))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All rows as ``row`` (a struct of the input columns), with ``lang_pred`` and its calibrated ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select(F.struct("*").alias("row"), predict(text_col).alias("found")).select("row", "found.*")


def keep_identified(docs: DataFrame, lowest_score: float = 0.3) -> DataFrame:
    """Drop documents whose text has no letters or whose language stays in doubt; learn from those with a ``lang``.

    A text in two languages scores about a half and stays.  If no document has
    a usable ``lang``, all texts with letters stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= lowest_score)).select("row.*")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: predicted language and score, and whether it was held out of training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").withColumn(
        "held_out", F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False)))
    found = identify_languages(docs, train_language_model(docs.where(~F.col("held_out"))))
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score")
