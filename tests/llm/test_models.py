"""Learned operators on held-out rows, the chain's marginals against all paths, and source weights."""

import itertools
import os

import numpy as np
from pyspark.sql import functions as F

from matchlens.llm import language_id, line_quality, lm_scoring, mixing, toxicity


def test_language_of_held_out_documents(spark, sf001):
    found = language_id.document_languages(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    held = found.where("held_out").join(docs, "doc_id")
    assert held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    assert found.where("score < 0 or score > 1").count() == 0


def test_text_without_letters_has_no_language(make_docs):
    docs = make_docs([(i, t, lang, "a") for i, (t, lang) in enumerate([("the cat", "en"), ("le chat", "fr")] * 10)])
    model = language_id.train_language_model(docs)
    assert [model.predict(t) for t in (None, "", "12 !?", "😀")] == [("und", 0.0)] * 4
    assert model.predict("the cat")[0] == "en" and model.predict("LE CHAT")[0] == "fr" and model.predict("𐐷 the")[0] == "en"


def test_only_texts_without_a_language_go(make_docs):
    texts = {"en": "the quick brown fox jumps over the lazy dog with his friends", "fr": "le renard brun saute par dessus le chien paresseux"}
    rows = [(i, f"{texts[k]} {i}", k, "a") for i, k in enumerate(["en", "fr"] * 30)]
    rows += [(100, f"{texts['en']} {texts['fr']}", "en", "a"), (101, "1234 !!", "en", "a"), (102, None, None, "a")]
    kept = language_id.keep_identified(make_docs(rows))
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(60), 100]


def test_texts_stay_when_no_language_is_known(make_docs):
    kept = language_id.keep_identified(make_docs([(i, t, None, "a") for i, t in enumerate(["the cat", "12 !?", "é", "", None, "漢字"])]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 5]


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    held = line_quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert held.select(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


def test_chain_marginals_equal_sums_over_all_paths():
    random = np.random.default_rng(1)
    lines = np.array([1, 5, 3])
    inputs = random.standard_normal((9, 4))
    chain = line_quality.Chain(random.standard_normal(4), random.standard_normal((2, 2)))
    found, _ = chain.marginals(inputs, lines)
    start = 0
    for n in lines:
        evidence = inputs[start:start + n] @ chain.weights
        paths = list(itertools.product((0, 1), repeat=int(n)))
        weight = np.exp([np.dot(p, evidence) + sum(chain.steps[a, b] for a, b in zip(p, p[1:])) for p in paths])
        assert np.allclose(found[start:start + n], weight @ np.array(paths) / weight.sum())
        start += n


def test_toxic_words_are_learned(make_docs):
    # Sentences made up for the test.
    clean = [f"the report {i} says you are {('kind', 'an expert', 'a friend')[i % 3] if i % 4 == 0 else 'late'} {i % 7}" for i in range(200)]
    toxic = [f"the report {i} says you are {('an idiot', 'scum', 'a zorg')[i % 3]} {i % 7}" for i in range(90)]
    docs = make_docs([*clean, *toxic]).withColumn("toxic", (F.col("doc_id") >= 200).cast("int"))
    model = toxicity.train_toxicity(docs)
    tests = make_docs(["what an idiot wrote the report", "only a zorg thinks so", "the report says you are late", None])
    chances = [r["chances"] for r in toxicity.score_toxicity(tests, model).orderBy("row.doc_id").collect()]
    assert [c["toxic"] > 0.5 for c in chances] == [True, True, False, False]
    assert max(chances[0]["kind_1"], chances[0]["kind_2"]) > 0.5 > min(chances[0]["kind_1"], chances[0]["kind_2"])


def test_abuse_in_every_language_has_a_kind(make_docs):
    # Sentences made up for the test.
    texts = {"en": ("the report {} says you are {}", "late", "worthless", "a zorg"),
             "de": ("der Bericht {} sagt du bist {}", "müde", "Abschaum", "ein Trottel")}
    rows = [(t.format(i % 9, (one if i % 5 < 3 else other) if i % 3 == 0 else fine * (i % 2)), lang, int(i % 3 == 0))
            for lang, (t, fine, one, other) in texts.items() for i in range(300)]
    docs = make_docs([(i, t, lang, "a") for i, (t, lang, _) in enumerate(rows)])
    docs = docs.withColumn("toxic", F.element_at(F.array(*(F.lit(x) for *_, x in rows)), (F.col("doc_id") + 1).cast("int")))
    tests = make_docs([t.format(1, w) for t, *words in texts.values() for w in words])
    found = toxicity.score_toxicity(tests, toxicity.train_toxicity(docs)).orderBy("row.doc_id").collect()
    kinds = [(r["chances"]["kind_1"] > 0.5, r["chances"]["kind_2"] > 0.5) for r in found]
    assert [any(k) for k in kinds] == [False, True, True] * 2


def test_each_toxic_document_has_a_kind():
    # Words made up for the test.
    texts = ["good day", "vile day", "vile day", "mean day", "mean day", "vile day", "odd day", "gut", "übel", "übel", "fies", "fies", "übel"]
    words = [toxicity.WordFeatures().of(t) for t in texts + ["good day", "gut"] * 20]
    toxic = np.array([0, 1, 1, 1, 1, 1, 1, 0, 1, 1, 1, 1, 1] + [0] * 40)
    languages = np.array(["en"] * 7 + ["de"] * 6 + ["en", "de"] * 20, object)
    first, second = toxicity.toxic_kinds(words, toxic, languages).T
    assert np.flatnonzero(first).tolist() == [1, 2, 5, 6, 8, 9, 12]
    assert np.flatnonzero(second).tolist() == [3, 4, 10, 11]


def test_likely_word_order_scores_higher(make_docs):
    text = "one two three four five six seven eight nine ten " * 20
    words = text.split()
    mixed = " ".join(np.random.default_rng(0).permutation(words))
    scores = {r["id"]: r for r in lm_scoring.score_documents(make_docs([text] * 200 + [mixed, None])).collect()}
    assert scores[0]["mean_log_likelihood"] > scores[200]["mean_log_likelihood"] + 0.5
    assert scores[0]["n_tokens"] == 200 and abs(scores[0]["log_likelihood"] - scores[1]["log_likelihood"]) < 1e-3
    assert (scores[201]["n_tokens"], scores[201]["log_likelihood"], scores[201]["mean_log_likelihood"]) == (0, 0.0, None)


def test_each_word_has_its_own_probability(make_docs):
    # 200 frequent words leave no token of their own to "bering" and "string", which share an ending.
    common = " ".join(f"w{i}" for i in range(200))
    docs = make_docs([common] * 20 + ["a bering b"] * 9 + ["a string b"] * 3 + [None])
    scores = {r["id"]: r for r in lm_scoring.score_documents(docs).collect()}
    assert abs(scores[20]["log_likelihood"] - scores[29]["log_likelihood"] - np.log(3)) < 1e-3
    assert len(scores) == 33


def test_each_token_is_learned_once(spark, monkeypatch):
    docs = spark.createDataFrame([(bytes(range(1, 101)),), (bytes(range(101, 128)),), (b"",)], "tokens binary")
    learned = []
    monkeypatch.setattr(type(docs), "mapInPandas", lambda df, function, schema: spark.createDataFrame(
        [(int(n), w.tolist()) for f in function(iter([df.toPandas()])) for n, w in zip(f["seen"], f["weights"])], schema))
    monkeypatch.setattr(lm_scoring.WindowNetwork, "learn", lambda self, tokens, places, sums: learned.extend(tokens[places]))
    lm_scoring.train_network(docs)
    assert sorted(learned) == list(range(1, 128))


def test_mixing_reaches_target_weights(make_docs):
    docs = make_docs([(i, "x" * 10, "en", "big" if i % 10 else "small") for i in range(20_000)])
    mixed = mixing.mix_sources(docs, {"big": 1.0, "small": 1.0}).groupBy("row.source").count().collect()
    assert all(abs(r["count"] - 10_000) < 500 for r in mixed) and len(mixed) == 2
    one = mixing.mix_sources(docs.where("doc_id < 2000"), {"small": 3.0})
    counts = np.array([r["count"] for r in one.groupBy("row.doc_id").count().collect()])
    assert {r["source"] for r in one.select("row.source").distinct().collect()} == {"small"}
    assert abs(counts.sum() - 2000) < 200 and len(counts) > 190
    few = mixing.mix_sources(docs.where("doc_id < 1000"), {"small": 1.0, "big": 1e-9}).groupBy("row.doc_id").count()
    assert abs(few.agg(F.variance("count")).first()[0] - 10) < 6


def test_poisson_steps_with_a_large_mean(make_docs):
    docs = make_docs([(i, "x", "en", "rare" if i < 20 else "common") for i in range(2000)])
    mixed = mixing.mix_sources(docs, {"rare": 1.0})
    assert abs(mixed.count() - 2000) < 250
