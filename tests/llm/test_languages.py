"""Language shares on texts made of a few words each; the words are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsieve.llm import jobs, languages

VOCABULARY = {"aa": ["wharn", "thole", "swith", "ghent"], "bb": ["ñoque", "cilla", "rroza", "llado"], "cc": ["éçois", "eauxè", "oulêt", "reaux"]}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    return " ".join(rng.choice(VOCABULARY[lang]) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    rows = [(lang, sentence(rng, lang, 50)) for lang in VOCABULARY for _ in range(20)]
    rows += [(None, "wharn cilla"), ("aa", None), ("bb", "")]
    return languages.fit_languages(spark.createDataFrame(rows, "lang string, text string"))


def predictions(spark, model, texts):
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").repartition(3)
    return [r["p"] for r in rows.select("k", model.predict(F.col("text")).alias("p")).orderBy("k").collect()]


def test_single_languages_and_texts_without_letters(spark, model):
    rng = random.Random(6)
    texts = [sentence(rng, lang, 30).upper() for lang in VOCABULARY] + [None, "", " 12, 13!\n", "cilla"]
    found = predictions(spark, model, texts)
    assert [p["language"] for p in found] == [*VOCABULARY, "und", "und", "und", "bb"]
    assert all(p["shares"] == pytest.approx({lang: 1.0}) for p, lang in zip(found, VOCABULARY))
    assert found[3]["score"] == 0 and 0 < found[6]["score"] < found[1]["score"] <= 1


def test_shares_of_a_mixed_text_follow_its_words(spark, model):
    rng = random.Random(7)
    mixed = f"{sentence(rng, 'aa', 140)} {sentence(rng, 'cc', 60)}"
    long = f"{sentence(rng, 'bb', 90_000)} {sentence(rng, 'aa', 30_000)}"
    first, second = predictions(spark, model, [mixed, long])
    assert first["language"] == "aa" and first["shares"] == pytest.approx({"aa": 0.7, "cc": 0.3}, abs=0.02)
    assert second["language"] == "bb" and second["shares"] == pytest.approx({"bb": 0.75, "aa": 0.25}, abs=0.02)


def test_trigram_counts_are_those_of_all_labelled_texts(spark):
    rows = [("x", "Ab ab, c"), ("x", "ab"), ("y", "c"), ("y", "c"), (None, "zz")]
    labelled = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    counts = {(r["lang"], r["trigram"]): r["n"] for r in languages.count_trigrams(labelled).collect()}
    a, b, c = (int(t) for t in languages.words_of(["ab c"]).trigrams)
    assert counts == {("x", a): 3, ("x", b): 3, ("x", c): 1, ("y", c): 2}


def test_nothing_learned(spark):
    empty = languages.fit_languages(spark.createDataFrame([], "lang string, text string"))
    assert [p["language"] for p in predictions(spark, empty, ["some words", None])] == ["und", "und"]


def test_a_language_that_explains_nothing_more_is_left_out():
    fit = np.array([[0.0, 0.0, 0.0, -9.0], [-0.1, -0.1, -0.1, 0.0]])
    shares = languages.mixture_shares(fit, np.array([0, 0, 0, 1]), 3)
    assert shares[:, :2].tolist() == [[1, 0], [0, 1]]


def test_held_out_accuracy(spark, sf001):
    docs = jobs.table(spark, sf001, "documents").select("doc_id", "lang")
    known = jobs.document_languages(spark, sf001).filter("held_out").join(docs, "doc_id")
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
