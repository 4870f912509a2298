"""Held-out accuracy of the text classifiers, and the pipeline, on the small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mailsieve.llm import jobs, quality, toxicity


@pytest.mark.parametrize(
    ("job", "label", "least"), [(jobs.document_quality, "quality", 0.9), (jobs.toxic_documents, "toxic", 0.9)]
)
def test_held_out_accuracy(spark, sf001, job, label, least):
    scored = job(spark, sf001)
    assert scored.filter("score is null or score < 0 or score > 1").count() == 0
    known = scored.filter("held_out").join(jobs.table(spark, sf001, "labels"), "doc_id")
    assert known.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


@pytest.mark.parametrize("fit", [quality.fit_quality, toxicity.fit_toxicity])
@pytest.mark.parametrize("labelled", [[], [("only good words", 1)] * 4])
def test_models_without_both_labels(spark, fit, labelled):
    rows = spark.createDataFrame([("some text",), ("",), (None,)], "text string")
    scores = [r[0] for r in rows.select(fit(labelled).score(F.col("text"))).collect()]
    assert len(set(scores)) == 1 and 0 < scores[0] < 1


def test_pipeline_stages_keep_columns_and_shrink(spark, sf001):
    docs = jobs.table(spark, sf001, "documents")
    mixed = corpus_pipeline.run(spark, sf001)
    assert mixed.columns == [*docs.columns, "moment"] and mixed.count() > 0
    assert mixed.select("doc_id").distinct().count() < docs.count()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_and_empty_tables(spark, sf001, stage):
    schema = jobs.table(spark, sf001, "documents").schema
    rows = [(None, None, None, None, None), (None, "a b c", None, None, 5), (1, "", "en", "s", 0), (1, "", "en", "s", 0), (2, "a b c", "en", "s", None)]
    assert stage(spark, spark.createDataFrame([], schema), sf001).count() == 0
    assert stage(spark, spark.createDataFrame(rows, schema), sf001).columns[:5] == schema.names
    stage(spark, spark.createDataFrame(rows, schema), sf001).collect()


def test_near_copies_leave_one_document_per_group(spark, sf001):
    schema = jobs.table(spark, sf001, "documents").schema
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in "abcde"]
    ids = [(None, 0), (None, 1), (None, 1), (7, 2), (7, 3), (7, 3), (8, 3), (5, 4), (7, 4), (None, 4)]
    docs = spark.createDataFrame([(i, texts[t], "en", "s", len(texts[t])) for i, t in ids], schema)
    kept = corpus_pipeline.drop_near_copies(spark, docs, sf001).collect()
    want = [(None, 0), (None, 1), (7, 2), (7, 3), (5, 4)]
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [(texts[t], i) for i, t in want]


def test_benchmark_passages_are_cut_and_the_rest_stays(spark, sf001):
    item = jobs.table(spark, sf001, "benchmark").filter("size(split(text, ' ')) > 20").first()["text"]
    own = " ".join(f"own{k}" for k in range(30))
    schema = jobs.table(spark, sf001, "documents").schema
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in enumerate([f"{own} {item}", item, own])], schema)
    kept = {r["doc_id"]: r for r in corpus_pipeline.drop_test_passages(spark, docs, sf001).collect()}
    assert set(kept) == {0, 2} and kept[2]["text"] == own
    left = kept[0]["text"]
    assert left.startswith(own) and not any(c.isalnum() for c in left[len(own):]) and kept[0]["n_chars"] == len(left)


@pytest.mark.parametrize("score", [0.6, 0.8])
def test_poor_texts_are_those_predicted_poor(spark, sf001, monkeypatch, score):
    class Constant:
        def score(self, text):
            return F.lit(score)

    monkeypatch.setattr(jobs, "fitted_quality", lambda *_: Constant())
    docs = jobs.table(spark, sf001, "documents")
    predicted = jobs.document_quality(spark, sf001).filter("predicted = 1").count()
    assert corpus_pipeline.keep_good_texts(spark, docs, sf001).count() == predicted


def test_insults_spelt_with_spaces_are_found():
    # Made-up insults among made-up words.
    draw = random.Random(3)
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 8))) for _ in range(500)]
    insults = ["grobnik", "zwackhead", "pfuddler"]
    labelled = []
    for k in range(600):
        text = draw.choices(words, k=40)
        text[5:5 + 3 * (k % 2)] = draw.choices(insults, k=3 * (k % 2))
        labelled.append((" ".join(text), k % 2))
    model = toxicity.fit_toxicity(labelled)
    plain = " ".join(draw.choices(words, k=40))
    texts = [plain, f"{plain} a b c", f"{plain} {' '.join('grobnik')} and {' '.join('pfuddler')}"]
    scores = model.calibration(np.array(toxicity.WordScores(model.machine).of(texts)))
    assert scores[0] < 0.3 and scores[1] < 0.3 and scores[2] > 0.7
    assert "grobnik" in toxicity.plain_words("you G r o b n i k , yes")
    assert toxicity.plain_words("I a m") == ["i", "a", "m", "iam"]
    assert toxicity.plain_words("a b") == ["a", "b"]
