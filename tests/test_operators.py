"""Golden tests of the operators on small rows built here.

All rows below are made up for the tests; expected values follow from the
formulas in the operators' docstrings, worked by hand.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsieve.operators import bayes, features, linear, ranking
from mailsieve.sources.count_lines import classify_count_lines
from mailsieve.sources.point_lines import classify_point_lines

TRAIN = [
    (1, [3, 0, 1, 0, 0], 1),
    (2, [2, 1, 0, 1, 0], 1),
    (3, [4, 0, 2, 0, 0], 1),
    (4, [0, 2, 1, 0, 0], 0),
    (5, [1, 3, 1, 0, 0], 0),
]

TEST = [
    (11, [2, 0, 0, 0, 0], 1),
    (12, [0, 3, 0, 0, 0], 0),
    (13, [0, 0, 0, 0, 0], 0),
    (14, [0, 5, 0, 1, 0], 0),
    (15, [0, 1, 0, 0, 7], 0),
    (16, [1, 3, 0, 0, 0], 0),
]

ROWS_SCHEMA = "line_id bigint, features array<int>, label int"


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN, ROWS_SCHEMA)


@pytest.fixture(scope="module")
def test_rows(spark):
    return spark.createDataFrame(TEST, ROWS_SCHEMA)


def _by(rows, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r for r in rows}
    return {tuple(r[k] for k in keys): r for r in rows}


def test_class_counts_and_priors(train):
    docs = {r["scope"]: r["n_docs"] for r in features.class_doc_counts(train).collect()}
    toks = {r["scope"]: r["n_tokens"] for r in features.class_token_totals(train).collect()}
    assert docs == {"spam": 3, "ham": 2, "total": 5}
    assert toks == {"spam": 14, "ham": 8, "total": 22}
    pri = {r["label"]: r["log_prior"] for r in features.class_log_priors(train).collect()}
    assert pri[1] == pytest.approx(-0.510826, abs=1e-6)
    assert pri[0] == pytest.approx(-0.916291, abs=1e-6)


def test_empty_class_still_has_a_row(spark):
    only_spam = spark.createDataFrame([(1, [1], 1)], ROWS_SCHEMA)
    docs = {r["scope"]: r["n_docs"] for r in features.class_doc_counts(only_spam).collect()}
    assert docs == {"spam": 1, "ham": 0, "total": 1}


def test_feature_moments(train):
    stats = _by(features.scope_feature_stats(features.position_class_stats(train)).collect(), "scope", "feature")
    sums_spam = [stats[("spam", i)]["total"] for i in range(5)]
    sums_ham = [stats[("ham", i)]["total"] for i in range(5)]
    assert sums_spam == [9, 1, 3, 1, 0] and sums_ham == [1, 5, 2, 0, 0]
    means_total = [stats[("total", i)]["mean"] for i in range(5)]
    assert means_total == pytest.approx([2, 1.2, 1, 0.2, 0])
    dev_spam = [stats[("spam", i)]["stddev"] for i in range(5)]
    assert dev_spam == pytest.approx([0.816497, 0.471405, 0.816497, 0.471405, 0], abs=1e-6)
    dev_total = [stats[("total", i)]["stddev"] for i in range(5)]
    assert dev_total == pytest.approx([1.414214, 1.166190, 0.632456, 0.4, 0], abs=1e-6)


def test_log_shares_keep_infinity_and_null(train):
    w = _by(bayes.feature_log_shares(train, 0.0).collect(), "feature", "label")
    assert w[(0, 1)]["log_weight"] == pytest.approx(-0.105361, abs=1e-6)
    assert w[(1, 0)]["log_weight"] == pytest.approx(-0.182322, abs=1e-6)
    assert w[(3, 1)]["log_weight"] == 0.0
    assert w[(3, 0)]["log_weight"] == -math.inf
    assert w[(4, 1)]["log_weight"] is None and w[(4, 0)]["log_weight"] is None


def test_multinomial_weights_sum_to_one(train):
    w = bayes.multinomial_log_weights(train, 1.0).collect()
    for label in (0, 1):
        total = sum(math.exp(r["log_weight"]) for r in w if r["label"] == label)
        assert total == pytest.approx(1.0)


def _model(train):
    weights = bayes.log_share_weights(features.position_class_stats(train), 0.0).withColumn("model", F.lit("m"))
    priors = bayes.class_priors(train).withColumn("model", F.lit("m"))
    return weights, priors


@pytest.mark.parametrize("method", ["dense", "cells"])
def test_scores_and_decisions(train, test_rows, method):
    weights, priors = _model(train)
    rows = test_rows.withColumn("model", F.lit("m"))
    scored = bayes.score_counts(rows, weights, priors, ["model"], method=method)
    got = _by(scored.withColumn("prediction", bayes.predict()).collect(), "line_id")
    expected = {
        11: (-0.721547, -5.521461, 1),
        12: (-5.886104, -1.463255, 0),
        13: (-0.510826, -0.916291, 1),
        14: (-9.469623, -math.inf, 1),
        15: (-2.302585, -1.098612, 0),
        16: (-5.991465, -3.765840, 0),
    }
    for lid, (s1, s0, pred) in expected.items():
        assert got[lid]["score_spam"] == pytest.approx(s1, abs=1e-6)
        assert got[lid]["score_ham"] == pytest.approx(s0, abs=1e-6) if s0 != -math.inf else got[lid]["score_ham"] == s0
        assert got[lid]["prediction"] == pred
    counts = bayes.outcome_counts(scored.withColumn("prediction", bayes.predict())).first()
    assert (counts["correct"], counts["wrong"], counts["total"]) == (4, 2, 6)


def test_presence_weighting_and_no_priors(train, test_rows):
    weights, priors = _model(train)
    rows = test_rows.withColumn("model", F.lit("m"))
    for method in ("dense", "cells"):
        presence = bayes.score_counts(rows, weights, priors, ["model"], weighting="presence", method=method)
        assert bayes.outcome_counts(presence.withColumn("prediction", bayes.predict())).first()["correct"] == 3
    no_prior = _by(bayes.score_counts(rows, weights, None, ["model"]).collect(), "line_id")
    label_only = rows.limit(1).withColumn("features", F.array().cast("array<int>"))
    assert bayes.score_counts(label_only, weights, priors, ["model"]).first()["score_spam"] == pytest.approx(-0.510826, abs=1e-6)
    assert no_prior[13]["score_spam"] == 0.0 and no_prior[13]["score_ham"] == 0.0


def test_count_line_grammar(spark):
    # Deliberately malformed lines, made up for the test.
    lines = [
        (1, "1 2 0 "), (2, "1 x 0"), (3, "1.5 2 0"), (4, "1  2 0"), (5, "   "), (6, ""),
        (7, "1\t2\t0"), (8, "3 1\r"), (9, "0 0 2"), (10, "1"), (11, " 1 0"), (12, "99999999999 1"),
        (13, "+4 -1 1"),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, line string").select(
        "line_id", F.lit(None).cast("string").alias("mailbox"), F.lit(None).cast("timestamp").alias("received_at"),
        F.lit(None).cast("timestamp").alias("loaded_at"), "line",
    )
    out = _by(classify_count_lines(df).collect(), "line_id")
    assert 5 not in out and 6 not in out
    assert out[1]["status"] == "valid" and out[1]["features"] == [1, 2] and out[1]["label"] == 0
    assert {i for i in (2, 3, 4, 7, 8, 11, 12) if out[i]["status"] == "invalid"} == {2, 3, 4, 7, 8, 11, 12}
    assert out[9]["label"] == 2 and out[10]["features"] == [] and out[13]["features"] == [4, -1]


def test_point_line_grammar_and_linear_model(spark):
    # Regression lines made up for the test; theta = [0.5, 2, -1].
    lines = [(1, "1,1,1"), (2, "4,2,0"), (3, "0,0,3"), (4, "1,1"), (5, "1,1,1,1"), (6, "y,x1"), (7, " "),
             (8, "2, 1.0e0 ,\r"), (9, "3 ,1\r")]
    df = spark.createDataFrame([(i, "f", l) for i, l in lines], "point_id bigint, source_file string, line string")
    theta = (0.5, 2.0, -1.0)
    c = _by(classify_point_lines(df, len(theta)).collect(), "point_id")
    assert 7 not in c
    assert c[5]["reason"] is not None and c[6]["reason"] is not None and c[8]["reason"] is not None
    assert c[9]["reason"] is None and c[9]["features"] == [1.0]
    valid = classify_point_lines(df, len(theta)).filter(F.col("reason").isNull())
    preds = _by(linear.with_prediction(valid, theta).collect(), "point_id")
    assert [preds[i]["y_hat"] for i in (1, 2, 3, 4)] == pytest.approx([1.5, 4.5, -2.5, 2.5])
    first3 = valid.filter(F.col("point_id") <= 3)
    summary = linear.prediction_summary(first3, theta=theta).first()
    assert summary["total"] == pytest.approx(3.5) and summary["cost"] == pytest.approx(6.75)


SCORES = [(0.9, 1), (0.8, 1), (0.8, 0), (0.6, 1), (0.4, 0), (0.2, 0)]


def test_roc_curve_and_area(spark):
    df = spark.createDataFrame(SCORES, "score double, label int")
    curve = _by(ranking.roc_curve(df, [], "score", F.col("label") == 1).collect(), "threshold")
    assert [curve[t]["tp"] for t in (0.9, 0.8, 0.6, 0.4, 0.2)] == [1, 2, 3, 3, 3]
    assert [curve[t]["fp"] for t in (0.9, 0.8, 0.6, 0.4, 0.2)] == [0, 1, 1, 2, 3]
    auc = ranking.roc_auc(df, [], "score", F.col("label") == 1).first()["auc"]
    assert auc == pytest.approx(7.5 / 9)
    neg = df.withColumn("score", -F.col("score"))
    assert ranking.roc_auc(neg, [], "score", F.col("label") == 1).first()["auc"] == pytest.approx(1 - 7.5 / 9)
    one_class = spark.createDataFrame([(0.5, 1), (0.7, 1)], "score double, label int")
    assert ranking.roc_auc(one_class, [], "score", F.col("label") == 1).first()["auc"] is None


def test_binned_area_close_to_exact(spark):
    import random

    rnd = random.Random(7)
    data = [(round(rnd.random(), 4), int(rnd.random() < 0.4), "r") for _ in range(3000)]
    df = spark.createDataFrame(data, "score double, label int, run string")
    exact = ranking.roc_auc(df, ["run"], "score", F.col("label") == 1).first()["auc"]
    approx = ranking.binned_roc_auc(df, ["run"], "score", F.col("label") == 1).first()["auc"]
    assert abs(exact - approx) < 0.005


def test_ordered_running_sums_equal_a_plain_window(spark):
    import random

    rnd = random.Random(3)
    # Skewed groups: group 'a' holds most rows, with many tied keys.
    data = [("a" if rnd.random() < 0.7 else "b", float(rnd.randint(0, 50)), rnd.randint(1, 5), i) for i in range(2000)]
    df = spark.createDataFrame(data, "g string, x double, v int, id int")
    got = ranking.ordered_running_sums(df, ["g"], "x", ["v"], tie_col="id", rows_per_range=10)
    w = Window.partitionBy("g").orderBy("x", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = {r["id"]: r["c"] for r in df.withColumn("c", F.sum("v").over(w)).collect()}
    assert {r["id"]: r["cum_v"] for r in got.collect()} == want
    ranges = ranking.in_ranges(df, [F.col("g"), F.col("x"), F.col("id")], 200)
    used = {r["g"]: r["n"] for r in ranges.groupBy("g").agg(F.countDistinct("_range").alias("n")).collect()}
    assert used["a"] > 1.5 * used["b"] > 50


def test_split_is_a_function_of_the_id(spark):
    from mailsieve.functions.hashing import keyed_hash, split_side

    ids = spark.range(0, 2000).withColumnRenamed("id", "line_id")
    a = {r["line_id"]: r["s"] for r in ids.select("line_id", split_side("line_id").alias("s")).collect()}
    b = {r["line_id"]: r["s"] for r in ids.repartition(13).select("line_id", split_side("line_id").alias("s")).collect()}
    assert a == b
    h = {r["line_id"]: r["h"] for r in ids.filter("line_id < 3").select("line_id", keyed_hash("line_id").alias("h")).collect()}
    assert h == {0: 2175927976, 1: 3502069533, 2: 3740562595}


def test_stratified_folds_are_balanced(spark):
    from mailsieve.operators.folds import stratified_fold

    rows = spark.range(0, 503).select(F.col("id").alias("line_id"), (F.col("id") % 3 == 0).cast("int").alias("c"))
    folded = stratified_fold(rows, "c", "line_id", 10)
    sizes = folded.groupBy("c", "fold").count().collect()
    for c in (0, 1):
        counts = [r["count"] for r in sizes if r["c"] == c]
        assert max(counts) - min(counts) <= 1 and len(counts) == 10
