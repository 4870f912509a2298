"""Odd inputs and sizes that must not change a job's meaning.  All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mailsieve import runtime
from mailsieve.operators import bayes
from mailsieve.plans import batch_jobs, count_stats, holdout, scores, stored_model
from mailsieve.sources import arff, count_lines
from mailsieve.streaming.jobs import utc_day


def _count_table(spark, path, texts):
    now = dt.datetime(2026, 5, 1)
    rows = [(i, "m", now, now, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, count_lines.COUNT_LINES_SCHEMA).write.parquet(f"{path}/count_lines.parquet")


def test_class_counts_of_a_table_without_lines_are_zero(spark, tmp_path):
    _count_table(spark, tmp_path, ["", "  "])
    rows = count_stats.class_doc_counts(spark, str(tmp_path)).collect()
    assert len(rows) == 3 and all(r[-1] == 0 for r in rows)


def test_a_trailing_newline_is_no_valid_count_line(spark, tmp_path):
    _count_table(spark, tmp_path, ["1 2 0", "1 2 0\n"])
    assert [r["line_id"] for r in count_lines.count_rows(spark, str(tmp_path)).collect()] == [0]


def test_very_wide_count_lines_are_judged(spark, tmp_path):
    wide = "1 " * 50_000
    _count_table(spark, tmp_path, [wide + "0", wide + "x", wide + "1-2", wide + "9999999999", wide + "00000000007"])
    rows = {r["line_id"]: r["label"] for r in count_lines.count_rows(spark, str(tmp_path)).collect()}
    reasons = {r["line_id"]: r["reason"] for r in count_lines.count_quarantine(spark, str(tmp_path)).collect()}
    assert rows == {0: 0, 4: 7}
    assert reasons == {1: "field is not an integer", 2: "field is not an integer", 3: "integer out of 32-bit range"}


def test_parsed_count_lines_are_stored_without_sorting_them(spark, tmp_path):
    lines = spark.createDataFrame(
        [(i, "m", None, dt.datetime(2026, 5, 1), "1 0" if i % 2 else "x") for i in range(6)], count_lines.COUNT_LINES_SCHEMA
    ).coalesce(1)
    stored = count_lines._materialize_parsed(spark, count_lines.classify_count_lines(lines), f"test-{tmp_path.name}-{id(lines)}")
    assert [r["status"] for r in stored.collect()] == ["invalid", "valid"] * 3


def test_small_files_are_dealt_out_without_sorting_their_lines(spark, tmp_path):
    rows = [(i, "m", None, dt.datetime(2026, 5, 1), "1 0") for i in range(50)]
    spark.createDataFrame(rows, count_lines.COUNT_LINES_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/count_lines.parquet")
    parsed = count_lines._parsed(spark, f"{tmp_path}/count_lines.parquet")
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning" not in plan  # Spark sorts all lines of a task before it
    assert parsed.count() == 50


def test_split_output_keeps_text_and_trains(spark, tmp_path):
    texts = [f"{i % 3} {i % 5} {i % 2}" for i in range(60)] + ["1 2 0\r", "1\r2 0"]
    _count_table(spark, tmp_path, texts)
    run = batch_jobs.split_job(spark, f"{tmp_path}/count_lines.parquet", f"{tmp_path}/split")
    assert sorted(r["line"] for r in spark.read.parquet(run).collect()) == sorted(texts)
    model = batch_jobs.train_nb_model_job(spark, f"{run}/split=train", f"{tmp_path}/model")
    assert spark.read.parquet(f"{model}/model").count() > 0


def test_day_is_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(utc_day(F.timestamp_seconds(F.lit(86_400))).alias("d")).first()
        assert row["d"] == dt.date(1970, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_dense_vector_of_a_wide_model_with_gaps(spark):
    weights = spark.range(0, 50_000, 2).select(
        F.lit("m").alias("model"), F.col("id").cast("int").alias("feature"), F.col("id").cast("double").alias("w")
    )
    vector = bayes.dense_vectors(weights, ["model"], ["w"]).first()["w_vec"]
    assert len(vector) == 49_999 and vector[4] == 4.0 and vector[5] is None and vector[-1] == 49_998.0


def test_text_columns_are_kept_without_sorting_the_cells(spark):
    rows = spark.createDataFrame([(1, "a", "m", [1, 0]), (2, None, "m", [0, 2])], "line_id long, mailbox string, model string, features array<int>")
    weights = spark.createDataFrame([("m", 0, -1.0, -2.0), ("m", 1, -3.0, -4.0)], "model string, feature int, w_spam double, w_ham double")
    scored = bayes.score_counts(rows, weights, None, ["model"])
    assert "SortAggregate" not in scored._jdf.queryExecution().executedPlan().toString()
    got = {r["line_id"]: (r["mailbox"], r["score_spam"], r["score_ham"]) for r in scored.collect()}
    assert got == {1: ("a", -1.0, -2.0), 2: (None, -6.0, -8.0)}


def test_cross_validation_does_not_store_lines_again(spark, tmp_path):
    _count_table(spark, tmp_path, [f"{i % 3} {i % 5} {i % 2}" for i in range(60)])
    report = holdout.count_nb_cross_validation(spark, str(tmp_path))
    stored = [line for line in report._jdf.queryExecution().toString().splitlines() if "ExistingRDD" in line or "LogicalRDD" in line]
    assert not any("features" in line for line in stored)
    assert sum(r["lines"] for r in report.collect()) == 60


def test_every_model_scores_every_line(spark):
    rows = spark.createDataFrame([(1, 1, [2, 0]), (2, 0, [0, 0])], "line_id bigint, label int, features array<int>")
    weights = spark.createDataFrame(
        [("a", 0, -1.0, -2.0), ("b", 1, -3.0, -4.0)], "model string, feature int, w_spam double, w_ham double"
    )
    priors = spark.createDataFrame([("a", -0.5, -0.25)], "model string, prior_spam double, prior_ham double")
    got = {(r["model"], r["line_id"]): (r["score_spam"], r["score_ham"]) for r in bayes.score_with_all(rows, weights, priors, "model").collect()}
    assert got == {("a", 1): (-2.5, -4.25), ("a", 2): (-0.5, -0.25), ("b", 1): (0.0, 0.0), ("b", 2): (0.0, 0.0)}


def _stored_count_tables(spark):
    return {name for name in runtime.list_dirs(spark, runtime.work_dir(spark)) if name.startswith("count-lines-")}


def test_cells_are_taken_without_storing_the_lines_first(spark, tmp_path):
    _count_table(spark, tmp_path, ["1 2 0", "5 x 1", " ", "7", "-3 1"])
    before = _stored_count_tables(spark)
    cells = count_stats.unpivot_feature_cells(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, cells)) == [(0, 0, 0, 1), (0, 0, 1, 2), (4, 1, 0, -3)]
    assert _stored_count_tables(spark) == before
    count_lines.count_rows(spark, str(tmp_path))
    assert sorted(count_stats.unpivot_feature_cells(spark, str(tmp_path)).collect()) == sorted(cells)


def test_counts_are_marked_without_storing_the_lines_first(spark, tmp_path):
    _count_table(spark, tmp_path, ["1 2 0", "5 x 1", "7"])
    before = _stored_count_tables(spark)
    marked = count_stats.binarize_counts_at_mean(spark, str(tmp_path), threshold=1).collect()
    assert sorted(map(tuple, marked)) == [(0, 0, 1, False), (0, 1, 2, True)]
    assert _stored_count_tables(spark) == before


HEADER = ["@RELATION r", "@attribute x numeric", "@attribute class {'a b',c}", "@data"]


def test_misfit_arff_lines_are_listed_with_a_reason(spark):
    data = ["1,c", " 2.5e3 , 'a b' ", "?,?", "", "% note", "1", "1,c,", "x,c", "1,C", "1,c\n"]
    lines = spark.createDataFrame([(i, "f", t) for i, t in enumerate(HEADER + data)], arff.ARFF_LINES_SCHEMA)
    bad = {r["line"]: r["reason"] for r in arff.misfit_lines(lines).collect()}
    assert set(bad) == {"1", "1,c,", "x,c", "1,C", "1,c\n"}
    assert bad["1"] == "too few fields" and bad["x,c"] == "value does not fit attribute 1"


def test_cutoff_catches_most_spam_within_the_limit(spark, tmp_path):
    now = dt.datetime(2026, 5, 1)
    marks = [(0.9, 1), (0.8, 1), (0.7, 0), (0.6, 1), (0.1, 0)]
    rows = [(i, "r", None, s, y, now) for i, (s, y) in enumerate(marks)] + [(9, "only-ham", None, 0.5, 0, now)]
    spark.createDataFrame(rows, scores.FILTER_SCORES_SCHEMA).write.parquet(f"{tmp_path}/filter_scores.parquet")
    strict = {r["run"]: r for r in scores.choose_spam_cutoff(spark, str(tmp_path)).collect()}
    loose = {r["run"]: r for r in scores.choose_spam_cutoff(spark, str(tmp_path), 0.5).collect()}
    assert (strict["r"]["cutoff"], strict["r"]["tp"], strict["r"]["fp"]) == (0.8, 2, 0)
    assert (loose["r"]["cutoff"], loose["r"]["tp"], loose["r"]["fp"]) == (0.6, 3, 1)
    assert (strict["only-ham"]["cutoff"], strict["only-ham"]["tp"], strict["only-ham"]["recall"]) == (None, 0, None)


def test_weight_drift_between_versions(spark, tmp_path):
    rows = [
        (1, "v1", "PROBSPAM", "0\t-1.0"), (2, "v1", "PROBSPAM", "0\t-2.0"), (3, "v1", "PROBHAM", "1\t-Infinity"),
        (4, "v2", "PROBSPAM", "0\t-0.5"), (5, "v2", "PROBHAM", "1\t-Infinity"), (6, "v2", "PROBHAM", "2\tNaN"),
    ]
    spark.createDataFrame(rows, "entry_id long, model string, file string, line string").write.parquet(f"{tmp_path}/model_lines.parquet")
    got = {(r["feature"], r["label"]): r["change"] for r in stored_model.model_weight_drift(spark, str(tmp_path)).collect()}
    assert got == {(0, 1): 1.5, (1, 0): 0.0, (2, 0): None}
