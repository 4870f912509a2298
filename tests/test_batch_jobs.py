"""Batch entry points: outputs, quarantine, model text round trip, reruns."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from mailsieve import runtime
from mailsieve.plans import batch_jobs, count_stats, holdout, stored_model


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="mailsieve-job-")


def test_split_job_writes_both_sides_and_rerun_replaces(spark, sf001):
    out = _fresh()
    src = os.path.join(sf001, "count_lines.parquet")
    first = batch_jobs.split_job(spark, src, out)
    second = batch_jobs.split_job(spark, src, out)
    assert runtime.latest_run(spark, out) == second != first
    written = spark.read.parquet(second)
    expected = holdout.split_count_lines(spark, sf001)
    assert written.count() == expected.count()
    sides = {r["split"]: r["count"] for r in written.groupBy("split").count().collect()}
    want = {r["split"]: r["count"] for r in expected.groupBy("split").count().collect()}
    assert sides == want
    assert written.filter(F.rtrim("line") == "").count() == 0


def test_train_job_text_matches_model_and_feeds_evaluation(spark, sf001):
    out = _fresh()
    src = os.path.join(sf001, "count_lines.parquet")
    run = batch_jobs.train_nb_model_job(spark, src, out)
    quarantined = spark.read.parquet(f"{run}/quarantine").count()
    assert quarantined == count_stats.quarantine_count_lines(spark, sf001).count()
    stats = spark.read.text(f"{run}/text/STATS").collect()
    keys = [r["value"].split("\t")[0] for r in stats]
    assert "Computed Spam Tokens: " in keys and "P(spam)" in keys
    ev = batch_jobs.evaluate_nb_job(
        spark, src, _fresh(), f"{run}/text/PROBSPAM", f"{run}/text/PROBHAM", f"{run}/text/STATS"
    )
    report = {r["value"].split("\t")[0]: r["value"].split("\t")[1] for r in spark.read.text(f"{ev}/report").collect()}
    assert set(report) == {"correct", "wrong", "total", "Accuracy: ", "Error Rate: "}
    assert float(report["correct"]) + float(report["wrong"]) == float(report["total"])


def test_evaluate_job_agrees_with_stored_model_query(spark, sf001, tmp_path):
    model_lines = spark.read.parquet(os.path.join(sf001, "model_lines.parquet")).filter(
        F.col("model") == stored_model.DEFAULT_MODEL
    )
    for name in ("PROBSPAM", "PROBHAM", "STATS"):
        model_lines.filter(F.col("file") == name).orderBy("entry_id").select("line").coalesce(1).write.text(
            str(tmp_path / name)
        )
    run = batch_jobs.evaluate_nb_job(
        spark, os.path.join(sf001, "count_lines.parquet"), _fresh(),
        str(tmp_path / "PROBSPAM"), str(tmp_path / "PROBHAM"), str(tmp_path / "STATS"),
    )
    report = {r["value"].split("\t")[0]: float(r["value"].split("\t")[1]) for r in spark.read.text(f"{run}/report").collect()}
    want = stored_model.evaluate_nb_with_priors(spark, sf001).first()
    assert report["correct"] == want["correct"] and report["total"] == want["total"]


def test_linear_job_quarantines_wide_rows(spark, sf001):
    run = batch_jobs.linear_predictions_job(spark, os.path.join(sf001, "point_lines.parquet"), _fresh())
    preds = spark.read.parquet(f"{run}/predictions")
    quarantine = spark.read.parquet(f"{run}/quarantine")
    assert preds.count() > 0
    assert preds.join(quarantine, "point_id").count() == 0
