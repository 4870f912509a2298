"""Text-file chain, fitted linear model, tree job and month-by-month tests on small hand-worked inputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from mailsieve.operators import linear
from mailsieve.plans import arff_jobs, batch_jobs, holdout
from mailsieve.sources.arff import ARFF_LINES_SCHEMA
from mailsieve.sources.count_lines import COUNT_LINES_SCHEMA


def test_fit_linear_finds_exact_coefficients(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 2)) * [1.0, 1000.0]
    rows = [(float(2 + 3 * a - 0.5 * b), [float(a), float(b)]) for a, b in x] + [(5.0, [1.0])]
    points = spark.createDataFrame(rows, "y double, features array<double>")
    assert linear.fit_linear(points, 2) == pytest.approx([2.0, 3.0, -0.5], abs=1e-9)


def test_fit_linear_takes_shortest_of_equal_solutions(spark):
    rows = [(float(2 * a), [float(a), float(a)]) for a in range(-3, 4)]
    points = spark.createDataFrame(rows, "y double, features array<double>")
    assert linear.fit_linear(points, 3) == pytest.approx([0.0, 1.0, 1.0, 0.0], abs=1e-9)
    assert linear.fit_linear(points.limit(0), 3) is None


def test_compressed_split_keeps_every_line(spark, tmp_path):
    lines = [f"{k % 7} 0 {k % 2}" for k in range(200)] + ["1 2\r3 0"]
    (tmp_path / "mail.txt").write_bytes("\n".join(lines).encode())
    split = batch_jobs.split_text_job(spark, str(tmp_path / "mail.txt"), str(tmp_path / "split"), compression="gzip")
    back = [r["value"] for side in ("train", "test") for r in spark.read.text(f"{split}/{side}", lineSep="\n").collect()]
    assert sorted(back) == sorted(lines)


def test_each_month_is_judged_by_earlier_mail_only(spark, tmp_path):
    def mail(number: int, month: int, line: str):
        return number, None, None, dt.datetime(2026, month, 15), line

    # In May the first word turns from spam to ham, which the model can know in June at the earliest.
    rows = [
        mail(1, 4, "3 0 1"), mail(2, 4, "0 3 0"), mail(3, 5, "1 0 0"), mail(4, 5, "0 1 0"),
        mail(5, 5, "9 0 0"), mail(6, 6, "1 0 0"),
    ]
    spark.createDataFrame(rows, COUNT_LINES_SCHEMA).write.parquet(str(tmp_path / "count_lines.parquet"))
    found = {r["month"].month: tuple(r)[1:] for r in holdout.monthly_forward_accuracy(spark, str(tmp_path)).collect()}
    assert found == {5: (2, 3, 1, pytest.approx(100 / 3)), 6: (5, 1, 1, 100.0)}


def test_pooled_curve_encloses_the_pooled_area(spark, sf001):
    curve = arff_jobs.mixed_nb_roc_curve(spark, sf001).orderBy("tp", "fp").collect()
    points = [(0.0, 0.0), *((r["fpr"], r["tpr"]) for r in curve)]
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))
    assert area == pytest.approx(arff_jobs.cross_validated_roc(spark, sf001).first()["auc"], abs=1e-6)
    assert points[-1] == (1.0, 1.0)


def test_tree_job_writes_nodes_and_listing(spark, tmp_path):
    header = ["@relation mail", "@attribute links numeric", "@attribute class {spam,ham}", "@data"]
    train = header + [f"{k},{'spam' if k > 5 else 'ham'}" for k in range(12)]
    test = [*header, "2,ham", "11,ham", "7,?"]
    lines = [(k, name, line) for name, part in (("a", train), ("b", test)) for k, line in enumerate(part, 100 * (name == "b"))]
    spark.createDataFrame(lines, ARFF_LINES_SCHEMA).write.parquet(str(tmp_path / "arff"))
    run = batch_jobs.tree_job(spark, str(tmp_path / "arff"), str(tmp_path / "out"), "a", "b")
    nodes = spark.read.parquet(f"{run}/nodes").orderBy("node").collect()
    assert [(n["attribute"], n["threshold"], n["predicted"]) for n in nodes[1:]] == [(None, None, "ham"), (None, None, "spam")]
    assert (nodes[0]["attribute"], nodes[0]["threshold"]) == ("links", 5.0)
    listing = sorted(r["value"] for r in spark.read.text(f"{run}/listing").collect())
    assert listing == [
        "1\tham\tham\t0.0000,1.0000", "2\tham\tspam\t1.0000,0.0000", "3\t?\tspam\t1.0000,0.0000",
    ]
