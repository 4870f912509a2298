"""Streaming jobs over small arrival files built here (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from mailsieve.sources.count_lines import COUNT_LINES_SCHEMA
from mailsieve.streaming import jobs

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

# (line_id, received day offset, loaded day offset, line); line 5 arrives 10 days late.
LINES = [
    (1, 0, 0, "1 2 0 1"),
    (2, 0, 0, "0 0 3 0"),
    (3, 1, 1, "2 x 1"),
    (4, 1, 1, "   "),
    (5, 0, 10, "4 0 0 1"),
    (6, 10, 10, "0 1 1 2"),
]


def _arrivals(spark, root: str) -> str:
    src = os.path.join(root, "source")
    for day in sorted({l[2] for l in LINES}):
        rows = [
            (lid, "mbx", T0 + dt.timedelta(days=r), T0 + dt.timedelta(days=ld), line)
            for lid, r, ld, line in LINES if ld == day
        ]
        part = os.path.join(root, f"day-{day}")
        spark.createDataFrame(rows, COUNT_LINES_SCHEMA).coalesce(1).write.parquet(part)
        os.makedirs(src, exist_ok=True)
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                target = os.path.join(src, f"day-{day:03d}-{f}")
                shutil.copy2(os.path.join(part, f), target)
                stamp = 1_700_000_000 + day * 60
                os.utime(target, (stamp, stamp))
    return src


def test_class_statistics_and_daily_counts(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src = _arrivals(spark, root)
    stats = {r["scope"]: r for r in jobs.class_statistics(spark, src, f"{root}/a", f"{root}/a-chk").collect()}
    assert (stats["spam"]["n_docs"], stats["ham"]["n_docs"], stats["total"]["n_docs"]) == (2, 2, 4)
    assert stats["spam"]["n_tokens"] == 7 and stats["ham"]["n_tokens"] == 5
    assert jobs.quarantined(spark, f"{root}/a").select("line_id").collect()[0]["line_id"] == 3
    daily = {(r["day"], r["label"]): r for r in jobs.daily_class_counts(spark, src, f"{root}/b", f"{root}/b-chk").collect()}
    first = daily[(T0.date(), 1)]
    assert first["lines"] == 2 and first["late"] == 1 and first["tokens"] == 7


def test_daily_counts_store_lengths_instead_of_all_counts(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    jobs.daily_class_counts(spark, _arrivals(spark, root), f"{root}/o", f"{root}/chk")
    typed = spark.read.parquet(f"{root}/o/typed")
    assert "features" not in typed.columns
    assert {r["line_id"]: r["n_tokens"] for r in typed.collect()} == {1: 3, 2: 3, 3: None, 5: 4, 6: 2}


def test_feature_sums_come_from_the_counts_that_are_not_zero(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    lines = ["0 2 0 0 0 1", "0 1 1", "0 0 0 0", "5", "3 0 0"]
    rows = [(k, "mbx", T0, T0, line) for k, line in enumerate(lines)]
    spark.createDataFrame(rows, COUNT_LINES_SCHEMA).write.parquet(f"{root}/source")
    got = jobs.feature_sums(spark, f"{root}/source", f"{root}/o", f"{root}/chk").collect()
    assert {r["feature"]: (r["total"], r["lines"]) for r in got if r["scope"] == "spam"} == {0: (0, 2), 1: (3, 2), 2: (0, 1), 3: (0, 1), 4: (0, 1)}
    assert {r["feature"]: (r["total"], r["lines"]) for r in got if r["scope"] == "ham"} == {0: (3, 2), 1: (0, 2), 2: (0, 1)}
    assert {r["feature"]: (r["total"], r["lines"]) for r in got if r["scope"] == "total"} == {0: (3, 4), 1: (3, 4), 2: (0, 2), 3: (0, 1), 4: (0, 1)}
    assert {r["line_id"]: r["counts"] for r in spark.read.parquet(f"{root}/o/typed").collect()} == {0: [2, 0], 1: [1], 2: [0], 3: [], 4: [3, 0]}


def test_evaluation_reads_only_the_counts_that_are_not_zero(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    weights = spark.createDataFrame([(0, -0.1, -3.0), (1, -3.0, -0.1), (2, None, -9.0)], "feature int, w_spam double, w_ham double")
    priors = spark.createDataFrame([(-0.7, -0.7)], "prior_spam double, prior_ham double")
    rows = [(k, "mbx", T0, T0, line) for k, line in enumerate(["2 0 0 1", "0 3 0 0", "0 1 0 1", "0 0 0 1"])]
    spark.createDataFrame(rows, COUNT_LINES_SCHEMA).write.parquet(f"{root}/source")
    report = jobs.nb_evaluation(spark, f"{root}/source", f"{root}/o", f"{root}/chk", weights, priors).first()
    assert (report["correct"], report["wrong"], report["total"]) == (3, 1, 4)
    assert "features" not in spark.read.parquet(f"{root}/o/typed").columns


def test_rerun_does_not_double_count(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src = _arrivals(spark, root)
    for _ in range(2):
        out = jobs.class_statistics(spark, src, f"{root}/o", f"{root}/chk")
    assert {r["scope"]: r["n_docs"] for r in out.collect()}["total"] == 4


def test_parsed_lines_are_not_sorted_into_folders(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    typed = jobs.parse_count_stream(spark, _arrivals(spark, root), f"{root}/o", f"{root}/chk")
    assert not [name for name in os.listdir(typed) if name.startswith("status=")]
    assert sorted(r["status"] for r in spark.read.parquet(typed).collect()) == ["invalid"] + 4 * ["valid"]


def test_split_writer_routes_every_non_blank_line_once(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    src = _arrivals(spark, root)
    out = jobs.split_writer(spark, src, f"{root}/s", f"{root}/s-chk")
    again = jobs.split_writer(spark, src, f"{root}/s", f"{root}/s-chk")
    ids = sorted(r["line_id"] for r in again.collect())
    assert ids == [1, 2, 3, 5, 6] and out.count() == 5
    assert spark.read.parquet(f"{root}/s/lines").filter(F.col("line_id") == 3).first()["line"] == "2 x 1"
    files = [name for _, _, names in os.walk(f"{root}/s/lines") for name in names if name.startswith("part-")]
    assert files and all(name.endswith(".zstd.parquet") or name.endswith(".zst.parquet") for name in files)


def test_lines_two_months_late_still_reach_their_day(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    days = [(1, 0, "1 1"), (2, 61, "2 0"), (3, 0, "5 1")]
    for number, (line_id, received, line) in enumerate(days):
        row = (line_id, "mbx", T0 + dt.timedelta(days=received), T0 + dt.timedelta(days=61 * min(number, 1)), line)
        spark.createDataFrame([row], COUNT_LINES_SCHEMA).write.mode("append").parquet(f"{root}/source")
        daily = jobs.daily_class_counts(spark, f"{root}/source", f"{root}/out", f"{root}/chk")  # resumes each time
    got = {(r["day"], r["label"]): (r["lines"], r["tokens"], r["late"]) for r in daily.collect()}
    assert got == {(T0.date(), 1): (2, 6, 1), (T0.date() + dt.timedelta(days=61), 0): (1, 2, 0)}


def test_sources_without_lines(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    os.makedirs(f"{root}/source")
    where = f"{root}/source", f"{root}/out", f"{root}/chk"
    assert jobs.daily_class_counts(spark, *where).count() == 0
    assert {r["n_docs"] for r in jobs.class_statistics(spark, where[0], f"{root}/b", f"{root}/b-chk").collect()} == {0}
    assert jobs.linear_cost(spark, where[0], f"{root}/c", f"{root}/c-chk").first()["n_rows"] == 0
