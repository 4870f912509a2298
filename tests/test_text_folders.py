"""Text folders give the same rows as tables, in file order, also when files are read in many pieces.

All file contents are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailsieve.operators import linear
from mailsieve.plans import batch_jobs
from mailsieve.sources import arff, text_lines
from mailsieve.sources.arff import ARFF_LINES_SCHEMA

HEADER = ["% made up", "@relation r", "@attribute n numeric", "@attribute kind {a,'b c'}", "@attribute class {spam,ham}", "@data"]


@pytest.fixture
def small_pieces(spark):
    """Files are cut every few bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "61", "spark.sql.files.openCostInBytes": "7"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_lines_keep_their_order_in_split_files(spark, tmp_path, small_pieces):
    files = {
        "site a/x.txt": ["", "", *[f"line {k} " + "é" * (k % 40) for k in range(70)], "\r", "", "end"],
        "site+b/x.txt": [""] * 300, "y.txt": ["only one, without a newline"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines) + ("" if name == "y.txt" else "\n"), newline="")
    read = text_lines.read_numbered_text(spark, str(tmp_path)).collect()
    for name, lines in files.items():
        own = sorted((r["line_id"], r["line"]) for r in read if r["file"] == name)
        assert [line for _, line in own] == lines and len({number for number, _ in own}) == len(own)
    assert {r["file"] for r in text_lines.read_numbered_text(spark, str(tmp_path / "y.txt")).collect()} == {"y.txt"}


def test_arff_folder_gives_the_rows_of_the_table(spark, tmp_path, small_pieces):
    data = [f"{k}, {'a' if k % 3 else chr(39) + 'b c' + chr(39)} ,{'spam' if k % 2 else 'ham'}" for k in range(30)] + ["x,a,ham", "1,a"]
    (tmp_path / "m.arff").write_text("\n".join(HEADER + data))
    table = spark.createDataFrame([(k, "m.arff", line) for k, line in enumerate(HEADER + data)], ARFF_LINES_SCHEMA)
    by_table, by_text = arff.load_arff(table), arff.load_arff(arff.read_arff_text(spark, str(tmp_path)))
    for part in ("rows", "invalid"):
        left, right = (getattr(t, part).drop("line_id").collect() for t in (by_table, by_text))
        assert sorted(map(str, left)) == sorted(map(str, right)) and left
    assert by_table.attributes == by_text.attributes


def test_each_site_is_judged_by_the_others(spark, tmp_path):
    (tmp_path / "in").mkdir()
    sites = {
        "one.arff": (HEADER, ["1,a,spam", "2,a,spam", "9,'b c',ham", "8,?,ham", "oops"]),
        "two.arff": (["@attribute class {spam,ham}", "@attribute n numeric", "@data"], ["spam,1.5", "ham,8.5", "spam,9"]),
        "three.arff": (["@attribute other numeric", "@attribute class {spam,ham}", "@data"], ["5,ham", "?,ham", "5,?"]),
    }
    for name, (header, data) in sites.items():
        (tmp_path / "in" / name).write_text("\n".join([*header, *data]))
    run = batch_jobs.cross_site_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    got = {r["file"]: tuple(r)[1:] for r in spark.read.parquet(f"{run}/accuracy").collect()}
    # The others know ham only by n = 8.5, a single point, and site three knows no attribute of theirs: more ham than spam there is none.
    assert got["one.arff"][:2] == (5, 4) and got["two.arff"][:2] == (6, 3)
    assert got["two.arff"][2] == 2 and got["three.arff"] == (7, 2, 0, 0.0)
    assert [r["line"] for r in spark.read.parquet(f"{run}/quarantine").collect()] == ["oops"]


def test_linear_model_from_csv_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = [f"{2 + 3 * k},{k}" for k in range(300)] + ["y,x1", "", "1,n/a"]
    (tmp_path / "in" / "a.csv").write_text("\n".join(lines[:100]))
    (tmp_path / "in" / "b.csv").write_text("\n".join(lines[100:]))
    run = batch_jobs.fit_and_test_linear_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    compared = {r["model"]: r for r in spark.read.parquet(f"{run}/comparison").collect()}
    assert compared["fitted"]["train_rows"] + compared["fitted"]["test_rows"] == 300 and compared["fitted"]["test_rows"] > 10
    assert compared["fitted"]["rmse"] < 1e-6 < compared["fixed"]["rmse"]
    assert linear.read_theta(spark, f"{run}/theta")[:2] == pytest.approx([2, 3])
    assert spark.read.parquet(f"{run}/quarantine").count() == 2
    assert spark.read.parquet(f"{run}/predictions").filter(F.abs(F.col("y_hat") - F.col("y")) < 1e-6).count() == compared["fitted"]["test_rows"]


def test_bernoulli_report_from_text_files(spark, tmp_path):
    files = {
        "mail": "2 0 1\n0 3 0\n1 5\n5 1 1\n1 x 1", "PROBSPAM": "0\t-0.1\n1\t-3.0", "PROBHAM": "0\t-2.0\n1\tNaN",
        "STATS": "P(spam)\t-0.5\nP(ham)\t-0.9", "MEAN": "\n".join(f"{at}\t{mean}" for mean in (9.0, 8.0, 1.0) for at in (0, 1, 7)),
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    path = {name: str(tmp_path / name) for name in files}
    run = batch_jobs.bernoulli_job(
        spark, path["mail"], str(tmp_path / "out"), path["PROBSPAM"], path["PROBHAM"], path["STATS"], path["MEAN"], text=True
    )
    report, shares = (dict(line.split("\t") for line in spark.read.text(f"{run}/{name}").toPandas()["value"]) for name in ("report", "shares"))
    assert {k: v for k, v in report.items() if not k.startswith("bern")} == {
        "correct": "3.0", "wrong": "1.0", "total": "4.0", "Accuracy: ": "75.0", "Error Rate: ": "25.0"}
    assert [report[f"bern_0_{k}"] for k in range(4)] == ["0.0", "2.0", "2.0", "0.0"]
    assert [report[f"bern_1_{k}"] for k in range(4)] == ["2.0", "0.0", "0.0", "1.0"]
    assert shares["bern_1_3"] == "0.5" and "bern_7_0" not in report
