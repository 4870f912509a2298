"""Mixed naive Bayes against plain Python: fitting, cross-validation, large means, files without nominal attributes.

The ARFF files below are made up for the tests.
"""

from __future__ import annotations

import math
import statistics

import pytest

from mailsieve.plans import arff_jobs
from mailsieve.sources.arff import ARFF_LINES_SCHEMA

FAR = 1_700_000_000


def plain_log_joint(train, row, label, numeric, domains):
    """ln prior + sum of ln densities or add-one frequencies; ``row`` and training rows end in their class."""
    own = [r for r in train if r[-1] == label]
    total = math.log(len(own) / len(train))
    for k, value in enumerate(row[:-1]):
        known = [r[k] for r in own if r[k] is not None]
        if value is None or (k in numeric and not known):
            continue
        if k in numeric:
            var = max(statistics.pvariance(known), 1e-9)
            total += -0.5 * math.log(2 * math.pi * var) - (value - statistics.fmean(known)) ** 2 / (2 * var)
        else:
            total += math.log((known.count(value) + 1) / (len(known) + len(domains[k])))
    return total


def write_lines(spark, path, header, files):
    """``arff_lines.parquet`` with one header for all files; each row is a list of values, None for missing."""
    rows = []
    for file, data in files.items():
        lines = [*header, "@data", *[",".join("?" if v is None else str(v) for v in r) for r in data]]
        rows += [(len(rows) + k, file, line) for k, line in enumerate(lines)]
    spark.createDataFrame(rows, ARFF_LINES_SCHEMA).write.parquet(f"{path}/arff_lines.parquet")


@pytest.fixture(scope="module")
def far_numbers(spark, tmp_path_factory):
    """Numbers far from zero that vary little, and no nominal attribute besides the class."""
    path = tmp_path_factory.mktemp("far")
    train = [(FAR + 20 * (k % 3) + (5 if k % 2 else 0), "spam" if k % 2 else "ham") for k in range(60)]
    test = [(FAR + 20, "spam"), (None, "ham"), (FAR + 3, "ham")]
    write_lines(spark, path, ["@relation r", "@attribute sent numeric", "@attribute class {spam,ham}"], {"train.arff": train, "test.arff": test})
    return str(path), train, test


def test_variance_of_large_numbers(spark, far_numbers):
    path, train, _ = far_numbers
    fitted = {r["class"]: r for r in arff_jobs.mixed_nb_fit(spark, path).filter("attribute = 'sent'").collect()}
    for label in ("spam", "ham"):
        own = [v for v, c in train if c == label]
        assert fitted[label]["variance"] == pytest.approx(statistics.pvariance(own), rel=1e-6)
        assert fitted[label]["mean"] == pytest.approx(statistics.fmean(own))


def test_files_without_nominal_attributes(spark, far_numbers):
    path, train, test = far_numbers
    got = {(r["line_id"], r["class"]): r["log_joint"] for r in arff_jobs.mixed_nb_posterior(spark, path).collect()}
    first = min(line for line, _ in got)
    for k, row in enumerate(test):
        for label in ("spam", "ham"):
            assert got[first + k, label] == pytest.approx(plain_log_joint(train, row, label, {0}, {}), abs=1e-5)
    assert arff_jobs.mixed_nb_holdout_accuracy(spark, path).first()["test_rows"] == 3
    assert arff_jobs.cross_validated_roc(spark, path).first()["positives"] == 30
    assert arff_jobs.mixed_nb_roc_curve(spark, path).count() > 0


def test_cross_validation_judges_each_row_by_the_other_folds(spark, tmp_path):
    header = ["@relation r", "@attribute n numeric", "@attribute kind {a,b,c}", "@attribute class {spam,ham}"]
    rows = [((k * 7) % 11 if k % 9 else None, "abc"[(k * k) % 3] if k % 7 else None, "spam" if k % 3 else "ham") for k in range(80)]
    write_lines(spark, tmp_path, header, {"train.arff": rows, "test.arff": rows[:1]})
    found = arff_jobs.cross_validate_predictions(spark, str(tmp_path)).collect()
    assert len(found) == 80 and {r["fold"] for r in found} == set(range(10))
    by_line = {r["line_id"] - len(header) - 1: r for r in found}
    for k, row in enumerate(rows):
        train = [r for j, r in enumerate(rows) if by_line[j]["fold"] != by_line[k]["fold"]]
        spam, ham = (plain_log_joint(train, row, c, {0}, {1: "abc"}) for c in ("spam", "ham"))
        assert by_line[k]["p_spam"] == pytest.approx(1 / (1 + math.exp(ham - spam)), abs=1e-9)
        assert by_line[k]["predicted"] == ("spam" if spam >= ham else "ham")
