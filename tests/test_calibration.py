"""Calibrated probabilities against the min-max formula of isotonic regression, in exact fractions."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from mailsieve.operators.calibration import isotonic_blocks
from mailsieve.plans import scores

SCHEMA = "run string, score double, label int"


def plain_steps(rows: list[tuple]) -> dict:
    """Each score's value is the greatest, over starts before it, of the least mean up to an end after it."""
    out = {}
    for run in {r[0] for r in rows}:
        known = sorted({r[1] for r in rows if r[0] == run})
        size = [sum(r[:2] == (run, s) for r in rows) for s in known]
        spam = [sum(r[:2] == (run, s) and r[2] == 1 for r in rows) for s in known]
        steps: dict[Fraction, list[int]] = {}
        for i in range(len(known)):
            value = max(
                min(Fraction(sum(spam[a:b + 1]), sum(size[a:b + 1])) for b in range(i, len(known))) for a in range(i + 1)
            )
            steps.setdefault(value, []).append(i)
        for value, at in steps.items():
            n, k = sum(size[i] for i in at), sum(spam[i] for i in at)
            out[run, known[at[0]]] = (known[at[-1]], n, k, float(value))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_steps_equal_the_plain_formula(spark, seed):
    draw = random.Random(seed)
    rows = []
    for run, size in (("a", 150), ("b", 40), (None, 30), ("one", 1)):
        for _ in range(size):
            score = round(draw.gauss(0, 1), 1)
            rows.append((run, score, int(draw.random() < 0.5 + score / 5)))
    rows += [("a", float("inf"), 0), ("a", float("-inf"), 2), ("b", -0.0, 1), ("b", 0.0, 0)]
    got = isotonic_blocks(spark.createDataFrame(rows, SCHEMA).repartition(7), "run", "score", F.col("label") == 1).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == plain_steps(rows)
    assert len(got) == len(plain_steps(rows))


def test_no_rows_have_no_steps(spark):
    assert isotonic_blocks(spark.createDataFrame([], SCHEMA), "run", "score", F.col("label") == 1).collect() == []


def test_steps_of_the_stored_scores(spark, sf001):
    steps = scores.calibrate_spam_scores(spark, sf001).orderBy("run", "min_score").collect()
    rows = {r["run"]: r["n_rows"] for r in scores.score_run_accuracy(spark, sf001).collect()}
    assert rows == {run: sum(s["n_rows"] for s in steps if s["run"] == run) for run in rows}
    for before, after in zip(steps, steps[1:], strict=False):
        if before["run"] == after["run"]:
            assert before["max_score"] < after["min_score"] and before["probability"] < after["probability"]
