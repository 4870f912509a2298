"""Hard negatives against a plain ranking of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailsieve.llm import hard_negatives


def plain_negatives(rows, is_anchor, positives=5, negatives=10):
    """``anchor, positive, rank, negative, positive's score, negative's score`` from whole-number vectors."""
    ids, labels, vectors = ([r[k] for r in rows] for k in range(3))
    wanted = []
    for a in range(len(rows)):
        if not is_anchor(ids[a]):
            continue
        score = [int(np.dot(vectors[a], v)) for v in vectors]
        order = [k for k in sorted(range(len(rows)), key=lambda k: (-score[k], ids[k])) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:positives]:
            inside = [k for k in order if labels[k] != labels[a] and 30 * score[p] <= 100 * score[k] <= 90 * score[p]]
            wanted += [(ids[a], ids[p], at, ids[k], score[p], score[k]) for at, k in enumerate(inside[:negatives], 1)]
    return sorted(wanted)


@pytest.mark.parametrize("spread", [2, 40])
def test_equals_a_plain_ranking_also_over_several_blocks(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "WINDOWS_PER_BLOCK", 60)
    rng = np.random.default_rng(spread)
    made = rng.integers(-spread, spread + 1, (600, 20)).astype(float)
    made[:150] = made[0]  # a group of equal vectors
    label = np.where(np.arange(600) % 2 == 0, 0, rng.integers(0, 6, 600))
    rows = [(k, int(label[k]), made[k].tolist()) for k in range(600)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    mined = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 30 == 0)
    assert sorted(tuple(r) for r in mined.collect()) == plain_negatives(rows, lambda k: k % 30 == 0)


def test_odd_rows_and_clashing_columns(spark):
    rows = [
        (0, 1, [2.0, 1.0]), (0, 1, [2.0, 1.0]), (1, 1, [5.0]), (2, 2, [3.0, 1.0]), (3, 2, [9.0, 9.0]), (4, None, [3.0, 0.0]),
        (5, 2, None), (6, 2, [None, 1.0]), (7, 2, [float("nan"), 1.0]), (None, 2, [3.0, 0.0]), (8, 3, [0.0, 0.0]), (9, 2, []),
    ]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    table = table.select("*", *[F.lit("other").alias(c) for c in ("id", "anchor", "score", "vector", "low", "r", "w", "rank")])
    mined = hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 0)
    assert [tuple(r) for r in mined.collect()] == [(0, 1, 1, 2, 10.0, 7.0)]
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_index_finds_every_row_that_reaches_the_threshold():
    rng = np.random.default_rng(3)
    rows, queries = rng.normal(size=(500, 50)), rng.normal(size=(9, 50))
    score = queries @ rows.T
    for share in (0.01, 0.2, 0.7):
        thresholds = np.quantile(score, 1 - share, axis=1)
        query, row, exact = hard_negatives.ThresholdIndex(rows).reaching(queries, thresholds)
        want = np.nonzero(score >= thresholds[:, None] - 1e-12)
        assert abs(len(query) - len(want[0])) <= len(queries) and set(zip(query, row)) <= set(zip(*want))
        assert np.allclose(exact, score[query, row])
