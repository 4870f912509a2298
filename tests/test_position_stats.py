"""Per-position statistics against plain Python, on ragged rows made mostly of zeros."""

from __future__ import annotations

import random
import statistics

import pytest

from mailsieve.operators import features


def test_zeros_count_though_they_are_not_aggregated(spark):
    rng = random.Random(2)
    rows = [(k, rng.choice([1, 0, 2]), [rng.choice([0, 0, 0, 0, 3, -2, 9]) if j % 4 else 0 for j in range(rng.choice([0, 3, 8, 13]))]) for k in range(60)]
    table = spark.createDataFrame(rows, "line_id long, label int, features array<int>")
    got = {r["feature"]: r for r in features.position_class_stats(table).collect()}
    assert set(got) == set(range(13))
    for position, r in got.items():
        scopes = {"spam": lambda label: label == 1, "ham": lambda label: label != 1, "total": lambda label: True}
        for scope, belongs in scopes.items():
            own = [f[position] for _, label, f in rows if belongs(label) and len(f) > position]
            if scope != "total":
                assert (r[f"lines_{scope}"], r[f"total_{scope}"]) == (len(own), sum(own))
            assert r[f"var_{scope}"] == (pytest.approx(statistics.pvariance(own)) if own else None)
