"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if hasattr(v, "__iter__") and not isinstance(v, (str, bytes, dict)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, rel=1e-9, abs_=1e-9):
    left = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=repr)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=repr)
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} rows"
    for a, b in zip(left, right):
        assert _close(a, b, rel, abs_), f"{a} != {b}"
