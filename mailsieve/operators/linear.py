"""Fitting a linear model to regression rows and evaluating one on them.

``y_hat = theta_0 + sum_j theta_j * x_j`` in double precision, adding terms
left to right.  A short row uses a prefix of theta; a row wider than theta
has no prediction (its reader quarantines it).  Everything is a per-row
expression followed, for the summaries, by one map-side combined aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default coefficients of the fixed model, intercept first.
DEFAULT_THETA = (0.01, 0.03, 4.0, 2.0, 0.9, 2.0, 0.8, 0.9, 2.0, 3.0, 0.1)


def linear_predict(features: Column, theta: Sequence[float] = DEFAULT_THETA) -> Column:
    """theta_0 + sum of theta_j * x_j over the row's features (NULL if too wide)."""
    coef = F.array(*[F.lit(float(t)) for t in theta[1:]])
    terms = F.zip_with(features, F.slice(coef, 1, F.size(features)), lambda x, t: x * t)
    total = F.aggregate(terms, F.lit(float(theta[0])), lambda acc, v: acc + v)
    return F.when(F.size(features) <= len(theta) - 1, total)


def with_prediction(points: DataFrame, theta: Sequence[float] = DEFAULT_THETA) -> DataFrame:
    return points.withColumn("y_hat", linear_predict(F.col("features"), theta))


def fit_linear(points: DataFrame, n_features: int = len(DEFAULT_THETA) - 1) -> list[float] | None:
    """Coefficients, intercept first, with the least sum of squared errors; None without points.

    One aggregate sums the products of all feature pairs, a matrix whose size
    does not depend on the rows, and the driver solves it.  A second pass fits
    what the first solution leaves over, which removes its rounding error.
    Features that a row lacks count as 0; rows with infinite numbers are left
    out.  If several solutions are equally good, the shortest one is returned.
    """
    x = [F.lit(1.0), *[F.coalesce(F.get("features", F.lit(j)), F.lit(0.0)) for j in range(n_features)]]
    width = len(x)
    finite = points.filter(F.forall(F.concat(F.array("y"), "features"), lambda v: F.abs(v) < float("inf")))
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    theta = np.zeros(width)
    gram = np.zeros((width, width))
    for turn in range(2):
        left = F.col("y") - linear_predict(F.col("features"), theta.tolist())
        moments = [F.sum(left * xi) for xi in x] + ([F.sum(x[i] * x[j]) for i, j in pairs] if turn == 0 else [])
        sums = finite.agg(*[m.alias(f"m{k}") for k, m in enumerate(moments)]).first()
        if sums[0] is None:
            return None
        for (i, j), value in zip(pairs, sums[width:], strict=False):
            gram[i, j] = gram[j, i] = value
        theta += solve_normal_equations(gram, np.array(sums[:width]))
    return theta.tolist()


def solve_normal_equations(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The shortest ``theta`` with ``gram @ theta = target``, for a positive semidefinite ``gram``."""
    size = np.sqrt(np.diag(gram))
    scale = 1 / np.where(size > 0, size, 1)
    values, vectors = np.linalg.eigh(gram * np.outer(scale, scale))
    used = values > values.max() * len(values) * np.finfo(float).eps * 10
    theta = scale * (vectors[:, used] @ (vectors[:, used].T @ (scale * target) / values[used]))
    free, _ = np.linalg.qr(scale[:, None] * vectors[:, ~used])
    return theta - free @ (free.T @ theta)


def write_theta(spark: SparkSession, theta: Sequence[float], path: str) -> None:
    """One comma-separated text line, intercept first, that reads back exactly."""
    spark.createDataFrame([(",".join(map(repr, theta)),)], "value string").coalesce(1).write.text(path)


def read_theta(spark: SparkSession, path: str) -> list[float]:
    return [float(t) for t in spark.read.text(path).first()["value"].split(",")]


def prediction_summary(points: DataFrame, by: Sequence[str] = (), theta: Sequence[float] = DEFAULT_THETA) -> DataFrame:
    """``by..., n_rows, total, cost``: count, sum of y_hat, sum of squared errors."""
    p = with_prediction(points, theta)
    err = F.col("y_hat") - F.col("y")
    return p.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("y_hat"), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(err * err), F.lit(0.0)).alias("cost"),
    )
