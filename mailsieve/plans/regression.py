"""Jobs over regression lines (``point_lines.parquet``): parse, quarantine and
evaluate the fixed linear model per row, per source file and overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve import runtime
from mailsieve.operators import linear
from mailsieve.sources.point_lines import classify_point_lines, point_rows, read_point_lines


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_point_lines(read_point_lines(spark, f"{tables_dir.rstrip('/')}/point_lines.parquet"))


def scan_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid regression lines typed: target and feature array."""
    return point_rows(spark, tables_dir).select("point_id", "y", "features")


def quarantine_point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty regression lines that do not parse or are too wide, with a reason."""
    return _classified(spark, tables_dir).filter(F.col("reason").isNotNull()).select(
        "point_id", "source_file", "line", "reason"
    )


def linear_model_predictions(
    spark: SparkSession, tables_dir: str, theta: Sequence[float] = linear.DEFAULT_THETA
) -> DataFrame:
    """The fixed linear model's prediction for every valid regression line."""
    return linear.with_prediction(point_rows(spark, tables_dir), theta).select("point_id", "y", "y_hat")


def linear_prediction_sum(
    spark: SparkSession, tables_dir: str, theta: Sequence[float] = linear.DEFAULT_THETA
) -> DataFrame:
    """Count of valid regression lines and the sum of their predictions."""
    return linear.prediction_summary(point_rows(spark, tables_dir), theta=theta).select("n_rows", "total")


def linear_squared_error(
    spark: SparkSession, tables_dir: str, theta: Sequence[float] = linear.DEFAULT_THETA
) -> DataFrame:
    """Count of valid regression lines and the sum of squared prediction errors."""
    return linear.prediction_summary(point_rows(spark, tables_dir), theta=theta).select("n_rows", "cost")


def linear_error_by_file(
    spark: SparkSession, tables_dir: str, theta: Sequence[float] = linear.DEFAULT_THETA
) -> DataFrame:
    """Per source file: valid rows, invalid lines, prediction sum, squared error.

    One pass: invalid lines are counted in the same aggregate, with the
    prediction terms of a valid row only.
    """
    c = classify_point_lines(
        read_point_lines(spark, f"{tables_dir.rstrip('/')}/point_lines.parquet"), keep_empty=True
    )
    valid = F.col("reason").isNull()
    y_hat = F.when(valid, linear.linear_predict(F.col("features"), theta))
    err = y_hat - F.col("y")
    return c.groupBy("source_file").agg(
        F.count_if(valid).alias("n_rows"),
        F.count_if(~valid & (F.col("reason") != "empty")).alias("invalid"),
        F.coalesce(F.sum(y_hat), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(err * err), F.lit(0.0)).alias("cost"),
    )


def fit_linear_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients over all valid regression lines, as read back from the written model."""
    theta = linear.fit_linear(point_rows(spark, tables_dir))
    if theta is None:
        return spark.createDataFrame([], "position int, theta double")
    path = runtime.scratch_path(spark, "linear-model")
    linear.write_theta(spark, theta, path)
    return spark.createDataFrame(list(enumerate(linear.read_theta(spark, path))), "position int, theta double")


# ----------------------------------------------------------------- reference SQL (DuckDB)

VALID_POINTS_SQL = r"""
WITH _fields AS (
  SELECT point_id, source_file,
         list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS f
  FROM point_lines WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
), valid_points AS (
  SELECT point_id, source_file, list_transform(f, lambda x: TRY_CAST(x AS DOUBLE)) AS v
  FROM _fields
  WHERE len(f) BETWEEN 1 AND 11
    AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')))
), theta AS (SELECT [0.01, 0.03, 4.0, 2.0, 0.9, 2.0, 0.8, 0.9, 2.0, 3.0, 0.1]::DOUBLE[] AS t),
predicted AS (
  SELECT point_id, source_file, v[1] AS y,
         t[1] + coalesce(list_sum(list_transform(range(2, len(v) + 1), lambda i: v[i] * t[i])), 0) AS y_hat
  FROM valid_points, theta
)
"""

LINEAR_MODEL_PREDICTIONS_SQL = VALID_POINTS_SQL + "SELECT point_id, y, y_hat FROM predicted"

LINEAR_PREDICTION_SUM_SQL = VALID_POINTS_SQL + """
SELECT count(*) AS n_rows, coalesce(sum(y_hat), 0) AS total FROM predicted"""

LINEAR_SQUARED_ERROR_SQL = VALID_POINTS_SQL + """
SELECT count(*) AS n_rows, coalesce(sum((y_hat - y) * (y_hat - y)), 0) AS cost FROM predicted"""

SCAN_POINT_LINES_SQL = VALID_POINTS_SQL + "SELECT point_id, v[1] AS y, v[2:len(v)] AS features FROM valid_points"
