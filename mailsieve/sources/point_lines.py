"""Regression rows as comma-separated text: target first, then the features.

A valid line is non-empty after trimming and splits on commas into 1 to 11
fields, each (trimmed of spaces and carriage returns) a plain decimal number.
Empty lines are skipped; other lines (headers, ``n/a``, ``NULL``, ``?``,
empty fields, too many fields) are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.parsing import decimal_field, trim_white
from mailsieve.sources.text_lines import read_numbered_text

POINT_LINES_SCHEMA = "point_id bigint, source_file string, line string"

MAX_FIELDS = 11


def read_point_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POINT_LINES_SCHEMA).parquet(path)


def read_point_text(spark: SparkSession, path: str) -> DataFrame:
    """The same columns from a folder of CSV text files; ids rise in file order and tell lines apart within a file."""
    lines = read_numbered_text(spark, path)
    return lines.select(F.col("line_id").alias("point_id"), F.col("file").alias("source_file"), "line")


def classify_point_lines(lines: DataFrame, max_fields: int = MAX_FIELDS, keep_empty: bool = False) -> DataFrame:
    """Non-empty lines with ``y``, ``features`` (valid lines) or ``reason``.

    With ``keep_empty`` empty lines stay too, marked by ``reason = 'empty'``.
    """
    empty = trim_white(F.col("line")) == ""
    staged = (lines if keep_empty else lines.filter(~empty)).withColumn("_empty", empty).withColumn(
        "_vals", F.transform(F.split(F.col("line"), ","), decimal_field)
    )
    n = F.size("_vals")
    parsed_ok = F.forall("_vals", lambda v: v.isNotNull())
    reason = (
        F.when(F.col("_empty"), F.lit("empty"))
        .when(n > max_fields, F.lit(f"more than {max_fields - 1} features"))
        .when(~parsed_ok, F.lit("field is not a decimal number"))
    )
    staged = staged.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return staged.select(
        "point_id", "source_file", "line", "reason",
        F.when(valid, F.try_element_at("_vals", F.lit(1))).alias("y"),
        F.when(valid, F.slice("_vals", 2, n - 1)).alias("features"),
    )


def point_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows: ``point_id, source_file, y, features``."""
    classified = classify_point_lines(read_point_lines(spark, f"{tables_dir.rstrip('/')}/point_lines.parquet"))
    return classified.filter(F.col("reason").isNull()).select("point_id", "source_file", "y", "features")
