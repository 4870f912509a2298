"""Labelled token-count lines: one mail per line, counts then the label.

A valid line is non-blank and, with trailing spaces dropped, a run of
single-space separated 32-bit integers; the last is the label (1 = spam,
anything else = ham) and the rest are the counts at positions 0, 1, ...
Widths vary from line to line and are kept as written.

Parsing 2 KB lines is the most expensive step of every count-based job, so
lines are read many at once (``functions.int_fields``), and
``load_count_tables`` parses a table once, writes valid rows and quarantined
lines together (one table with a status, one pass over the text), and every
later job in the session reads the typed Parquet instead of the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve import runtime
from mailsieve.functions.int_fields import label_and_cells, label_and_counts
from mailsieve.functions.parsing import count_line_reason, rtrim_spaces

COUNT_LINES_SCHEMA = (
    "line_id bigint, mailbox string, received_at timestamp, loaded_at timestamp, line string"
)

SPAM = 1
HAM = 0


def read_count_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw table, with an explicit schema (no inference)."""
    return spark.read.schema(COUNT_LINES_SCHEMA).parquet(path)


def read_count_text(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files in the same columns; only a newline ends a line.

    Text carries no ids, so lines are numbered as they are read.  The numbers
    are unique but only tell lines apart within one run.
    """
    text = spark.read.text(path, lineSep="\n")
    return text.select(
        F.monotonically_increasing_id().alias("line_id"), F.lit(None).cast("string").alias("mailbox"),
        F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("timestamp").alias("loaded_at"),
        F.col("value").alias("line"),
    )


def classify_count_lines(lines: DataFrame, cells_only: bool = False) -> DataFrame:
    """Tag every non-blank line as valid or invalid and parse the valid ones.

    Adds ``status`` ('valid' or 'invalid'), ``label`` (as written),
    ``features`` (array<int>), ``text_hash`` (of the trailing-space-trimmed
    text) and ``reason``; blank lines are dropped.  With ``cells_only``, rows have
    ``n_features``, ``positions`` and ``counts`` in place of ``features``: how many
    counts there are, and those that are not zero (and the last one).
    """
    staged = lines.withColumn("_text", rtrim_spaces(F.col("line"))).filter(F.col("_text") != "")
    names = ("label", "n_features", "positions", "counts") if cells_only else ("label", "features")
    staged = staged.withColumn("_read", (label_and_cells if cells_only else label_and_counts)(F.col("_text")))
    valid = F.col("_read").isNotNull()
    return staged.select(
        "line_id",
        "mailbox",
        "received_at",
        "loaded_at",
        F.when(valid, F.lit("valid")).otherwise(F.lit("invalid")).alias("status"),
        *[F.col(f"_read.{name}").alias(name) for name in names],
        F.xxhash64("_text").alias("text_hash"),
        F.when(~valid, F.col("line")).alias("line"),
        count_line_reason(F.col("line"), F.col("_text"), valid).alias("reason"),
    )


@dataclass(frozen=True)
class CountTables:
    """Typed rows of the valid lines, and the quarantined invalid lines."""

    rows: DataFrame
    quarantine: DataFrame


def load_count_tables(spark: SparkSession, path: str) -> CountTables:
    """Parse a count-line table once per session and reuse the typed result."""
    stored = _materialize_parsed(spark, _parsed(spark, path), runtime.source_fingerprint(spark, path))
    rows = stored.filter(F.col("status") == "valid").select(
        "line_id", "mailbox", "received_at", "loaded_at", "label", "features", "text_hash"
    )
    quarantine = stored.filter(F.col("status") == "invalid").select(
        "line_id", "mailbox", "received_at", "loaded_at", "line", "reason"
    )
    return CountTables(rows=rows, quarantine=quarantine)


def _parsed(spark: SparkSession, path: str) -> DataFrame:
    lines = read_count_lines(spark, path)
    slots = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < slots:
        # A small, highly compressed input: spread the parse over every slot.
        # Dealt out by id: without a key, Spark would first sort each task's lines.
        lines = lines.repartition(slots, "line_id")
    return classify_count_lines(lines)


def _stored_path(spark: SparkSession, key: str) -> str:
    return f"{runtime.work_dir(spark).rstrip('/')}/count-lines-{key}"


def _materialize_parsed(spark: SparkSession, parsed: DataFrame, key: str) -> DataFrame:
    """Write the tagged lines once.

    They are not partitioned by status: that would sort each task's rows first, in memory or on disk.
    """
    path = _stored_path(spark, key)
    if not runtime.path_exists(spark, f"{path}/{runtime.COMMIT_MARKER}"):
        parsed.write.mode("overwrite").parquet(path)
        runtime.touch(spark, f"{path}/{runtime.COMMIT_MARKER}")
    # With the schema given, a table without any non-blank line reads as empty.
    return spark.read.schema(parsed.schema).parquet(path)


def is_spam(label: Column | str = "label") -> Column:
    """1 for label 1 (spam), 0 for any other label (ham)."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c == SPAM, F.lit(SPAM)).otherwise(F.lit(HAM))


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed valid rows of ``<tables_dir>/count_lines.parquet``."""
    return load_count_tables(spark, f"{tables_dir.rstrip('/')}/count_lines.parquet").rows


def count_rows_read_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines for a job that reads them once, to take their cells (``operators.features.position_cells``).

    They are parsed as they are read, unless an earlier job has stored them.
    Invalid lines are among them, with null ``features`` and so without cells:
    Spark would parse every line again to filter by status.
    """
    path = f"{tables_dir.rstrip('/')}/count_lines.parquet"
    stored = _stored_path(spark, runtime.source_fingerprint(spark, path))
    if runtime.path_exists(spark, f"{stored}/{runtime.COMMIT_MARKER}"):
        return load_count_tables(spark, path).rows
    return _parsed(spark, path)


def count_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_count_tables(spark, f"{tables_dir.rstrip('/')}/count_lines.parquet").quarantine
