"""Remove line passages that already occurred elsewhere in the corpus.

Every three consecutive lines form a window.  A window that occurred before
(in a document with a smaller id, or earlier in the same one) is a repeat; the
lines under repeated windows are merged into runs and removed.  Everything
runs as DataFrame expressions: windows are hashed inside their document, the
first occurrence of each hash is a map-side combined minimum, and only
repeated windows are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WINDOW_LINES = 3


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_lines: int = WINDOW_LINES
) -> DataFrame:
    """The input's columns with repeated lines cut from the text, plus ``n_lines`` and ``n_removed``.

    Lines are separated by ``\\n`` and compared exactly.  Windows of blank
    lines only do not count.  Documents with fewer lines than a window stay as
    they are; null texts stay null with 0 lines.  Occurrences are ordered by
    id (nulls first) and position.  Rows that agree in id and text count as
    one document and get the same result.  Input columns named ``n_lines`` or
    ``n_removed`` are replaced.
    """
    keyed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn(
        "code", F.xxhash64("text")
    )
    lines = F.split("text", "\n", -1)
    # Hashes of w consecutive lines, aligned with the window's first line.
    window = F.transform(
        F.sequence(F.lit(1), F.size("lines") - (window_lines - 1)),
        lambda i: F.slice("lines", i, window_lines),
    )
    windows = (
        keyed.select("id", "code", lines.alias("lines"))
        .filter(F.size("lines") >= window_lines)
        .select("id", "code", F.posexplode(window).alias("at", "window"))
        .filter(F.trim(F.array_join("window", "")) != "")
        .select(
            F.struct("id", "code", "at").alias("place"),
            F.xxhash64("window").alias("h1"),
            F.xxhash64(F.lit(1), "window").alias("h2"),
        )
    )
    first = (
        windows.groupBy("h1", "h2")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .filter("first != last")
        .select("h1", "h2", "first")
    )
    repeats = windows.join(first, ["h1", "h2"]).filter("place != first").select("place.*").distinct()
    runs = merged_runs(repeats, window_lines)
    joined = docs.select("*", F.col(id_col).alias("__id"), F.xxhash64(text_col).alias("__code")).join(
        runs, F.col("__id").eqNullSafe(F.col("__run_id")) & (F.col("__code") == F.col("__run_code")), "left"
    )
    text, size = F.col(text_col), F.coalesce(F.size(F.split(text_col, "\n", -1)), F.lit(0))
    size = F.when(text.isNull(), 0).otherwise(size)
    removed = F.aggregate("__runs", F.lit(0), lambda n, r: n + r["end"] - r["start"])
    return joined.withColumns({
        "n_lines": size.cast("long"),
        "n_removed": F.coalesce(removed, F.lit(0)).cast("long"),
        text_col: F.when(F.col("__runs").isNull(), text).otherwise(_kept_text(text_col)),
    }).drop("__id", "__code", "__run_id", "__run_code", "__runs")


def merged_runs(repeats: DataFrame, window_lines: int) -> DataFrame:
    """Per document, the sorted disjoint line runs ``[start, end)`` under repeated windows."""
    inside = Window.partitionBy("id", "code").orderBy("at")
    starts_run = F.coalesce(F.col("at") > F.lag("at").over(inside) + window_lines, F.lit(True))
    return (
        repeats.withColumn("starts", starts_run.cast("int"))
        .withColumn("run", F.sum("starts").over(inside))
        .groupBy("id", "code", "run")
        .agg(F.min("at").alias("start"), (F.max("at") + window_lines).alias("end"))
        .groupBy(F.col("id").alias("__run_id"), F.col("code").alias("__run_code"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__runs"))
    )


def _kept_text(text_col: str):
    """Lines between the runs, joined again: one slice per gap, so the work follows the text's length."""
    lines = F.split(text_col, "\n", -1)
    gaps = F.transform(
        F.sequence(F.lit(0), F.size("__runs")),
        lambda k: F.struct(
            F.when(k == 0, 0).otherwise(F.try_element_at("__runs", F.greatest(k, F.lit(1)))["end"]).alias("start"),
            F.when(k == F.size("__runs"), F.size(lines)).otherwise(F.try_element_at("__runs", k + 1)["start"]).alias("end"),
        ),
    )
    return F.array_join(
        F.flatten(F.transform(gaps, lambda g: F.slice(lines, g["start"] + 1, g["end"] - g["start"]))), "\n"
    )
