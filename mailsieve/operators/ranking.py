"""Running totals in a global order, ROC curves and ROC areas.

A plain ``Window.partitionBy(g).orderBy(x)`` sends a whole group to one
task; with a group holding a third of the data that task becomes the job.
``ordered_running_sums`` instead lets Spark partition the rows by ranges of
group and sort key, as many as the row count asks for, totals each range,
turns those totals into offsets, and runs the window inside each range only.
The result is exact: ranges only decide where the work is done, not what is
summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsieve import runtime
from mailsieve.functions.scalars import with_one_row

# Rows that one task sorts, on average.
ROWS_PER_RANGE = 1_000_000
# Largest table of range offsets broadcast to every task.
OFFSETS_BROADCAST_LIMIT = 200_000


def ordered_running_sums(
    df: DataFrame,
    by: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    descending: bool = False,
    tie_col: str | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
    most_rows: int | None = None,
) -> DataFrame:
    """Add ``cum_<v>``, the sum of ``v`` over the rows of the group up to this one, and ``all_<v>``, over all of them.

    Rows are ordered by ``order_col`` (then ``tie_col`` when given), ascending
    or descending, and the running sum includes the current row.  Rows are
    stored once on the way when there is more than one range, so pass narrow
    ones.  ``most_rows``, a known upper bound of their number, saves counting them.
    """
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in (order_col, tie_col) if c]
    by = list(by)
    ranges = -(-(df.count() if most_rows is None else most_rows) // rows_per_range)
    if ranges > 1:
        df = runtime.pin(in_ranges(df, [*map(F.col, by), *order], ranges))
        totals = df.groupBy(*by, "_range").agg(*[F.sum(v).alias(f"_sum_{v}") for v in value_cols])
        before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        offsets = runtime.pin(totals.select(
            F.struct(*by, "_range").alias("_place"),
            *[F.coalesce(F.sum(f"_sum_{v}").over(before), F.lit(0)).alias(f"_before_{v}") for v in value_cols],
            *[F.sum(f"_sum_{v}").over(Window.partitionBy(*by)).alias(f"all_{v}") for v in value_cols],
        ))
        offsets = runtime.maybe_broadcast(offsets, offsets.count(), OFFSETS_BROADCAST_LIMIT)
        # Structs compare null group values as equal.
        df = df.withColumn("_place", F.struct(*by, "_range")).join(offsets, "_place").drop("_place")
        by.append("_range")
    inside = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = {f"cum_{v}": F.sum(v).over(inside) + (F.col(f"_before_{v}") if ranges > 1 else 0) for v in value_cols}
    if ranges <= 1:
        sums |= {f"all_{v}": F.sum(v).over(Window.partitionBy(*by)) for v in value_cols}
    return df.withColumns(sums).drop("_range", *[f"_before_{v}" for v in value_cols])


def in_ranges(df: DataFrame, order: Sequence[Column], ranges: int) -> DataFrame:
    """Rows dealt to ``ranges`` tasks in the given order, with the task's number as ``_range``."""
    return df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())


def score_class_counts(scored: DataFrame, by: Sequence[str], score: str, positive: Column) -> DataFrame:
    """``by..., score, pos, neg``: examples per distinct score (map-side combined)."""
    return scored.groupBy(*by, score).agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg")
    )


def roc_curve(scored: DataFrame, by: Sequence[str], score: str, positive: Column) -> DataFrame:
    """One point per group and distinct score: predicting positive when score >= threshold.

    Columns: ``by..., threshold, tp, fp, tn, fn, tpr, fpr``.
    """
    counts = score_class_counts(scored, by, score, positive)
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    cum = ordered_running_sums(counts, by, score, ["pos", "neg"], descending=True)
    joined = cum.join(totals, list(by)) if by else with_one_row(cum, totals)
    return joined.select(
        *by,
        F.col(score).alias("threshold"),
        F.col("cum_pos").cast("bigint").alias("tp"),
        F.col("cum_neg").cast("bigint").alias("fp"),
        (F.col("_N") - F.col("cum_neg")).cast("bigint").alias("tn"),
        (F.col("_P") - F.col("cum_pos")).cast("bigint").alias("fn"),
        F.try_divide(F.col("cum_pos").cast("double"), F.col("_P").cast("double")).alias("tpr"),
        F.try_divide(F.col("cum_neg").cast("double"), F.col("_N").cast("double")).alias("fpr"),
    )


def roc_auc(scored: DataFrame, by: Sequence[str], score: str, positive: Column) -> DataFrame:
    """``by..., positives, negatives, auc``: pairs ranked right, ties half.

    auc = sum over distinct scores of neg(s) * (tp(s) - pos(s) / 2) / (P * N),
    where tp(s) counts positives scoring >= s.  NULL when a class is empty.
    """
    counts = score_class_counts(scored, by, score, positive)
    cum = ordered_running_sums(counts, by, score, ["pos", "neg"], descending=True)
    credit = F.col("neg").cast("double") * (F.col("cum_pos").cast("double") - F.col("pos").cast("double") / 2)
    agg = cum.groupBy(*by).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(credit).alias("_credit"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*by, "positives", "negatives", F.try_divide(F.col("_credit"), pairs).alias("auc"))


def binned_roc_auc(
    scored: DataFrame, by: Sequence[str], score: str, positive: Column, bins: int = 100_000
) -> DataFrame:
    """Approximate AUC from scores in [0, 1] cut into equal-width bins.

    Ties inside a bin earn half credit, so the error is at most half the share
    of pairs that fall in the same bin.  The sweep runs over at most ``bins``
    rows per group whatever the table size.
    """
    binned = scored.withColumn(
        "_bin", F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins)).cast("bigint")
    )
    counts = score_class_counts(binned, by, "_bin", positive)
    order = Window.partitionBy(*by).orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("cum_pos", F.sum("pos").over(order))
    credit = F.col("neg").cast("double") * (F.col("cum_pos").cast("double") - F.col("pos").cast("double") / 2)
    agg = cum.groupBy(*by).agg(
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(credit).alias("_credit"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*by, "positives", "negatives", F.try_divide(F.col("_credit"), pairs).alias("auc"))
