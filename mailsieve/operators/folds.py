"""Repeatable stratified folds and leave-one-fold-out sums.

Fold assignment ranks rows within their class by a keyed hash (ties by key),
using range-bucketed running counts so that no class is sorted by a single
task; the i-th row gets fold i mod k.  ``leave_one_out`` turns per-fold sums
into each fold's training sums (all folds minus its own) in one aggregate,
so k models cost one pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.hashing import keyed_hash
from mailsieve.functions.numeric import merged_moments
from mailsieve.operators import ranking


def stratified_fold(rows: DataFrame, class_col: str, key_col: str, k: int = 10, seed: int = 1) -> DataFrame:
    """Add ``fold``: within a class, the i-th row in (hash, key) order gets i mod k.

    The rank comes from range-bucketed running counts, so no class is sorted
    by a single task.
    """
    ordered = rows.withColumn("_h", keyed_hash(key_col, seed)).withColumn("_one", F.lit(1))
    ranked = ranking.ordered_running_sums(ordered, [class_col], "_h", ["_one"], tie_col=key_col)
    return ranked.withColumn("fold", ((F.col("cum__one") - 1) % k).cast("int")).drop("_h", "_one", "cum__one", "all__one")


def leave_one_out(per_fold: DataFrame, keys: list[str], value_cols: list[str], k: int) -> DataFrame:
    """From per-fold sums, the sums of all other folds, one row per fold."""
    agg = per_fold.groupBy(*keys).agg(
        *[F.sum(v).alias(f"_all_{v}") for v in value_cols],
        *[F.sum(F.when(F.col("fold") == f, F.col(v))).alias(f"_f{f}_{v}") for f in range(k) for v in value_cols],
    )
    return agg.select(*keys, F.inline(F.array(*[
        F.struct(F.lit(f).alias("fold"), *[
            (F.col(f"_all_{v}") - F.coalesce(F.col(f"_f{f}_{v}"), F.lit(0))).alias(v) for v in value_cols
        ])
        for f in range(k)
    ])))


def leave_one_out_moments(per_fold: DataFrame, keys: list[str], k: int) -> DataFrame:
    """From ``n, mean, m2`` of each fold, those of all other folds together, one row per fold that has any rows."""
    parts = per_fold.groupBy(*keys).agg(F.collect_list(F.struct("fold", "n", "mean", "m2")).alias("_parts"))
    others = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: F.struct(
        f.alias("fold"), merged_moments(F.filter("_parts", lambda part: part["fold"] != f)).alias("_rest")
    ))
    return parts.select(*keys, F.inline(others)).select(*keys, "fold", "_rest.*").filter("n > 0")
