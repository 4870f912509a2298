"""Guarded arithmetic for log-space models.

Spark's ``log`` returns NULL for 0 and ANSI division throws on 0; naive
Bayes needs ``ln 0 = -infinity`` kept as evidence and ``0/0`` as "no value".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEG_INF = float("-inf")
POS_INF = float("inf")


def log_ratio(num: Column, den: Column) -> Column:
    """ln(num / den): -inf when num is 0 < den, NULL when den is 0 or NULL."""
    return (
        F.when(den.isNull() | (den == 0), F.lit(None).cast("double"))
        .when(num == 0, F.lit(NEG_INF))
        .otherwise(F.log(num.cast("double") / den.cast("double")))
    )


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole as a double, NULL when whole is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def safe_ratio(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


def merged_moments(parts: Column) -> Column:
    """``n, mean, m2`` of several groups together, from an array of each one's count, mean and summed squared deviation.

    Groups are merged pair by pair; only distances between means are squared, so large means lose no precision.
    """

    def merge(a: Column, b: Column) -> Column:
        n, shift = a["n"] + b["n"], b["mean"] - a["mean"]
        return F.struct(
            n.alias("n"), (a["mean"] + shift * (b["n"] / n)).alias("mean"),
            (a["m2"] + b["m2"] + shift * shift * a["n"] * (b["n"] / n)).alias("m2"),
        )

    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("mean"), F.lit(0.0).alias("m2"))
    return F.aggregate(parts, nothing, merge)


def log_odds(score_pos: Column, score_neg: Column) -> Column:
    """score_pos - score_neg, with infinities resolved as a ranking needs.

    +inf when only the negative score is -inf, -inf when only the positive
    one is, 0 when both are.
    """
    pos_dead = score_pos == F.lit(NEG_INF)
    neg_dead = score_neg == F.lit(NEG_INF)
    return (
        F.when(pos_dead & neg_dead, F.lit(0.0))
        .when(neg_dead, F.lit(POS_INF))
        .when(pos_dead, F.lit(NEG_INF))
        .otherwise(score_pos - score_neg)
    )


def java_double_text(value: Column) -> Column:
    """Decimal text of a double the way the JVM prints it (1.0E7, -Infinity, NaN)."""
    return value.cast("string")
