"""Naive Bayes over mixed numeric and nominal attributes.

Numeric attributes get a per-class normal density (mean and population
variance of the known values, variance floored at 1e-9); nominal ones
add-one smoothed frequencies over the declared domain; class priors are
unsmoothed shares.  Missing values are skipped, in training and scoring.

Training is one aggregate of sufficient statistics (count, mean and summed
squared deviation per class and numeric attribute; counts per class, attribute
and value), optionally per fold.  Deviations are kept from the mean, never as
sums of squares, so a large mean costs no precision.  The fitted model is one
small row (one per fold in cross-validation) with the parameters of each class in
arrays, and each row's log joint per class is a column expression: the rows
themselves are not shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.scalars import with_one_row
from mailsieve.operators.folds import leave_one_out, leave_one_out_moments
from mailsieve.sources.arff import ArffTable

VAR_FLOOR = 1e-9


def _unpivot(table: ArffTable, rows: DataFrame, names: Sequence[str], value_type: str, by: Sequence[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(n).alias("attribute"), F.col(n).cast(value_type).alias("value")) for n in names])
    return rows.select(
        *by, F.col(table.class_name).alias("class"),
        F.inline(cells.cast(f"array<struct<attribute: string, value: {value_type}>>")),  # typed, also without attributes
    ).filter(F.col("value").isNotNull())


def sufficient_stats(table: ArffTable, rows: DataFrame, by: Sequence[str] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(class counts ``n``, numeric moments ``n, mean, m2``, nominal counts ``n``), each keyed by ``by``."""
    cls = table.class_name
    known = rows.filter(F.col(cls).isNotNull())
    classes = known.groupBy(*by, F.col(cls).alias("class")).agg(F.count(F.lit(1)).alias("n"))
    numeric = _unpivot(table, known, table.numeric, "double", by).groupBy(*by, "class", "attribute").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), (F.var_pop("value") * F.count(F.lit(1))).alias("m2")
    )
    nominal = _unpivot(table, known, [a.name for a in table.nominal], "string", by).groupBy(
        *by, "class", "attribute", "value"
    ).agg(F.count(F.lit(1)).alias("n"))
    return classes, numeric, nominal


def other_folds_stats(
    classes: DataFrame, numeric: DataFrame, nominal: DataFrame, k: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """From the statistics of each fold, those of all other folds together."""
    return (
        leave_one_out(classes, ["class"], ["n"], k),
        leave_one_out_moments(numeric, ["class", "attribute"], k),
        leave_one_out(nominal, ["class", "attribute", "value"], ["n"], k),
    )


def variance() -> Column:
    """Population variance from ``n`` and ``m2``, at least ``VAR_FLOOR``."""
    return F.greatest(F.col("m2") / F.col("n"), F.lit(VAR_FLOOR))


def model_row(table: ArffTable, classes: DataFrame, numeric: DataFrame, nominal: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per ``by`` group with the fitted parameters.

    ``_priors`` has a log prior per class.  ``_normal`` has, per class and numeric
    attribute, the mean, the density's log at the mean and its fall-off; ``_shares``
    has, per class and nominal attribute, the log frequency of each declared value.
    """
    key = list(by)

    def as_map(rows: DataFrame, name: str, entry: Column, *parts: str) -> DataFrame:
        place = F.concat_ws("\x1f", *parts)
        return rows.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct(place.alias("k"), entry.alias("v")))).alias(name))

    normal = F.struct(
        F.col("mean").alias("mean"), (-0.5 * F.log(F.lit(2 * math.pi) * variance())).alias("peak"), (0.5 / variance()).alias("fall")
    )
    counted = nominal.groupBy(*key, "class", "attribute").agg(
        F.sum("n").alias("known"), F.map_from_entries(F.collect_list(F.struct("value", "n"))).alias("counts")
    )
    out = as_map(classes.filter("n > 0"), "_n", F.col("n"), "class")
    for part in (
        as_map(numeric.filter("n > 0"), "_num", normal, "class", "attribute"),
        as_map(counted, "_nom", F.struct("known", "counts"), "class", "attribute"),
    ):
        out = out.join(part, key, "left") if key else out.join(part, F.lit(True), "left")
    total = F.aggregate(F.map_values("_n"), F.lit(0).cast("long"), lambda n, c: n + c)

    def found(name: str, *parts: str) -> Column:
        return F.try_element_at(F.col(name), F.lit("\x1f".join(parts)))

    def shares(c: str, attribute) -> Column:
        own, domain = found("_nom", c, attribute.name), list(attribute.domain or ())
        count = F.map_from_arrays(F.array(*map(F.lit, domain)), F.array(*[
            F.log((F.coalesce(F.try_element_at(own["counts"], F.lit(v)), F.lit(0)) + 1) / (F.coalesce(own["known"], F.lit(0)) + len(domain)))
            for v in domain
        ]))
        return count.cast("map<string, double>")

    normals = [F.array(*[found("_num", c, a) for a in table.numeric]) for c in table.classes]
    frequencies = [F.array(*[shares(c, a) for a in table.nominal]) for c in table.classes]
    return out.select(
        *key,
        F.array(*[F.coalesce(F.log(found("_n", c) / total), F.lit(float("-inf"))) for c in table.classes]).alias("_priors"),
        F.array(*normals).cast("array<array<struct<mean: double, peak: double, fall: double>>>").alias("_normal"),
        F.array(*frequencies).cast("array<array<map<string, double>>>").alias("_shares"),
    )


def log_joint(table: ArffTable, c: str) -> Column:
    """ln prior_c + sum of ln densities or frequencies over the known attributes."""
    at = table.classes.index(c)
    total = F.get("_priors", F.lit(at))
    for k, a in enumerate(table.numeric):
        fit = F.get(F.get("_normal", F.lit(at)), F.lit(k))
        away = F.col(a) - fit["mean"]
        total = total + F.coalesce(fit["peak"] - away * away * fit["fall"], F.lit(0.0))
    for k, attr in enumerate(table.nominal):
        total = total + F.coalesce(F.try_element_at(F.get(F.get("_shares", F.lit(at)), F.lit(k)), F.col(attr.name)), F.lit(0.0))
    return total


def lj_col(table: ArffTable, c: str) -> str:
    """Name of the log-joint column of class ``c`` after ``score``."""
    return f"lj__{table.classes.index(c)}"


def score(table: ArffTable, rows: DataFrame, model: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a log-joint column per class (``lj_col``), ``_norm`` and ``predicted``.

    ``model`` is ``model_row`` output, one small row per ``by`` group,
    broadcast to the rows.  ``_norm`` is the log of the summed joints, so a
    class's posterior is ``exp(lj - _norm)``.  The predicted class has the
    highest log joint, ties going to the class declared first.
    """
    key = list(by)
    if key:
        joined = rows.join(F.broadcast(model), key)
    else:
        joined = with_one_row(rows, model)
    cs = table.classes
    cols = [F.col(lj_col(table, c)) for c in cs]
    scored = joined.select(*rows.columns, *[log_joint(table, c).alias(lj_col(table, c)) for c in cs])
    top = F.greatest(*cols) if len(cs) > 1 else cols[0]
    norm = top + F.log(sum((F.exp(c - top) for c in cols), F.lit(0.0)))
    scored = scored.withColumn("_top", top).withColumn("_norm", norm)
    predicted = F.lit(None).cast("string")
    for c in reversed(cs):
        predicted = F.when(F.col(lj_col(table, c)) == F.col("_top"), F.lit(c)).otherwise(predicted)
    return scored.withColumn("predicted", predicted).drop("_top")


def posterior(table: ArffTable, c: str) -> Column:
    return F.exp(F.col(lj_col(table, c)) - F.col("_norm"))
