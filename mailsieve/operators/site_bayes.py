"""Naive Bayes across many files with different attributes: each file is judged by a model of all the others.

Attributes match by name and type.  Statistics are summed per file once; what a
file's model may know is everything but the file's own part.  Counts are
subtracted.  Moments are merged instead, so that no precision is lost: files are dealt into
about as many groups as a group has files, and a file's model merges the other
groups with the other files of its own group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve import runtime
from mailsieve.functions.numeric import merged_moments, pct
from mailsieve.operators.mixed_bayes import VAR_FLOOR

CLASSES = ("spam", "ham")  # ties go to the first
# Largest table of per-file parameters (one row per file and attribute or value) sent to every task.
BROADCAST_LIMIT = 500_000


def _each_class(value) -> list[Column]:
    return [F.sum(F.when(F.col("class") == c, value)).alias(c) for c in CLASSES]


def _without_own(total: Column, own: Column) -> Column:
    """Counts per class of all files, less the file's own."""
    return F.struct(*[(F.coalesce(total[c], F.lit(0)) - F.coalesce(own[c], F.lit(0))).alias(c) for c in CLASSES])


def numeric_densities(cells: DataFrame, files: int) -> DataFrame:
    """``file, attribute, spam, ham``: mean and variance that all other files have, null without values there."""
    own = cells.filter("kind = 'numeric'").groupBy("file", "attribute", "class").agg(
        F.count("*").alias("n"), F.avg(F.col("value").cast("double")).alias("mean"),
        (F.var_pop(F.col("value").cast("double")) * F.count("*")).alias("m2"),
    )
    own = runtime.pin(own.withColumn("part", F.pmod(F.xxhash64("file"), F.lit(math.isqrt(files) + 1)).cast("int")))
    mates = own.groupBy("attribute", "class", "part").agg(F.collect_list(F.struct("file", "n", "mean", "m2")).alias("_mates"))
    part = mates.withColumn("_sum", merged_moments(F.transform("_mates", _moments))).select("attribute", "class", "part", "_sum.*")
    parts = part.groupBy("attribute", "class").agg(F.collect_list(F.struct("part", "n", "mean", "m2")).alias("_parts"))
    grid = own.select("file", "attribute", "part").distinct().withColumn("class", F.explode(F.array(*map(F.lit, CLASSES))))
    met = grid.join(parts, ["attribute", "class"], "left").join(mates, ["attribute", "class", "part"], "left")
    nothing = F.array().cast("array<struct<n: bigint, mean: double, m2: double>>")
    others = F.concat(
        F.coalesce(F.transform(F.filter("_parts", lambda p: p["part"] != F.col("part")), _moments), nothing),
        F.coalesce(F.transform(F.filter("_mates", lambda m: m["file"] != F.col("file")), _moments), nothing),
    )
    rest = met.select("file", "attribute", "class", merged_moments(others).alias("r")).filter("r.n > 0")
    fit = F.struct(F.col("r.mean").alias("mean"), F.greatest(F.col("r.m2") / F.col("r.n"), F.lit(VAR_FLOOR)).alias("var"))
    return rest.groupBy("file", "attribute").agg(*[F.max(F.when(F.col("class") == c, fit)).alias(c) for c in CLASSES])


def _moments(part: Column) -> Column:
    return F.struct(part["n"].alias("n"), part["mean"].alias("mean"), part["m2"].alias("m2"))


def nominal_frequencies(cells: DataFrame, schema: DataFrame) -> DataFrame:
    """``file, attribute, value, spam, ham``: log frequency in all other files of each value that the file has.

    One is added to each value's count; the values are those that the other files declare.
    """
    own = runtime.pin(cells.filter("kind = 'nominal'").groupBy("file", "attribute", "value").agg(F.struct(*_each_class(1)).alias("own")))
    sums = [F.sum(f"own.{c}").alias(c) for c in CLASSES]
    by_value = own.groupBy("attribute", "value").agg(F.struct(*sums).alias("all"))
    own_known = own.groupBy("file", "attribute").agg(F.struct(*sums).alias("own_known"))
    known = own.groupBy("attribute").agg(F.struct(*sums).alias("all_known"))
    declared = schema.filter("kind = 'nominal'").select("file", F.col("name").alias("attribute"), F.explode(F.array_distinct("domain")).alias("value"))
    holders = declared.groupBy("attribute", "value").agg(F.count_distinct("file").alias("n"), F.min("file").alias("file"))
    distinct = holders.groupBy("attribute").agg(F.count("*").alias("all_values"))
    only_here = holders.filter("n = 1").groupBy("file", "attribute").agg(F.count("*").alias("own_values"))
    rest = (
        own.join(by_value, ["attribute", "value"]).join(own_known, ["file", "attribute"]).join(known, "attribute")
        .join(distinct, "attribute").join(only_here, ["file", "attribute"], "left")
    )
    n, all_n = _without_own(F.col("all"), F.col("own")), _without_own(F.col("all_known"), F.col("own_known"))
    values = F.col("all_values") - F.coalesce("own_values", F.lit(0))
    return rest.select("file", "attribute", "value", n.alias("n"), all_n.alias("known"), values.alias("values")).select(
        "file", "attribute", "value",
        *[F.when(F.col(f"known.{c}") > 0, F.log((F.col(f"n.{c}") + 1) / (F.col(f"known.{c}") + F.col("values")))).alias(c) for c in CLASSES],
    )


def judge_each_file(rows: DataFrame, schema: DataFrame) -> DataFrame:
    """``file, train_rows, test_rows, correct, accuracy_pct`` of each file that has rows, if others have too.

    ``rows`` are labelled rows (``sources.arff.labelled_values``), ``schema`` all files'
    headers.  A value counts only if the other files know its attribute in both classes.
    """
    rows = rows.filter(F.col("class").isin(*CLASSES))
    cells = rows.select("file", "line_id", "class", F.inline("values"))
    sizes = runtime.pin(rows.groupBy("file").agg(F.struct(*_each_class(1)).alias("own")))
    total = sizes.agg(*[F.coalesce(F.sum(f"own.{c}"), F.lit(0)).alias(c) for c in CLASSES]).first()
    rest = _without_own(F.struct(*[F.lit(total[c]).alias(c) for c in CLASSES]), F.col("own"))
    sizes = sizes.select("file", rest.alias("rest")).withColumn("train_rows", F.col("rest.spam") + F.col("rest.ham"))
    files = sizes.count()

    numbers = runtime.pin(numeric_densities(cells, files))
    words = runtime.pin(nominal_frequencies(cells, schema))
    by_number = runtime.maybe_broadcast(numbers, numbers.count(), BROADCAST_LIMIT)
    by_word = runtime.maybe_broadcast(words, words.count(), BROADCAST_LIMIT)

    def density(c: str) -> Column:
        away = F.col("value").cast("double") - F.col(f"{c}.mean")
        return -0.5 * F.log(2 * math.pi * F.col(f"{c}.var")) - away * away / (2 * F.col(f"{c}.var"))

    evidence = cells.filter("kind = 'numeric'").join(by_number, ["file", "attribute"]).select(
        "file", "line_id", *[density(c).alias(c) for c in CLASSES]
    ).union(cells.filter("kind = 'nominal'").join(by_word, ["file", "attribute", "value"]).select("file", "line_id", *CLASSES))
    # Every row has one entry without evidence, so that rows without known values are judged by the priors.
    plain = rows.select("file", "line_id", *[F.lit(0.0).alias(c) for c in CLASSES], "class")
    known = evidence.filter("spam is not null and ham is not null").withColumn("class", F.lit(None).cast("string"))
    summed = plain.union(known).groupBy("file", "line_id").agg(*[F.sum(c).alias(c) for c in CLASSES], F.max("class").alias("class"))
    scored = summed.join(runtime.maybe_broadcast(sizes, files, BROADCAST_LIMIT), "file").filter("train_rows > 0")
    spam, ham = (
        F.when(F.col(f"rest.{c}") > 0, F.log(F.col(f"rest.{c}") / F.col("train_rows")) + F.col(c)).otherwise(F.lit(float("-inf")))
        for c in CLASSES
    )
    hit = F.col("class") == F.when(ham > spam, "ham").otherwise("spam")
    return scored.groupBy("file", "train_rows").agg(F.count("*").alias("test_rows"), F.count_if(hit).alias("correct")).withColumn(
        "accuracy_pct", pct(F.col("correct"), F.col("test_rows"))
    )
