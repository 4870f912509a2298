"""Mix sources to target weights along a curriculum.

Each source has a weight that changes linearly over training.  Its integral is
the source's share of the training words, up to a limit on repeats.  Documents
of a source line up in a scrambled but fixed order; the running total of words
is the source's demand so far, and inverting the integrated weight at that
demand gives the moment in training (0 to 1) at which a document is read.
Sorting by that moment interleaves the sources as the weights ask.

Running totals come from totals of small ranges, so a source holding most of
the corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from mailsieve import runtime

# Weight at the start and at the end of training, dealt to the sources in turn.
# Their means are 3, 1 and 2.
SCHEDULE = ((4.0, 2.0), (0.5, 1.5), (1.0, 3.0))
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
ROWS_PER_RANGE = 20_000
# Largest table of keys that several rows share, sent to every task.
REPEATED_BROADCAST_LIMIT = 200_000
_SPACE = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_SPACE)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    schedule: Sequence[tuple[float, float]] = SCHEDULE,
    total_share: float = TOTAL_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Add ``start_weight, end_weight, target`` to a table of ``source, source_size``.

    The sources share ``total_share`` of all words by mean weight.  None gets
    more than ``max_repeats`` times its size; what it can't use is shared out
    again.  That fixed point is a common level: every source gets its weight
    times the level, or its limit.  The limits bind for the sources with the
    least size per weight, so the level is found by a running sum in that order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(schedule)

    def pick(side: int) -> Column:
        return F.element_at(F.array(*[F.lit(float(pair[side])) for pair in schedule]), turn + 1)

    table = sizes.withColumns({"start_weight": pick(0), "end_weight": pick(1)})
    table = table.withColumns({
        "_weight": (F.col("start_weight") + F.col("end_weight")) / 2,
        "_limit": F.col("source_size") * float(max_repeats),
    })
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    below = order.rowsBetween(Window.unboundedPreceding, -1)
    above = order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) * total_share - F.coalesce(F.sum("_limit").over(below), F.lit(0.0))) / F.sum(
        "_weight"
    ).over(above)
    table = table.withColumn("_level", level)
    holds = F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))
    # Beyond the first source that stays under its limit, levels only fall.
    table = table.withColumn("_level", F.max(holds).over(whole))
    return table.withColumn(
        "target", F.least(F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit")), F.col("_limit"))
    ).drop("_weight", "_limit", "_level")


def moment(share: Column, start: Column, end: Column) -> Column:
    """When in training (0 to 1) a linearly changing weight has used up ``share`` of its integral."""
    root = F.sqrt(start * start + (end * end - start * start) * share)
    return F.coalesce(F.try_divide(share * (start + end), start + root), F.lit(0.0))


def document_key(id_col: str, text_col: str, source_col: str) -> Column:
    """What tells documents apart, as a struct, so that nulls are equal to each other."""
    return F.struct(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.xxhash64(text_col).alias("text"))


def plan_mixture(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    schedule: Sequence[tuple[float, float]] = SCHEDULE,
    total_share: float = TOTAL_SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """``<id_col>, size, source_size, target, taken, draws, key`` for every document.

    ``draws`` lists the document's readings as ``(moment, words)``: the first
    pass over a source comes before its second.  The document at which the
    demand ends is read up to that word only, so a source's ``taken`` words add
    up to its rounded target.  Null texts have size 0 and are never drawn; null
    sources form one source.  Rows with a null id take part like any other: ``key``
    tells rows apart by id, source and text.
    """
    sized = runtime.pin(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        document_key(id_col, text_col, source_col).alias("key"),
    ))
    ranges = max(1, sized.count() // ROWS_PER_RANGE)
    code = F.xxhash64("key")
    placed = sized.withColumns({"code": code, "range": F.pmod(code, F.lit(ranges))})
    totals = runtime.pin(placed.groupBy("source", "range").agg(F.sum("size").alias("words")))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    targets = source_targets(
        totals.groupBy("source").agg(F.sum("words").alias("source_size")), schedule, total_share, max_repeats
    )
    frame = offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source"))).select(
        "o.*", "source_size", "target", "start_weight", "end_weight"
    )
    inside = Window.partitionBy("source", "range").orderBy("code", "key")
    before = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    lined = placed.withColumn("before", before).alias("d").join(
        frame.alias("f"),
        F.col("d.source").eqNullSafe(F.col("f.source")) & (F.col("d.range") == F.col("f.range")),
    )
    demand = F.round("target").cast("long")

    def draw(turn: Column) -> Column:
        at = turn * F.col("source_size") + F.col("offset") + F.col("before")
        return F.struct(
            moment(F.try_divide(at.cast("double"), F.col("target")), F.col("start_weight"), F.col("end_weight")).alias("moment"),
            F.greatest(F.least(F.col("size"), demand - at), F.lit(0)).alias("words"),
        )

    draws = F.filter(F.array(*[draw(F.lit(k)) for k in range(max_repeats)]), lambda d: d["words"] > 0)
    return lined.select(F.col("id").alias(id_col), "size", "source_size", "target", draws.alias("draws"), "key").withColumn(
        "taken", F.aggregate("draws", F.lit(0).cast("long"), lambda n, d: n + d["words"])
    )


@F.arrow_udf(returnType=T.StringType())
def first_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    """The text up to its n-th word; unchanged where it has no more words than that."""
    out = []
    for text, count in zip(texts, counts, strict=True):
        text, count = text.as_py(), count.as_py()
        parts = (text or "").encode().split(None, count)
        if text is not None and len(parts) > count:
            text = text.encode()[: -len(parts[-1])].decode().rstrip(" \t\n\r\x0b\x0c")
        out.append(text)
    return pa.array(out, type=pa.string())


def mixed_documents(
    docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """The training sequence: a row per reading with the input's columns and ``moment``, in order of ``moment``.

    ``plan`` comes from ``plan_mixture`` for the same documents, and every row is read as
    planned for it.  Documents that the mix leaves out have no row.  An input column
    ``moment`` is replaced.
    """
    keys = plan.groupBy(F.col("key").alias("__again")).count().filter("count > 1").select("__again")
    repeated = runtime.pin(keys)
    count = repeated.count()

    def numbered(rows: DataFrame) -> DataFrame:
        """Rows with ``__copy``, which counts rows of one key.  They are alike, so any order will do."""
        if not count:
            return rows.withColumn("__copy", F.lit(1))
        again = runtime.maybe_broadcast(repeated, count, REPEATED_BROADCAST_LIMIT)
        same = F.col("__key") == F.col("__again")
        copy = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
        return rows.join(again, same, "left_anti").withColumn("__copy", F.lit(1)).union(
            rows.join(again, same, "left_semi").withColumn("__copy", copy)
        )

    planned = numbered(plan.select(F.col("key").alias("__key"), F.struct("draws", "size").alias("__plan")))
    texts = numbered(docs.withColumn("__key", document_key(id_col, text_col, source_col)))
    read = (
        texts.join(planned.filter(F.size("__plan.draws") > 0), ["__key", "__copy"])
        .withColumn("__draw", F.explode("__plan.draws"))
        .withColumn("moment", F.col("__draw.moment"))
    )
    # Only the few readings that stop early have their text cut.
    stopped = F.when(F.col("__draw.words") < F.col("__plan.size"), F.col(text_col))
    text = F.coalesce(first_words(stopped, F.col("__draw.words")), F.col(text_col))
    return read.withColumn(text_col, text).drop("__key", "__copy", "__plan", "__draw").orderBy("moment")
