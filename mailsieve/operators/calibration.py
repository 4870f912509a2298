"""Score calibration: the best-fitting probability that never falls as the score rises.

Isotonic regression pools neighbouring scores whose shares of positives are
not rising; the result does not depend on the order of pooling.  Rows are
first counted per distinct score.  Ranges of scores are then pooled where
Spark has put them, and only what is left of them meets in one task per group.
That is little: blocks with rising shares, made of ``n`` rows in all, number
in the order of ``n ** (2/3)`` at most, about a million for a billion rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = ["min_score", "max_score", "n_rows", "positives"]


def pool(blocks: Iterable[Sequence]) -> list[list]:
    """Merge neighbours until the share of positives rises from block to block.

    Blocks are ``[group, min_score, max_score, n_rows, positives]``, sorted by
    group and score; groups are never merged with each other.
    """
    done: list[list] = []
    for block in blocks:
        group, low, high, rows, positives = block
        while done and done[-1][0] == group and done[-1][4] * rows >= positives * done[-1][3]:
            _, low, _, more_rows, more_positives = done.pop()
            rows, positives = rows + more_rows, positives + more_positives
        done.append([group, low, high, rows, positives])
    return done


def isotonic_blocks(df: DataFrame, group: str, score: str, positive: Column) -> DataFrame:
    """``<group>, min_score, max_score, n_rows, positives, probability``: one row per step of the fitted function.

    ``df`` must not hold null or NaN scores.  A null group is a group of its
    own, and a null ``positive`` counts as false.  An empty table has no steps.
    """
    counted = df.groupBy(F.col(group), F.col(score).cast("double").alias("min_score")).agg(
        F.count("*").alias("n_rows"), F.count_if(positive).alias("positives")
    ).select(group, "min_score", F.col("min_score").alias("max_score"), "n_rows", "positives")
    columns = [group, *BLOCK]

    def table(blocks: list[list], schema: pa.Schema) -> pa.Table:
        return pa.table([pa.array([b[k] for b in blocks], f.type) for k, f in enumerate(schema)], schema=schema)

    def pool_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None

        def rows() -> Iterator[tuple]:
            nonlocal schema
            for batch in batches:
                schema = batch.schema
                yield from zip(*(batch.column(c).to_pylist() for c in columns), strict=True)

        blocks = pool(rows())
        if schema is not None:
            yield from table(blocks, schema).to_batches()

    def pool_group(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("min_score")
        return table(pool(zip(*(rows.column(c).to_pylist() for c in columns), strict=True)), rows.schema)

    ranges = counted.repartitionByRange(group, "min_score").sortWithinPartitions(group, "min_score")
    pooled = ranges.mapInArrow(pool_range, counted.schema).groupBy(group).applyInArrow(pool_group, counted.schema)
    return pooled.withColumn("probability", F.col("positives") / F.col("n_rows"))
