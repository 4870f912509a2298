"""Repeatable pseudo-random draws keyed by a row's id.

``rand()`` depends on how rows fall into partitions, so a rerun or a
repartition can move a row to the other side of a split.  Here a row's draw
is a pure function of a seed and its key: the first 8 hex digits of
``md5('<seed>:<key>')`` read as an unsigned 32-bit number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2 ** 32


def keyed_hash(key: Column | str, seed: int = 1) -> Column:
    """Unsigned 32-bit draw in [0, 2^32) for each key, as a bigint."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_test_row(key: Column | str, test_fraction: float = 0.1, seed: int = 1) -> Column:
    """True when the keyed draw falls in the test share of the range."""
    return keyed_hash(key, seed) < F.lit(test_fraction * HASH_RANGE)


def split_side(key: Column | str, test_fraction: float = 0.1, seed: int = 1) -> Column:
    """'test' or 'train' for each key, independent of partitioning."""
    return F.when(is_test_row(key, test_fraction, seed), F.lit("test")).otherwise(F.lit("train"))
