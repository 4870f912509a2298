"""Attaching a one-row aggregate to every row without a join.

A global aggregate (class totals, a row count, a single fitted model) has
exactly one row.  Joining it on a constant key plans as a nested-loop join;
instead its values are fetched once (one row, so nothing data-sized reaches
the driver) and attached as typed literals, which also lets generated code
treat them as constants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal(value, dtype: T.DataType) -> Column:
    """A literal column of type ``dtype`` holding ``value`` (nested types included)."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.MapType):
        if not value:
            return F.create_map().cast(dtype)
        parts = []
        for k, v in value.items():
            parts += [literal(k, dtype.keyType), literal(v, dtype.valueType)]
        return F.create_map(*parts)
    if isinstance(dtype, T.ArrayType):
        if not value:
            return F.array().cast(dtype)
        return F.array(*[literal(v, dtype.elementType) for v in value])
    if isinstance(dtype, T.StructType):
        return F.struct(*[literal(value[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    return F.lit(value).cast(dtype)


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` (a single-row DataFrame) to every row of ``df``."""
    rows = one_row.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one row, got {len(rows)}")
    row = rows[0]
    return df.select("*", *[literal(row[f.name], f.dataType).alias(f.name) for f in one_row.schema.fields])
