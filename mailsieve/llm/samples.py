"""Bounded samples of labelled texts, for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    keep: Column,
    max_texts: int,
    max_chars: int,
) -> list[tuple[str, int]]:
    """``(text, label)`` of at most ``max_texts`` labelled documents, in a fixed pseudo-random order.

    ``keep`` selects the labels that may be learned from.  Ids are drawn from
    the narrow label table first, so only the drawn texts are gathered.  Texts
    over ``max_chars`` characters are left out of the sample (not cut).
    Null labels and null or empty texts are left out.
    """
    drawn = (
        labels.filter(keep & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
        .dropDuplicates(["_id"])
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_texts)
    )
    rows = (
        docs.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
        .filter(F.length("_text").between(1, max_chars))
        .join(F.broadcast(drawn), "_id")
        .select("_id", "_text", "_label")
        .collect()
    )
    rows.sort(key=lambda r: (hash_order(r["_id"]), r["_text"]))
    return [(r["_text"], r["_label"]) for r in rows]


def hash_order(value: object) -> int:
    """A fixed scrambled order that does not follow the ids."""
    import xxhash

    return xxhash.xxh64_intdigest(str(value).encode())
