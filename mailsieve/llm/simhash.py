"""Near-duplicate texts by SimHash fingerprints, filtered with pigeonring chains.

Two 64-bit fingerprints within ``max_bits`` differing bits are linked.  The 64
bits form a ring of ``max_bits + 1`` segments.  If two fingerprints are close,
some chain of consecutive segments starts with an equal segment and keeps its
running difference within its proportional share of the budget at every
length.  Equal segments therefore bring candidates together, the growing
chain prunes them, and the last, full-length chain is the whole Hamming check.

Copies share one fingerprint and are compared once.  Inside a group of equal
segments each linked set is reported as a spanning tree, so a large group of
near copies yields as many links as it has fingerprints, not as many as pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailsieve import runtime
from mailsieve.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
# Rows of (segment, fingerprint) handled together by one call, on average.
ROWS_PER_BUCKET = 50_000
# Groups up to this size are compared in one step.
SMALL_GROUP = 512

_shingle_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(raw: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned fingerprint of UTF-8 text: a bit is set if over half the shingle hashes have it."""
    words = raw.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(_shingle_hash, shingles), np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column as a signed 64-bit number; null and empty texts give 0."""

    @F.arrow_udf(returnType=T.LongType())
    def of(texts: pa.Array) -> pa.Array:
        prints = [fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return of(text)


def segment_masks(max_bits: int) -> list[list[tuple[np.uint64, int]]]:
    """Per starting segment, the growing chains as (bits covered, differences allowed)."""
    count = max_bits + 1
    edges = [round(64 * k / count) for k in range(count + 1)]
    segments = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    chains = []
    for start in range(count):
        covered, chain = 0, []
        for size in range(1, count + 1):
            covered |= segments[(start + size - 1) % count]
            chain.append((np.uint64(covered), size * max_bits // count))
        chains.append(chain)
    return chains


def _linked(left: np.ndarray, right: np.ndarray, chain: list[tuple[np.uint64, int]]) -> np.ndarray:
    """Matrix of pairs whose chain stays within budget at every length."""
    diff = left[:, None] ^ right[None, :]
    ok = np.bitwise_count(diff & chain[1][0]) <= chain[1][1] if len(chain) > 1 else np.ones(diff.shape, bool)
    rows, cols = np.nonzero(ok)
    near = diff[rows, cols]
    for covered, budget in chain[2:]:
        keep = np.bitwise_count(near & covered) <= budget
        rows, cols, near = rows[keep], cols[keep], near[keep]
    ok[:] = False
    ok[rows, cols] = True
    return ok


def spanning_links(prints: np.ndarray, chain: list[tuple[np.uint64, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that join every linked set of distinct fingerprints sharing the chain's first segment."""
    left = prints
    if len(left) <= SMALL_GROUP:
        ok = _linked(left, left, chain)
        left = left[ok.sum(axis=1) > 1]  # others match only themselves
    found = []
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            ok = _linked(front[:SMALL_GROUP], left, chain)
            hit = ok.any(axis=0)
            found.append((front[:SMALL_GROUP][ok[:, hit].argmax(axis=0)], left[hit]))
            front = np.concatenate([front[SMALL_GROUP:], left[hit]])
            left = left[~hit]
    return found


def near_links(prints: DataFrame, column: str, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: links between distinct fingerprints that join all within ``max_bits`` of each other.

    ``prints`` must hold each fingerprint once, without nulls.
    """
    chains = segment_masks(max_bits)
    buckets = max(8, prints.count() * len(chains) // ROWS_PER_BUCKET)
    value = F.col(column)
    keys = F.array(*[
        F.struct(F.lit(k).alias("start"), value.bitwiseAND(F.lit(int(chain[0][0].astype(np.int64)))).alias("segment"))
        for k, chain in enumerate(chains)
    ])
    keyed = prints.select(value.alias("print"), F.explode(keys).alias("key")).select(
        "print", "key.start", F.pmod(F.xxhash64("key.start", "key.segment"), F.lit(buckets)).alias("bucket")
    )

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for start, part in rows.groupby("start"):
            chain = chains[start]
            values = part["print"].to_numpy().view(np.uint64)
            segment = values & chain[0][0]
            order = np.argsort(segment, kind="stable")
            values, segment = values[order], segment[order]
            for group in np.split(values, np.nonzero(np.diff(segment))[0] + 1):
                if len(group) > 1:
                    found += spanning_links(group, chain)
        a, b = (np.concatenate([f[k] for f in found] or [np.empty(0, np.uint64)]) for k in (0, 1))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return keyed.groupBy("bucket").applyInPandas(links, "a long, b long")


def rooted_prints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Distinct fingerprints in column ``print``, with the smallest one of their near-duplicate group as ``root``."""
    distinct = runtime.pin(distinct)
    roots = connected_components(near_links(distinct, "print", max_bits), "a", "b")
    return distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        *distinct.columns, F.coalesce("root", "print").alias("root")
    )


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id, then the smallest text hash.

    Rows without an id come last.  Ids may repeat or be missing: rows are told
    apart by id and text, and texts move only once.
    """
    own = [F.xxhash64(F.col(id_col)).alias("__id_code"), F.xxhash64(F.col(text_col)).alias("__text_code")]
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), own[1], own[0])
    printed = docs.select(fingerprints(F.col(text_col)).alias("print"), row.alias("row"))
    rooted = rooted_prints(printed.groupBy("print").agg(F.min("row").alias("row")))
    first = rooted.groupBy("root").agg(F.min("row").alias("row")).select("row.__id_code", "row.__text_code")
    keys = ["__id_code", "__text_code"]
    return docs.select("*", *own).join(first, keys, "left_semi").dropDuplicates(keys).select(docs.columns)


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``<id_col>, fingerprint, component_id`` per row: near-duplicate groups of texts.

    ``fingerprint`` is 16 hex digits; ``component_id`` is the smallest id that
    can be reached over links.  Null and empty texts have fingerprint zero and
    are linked like any other.  Rows with a null id belong to their group but
    never name it; a group without any id has a null ``component_id``.
    Repeated rows are returned as often as they come.
    """
    printed = runtime.pin(
        docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("print"))
    )
    rooted = rooted_prints(printed.groupBy("print").agg(F.min("id").alias("first_id")), max_bits)
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("print", "component_id")
    return printed.join(groups, "print").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
    )
