"""Remove word passages that also occur in an earlier document.

Seed and extend: from every 13 consecutive words one anchor is chosen, the
least hash of the 5-word runs inside.  Equal passages choose equal anchors, so
only passages around anchors that several documents share can repeat.  From
such an anchor the passage is extended to every 13-word window that chose it;
windows that also start in a document with a smaller id are kept as matches,
and overlapping matches merge into maximal repeats, which are removed.

Anchors and windows are hashed in Arrow batches; Spark shuffles and groups
them.  Copies of whole documents are found by their text's hash first, so
large groups of them are never extended.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

WINDOW = 13
ANCHOR_WORDS = 5
# Distinct words whose hashes a worker remembers.
MEMORY = 500_000


class WordHashes(dict):
    """Remembered 64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MEMORY:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _multipliers(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def run_hashes(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """Hash of every run of ``length`` words: a sum of word hashes times fixed odd numbers, mixed."""
    total = np.zeros(len(words) - length + 1, np.uint64)
    for k, factor in enumerate(_multipliers(seed, length)):
        total += words[k:k + len(total)] * factor
    return total ^ (total >> np.uint64(32))


def anchors(words: np.ndarray, window: int, anchor_words: int) -> np.ndarray:
    """Per window of the text, the anchor it chooses: the least hash of its ``anchor_words``-word runs."""
    runs = run_hashes(words, anchor_words, seed=1)
    least = runs[:len(words) - window + 1].copy()
    for k in range(1, window - anchor_words + 1):
        np.minimum(least, runs[k:k + len(least)], out=least)
    return least


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    anchor_words: int = ANCHOR_WORDS,
) -> DataFrame:
    """``<id_col>, n_words, n_removed, text``: each text without words under repeated windows.

    Words are what white space separates, compared exactly; the words left are
    joined by one space.  A window repeats if the same words also start in a
    row with a smaller id, judged on the input texts.  Null and empty texts
    have no words and give an empty text.  Repeats inside one document, or
    between rows that share an id, stay.  Rows with a null id stay whole and
    count as no one's earlier document.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType
    coded = T.StructType([T.StructField("id", id_type), T.StructField("code", T.LongType())])
    placed = T.StructType([
        T.StructField("id", id_type), T.StructField("code", T.LongType()), T.StructField("at", T.IntegerType()),
        T.StructField("h1", T.LongType()), T.StructField("h2", T.LongType()),
    ])

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            found = []
            for raw in batch.column("text").cast(pa.binary()):
                words = (raw.as_py() or b"").split()
                long = len(words) >= window
                found.append(np.unique(anchors(known.of(words), window, anchor_words)) if long else np.empty(0, np.uint64))
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            codes = np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), pa.array(codes)], ["id", "code"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            rows, parts = [], []
            columns = (batch.column("text").cast(pa.binary()), batch.column("shared"))
            for row, (raw, shared) in enumerate(zip(*columns, strict=True)):
                words = (raw.as_py() or b"").split()
                if not shared.is_valid or len(words) < window:
                    continue
                hashes = known.of(words)
                chosen = anchors(hashes, window, anchor_words)
                at = np.nonzero(np.isin(chosen, shared.values.to_numpy().view(np.uint64)))[0]
                rows.append(np.full(len(at), row))
                parts.append((at, run_hashes(hashes, window, seed=2)[at], run_hashes(hashes, window, seed=3)[at]))
            take = pa.array(np.concatenate([*rows, np.empty(0, np.int64)]))
            at, h1, h2 = (np.concatenate([*(p[k] for p in parts), np.empty(0, t)]) for k, t in enumerate((np.int64, np.uint64, np.uint64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(take), batch.column("code").take(take),
                 pa.array(at.astype(np.int32)), pa.array(h1.view(np.int64)), pa.array(h2.view(np.int64))],
                ["id", "code", "at", "h1", "h2"],
            )

    # Later copies of a whole text: every window of theirs repeats, and none is needed to judge others.
    both = ("t1", "t2")
    hashed = texts.select("id", F.xxhash64("text").alias("t1"), F.xxhash64(F.lit(1), "text").alias("t2")).filter("id is not null")
    firsts = hashed.groupBy(*both).agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    copies = (
        hashed.join(firsts, list(both)).filter("id > first")
        .groupBy(F.col("id").alias("copy_id")).agg(F.collect_set("t1").alias("copy_codes"))
    )

    # The texts are dealt out by id once; all three joins below read that exchange.
    documents = texts.withColumn("code", F.xxhash64("text"))
    unlike = documents.join(copies.hint("shuffle_hash"), F.col("id") == F.col("copy_id"), "left").filter(
        "not coalesce(array_contains(copy_codes, code), false)"
    )
    of_anchor = Window.partitionBy("code")
    shared = (
        unlike.select("id", "text").mapInArrow(seed, coded).filter("id is not null")
        .withColumns({"lo": F.min("id").over(of_anchor), "hi": F.max("id").over(of_anchor)})
        .filter("lo < hi")
        .groupBy(F.col("id").alias("anchor_id"))
        .agg(F.collect_list("code").alias("shared"))
    )
    around = documents.join(shared.hint("shuffle_hash"), F.col("id") == F.col("anchor_id"), "left").select(
        "id", "code", "text", "shared"
    )
    of_window = Window.partitionBy("h1", "h2")
    repeats = (
        around.mapInArrow(extend, placed)
        .withColumn("first", F.min("id").over(of_window))
        .filter("id > first")
        .select("id", F.struct("code", "at").alias("start"))
    )
    whole = copies.select(F.col("copy_id").alias("id"), F.explode("copy_codes").alias("code")).select(
        "id", F.struct("code", F.lit(-1).alias("at")).alias("start")
    )
    starts = repeats.union(whole).groupBy(F.col("id").alias("start_id")).agg(F.collect_list("start").alias("starts"))
    marked = documents.join(starts.hint("shuffle_hash"), F.col("id") == F.col("start_id"), "left")
    at = F.transform(F.filter("starts", lambda s: s["code"] == F.col("code")), lambda s: s["at"])
    kept = keep_words(window)(F.col("text"), at)
    return marked.select("id", kept.alias("kept")).select(F.col("id").alias(id_col), "kept.*")


def keep_words(window: int):
    """Function of (text, window starts): the words outside these windows.  Start -1 stands for every window."""
    result = T.StructType([
        T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType()),
    ])

    @F.arrow_udf(returnType=result)
    def keep(texts: pa.Array, starts: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for raw, start in zip(texts.cast(pa.binary()), starts, strict=True):
            words = (raw.as_py() or b"").split()
            count = len(words)
            if start.is_valid and len(start) and count >= window:
                at = start.values.to_numpy()
                edge = np.zeros(count + 1, np.int64)
                np.add.at(edge, at[at >= 0], 1)
                np.add.at(edge, at[at >= 0] + window, -1)
                free = (np.cumsum(edge[:-1]) == 0) & (at >= 0).all()
                words = [words[k] for k in np.nonzero(free)[0]]
            counts.append(count)
            removed.append(count - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["n_words", "n_removed", "text"],
        )

    return keep
