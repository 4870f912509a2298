"""Hard negatives for contrastive training: rows of another class that score just below a true match.

Each anchor first gets its positives, the best-scoring rows of its own class.
Around every positive lies a window of scores; the best rows of other classes
inside it are that positive's hard negatives.  Scores are inner products.

Both searches are threshold joins.  Rows are dealt into blocks, and every
block of anchors meets every block of rows, so that no task holds more than one
of each.  Within a block an index lists, for each slice of dimensions, only the rows
whose remaining dimensions could still matter at the threshold; norms of the unread
rest bound what a row can reach, and rows that could reach the threshold are scored
exactly.  The threshold starts near the top of each window and is lowered until
the window has enough rows or is searched through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsieve import runtime
from mailsieve.llm.vectors import as_matrix

ROWS_PER_BLOCK, WINDOWS_PER_BLOCK = 8_192, 4_096
SLICE = 16                # dimensions read at a time
UNLISTED = 0.1            # share of the threshold that a row's unlisted dimensions may add up to
LOWERING = 0.7            # each threshold is this share of the one before
MOST_LOWERINGS = 8        # after which the rest of the window is searched at once
WINDOWS_AT_ONCE = 64


class ThresholdIndex:
    """Finds all rows whose inner product with a query reaches a threshold."""

    def __init__(self, vectors: np.ndarray):
        self.order = (vectors**2).sum(axis=0).argsort(kind="stable")[::-1]  # heavy dimensions first
        self.vectors = vectors[:, self.order]
        self.rest = self._norms_of_rest(self.vectors)

    @staticmethod
    def _norms_of_rest(vectors: np.ndarray) -> np.ndarray:
        """Per row, the norms of the dimensions from each slice on; zero after the last."""
        starts = range(0, vectors.shape[1], SLICE)
        return np.stack([*(np.sqrt((vectors[:, k:]**2).sum(axis=1)) for k in starts), np.zeros(len(vectors))], axis=1)

    def reaching(self, queries: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``query, row, score`` of all pairs that score at least the query's threshold."""
        queries = queries[:, self.order]
        rest = self._norms_of_rest(queries)
        unlisted = UNLISTED * max(thresholds.min(), 0)
        scores = np.zeros((len(queries), len(self.vectors)))
        unread = rest[:, 0].max() * self.rest[:, 0]
        rows = np.arange(len(self.vectors))
        for k in range(rest.shape[1] - 1):
            # Rows leave the lists when what they have left is negligible, or no query can reach its threshold with them.
            rows = rows[unread[rows] > unlisted]
            rows = rows[(scores[:, rows].max(axis=0, initial=-np.inf) + unread[rows]) >= thresholds.min() - slack(thresholds.min())]
            part = slice(k * SLICE, (k + 1) * SLICE)
            scores[:, rows] += queries[:, part] @ self.vectors[rows, part].T
            unread[rows] = rest[:, k + 1].max() * self.rest[rows, k + 1]
        query, row = np.nonzero(scores + unread >= (thresholds - slack(thresholds))[:, None])
        exact = np.einsum("ij,ij->i", queries[query], self.vectors[row])
        reached = exact >= thresholds[query]
        return query[reached], row[reached], exact[reached]


def slack(value):
    """Rounding that sums of bounds may carry."""
    return 1e-9 * (1 + np.abs(np.where(np.isfinite(value), value, 0)))


def fill_windows(
    index: ThresholdIndex, allowed, queries: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, row, score`` of each query's ``k`` best allowed rows that score from ``low`` to ``high``, ties by smaller id.

    ``allowed(query, row)`` says which pairs count.
    """
    found = []
    threshold = np.minimum(high, np.linalg.norm(queries, axis=1) * index.rest[:, 0].max(initial=0))
    waiting = np.nonzero(threshold >= low - slack(low))[0]
    for lowered in range(MOST_LOWERINGS):
        last = lowered == MOST_LOWERINGS - 1
        threshold = np.where(last | (threshold <= 0), low, np.maximum(low, threshold * LOWERING))
        full = []
        for at in range(0, len(waiting), WINDOWS_AT_ONCE):
            some = waiting[at:at + WINDOWS_AT_ONCE]
            query, row, score = index.reaching(queries[some], threshold[some])
            query = some[query]
            inside = (score <= high[query]) & allowed(query, row)
            query, row, score = query[inside], row[inside], score[inside]
            enough = np.bincount(query, minlength=len(queries))[some] >= k
            done = some[enough | (threshold[some] <= low[some])]
            ready = np.isin(query, done)
            query, row, score = query[ready], row[ready], score[ready]
            best = np.lexsort((ids[row], -score, query))
            query, row, score = query[best], row[best], score[best]
            top = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append((query[top], row[top], score[top]))
            full.append(done)
        waiting = np.setdiff1d(waiting, np.concatenate([np.empty(0, int), *full]))
        if not len(waiting):
            break
    empty = (np.empty(0, int), np.empty(0, int), np.empty(0))
    return tuple(np.concatenate(parts) for parts in zip(empty, *found, strict=True))


def _search(rows: DataFrame, windows: DataFrame, same_label: bool, k: int, width: int, id_type: str) -> DataFrame:
    """``anchor, positive, id, score``: the best rows of every block for each window.

    ``windows`` has ``anchor, positive, label, vector, low, high`` and ``rows`` has
    ``id, label, vector``; rows and anchors must, or must not, share the label.
    """
    row_blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    window_blocks = max(1, -(-windows.count() // WINDOWS_PER_BLOCK))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def dealt(key: Column, blocks: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")

    windows = windows.select([F.col(name).alias(name) for name in windows.columns])  # both sides may stem from one table
    left = windows.withColumns({"w": dealt(F.struct("anchor", "positive"), window_blocks), "r": every(row_blocks)})
    right = rows.withColumns({"r": dealt(F.col("id"), row_blocks), "w": every(window_blocks)})

    def join(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["anchor", "positive", "id", "score"]
        ids, anchors = held["id"].combine_chunks(), asked["anchor"].combine_chunks()
        codes = pa.concat_arrays([ids, anchors]).dictionary_encode().indices.to_numpy()
        labels = pa.concat_arrays([held["label"].combine_chunks(), asked["label"].combine_chunks()])
        labels = labels.dictionary_encode().indices.to_numpy()
        places = ids.to_numpy(zero_copy_only=False).argsort(kind="stable").argsort()

        def allowed(query: np.ndarray, row: np.ndarray) -> np.ndarray:
            return ((labels[len(ids) + query] == labels[row]) == same_label) & (codes[len(ids) + query] != codes[row])

        window, row, score = fill_windows(
            ThresholdIndex(as_matrix(held["vector"], width)), allowed, as_matrix(asked["vector"], width),
            asked["low"].to_numpy(), asked["high"].to_numpy(), places, k,
        )
        return pa.table([anchors.take(window), asked["positive"].combine_chunks().take(window), ids.take(row), score], names)

    schema = f"anchor {id_type}, positive {id_type}, id {id_type}, score double"
    return left.groupBy("r", "w").cogroup(right.groupBy("r", "w")).applyInArrow(join, schema)


def _first(found: DataFrame, by: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least_pct: int = 30, most_pct: int = 90,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are its ``positives`` best other rows of the same
    label.  For each, the ``negatives`` best rows of other labels are returned whose
    score is ``least_pct`` to ``most_pct`` percent of the positive's.  Equal scores rank by
    smaller id.  Rows with a null id, label or vector, or with a null or
    non-finite component, take no part.  Of rows that share an id one takes part,
    the first by label and vector.  A vector shorter than others counts as if zeros followed.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    ).dropna(subset=["id", "label", "vector"])
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    one = rows.filter(~bad).groupBy("id").agg(F.min(F.struct("label", "vector", "asks")).alias("row"))
    rows = runtime.pin(one.select("id", "row.*"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    id_type = rows.schema["id"].dataType.simpleString()
    plain = rows.drop("asks")

    anchors = rows.filter("asks").select(
        F.col("id").alias("anchor"), F.col("id").alias("positive"), "label", "vector",
        F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"),
    )
    matches = _first(_search(plain, anchors, True, positives, width, id_type), ["anchor"], positives)
    matches = matches.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score"))
    # 100 times a score is compared with whole percentages, so that whole scores are compared exactly.
    windows = runtime.pin(
        matches.filter("positive_score >= 0").join(anchors.drop("positive", "low", "high"), "anchor")
        .withColumns({"low": F.col("positive_score") * least_pct, "high": F.col("positive_score") * most_pct})
        .withColumn("vector", F.transform("vector", lambda x: x * 100))
    )
    found = _first(_search(plain, windows, False, negatives, width, id_type), ["anchor", "positive"], negatives)
    return found.join(windows.select("anchor", "positive", "positive_score"), ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", (F.col("score") / 100).alias("negative_score"),
    )
