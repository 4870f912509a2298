"""Approximate nearest neighbours by largest inner product, over balanced posting lists.

A bounded sample of the vectors is halved again and again at the median, which
gives clusters of equal size; their means are the centroids.  Every vector goes
to the posting list of its nearest centroid, and also to others that are nearly
as near, so that neighbours across a border meet.  A graph over the centroids
finds the near ones for many vectors at once.  A query may read all lists whose
centroids are within a ratio of the nearest one's distance, and compares itself
exactly with their vectors.  Lists that lie side by side are stored as one region,
so that a query which reads many of them is sent once for all.

A query reads its nearest region first.  The worst of the neighbours found there is
a floor: of the other regions, those too far to hold a better vector are not read,
and the rest return only vectors that reach it.

Inner products become distances by one more coordinate that gives all indexed
vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mailsieve import runtime

LIST_SIZE = 256           # vectors per list aimed at
MAX_SAMPLE = 65_536       # vectors the centroids are fitted on
SAMPLE_PER_LIST = 16
REPLICA_RATIO = 1.08      # a vector joins lists up to this many times its nearest distance
MAX_REPLICAS = 4
PROBE_RATIO = 1.35        # a query reads lists up to this many times its nearest distance
BEAM = 48                 # centroids that the graph search keeps in view
LINKS = 16                # neighbours per centroid in the graph
VECTORS_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 2_048


@dataclass
class CentroidGraph:
    """Centroids, their neighbours, and the places where a search starts."""

    centroids: np.ndarray
    neighbours: np.ndarray
    entries: np.ndarray

    def search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and squared distances of near centroids, nearest first; unused places have id -1."""
        count = len(points)
        ids = np.full((count, BEAM), -1)
        near = np.full((count, BEAM), np.inf)
        seen = np.ones((count, BEAM), bool)
        ids, near, seen = self._merge(points, ids, near, seen, np.broadcast_to(self.entries, (count, len(self.entries))))
        active = np.arange(count)
        while len(active):
            open_at = np.where(seen[active], np.inf, near[active])
            best = open_at.argmin(axis=1)
            going = np.isfinite(open_at[np.arange(len(active)), best])
            active, best = active[going], best[going]
            if not len(active):
                break
            seen[active, best] = True
            ids[active], near[active], seen[active] = self._merge(
                points[active], ids[active], near[active], seen[active], self.neighbours[ids[active, best]]
            )
        return ids, near

    def _merge(self, points, ids, near, seen, more):
        """The nearest ``BEAM`` of the known centroids and the new ones."""
        distance = ((self.centroids[more] - points[:, None, :]) ** 2).sum(axis=2)
        distance[(more[:, :, None] == ids[:, None, :]).any(axis=2)] = np.inf
        ids, near = np.concatenate([ids, more], axis=1), np.concatenate([near, distance], axis=1)
        seen = np.concatenate([seen, ~np.isfinite(distance)], axis=1)
        order = near.argsort(axis=1, kind="stable")[:, :BEAM]
        ids, near, seen = (np.take_along_axis(a, order, axis=1) for a in (ids, near, seen))
        ids[~np.isfinite(near)] = -1
        return ids, near, seen

    def lists(self, points: np.ndarray, ratio: float, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, centroid) within ``ratio`` times the nearest distance, or the nearest ``most`` of them.

        Where even the last centroid in view is within the ratio, more may be: without ``most``, all are measured then.
        """
        rows, lists = [], []
        for at in range(0, len(points), 1024):
            part = points[at:at + 1024]
            ids, near = self.search(part)
            inside = (near <= near[:, :1] * ratio**2) & (ids >= 0)
            wide = inside[:, -1] & (most is None)
            row, place = np.nonzero(inside[:, :most] & ~wide[:, None])
            rows.append(row + at)
            lists.append(ids[row, place])
            if wide.any():
                size = (part[wide]**2).sum(axis=1)[:, None] + (self.centroids**2).sum(axis=1)
                distance = size - 2 * part[wide] @ self.centroids.T
                row, place = np.nonzero(distance <= near[wide, :1] * ratio**2 + 1e-12 * size)
                rows.append(np.nonzero(wide)[0][row] + at)
                lists.append(place)
        return np.concatenate([*rows, np.empty(0, int)]), np.concatenate([*lists, np.empty(0, int)])


def balanced_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Means of ``count`` or more equal parts, each split made at the median along the direction of most spread."""
    parts = [sample]
    while len(parts) < count:
        halves = []
        for part in parts:
            centred = part - part.mean(axis=0)
            direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
            order = (centred @ direction).argsort(kind="stable")
            halves += [part[order[:len(order) // 2]], part[order[len(order) // 2:]]]
        parts = halves
    return np.array([part.mean(axis=0) for part in parts])


def centroid_graph(centroids: np.ndarray) -> CentroidGraph:
    """Link each centroid to its nearest ones and to a few far ones."""
    count = len(centroids)
    rng = np.random.default_rng(7)
    near = np.empty((count, min(LINKS, count)), int)
    norms = (centroids**2).sum(axis=1)
    for at in range(0, count, 1024):
        distance = norms - 2 * centroids[at:at + 1024] @ centroids.T
        near[at:at + 1024] = distance.argsort(axis=1)[:, :near.shape[1]]
    far = rng.integers(0, count, (count, 2))
    links = np.concatenate([near, far], axis=1)
    links.sort(axis=1)
    links[:, 1:][links[:, 1:] == links[:, :-1]] = -1
    links = np.where(links < 0, links[:, -1:], links)  # repeats point to a known neighbour
    entries = rng.permutation(count)[: max(1, min(count, BEAM // 2))]
    return CentroidGraph(centroids, links, entries)


def usable(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components that are not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def nearest_by_inner_product(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id, rank, <id_col>, score``: the ``k`` largest inner products found for each query row.

    Every usable row but the query's own is a candidate.  Scores are double
    precision inner products of the vectors as given; equal scores rank by
    smaller id.  Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do rows with a null id.  All vectors must have
    one length.  Ids that repeat count once, with their best score.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = runtime.pin(rows.filter(F.col("id").isNotNull() & usable(F.col("vector"))))
    norm = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    count, longest = rows.agg(F.count("*"), F.max(norm)).first()
    if not count:
        return _ranked(rows.select(F.col("id").alias("query_id"), "id", F.lit(0.0).alias("score")).limit(0), k, id_col)
    lists = max(1, min(count // LIST_SIZE, MAX_SAMPLE // SAMPLE_PER_LIST))
    every = max(1, count // min(MAX_SAMPLE, lists * SAMPLE_PER_LIST * 4))
    drawn = rows.filter(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("vector").limit(MAX_SAMPLE).toPandas()
    if drawn.empty:
        drawn = rows.select("vector").limit(MAX_SAMPLE).toPandas()
    sample = np.unique(np.stack(drawn["vector"].to_numpy()), axis=0)  # equal vectors need one centroid, not many
    graph = centroid_graph(balanced_centroids(level(sample, longest), min(lists, len(sample) // 2 or 1)))
    together = max(1, VECTORS_PER_BLOCK * len(graph.centroids) // count)  # neighbouring lists follow each other
    shared = vectors.sparkSession.sparkContext.broadcast(graph)
    id_type = rows.schema["id"].dataType.simpleString()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = shared.value
        centres = region_centres(graph.centroids, together)
        for batch in batches:
            points = _matrix(batch.column("vector"))
            asks = np.nonzero(batch.column("asks").to_numpy(zero_copy_only=False))[0]
            levelled, asked = level(points, longest), np.c_[points[asks], np.zeros(len(asks))]
            row, place = regions(*graph.lists(levelled, REPLICA_RATIO, MAX_REPLICAS), together)
            query, reads = regions(*graph.lists(asked, PROBE_RATIO), together)
            start, nearest = regions(*graph.lists(asked, 1.0, 1), together)
            first = np.isin(query * MAX_SAMPLE + reads, start * MAX_SAMPLE + nearest)
            take = np.concatenate([row, asks[query]])
            raw = pa.array([p.tobytes() for p in points], pa.binary())
            away = np.sqrt(((levelled[row] - centres[place])**2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(take)), raw.take(pa.array(take)),
                 pa.array(np.concatenate([place, reads]).astype(np.int32)),
                 pa.array(np.repeat([False, True], [len(row), len(query)])),
                 pa.array(np.concatenate([np.zeros(len(row), bool), first])),
                 pa.array(np.concatenate([away, (asked[query] * centres[reads]).sum(axis=1)])),
                 pa.array(np.concatenate([np.zeros(len(row)), np.sqrt((asked[query]**2).sum(axis=1))]))],
                ["id", "vector", "region", "asks", "first", "near", "length"],
            )

    # ``near`` is a vector's distance from its region's centre, and a query's inner product with the centre.
    posted = runtime.pin(rows.mapInArrow(
        assign, f"id {id_type}, vector binary, region int, asks boolean, first boolean, near double, length double"
    ))
    # Large regions are cut into blocks, and every block of vectors meets every block of queries.
    sizes = posted.groupBy("region").agg(
        F.ceil(F.count_if(~F.col("asks")) / VECTORS_PER_BLOCK).cast("int").alias("v_blocks"),
        F.ceil(F.count_if("asks") / QUERIES_PER_BLOCK).cast("int").alias("q_blocks"),
        F.max(F.when(~F.col("asks"), F.col("near"))).alias("radius"),
    ).filter("v_blocks > 0 and q_blocks > 0")
    blocked = posted.join(F.broadcast(sizes), "region")  # one row per region: at most MAX_SAMPLE / SAMPLE_PER_LIST
    held, asking = blocked.filter("not asks"), blocked.filter("asks")
    start = runtime.pin(_ranked(_compared(held, asking.filter("first").withColumn("floor", F.lit(float("-inf"))), k, id_type), k, "id"))
    floors = start.filter(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    others = asking.filter("not first").join(floors, "id", "left").withColumn("floor", F.coalesce("floor", F.lit(float("-inf"))))
    reach = F.col("near") + F.col("length") * F.col("radius")
    others = others.filter(reach * (1 + 1e-9) + 1e-9 >= F.col("floor"))
    return _ranked(start.drop("rank").unionByName(_compared(held, others, k, id_type)), k, id_col)


def _compared(held: DataFrame, asking: DataFrame, k: int, id_type: str) -> DataFrame:
    """``query_id, id, score``: for each query the best vectors of every block of its regions that reach its floor."""
    code = F.xxhash64("id")
    by_query = F.transform(
        F.sequence(F.lit(0), F.col("v_blocks") - 1), lambda v: F.struct(v.alias("v"), F.pmod(code, "q_blocks").cast("int").alias("q"))
    )
    by_vector = F.transform(
        F.sequence(F.lit(0), F.col("q_blocks") - 1), lambda q: F.struct(F.pmod(code, "v_blocks").cast("int").alias("v"), q.alias("q"))
    )
    columns = ["region", "block.*", "asks", "id", "vector", "floor"]
    pairs = asking.withColumn("block", F.explode(by_query)).select(columns).union(
        held.withColumns({"block": F.explode(by_vector), "floor": F.lit(None).cast("double")}).select(columns)
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return block_nearest(rows[rows["asks"]], rows[~rows["asks"]], k)

    return pairs.groupBy("region", "v", "q").applyInPandas(compare, f"query_id {id_type}, id {id_type}, score double")


def region_centres(centroids: np.ndarray, together: int) -> np.ndarray:
    """The mean of each region's centroids."""
    starts = np.arange(0, len(centroids), together)
    return np.add.reduceat(centroids, starts) / np.diff(np.append(starts, len(centroids)))[:, None]


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1) if len(vectors) else np.empty((0, 0))


def regions(rows: np.ndarray, lists: np.ndarray, together: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs (row, region), where each ``together`` lists in a row make one region."""
    return np.divmod(np.unique(rows * MAX_SAMPLE + lists // together), MAX_SAMPLE)


def level(points: np.ndarray, longest: float) -> np.ndarray:
    """Add the coordinate that brings every vector to the longest one's length."""
    return np.c_[points, np.sqrt(np.maximum(longest - (points**2).sum(axis=1), 0))]


def block_nearest(queries: pd.DataFrame, others: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best among the other ids that reach its ``floor``, ties by smaller id.

    An id that repeats has its best score.
    """
    out = []
    if len(queries) and len(others):
        others = others.sort_values("id", kind="stable")
        left, right = (np.frombuffer(b"".join(t["vector"]), np.float64).reshape(len(t), -1) for t in (queries, others))
        ids, names, lowest = others["id"].to_numpy(), queries["id"].to_numpy(), queries["floor"].to_numpy()
        first = np.r_[True, ids[1:] != ids[:-1]]
        starts, same = np.nonzero(first)[0], first.cumsum() - 1  # where each id begins, and its number
        for at in range(0, len(left), 256):
            rough = left[at:at + 256] @ right.T
            rough[names[at:at + 256, None] == ids[None, :]] = -np.inf
            best = min(k, len(starts))
            by_id = np.maximum.reduceat(rough, starts, axis=1) if len(starts) < len(ids) else rough
            floor = np.maximum(-np.partition(-by_id, best - 1, axis=1)[:, best - 1], lowest[at:at + 256])
            row, col = np.nonzero((rough >= floor[:, None] - 1e-9 * (1 + np.abs(floor[:, None]))) & np.isfinite(rough))
            score = (left[at + row] * right[col]).sum(axis=1)  # the same order of additions for every pair
            order = np.lexsort((col, -score, row))
            order = order[np.sort(np.unique(row[order] * len(ids) + same[col[order]], return_index=True)[1])]
            row, col, score = row[order], col[order], score[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            keep = place < k
            out.append(pd.DataFrame({"query_id": names[at + row[keep]], "id": ids[col[keep]], "score": score[keep]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})


def _ranked(found: DataFrame, k: int, id_col: str) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
