"""Approximate nearest neighbours by collision counting.

Each of many random projections keeps a shard's vectors in one sorted array. A query looks
at a window around its own projection in every array and counts how often it meets each
vector. Vectors met often enough are verified with the exact measure. Then all windows grow,
which stands for coarser hash functions without building any, and only the vectors that
newly enter them are counted. The search ends once a vector as near as the last of the best
ones would very likely have been met often enough.

Nearness is the largest inner product. One more component, which lifts every vector to the
same length, turns that into the smallest distance, as projections need it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.sources.tables import read_table

#: Sorted arrays of a shard.
PROJECTIONS = 64
#: The share of the arrays in which a query must meet a vector before it is verified.
THRESHOLD = 0.5
#: Half the final window, in distances from the query to the last of its best vectors. A vector
#: at that distance then lies in a window with a chance of 0.57, so it is met in half of 64
#: arrays in 9 of 10 cases, and nearer ones more surely.
REACH = 0.79
#: The share of a shard in the first windows, and how much windows grow at most.
FIRST_SHARE, GROWTH = 0.03, 2.5
#: Every so many vectors one tells how far windows may have to grow.
SAMPLE_STEP = 50
#: If this share of a shard enters the windows at once, comparing the ranks of all vectors is
#: faster than counting those that enter.
MANY_ENTER = 0.1

#: Vectors of a shard on average.
SHARD_VECTORS = 30_000
BLOCK_QUERIES = 4_000


class CollisionIndex:
    """Sorted projections of some different vectors, all of which are at most `length` long."""

    def __init__(self, vectors: np.ndarray, length: float, projections: int = PROJECTIONS):
        self.vectors, self.length = vectors, length
        self.sample = np.ascontiguousarray(vectors[::SAMPLE_STEP])
        rest = np.sqrt(np.maximum(0.0, length**2 - np.einsum("ij,ij->i", vectors, vectors)))
        self.directions = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1] + 1, projections))
        places = (vectors @ self.directions[:-1] + np.outer(rest, self.directions[-1])).T
        order = np.argsort(places, axis=1, kind="stable")
        places = np.take_along_axis(places, order, axis=1)
        #: Where each vector stands in each sorted array.
        self.ranks = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self.ranks, order, np.arange(len(vectors), dtype=self.ranks.dtype)[None], axis=1)
        # The arrays stand one behind the other, each moved past the one before, so that one
        # search finds the windows of all.
        ends = 2 * np.abs(places).max() + 1
        self.moves = np.arange(projections) * 2 * ends
        self.places, self.order = (places + self.moves[:, None]).ravel(), order.ravel()
        self.ends = ends
        step = max(1, int(FIRST_SHARE * len(vectors)))
        self.first_reach = float(np.median(places[:, step:] - places[:, :-step])) if len(vectors) > step else ends

    def search(self, point: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Positions and inner products of the vectors found nearest to `point`: `wanted` of
        them and all that tie with the last, or all vectors; and how many were verified."""
        total, arrays = len(self.vectors), len(self.moves)
        enough = int(np.ceil(THRESHOLD * arrays))
        norm = np.linalg.norm(point)
        scale = self.length / norm
        # More than two ways of adding up one product can differ.
        rounding = 1e-12 * len(point) * norm * self.length
        centre = (point * scale) @ self.directions[:-1]
        met, verified = np.zeros(total, np.int64), np.zeros(total, bool)
        best, scores = np.empty(0, np.int64), np.empty(0)
        low = high = np.searchsorted(self.places, np.clip(centre, -self.ends, self.ends) + self.moves)
        reach, count = self.first_reach, 0

        def needed(product: float) -> float:
            return REACH * np.sqrt(max(0.0, 2 * self.length**2 - 2 * scale * product))

        # The best of the sample may be the query itself.
        aim = likely = needed(np.sort(self.sample @ point)[-2:][0])
        while True:
            # Windows end where their array does.
            edges = np.clip([centre - reach, centre + reach], -self.ends, self.ends) + self.moves
            wider_low, wider_high = np.searchsorted(self.places, edges)
            if (wider_high - wider_low - high + low).sum() < MANY_ENTER * total * arrays:
                entered = [self.order[a:b] for a, b in zip(wider_low, low)] + [self.order[a:b] for a, b in zip(high, wider_high)]
                met += np.bincount(np.concatenate(entered), minlength=total)
            else:
                met = self._met(wider_low - np.arange(arrays) * total, wider_high - wider_low)
            low, high = wider_low, wider_high
            new = np.flatnonzero((met >= enough) & ~verified)
            if len(new):
                verified[new] = True
                count += len(new)
                if len(new) > wanted:
                    products = self.vectors[new] @ point if len(new) < total / 8 else (self.vectors @ point)[new]
                    new = new[products >= np.partition(products, -wanted)[-wanted] - rounding]
                # Row by row, so that equal vectors of different shards have exactly equal scores.
                best = np.concatenate([best, new])
                scores = np.concatenate([scores, (self.vectors[new] * point).sum(axis=1)])
                if len(best) > wanted:
                    near = scores >= np.partition(scores, -wanted)[-wanted]
                    best, scores = best[near], scores[near]
            if count == total:
                return best, scores, count
            if count >= wanted:
                aim = needed(scores.min())
                if reach >= aim:
                    return best, scores, count
            reach = min(wider for wider in (reach * GROWTH, aim, likely) if wider > reach)

    def _met(self, lows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """In how many arrays each vector stands in the window of `sizes` places from `lows`."""
        kind = self.ranks.dtype.type
        met = np.zeros(len(self.vectors), np.min_scalar_type(len(lows)))
        inside = np.empty(len(met), bool)
        moved = np.empty(len(met), kind)
        for ranks, low, size in zip(self.ranks, lows, sizes):
            # Numbers below `low` wrap around, so one comparison tests both ends.
            np.less(np.subtract(ranks, kind(low), out=moved), kind(size), out=inside)
            met += inside.view(np.uint8)
        return met.astype(np.int64)


class DistinctVectors:
    """Vectors without their repeats, and the ids of each in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Adding zero turns -0.0 into 0.0, so equal vectors have equal bytes.
        rows = np.ascontiguousarray(vectors + 0.0)
        _, first, group = np.unique(rows.view(f"V{rows.strides[0]}").ravel(), return_index=True, return_inverse=True)
        self.vectors = rows[first]
        order = np.lexsort((ids, group))
        self.ids, self.starts = ids[order], np.searchsorted(group[order], np.arange(len(first) + 1))

    def rows(self, near: np.ndarray, scores: np.ndarray, query: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the `k` best rows among the vectors at `near`, without the query's own."""
        # Each vector but the query's own gives a row at least, so one more than `k` are enough.
        top = np.lexsort((self.ids[self.starts[near]], -scores))[: k + 1]
        owners = [self.ids[self.starts[v] : self.starts[v + 1]] for v in near[top]]
        owners = [own[own != query][:k] for own in owners]
        ids, scores = np.concatenate(owners), np.repeat(scores[top], [len(own) for own in owners])
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """`(query_id, rank, vec_id, score)`: the `k` vectors found nearest to each query.

    Both tables have `vec_id` and `embedding`; a query's own id is no candidate. Score is
    the inner product in double precision, the largest first, ties by the smaller id. If
    there are fewer candidates, all are returned. Vectors that are missing, zero or hold a
    missing or infinite component take no part, nor do rows without an id; vectors of
    another length than the query's are no candidates. A repeated row is a candidate once for
    each time. Other columns are ignored, whatever their names.

    Vectors are hashed to shards and queries to blocks, and every block visits every shard.
    """
    queries, vectors = _usable(queries), _usable(vectors)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    count, length = vectors.agg(F.count(F.lit(1)), F.max(norm)).first()
    if not count:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shards = -(-count // SHARD_VECTORS)
    blocks = -(-max(1, queries.count()) // BLOCK_QUERIES)

    def placed(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return rows.select(
            "*",
            F.size("embedding").alias("width"),
            F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other),
        )

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(shard):
            distinct = DistinctVectors(shard["vec_id"].to_numpy(), np.stack(shard["embedding"].to_numpy()).astype(np.float64))
            index = CollisionIndex(distinct.vectors, length)
            points = np.stack(asked["embedding"].to_numpy()).astype(np.float64)
            for query, point in zip(asked["vec_id"], points):
                near, products, _ = index.search(point, k + 1)
                ids, scores = distinct.rows(near, products, query, k)
                found.append((np.full(len(ids), query), ids, scores))
        columns = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns)))

    keys = ["width", "shard", "block"]
    found = (
        placed(queries, "block", blocks, "shard", shards)
        .groupBy(*keys)
        .cogroup(placed(vectors, "shard", shards, "block", blocks).groupBy(*keys))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _usable(rows: DataFrame) -> DataFrame:
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def embedding_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)
