"""Approximate nearest neighbours by inner product, from low-dimensional
projections.

Projected by a matrix of Gaussian (2-stable) numbers, a squared distance
becomes the true one times a chi-square variable. So a small kd-tree over the
projections yields points in order of projected distance, each is compared
exactly, and the search ends once a chi-square test says that a still unseen
point would hardly be nearer than the k-th found (Sun et al., 2014). Inner
products become distances by one more coordinate that gives all vectors the
same length.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
LEAF_ROWS = 64
PROJECTIONS = 8
CONFIDENCE = 0.95


def chi_square_share(x: np.ndarray, degrees: int = PROJECTIONS) -> np.ndarray:
    """The chi-square distribution function for an even number of degrees."""
    half, term, total = x / 2, np.ones_like(x), np.ones_like(x)
    for i in range(1, degrees // 2):
        term = term * half / i
        total = total + term
    return 1 - np.exp(-half) * total


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest coordinate at its median."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(rows)
            continue
        axis = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argsort(points[rows, axis], kind="stable")]
        todo += [rows[len(rows) // 2:], rows[:len(rows) // 2]]
    return done


class ProjectedIndex:
    """Distinct vectors of one block behind a kd-tree of their projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, length: float, k: int):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
        _, first, home, count = np.unique(vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel(),
                                          return_index=True, return_inverse=True, return_counts=True)
        # Of equal vectors only the k + 1 smallest ids can be asked for.
        by_home = np.argsort(home.ravel(), kind="stable")
        ends = np.cumsum(count)
        self.copies = [ids[by_home[e - c:e][:k + 1]] for e, c in zip(ends, count)]
        self.vectors = vectors[first].astype(np.float64)
        lifted = np.sqrt(np.maximum(0, length**2 - (self.vectors**2).sum(1)))
        self.matrix = np.random.Generator(np.random.PCG64(5)).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
        points = np.column_stack([self.vectors, lifted]) @ self.matrix
        self.leaves = kd_leaves(points)
        self.low = np.array([points[rows].min(0) for rows in self.leaves])
        self.high = np.array([points[rows].max(0) for rows in self.leaves])
        self.length = length

    def nearest(self, own: int, query: np.ndarray, k: int) -> list[tuple[float, int]]:
        """(score, id) of the k largest inner products, leaving out the id ``own``."""
        at = query @ self.matrix[:-1]
        away = (np.maximum(0, np.maximum(self.low - at, at - self.high))**2).sum(1)
        order = np.argsort(away, kind="stable")
        base = query @ query + self.length**2
        rows, scores, done, step = np.empty(0, np.int64), np.empty(0), 0, 4
        while done < len(order):
            new = np.concatenate([self.leaves[i] for i in order[done:done + step]])
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.vectors[new] @ query])
            done, step = done + step, step * 2
            if len(rows) > k + 1:
                best = np.flatnonzero(scores >= np.partition(scores, -k - 1)[-k - 1])
                rows, scores = rows[best], scores[best]
                if done < len(order):
                    distance = max(base - 2 * np.partition(scores, -k - 1)[-k - 1], 1e-12)
                    if chi_square_share(away[order[done]] / distance) >= CONFIDENCE:
                        break
        found = [(-s, i) for r, s in zip(rows, scores) for i in self.copies[r] if i != own]
        return [(-s, int(i)) for s, i in sorted(found)[:k]]


def nearest_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest of ``vectors``.

    Both have (vec_id, embedding); other columns are ignored. ``score`` is the
    inner product in double precision, ranks start at 1, ties go to the smaller
    id, and a query never finds its own id. Vectors that are null, zero, of
    another length than most, or hold a null or a non-finite number take no
    part; neither do null ids. Of repeated rows one counts.

    Every block of ``BLOCK_ROWS`` vectors is indexed and meets every block of
    queries in a task of its own, so no task's share grows with the input.
    """
    def usable(df: DataFrame) -> DataFrame:
        fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding")) \
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(fine) \
            .where(F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"])

    vectors, queries = usable(vectors), usable(queries)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    shapes = vectors.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("length"))
    common = shapes.orderBy(F.desc("n"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, length = common["size"], common["length"]
    vectors, queries = (df.where(F.size("embedding") == size) for df in (vectors, queries))
    asked = math.ceil(queries.count() / BLOCK_ROWS)
    held = math.ceil(common["n"] / BLOCK_ROWS)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            table = lambda t: (t["vec_id"].to_numpy(), t["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, size))
            index = ProjectedIndex(*table(left), length, k)
            for query_id, query in zip(*table(right)):
                for score, vec_id in index.nearest(query_id, query.astype(np.float64), k):
                    out["query_id"].append(query_id), out["vec_id"].append(vec_id), out["score"].append(score)
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    if not asked:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = dealt(vectors, "held", held, "asked", asked).groupBy("held", "asked").cogroup(
        dealt(queries, "asked", asked, "held", held).groupBy("held", "asked")).applyInArrow(search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
