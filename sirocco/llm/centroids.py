"""k-means clusters of integer vectors, exact to the last unit.

Each round sorts the centroids into a vantage-point tree and broadcasts it. At every node one
centroid is the vantage point; the others are split by their distance from it, the nearer half
from the farther. A vector visits the nodes best first, that is by the least distance that their
centroids can have from it by the triangle inequality. It stops when no node left can hold a
centroid as near as the best found. A node that may hold one exactly as near is still
visited, because the smaller number wins a tie.

Distances are squared and whole numbers. Only the bounds are rounded, and they are widened by more
than the rounding. Sums of whole vectors are exact too, so results depend neither on partitions nor
on lost and repeated tasks. The driver holds the centroids and their sums alone; vectors are
summed within each task before the few sums are moved.

Vectors of another length, or with null or non-finite components, have no cluster and are left
out. So are components beyond ``LARGEST``, whose squared distances exceed a long. Repeated rows count each for
itself. Fewer vectors than clusters give fewer clusters, and none give none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirocco.llm.arrow_columns import SLICE_ROWS, with_computed
from sirocco.session import saved

LARGEST = 1 << 26
LEAF_SIZE = 2
ROUNDING = 1e-12


def whole_vectors(df: DataFrame, vector: str, size: int, scale: int) -> DataFrame:
    """``df`` with ``vector`` as whole numbers, each component times ``scale`` and rounded down, without rows that can't be clustered."""
    fits = lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST)
    usable = df.filter((F.size(vector) == size) & F.forall(vector, fits))
    return usable.withColumn(vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


@dataclass
class Node:
    """Some centroids' numbers to compare with, and two nodes with the others: within ``reach`` of the first one, and from ``gap`` on."""

    numbers: list[int]
    near: int = -1
    far: int = -1
    reach: float = 0.0
    gap: float = 0.0


class VantageTree:
    """Finds the nearest of a set of whole-number vectors."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.nodes: list[Node] = []
        self._grow(list(range(len(centroids))))

    def _grow(self, numbers: list[int]) -> int:
        at = len(self.nodes)
        if len(numbers) <= LEAF_SIZE:
            self.nodes.append(Node(numbers))
            return at
        node = Node(numbers[:1])
        self.nodes.append(node)
        away = ((self.centroids[numbers[1:]] - self.centroids[numbers[0]]) ** 2).sum(axis=1)
        order = np.argsort(away, kind="stable")
        middle = len(order) // 2
        node.reach, node.gap = float(away[order[middle - 1]]) ** 0.5, float(away[order[middle]]) ** 0.5
        node.near = self._grow([numbers[1 + i] for i in order[:middle]])
        node.far = self._grow([numbers[1 + i] for i in order[middle:]])
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, by number, and its squared distance. Each vector searches on its own, many at a time."""
        n = len(vectors)
        least = np.full(n, np.iinfo(np.int64).max)
        found = np.full(n, len(self.centroids))
        # The least distance that a centroid of each waiting node can have.
        waiting = np.full((n, len(self.nodes)), np.inf)
        waiting[:, 0] = 0
        while n:
            best = waiting.argmin(axis=1)
            hopeful = waiting[np.arange(n), best] <= np.sqrt(least) * (1 + ROUNDING)
            if not hopeful.any():
                break
            for k in np.unique(best[hopeful]):
                node, rows = self.nodes[k], np.flatnonzero(hopeful & (best == k))
                for number in node.numbers:
                    away = ((vectors[rows] - self.centroids[number]) ** 2).sum(axis=1)
                    better = (away < least[rows]) | (away == least[rows]) & (number < found[rows])
                    least[rows[better]], found[rows[better]] = away[better], number
                if node.near >= 0:
                    away = np.sqrt(away)
                    slack = ROUNDING * (away + node.gap)
                    waiting[rows, node.near] = np.maximum(waiting[rows, k], away - node.reach - slack)
                    waiting[rows, node.far] = np.maximum(waiting[rows, k], node.gap - away - slack)
                waiting[rows, k] = np.inf
        return found, least


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def assign(vectors: DataFrame, centroids: np.ndarray, vector: str) -> DataFrame:
    """``vectors`` with ``cluster`` and the squared ``distance`` to its centroid. Columns of these names are replaced."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))
    size = centroids.shape[1]
    return with_computed(vectors, [vector], "cluster int, distance long", lambda: lambda column: [pa.array(x) for x in tree.value.nearest(_matrix(column, size))])


def next_centroids(vectors: DataFrame, centroids: np.ndarray, vector: str) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; a centroid without vectors stays."""
    count, size = centroids.shape
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(count, np.int64), np.zeros((count, size), np.int64)
        for column in (b.slice(i, SLICE_ROWS).column(0) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
            rows = _matrix(column, size)
            cluster = tree.value.nearest(rows)[0]
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            total[present] += np.add.reduceat(rows[order], first, axis=0)
            n += np.bincount(cluster, minlength=count)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": pa.array(n[used]), "total": pa.array(total[used].tolist(), pa.list_(pa.int64()))})

    parts = vectors.select(vector).mapInArrow(sums, "cluster int, n long, total array<long>")
    exact = lambda x: F.sum(F.col(x).cast("decimal(38,0)")).alias(x)
    # One row per cluster and component at most.
    rows = parts.select("cluster", "n", F.posexplode("total").alias("i", "x")).groupBy("cluster", "i").agg(exact("n"), exact("x")).collect()
    tree.unpersist()
    moved = centroids.copy()
    for r in rows:
        moved[r["cluster"], r["i"]] = int(r["x"]) // int(r["n"])
    return moved


def first_centroids(vectors: DataFrame, vector: str, order: Column, clusters: int) -> np.ndarray:
    """The first vectors in the given order; where it ties, those with smaller components."""
    rows = vectors.orderBy(order.asc_nulls_last(), vector).limit(clusters).select(vector).collect()
    return np.array([r[0] for r in rows], np.int64)


def cluster(vectors: DataFrame, vector: str, order: Column, clusters: int = 8, rounds: int = 10) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` of whole numbers with ``cluster`` and ``distance``, and the centroids after ``rounds`` rounds from the first vectors in ``order``."""
    vectors = saved(vectors, "vectors")
    centroids = first_centroids(vectors, vector, order, clusters)
    if not len(centroids):
        return vectors.withColumns({"cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("long")}), centroids
    for _ in range(rounds):
        centroids = next_centroids(vectors, centroids, vector)
    return saved(assign(vectors, centroids, vector), "clusters"), centroids
