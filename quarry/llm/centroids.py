"""Centroid clustering (Lloyd's method) in whole numbers, with centroids ruled out by an n-simplex projection.

The distances from a vector to n pivots fix the apex of a simplex that stands on them: its foot in
the pivots' span and its height above it. The apexes of a vector and of a centroid bound their
distance: from below with both heights on one side, from above with them on opposite sides. Each
vector keeps its apex through all rounds. Only centroids whose lower bound doesn't
exceed the least upper bound are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table, scratch_path, ship_package

SCALE = 64
PIVOTS = 48
LARGEST = 1 << 26  # of a component: squared distances stay well within 64 bits
MARGIN = 1e-6


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` to each row of ``b``, exact for whole numbers."""
    return np.stack([np.square(a - row).sum(axis=1) for row in b], axis=1)


class Simplex:
    """Apex coordinates over a base of pivots, from squared distances alone."""

    def __init__(self, pivots: np.ndarray):
        """Pivots (almost) in the span of those before them are left out, as they add nothing."""
        chosen, factor = [0], np.zeros((0, 0))
        between = squared_distances(pivots, pivots).astype(float)
        for k in range(1, len(pivots)):
            own = between[0, k]
            foot = self._foot(factor, (between[0, chosen[1:]] + own - between[k, chosen[1:]])[None] / 2)[0]
            height = own - np.square(foot).sum()
            if height > 1e-3 * between.max():
                factor = np.block([[factor, np.zeros((len(factor), 1))], [foot[None], np.sqrt(height)]])
                chosen.append(k)
        self.pivots, self.factor, self.legs = pivots[chosen], factor, between[0, chosen[1:]]

    @staticmethod
    def _foot(factor: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.linalg.solve(factor, products.T).T if len(factor) else products

    def apexes(self, rows: np.ndarray) -> np.ndarray:
        """Of each row, its foot's coordinates and last its height."""
        to = squared_distances(rows, self.pivots).astype(float)
        foot = self._foot(self.factor, (to[:, :1] + self.legs - to[:, 1:]) / 2)
        return np.column_stack([foot, np.sqrt(np.maximum(0, to[:, 0] - np.square(foot).sum(axis=1)))])


def possible_nearest(apexes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids (columns, by their apexes) may be nearest to each row."""
    size = np.square(apexes).sum(axis=1)[:, None] + np.square(centroids).sum(axis=1)
    feet, heights = apexes[:, :-1] @ centroids[:, :-1].T, np.outer(apexes[:, -1], centroids[:, -1])
    low, high = size - 2 * (feet + heights), size - 2 * (feet - heights)
    return low <= high.min(axis=1, keepdims=True) + MARGIN * (1 + size.max(axis=1, keepdims=True))


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller at equal distances, and the squared distance."""
    possible = possible_nearest(apexes, simplex.apexes(centroids))
    distance = np.full(possible.shape, np.iinfo(np.int64).max)
    for k in range(len(centroids)):
        at = np.flatnonzero(possible[:, k])
        distance[at, k] = np.square(vectors[at] - centroids[k]).sum(axis=1)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(best)), best]


@dataclass
class Clustering:
    """rows: (vec_id, cluster, distance), one per kept vector; centroids: the final ones by number."""

    rows: DataFrame
    centroids: np.ndarray


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = SCALE, seed: int = 1,
                    pivots: int = PIVOTS) -> Clustering:
    """Cluster the ``embedding`` vectors of (vec_id, embedding), each component x taken as floor(scale * x).

    The first centroids are the vectors with the least SHA-256 of ``seed:vec_id``. ``rounds`` times,
    every vector joins its nearest centroid (squared Euclidean distance, ties to the smaller number),
    and a centroid moves to the floor of its vectors' mean, or stays if it has none. Then vectors are
    assigned once more. Left out are vectors that are null, of another length than ``dims``, or with a component that is
    null, not finite, or beyond 2^26 once scaled. With fewer vectors than ``clusters``, each
    starts a centroid; without any, there are none. Repeated rows count each.

    Per round, the driver gets one sum per centroid and component.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    small = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) <= LARGEST))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == dims)).where(small).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = np.array([r["v"] for r in rows.orderBy(hashed, "v").limit(max(clusters, pivots)).collect()], np.int64).reshape(-1, dims)
    centroids = first[:clusters]
    # Means of many vectors lie near the origin, and rounding down moves them along the diagonal: both make good pivots.
    simplex = Simplex(np.concatenate([np.zeros((1, dims), np.int64), np.full((1, dims), scale), first[:pivots]]))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apexes = simplex.apexes(_matrix(batch.column(1)))
                ends = pa.array(np.arange(len(apexes) + 1) * apexes.shape[1], pa.int32())
                yield pa.record_batch([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(apexes.ravel()))], ["vec_id", "v", "apex"])

    path = f"{scratch_path(spark, 'apexes')}/vectors"
    rows.mapInArrow(project, "vec_id long, v array<long>, apex array<double>").write.parquet(path)
    points = spark.read.parquet(path)
    for _ in range(rounds if len(first) else 0):
        moved = points.mapInArrow(_sums(centroids, simplex), "cluster int, dim int, total long, n long")
        centroids = centroids.copy()
        for cluster, dim, total, n in moved.groupBy("cluster", "dim").agg(F.sum("total"), F.sum("n")).collect():
            centroids[cluster, dim] = total // n
    return Clustering(points.select("vec_id", "v", "apex").mapInArrow(_assigned(centroids, simplex), "vec_id long, cluster int, distance long"), centroids)


def _sums(centroids: np.ndarray, simplex: Simplex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sum of each component over the vectors that join each centroid."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                v = _matrix(batch.column(1))
                best, _ = nearest(v, _matrix(batch.column(2)), centroids, simplex)
                np.add.at(totals, best, v)
                counts += np.bincount(best, minlength=len(counts))
        cluster, dim = (x.ravel() for x in np.indices(totals.shape))
        some = counts[cluster] > 0
        yield pa.record_batch([pa.array(cluster[some], pa.int32()), pa.array(dim[some], pa.int32()), pa.array(totals.ravel()[some]),
                               pa.array(counts[cluster][some])], ["cluster", "dim", "total", "n"])
    return add


def _assigned(centroids: np.ndarray, simplex: Simplex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector's centroid and squared distance."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best, distance = nearest(_matrix(batch.column(1)), _matrix(batch.column(2)), centroids, simplex)
                yield pa.record_batch([batch.column(0), pa.array(best, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])
    return assign


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of all embeddings, with the distance summed over each cluster and over all, and a digest of the centroid."""
    found = cluster_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]))
    inertia = {r["cluster"]: r["inertia"] for r in found.rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [(k, inertia.get(k, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for k, c in enumerate(found.centroids.tolist())]
    known = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.rows.join(F.broadcast(known), "cluster").select(  # a row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
