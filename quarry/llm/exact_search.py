"""Exact top-k search by inner product over an impact-ordered index, one score at a time.

Components are whole numbers. In each block of vectors, every dimension's
values are sorted and cut into segments. A query takes segments by the most that one of
them can still add to a score, and adds up what it has seen. It stops when
no vector outside the possible members can reach the k-th best score any more,
and computes the members' scores exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import read_table, ship_package

SCALE = 1024
SEGMENTS = 12
QUERIES_PER_PASS = 20_000
PROOF_EVERY = 192  # segments; a proof is a pass over the block


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, v): components x of ``embedding`` as floor(scale * x). Vectors null or with null or non-finite components are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()).where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))


class ImpactIndex:
    """Vectors of a block by dimension and rising value, in segments of about equal numbers."""

    def __init__(self, vectors: np.ndarray, segments: int = SEGMENTS):
        self.vectors = vectors
        n, self.dims = vectors.shape
        self.cuts = np.unique(np.linspace(0, n, min(segments, n) + 1).astype(int))
        self.order = np.argsort(vectors.T, axis=1, kind="stable")  # a row for each dimension
        self.values = np.take_along_axis(vectors.T, self.order, axis=1)
        self.low, self.high = self.values[:, self.cuts[:-1]], self.values[:, self.cuts[1:] - 1]

    def search(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the ``k`` highest scores; every row with such a score is one of them."""
        n, parts = len(self.vectors), len(self.cuts) - 1
        if n <= k:
            return np.arange(n)
        rising = query >= 0
        most = np.maximum(query[:, None] * self.low, query[:, None] * self.high)  # by dimension and segment
        floor = np.minimum(query * self.low[:, 0], query * self.high[:, -1])
        # What each segment can add at most, from each dimension's best end on; nothing is left after the last.
        gain = np.zeros((self.dims, parts + 1), np.int64)
        gain[:, :-1] = np.where(rising[:, None], most[:, ::-1], most) - floor[:, None]
        turns = np.argsort(-gain[:, :-1], axis=None, kind="stable") // parts  # the dimensions whose next segment is due
        seen = np.full(n, floor.sum())
        taken = np.zeros(self.dims, int)
        for at in range(0, len(turns), PROOF_EVERY):
            now = taken + np.bincount(turns[at:at + PROOF_EVERY], minlength=self.dims)
            for d in np.flatnonzero(now > taken):  # segments of a dimension that are due together lie side by side
                first, end = (parts - now[d], parts - taken[d]) if rising[d] else (taken[d], now[d])
                span = slice(self.cuts[first], self.cuts[end])
                seen[self.order[d, span]] += self.values[d, span] * query[d] - floor[d]
            taken = now
            # A vector gains at most the next segment's impact in each dimension where it is unseen.
            slack = gain[np.arange(self.dims), taken].sum()
            bound = np.partition(seen, n - k)[n - k]
            members = np.flatnonzero(seen + slack >= bound)
            if len(members) * len(turns) <= n * (len(turns) - at - PROOF_EVERY):
                return members  # their scores take fewer steps than the segments left
        return members


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = SCALE) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors: query_id, rank (from 1), vec_id, score.

    ``vectors``: vec_id and embedding; the rows for which ``is_query`` holds ask.
    Ties go to the smaller vec_id. Rows with the query's vec_id are the query
    itself; of repeated query ids one row asks. Vectors of another length than
    the query's are as if filled up with zeros. Queries are broadcast in blocks
    of at most 20,000; each block is one pass over the vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = whole_vectors(vectors, scale)
    asked = rows.where(is_query).groupBy("vec_id").agg(F.min("v").alias("v"))
    blocks = max(1, -(-asked.count() // QUERIES_PER_PASS))
    best = None
    for block in range(blocks):
        chosen = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        queries = spark.sparkContext.broadcast([(r["vec_id"], np.array(r["v"], np.int64)) for r in chosen])

        def search(batches: Iterator[pa.RecordBatch], queries=queries) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                ids, lists = batch.column(0).to_numpy(), batch.column(1)
                sizes = np.diff(lists.offsets.to_numpy())
                dims = max(1, int(sizes.max()), *(len(q) for _, q in queries.value)) if queries.value else 1
                table = np.zeros((len(ids), dims), np.int64)
                table[np.arange(dims) < sizes[:, None]] = lists.flatten().to_numpy()
                index = ImpactIndex(table)
                for query_id, values in queries.value:
                    query = np.zeros(dims, np.int64)
                    query[:len(values)] = values
                    own = int((ids == query_id).sum())
                    members = index.search(query, k + own)
                    members = members[ids[members] != query_id]
                    scores = table[members] @ query
                    top = np.lexsort((ids[members], -scores))[:k]
                    yield pa.record_batch([pa.array([query_id] * len(top), pa.int64()), pa.array(ids[members[top]]), pa.array(scores[top])], ["query_id", "vec_id", "score"])

        found = rows.mapInArrow(search, "query_id long, vec_id long, score long")
        best = found if best is None else best.union(found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    return top_scores(read_table(spark, root, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 100 == 0)
