"""Centroid clustering against plain Lloyd rounds, and what the projection rules out."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from quarry.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, v string, apex string"


def lloyd(rows: list[tuple], clusters: int, rounds: int) -> dict:
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), list(r[1])))
    vectors = np.array([[int(np.floor(float(np.float32(x)) * 64)) for x in r[1]] for r in rows])
    centres = vectors[:clusters].copy()
    for turn in range(rounds + 1):
        far = np.square(vectors[:, None] - centres[None]).sum(axis=2)
        near = far.argmin(axis=1)
        if turn < rounds:
            centres = np.array([vectors[near == k].sum(axis=0) // (near == k).sum() if (near == k).any() else c for k, c in enumerate(centres)])
    return {(r[0], int(k), int(d)) for r, k, d in zip(rows, near, far.min(axis=1), strict=True)}


@pytest.mark.parametrize(("n", "dims", "clusters"), [(400, 8, 5), (300, 64, 16), (3, 8, 5)])
def test_equals_plain_rounds(spark, n, dims, clusters):
    rng = np.random.default_rng(n)
    vectors = rng.normal(size=(n, dims)) + 4 * rng.integers(0, 2, (n, 1))
    rows = [(k, [float(x) for x in v], "x", "y") for k, v in enumerate(vectors)]
    rows += [rows[0], (n, rows[1][1], "x", "y")]  # a repeated row, and equal vectors under two ids
    # Made-up rows that take no part: null, too short, with a null, not finite, too large.
    odd = [None, [1.0], [None] + [0.0] * (dims - 1), [float("nan")] * dims, [float("inf")] * dims, [1e30] * dims]
    docs = spark.createDataFrame(rows + [(9000 + k, v, "x", "y") for k, v in enumerate(odd)], SCHEMA)
    got = centroids.cluster_vectors(docs, clusters=clusters, dims=dims).rows.collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == lloyd(rows, clusters, 3)


def test_without_vectors(spark):
    found = centroids.cluster_vectors(spark.createDataFrame([(1, None, "x", "y")], SCHEMA))
    assert found.rows.count() == 0 and len(found.centroids) == 0


def test_bounds_hold_and_rule_out_centroids():
    rng = np.random.default_rng(5)
    centres = rng.integers(-9, 10, (100, 10)) @ rng.integers(-9, 10, (10, 64))  # vectors of 64 components that vary in ten directions
    vectors = centres[rng.integers(0, 100, 3000)] + rng.integers(-3, 4, (3000, 64))
    simplex = centroids.Simplex(np.concatenate([vectors[:20], vectors[:5]]))  # repeated pivots add nothing
    assert len(simplex.pivots) <= 20
    possible = centroids.possible_nearest(simplex.apexes(vectors), simplex.apexes(centres))
    far = centroids.squared_distances(vectors, centres)
    assert possible[np.arange(3000), far.argmin(axis=1)].all()
    assert possible.sum(axis=1).mean() < 10
