"""Filters over short series."""

from __future__ import annotations

import tracemalloc

import numpy as np

from quarry.learn.sequences import LENGTH, Filters


def test_responses_equal_direct_sums():
    rng = np.random.default_rng(1)
    filters, series = Filters(channels=4, steps=60, count=40, seed=3), rng.normal(size=(5, 4, 60))
    got = filters.responses(series)
    for k in range(filters.count):
        gap = filters.gaps[k]
        direct = np.array([[sum(row[c, t + gap * j] * filters.weights[k, c, j] for c in range(4) for j in range(LENGTH))
                            for t in range(60 - gap * (LENGTH - 1))] for row in series])
        assert np.allclose(got[:, k], direct.max(axis=1)) and np.allclose(got[:, 40 + k], (direct > filters.thresholds[k]).mean(axis=1))
    assert filters.responses(series[:0]).shape == (0, 80)


def test_a_shifted_movement_looks_the_same():
    filters = Filters(channels=1, steps=60, count=50, seed=0)
    series = np.zeros((2, 1, 60))
    series[0, 0, 24:27] = series[1, 0, 31:34] = [1, -2, 3]
    largest = filters.responses(series)[:, :50][:, filters.gaps <= 2]  # wider ones reach over the ends
    assert np.allclose(largest[0], largest[1])


def test_memory_does_not_grow_with_the_batch():
    filters, series = Filters(channels=6, steps=60, seed=1), np.random.default_rng(2).normal(size=(3000, 6, 60))
    tracemalloc.start()
    got = filters.responses(series)
    most = tracemalloc.get_traced_memory()[1] - got.nbytes
    tracemalloc.stop()
    assert most < 50e6
    assert np.allclose(got[2990:], filters.responses(series[2990:]))
