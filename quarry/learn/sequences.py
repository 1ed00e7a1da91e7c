"""Features of short series by filters that move along them, so that a movement counts wherever it starts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package

LENGTH = 9
SERIES_AT_ONCE = 256  # bounds the memory that responses take, however many series come in one batch


@dataclass
class Filters:
    """Random convolution filters over several channels, drawn from ``seed``.

    Each looks at nine steps, next to each other or up to six apart, in one to three channels. A series gets two numbers per
    filter: the largest response, and the share of places where the response is above the filter's threshold.
    """

    channels: int
    steps: int
    count: int = 300
    seed: int = 0

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        weights = rng.normal(size=(self.count, self.channels, LENGTH))
        used = rng.random((self.count, self.channels)).argsort(axis=1) < rng.integers(1, min(3, self.channels) + 1, (self.count, 1))
        self.weights = (weights - weights.mean(axis=2, keepdims=True) * rng.integers(0, 2, (self.count, 1, 1))) * used[:, :, None]
        self.thresholds = rng.normal(size=self.count)
        self.gaps = rng.integers(1, max(1, min(6, (self.steps - 1) // (LENGTH - 1))) + 1, self.count)

    def responses(self, series: np.ndarray) -> np.ndarray:
        """Features of ``series``, an array of rows, channels and steps; two per filter."""
        out = np.zeros((len(series), 2 * self.count))
        for gap in np.unique(self.gaps):
            own = np.flatnonzero(self.gaps == gap)
            places = np.arange(self.steps - gap * (LENGTH - 1))[:, None] + gap * np.arange(LENGTH)
            for first in range(0, len(series), SERIES_AT_ONCE):
                rows = slice(first, first + SERIES_AT_ONCE)
                found = np.einsum("ncpl,fcl->nfp", series[rows][:, :, places], self.weights[own], optimize=True)
                out[rows, own] = found.max(axis=2)
                out[rows, self.count + own] = (found > self.thresholds[own][:, None]).mean(axis=2)
        return out


def filter_features(rows: DataFrame, series: str, filters: Filters, means: list[float], deviations: list[float]) -> Column:
    """Features of an array column that holds the steps of each channel in turn; channels are first scaled by ``means`` and ``deviations``."""
    ship_package(rows.sparkSession)
    centre, spread = np.array(means)[:, None], np.array([d or 1.0 for d in deviations])[:, None]

    @F.pandas_udf("array<double>")
    def features(flat: pd.Series) -> pd.Series:
        table = np.stack(flat.to_numpy()).reshape(len(flat), filters.channels, filters.steps) if len(flat) else np.zeros((0, filters.channels, filters.steps))
        return pd.Series(list(filters.responses((table - centre) / spread)))

    return features(series)
