"""Fourier resampling and spectra of fragment series.

Series of bounded length are assembled per fragment and channel as ordered
arrays, then transformed by Arrow-batched pandas UDFs with ``numpy.fft``;
everything around the transform (ordering, null filling, exploding results)
stays in native expressions. Spectra of recordings too long for one array
use the grouped transform of ``quarry.operators.fft``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.sensor import RAW_CHANNELS
from quarry.operators.fft import PLAN_COLUMNS, dft, with_plan
from quarry.operators.quantiles import global_positions
from quarry.session import ship_package


def fourier_resample(x: np.ndarray, num: int) -> np.ndarray:
    """Evaluate the trigonometric polynomial through ``x`` at ``num`` evenly spaced places of its period; ``num >= len(x)``.

    The real spectrum is padded with zeros. The highest frequency of an even
    number of values stands for a pair of frequencies, so half of it is kept.
    """
    n = len(x)
    if num < n:
        raise ValueError(f"{n} values can't be resampled to {num}")
    if num == n:
        return np.asarray(x, dtype=float)
    weights = np.ones(n // 2 + 1)
    weights[-1] = 1.0 if n % 2 else 0.5
    return np.fft.irfft(np.fft.rfft(x) * weights, num) * num / n


def _series(df: DataFrame, keys: Sequence[str], order: Sequence[str], channels: Sequence[str]) -> DataFrame:
    """One ordered array per key and channel; nulls become 0."""
    long_df = df.select(*keys, *order, *channels).unpivot([*keys, *order], list(channels), "channel", "value")
    items = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.coalesce("value", F.lit(0.0)).alias("v"))))
    return long_df.groupBy(*keys, "channel").agg(F.transform(items, lambda s: s["v"]).alias("x"))


def resample_fragments(head: DataFrame, keys: Sequence[str], n_out: int = 60,
                       channels: Sequence[str] = RAW_CHANNELS) -> DataFrame:
    """Fourier-resample each fragment's leading samples to ``n_out`` steps per channel.

    ``head`` holds at most ``n_out`` ordered samples per fragment with a
    ``step`` column (see ``head_per_fragment``), so each array is bounded.
    """
    ship_package(head.sparkSession)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def resample(xs: pd.Series) -> pd.Series:
        return xs.map(lambda a: fourier_resample(np.asarray(a, dtype=float), n_out).tolist())

    s = _series(head, keys, ["step"], channels)
    return s.select(*keys, "channel", F.posexplode(resample("x")).alias("step", "value")).select(
        *keys, "channel", F.col("step").cast("int"), "value"
    )


SPECTRUM_TYPE = T.StructType(
    [T.StructField("amplitude", T.ArrayType(T.DoubleType())), T.StructField("phase", T.ArrayType(T.DoubleType()))]
)


def spectrum(x: np.ndarray, tol: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """Amplitude over N and phase of DFT terms 0..floor(N/2); phase 0 where amplitude is 0."""
    n = len(x)
    spec = np.fft.rfft(x)
    amp = np.abs(spec) / n
    phase = np.where(amp <= tol, 0.0, np.arctan2(spec.imag, spec.real))
    return amp, phase


def _array_spectrum(samples: DataFrame, keys: Sequence[str], channels: Sequence[str]) -> DataFrame:
    """Spectra of series small enough to be transformed as one array each."""
    ship_package(samples.sparkSession)

    @F.pandas_udf(SPECTRUM_TYPE)
    def array_dft(xs: pd.Series) -> pd.DataFrame:
        pairs = [spectrum(np.asarray(a, dtype=float)) for a in xs]
        return pd.DataFrame({"amplitude": [p[0].tolist() for p in pairs], "phase": [p[1].tolist() for p in pairs]})

    s = _series(samples, keys, ["time_point", "sample_id"], channels)
    spec = s.select(*keys, "channel", array_dft("x").alias("_s"))
    return spec.select(
        *keys,
        "channel",
        F.posexplode(F.arrays_zip(F.col("_s.amplitude").alias("amplitude"), F.col("_s.phase").alias("phase"))).alias(
            "k", "_z"
        ),
    ).select(*keys, "channel", F.col("k").cast("int"), F.col("_z.amplitude").alias("amplitude"),
             F.col("_z.phase").alias("phase"))


def _distributed_spectrum(samples: DataFrame, keys: list[str], channels: Sequence[str], max_in_memory: int,
                          broadcast_plan: bool, tol: float = 1e-12) -> DataFrame:
    """Spectra of long series by the grouped four-step transform (see ``quarry.operators.fft``)."""
    pos = global_positions(samples.select(*keys, "time_point", "sample_id", *channels),
                           [*keys, "time_point", "sample_id"])
    bounds = pos.groupBy(*keys).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("n"))
    plan = with_plan(bounds, max_in_memory)
    # One row per oversized series; broadcast only while that count is small.
    plan = F.broadcast(plan) if broadcast_plan else plan
    rows = pos.join(plan, keys).withColumn("t", F.col("_pos") - F.col("_start"))
    long_df = rows.unpivot([*keys, "t", *PLAN_COLUMNS], list(channels), "channel", "value")
    series = long_df.select(*keys, "channel", "t", *PLAN_COLUMNS, F.coalesce("value", F.lit(0.0)).alias("re"),
                            F.lit(0.0).alias("im"))
    spec = dft(series, [*keys, "channel"], keys, k_max=F.expr("n div 2"))
    amp = F.hypot("re", "im") / F.col("n")
    phase = F.when(amp <= tol, F.lit(0.0)).otherwise(F.atan2("im", "re"))
    return spec.select(*keys, "channel", F.col("k").cast("int"), amp.alias("amplitude"), phase.alias("phase"))


def fragment_spectrum(samples: DataFrame, keys: Sequence[str], channels: Sequence[str] = RAW_CHANNELS,
                      max_in_memory: int = 1 << 18) -> DataFrame:
    """Per fragment and channel, one row per frequency ``k`` with amplitude over N and phase.

    Fragments of at most ``max_in_memory`` samples are transformed as one
    array each. Longer ones (a recording holding a large share of all
    samples) are transformed by the distributed four-step method, whose
    groups hold about the square root of the length, so no task holds a
    whole recording.
    """
    keys = list(keys)
    counts = samples.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > max_in_memory).select(*keys)
    n_hot = hot.count()
    if not n_hot:
        return _array_spectrum(samples, keys, channels)
    small_hot = n_hot <= 100_000
    hot = F.broadcast(hot) if small_hot else hot
    small = _array_spectrum(samples.join(hot, keys, "left_anti"), keys, channels)
    big = _distributed_spectrum(samples.join(hot, keys, "left_semi"), keys, channels, max_in_memory, small_hot)
    return small.unionByName(big)
