"""Discrete Fourier transforms of series too long for one task.

A series of length ``m = n1 * n2`` is transformed in two grouped passes
(the four-step method): rows at position ``t = t1 + n1 * t2`` are grouped by
``t1``, each group of ``n2`` values is transformed in memory, multiplied by
the twiddle factor ``exp(-2πi t1 k2 / m)`` and regrouped by ``k2``; a second
in-memory transform over the ``n1`` values of each group gives the output at
``k = k2 + n2 * k1``. Each group holds about ``sqrt(m)`` values, so a series
holding a large share of all rows is spread over about ``sqrt(m)`` tasks per
pass instead of one.

A length without a divisor pair of bounded size (a large prime, say) is
transformed by Bluestein's chirp method: the transform becomes a circular
convolution of length ``m``, a power of two of at least ``2n - 1``, computed
with three four-step transforms.

Series are sparse tables ``keys, t, re, im`` plus a plan per key
(``n``, ``m``, ``n1``, ``n2``); missing positions count as zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import ship_package

PLAN_COLUMNS = ["n", "m", "n1", "n2"]

PLAN_TYPE = T.StructType([T.StructField(c, T.LongType()) for c in ("m", "n1", "n2")])

COMPLEX_ARRAYS = T.StructType(
    [T.StructField("re", T.ArrayType(T.DoubleType())), T.StructField("im", T.ArrayType(T.DoubleType()))]
)


def transform_plan(n: int, max_group: int) -> tuple[int, int, int]:
    """``(m, n1, n2)`` for a transform of length ``n`` whose groups hold at most ``max_group`` values.

    ``m == n`` when ``n = n1 * n2`` with both factors within the bound (``n1``
    the largest divisor not above ``sqrt(n)``); otherwise ``m`` is the power of
    two for Bluestein's convolution, split into two near-equal powers of two.
    """
    root = math.isqrt(n)
    for d in range(root, max(1, -(-n // max_group)) - 1, -1):
        if n % d == 0:
            return n, d, n // d
    m = 1 << (2 * n - 2).bit_length()
    n1 = 1 << ((m.bit_length() - 1) // 2)
    return m, n1, m // n1


def with_plan(lengths: DataFrame, max_group: int) -> DataFrame:
    """Add ``m, n1, n2`` to a table of series lengths ``n`` (one row per series)."""
    ship_package(lengths.sparkSession)

    @F.pandas_udf(PLAN_TYPE)
    def plan(n: pd.Series) -> pd.DataFrame:
        rows = [transform_plan(int(v), max_group) for v in n]
        return pd.DataFrame(rows, columns=["m", "n1", "n2"])

    return lengths.withColumn("_plan", plan(F.col("n"))).select(
        *[c for c in lengths.columns], *[F.col(f"_plan.{c}").alias(c) for c in ("m", "n1", "n2")])


def _dense_fft_udf():
    @F.pandas_udf(COMPLEX_ARRAYS)
    def dense_fft(pos: pd.Series, re: pd.Series, im: pd.Series, size: pd.Series) -> pd.DataFrame:
        out_re, out_im = [], []
        for p, r, i, s in zip(pos, re, im, size):
            z = np.zeros(int(s), dtype=complex)
            z[np.asarray(p, dtype=np.int64)] = np.asarray(r, dtype=float) + 1j * np.asarray(i, dtype=float)
            f = np.fft.fft(z)
            out_re.append(f.real)
            out_im.append(f.imag)
        return pd.DataFrame({"re": out_re, "im": out_im})

    return dense_fft


def _grouped_fft(df: DataFrame, keys: list[str], pos: Column, group: Column, size: str, out: str) -> DataFrame:
    """Transform, per ``(keys, group)``, the values at ``pos`` as a dense series of length ``size``."""
    dense_fft = _dense_fft_udf()
    items = F.collect_list(F.struct(pos.alias("p"), F.col("re"), F.col("im")))
    g = df.groupBy(*keys, *PLAN_COLUMNS, group.alias("_g")).agg(items.alias("_items"))
    spec = dense_fft(F.transform("_items", lambda s: s["p"]), F.transform("_items", lambda s: s["re"]),
                     F.transform("_items", lambda s: s["im"]), F.col(size))
    z = F.arrays_zip(spec["re"].alias("re"), spec["im"].alias("im"))
    return g.select(*keys, *PLAN_COLUMNS, "_g", F.posexplode(z).alias(out, "_z")).select(
        *keys, *PLAN_COLUMNS, "_g", out, F.col("_z.re").alias("re"), F.col("_z.im").alias("im"))


def rotate(re: Column, im: Column, angle: Column) -> tuple[Column, Column]:
    """``(re + i im) * exp(i angle)``."""
    c, s = F.cos(angle), F.sin(angle)
    return re * c - im * s, re * s + im * c


def four_step_fft(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Forward transform of each series of ``df`` (``keys, t, re, im`` and plan columns).

    Returns ``keys, plan columns, k, re, im`` for every ``k`` in ``0..m-1``.
    """
    keys = list(keys)
    t1 = F.col("t") % F.col("n1")
    t2 = F.expr("t div n1")
    first = _grouped_fft(df, keys, t2, t1, "n2", "_k2").withColumnRenamed("_g", "_t1")
    angle = F.lit(-2.0 * math.pi) * ((F.col("_t1") * F.col("_k2")) % F.col("m")).cast("double") / F.col("m")
    tw_re, tw_im = rotate(F.col("re"), F.col("im"), angle)
    twiddled = first.select(*keys, *PLAN_COLUMNS, "_t1", "_k2", tw_re.alias("re"), tw_im.alias("im"))
    second = _grouped_fft(twiddled, keys, F.col("_t1"), F.col("_k2"), "n1", "_k1")
    return second.select(*keys, *PLAN_COLUMNS, (F.col("_g") + F.col("n2") * F.col("_k1")).alias("k"), "re", "im")


def _chirp_angle(t: Column, n: Column) -> Column:
    """``π t² / n`` reduced exactly: ``2π (t² mod 2n) / 2n`` with ``t²`` in decimal arithmetic."""
    big = T.DecimalType(20, 0)
    sq = F.pmod(t.cast(big) * t.cast(big), (n * 2).cast(big)).cast("double")
    return F.lit(math.pi) * sq / n.cast("double")


def dft(series: DataFrame, keys: Sequence[str], chirp_keys: Sequence[str], k_max: Column | None = None) -> DataFrame:
    """Forward DFT of every series: ``keys, k, re, im`` for ``k`` in ``0..n-1`` (or up to ``k_max``).

    ``series`` holds ``keys, t, re, im`` and the plan columns (see
    :func:`with_plan`), constant per series. ``chirp_keys`` is the part of
    ``keys`` that fixes the length (series sharing it share the chirp of
    Bluestein's method, which is then transformed once for all of them).
    """
    keys, chirp_keys = list(keys), list(chirp_keys)
    keep = (F.col("k") < F.col("n")) if k_max is None else ((F.col("k") < F.col("n")) & (F.col("k") <= k_max))
    direct = four_step_fft(series.where(F.col("m") == F.col("n")), keys).where(keep)

    blue = series.where(F.col("m") != F.col("n"))
    w = -_chirp_angle(F.col("t"), F.col("n"))
    a_re, a_im = rotate(F.col("re"), F.col("im"), w)
    a = four_step_fft(blue.select(*keys, *PLAN_COLUMNS, "t", a_re.alias("re"), a_im.alias("im")), keys)
    # The kernel exp(+iπ t²/n) at t and at m - t: one copy per position of each length group.
    base = blue.select(*chirp_keys, *PLAN_COLUMNS, "t").dropDuplicates([*chirp_keys, "t"])
    theta = _chirp_angle(F.col("t"), F.col("n"))
    mirror = F.when(F.col("t") > 0, F.array(F.col("t"), F.col("m") - F.col("t"))).otherwise(F.array(F.col("t")))
    kernel = base.select(*chirp_keys, *PLAN_COLUMNS, F.explode(mirror).alias("t"), F.cos(theta).alias("re"),
                         F.sin(theta).alias("im"))
    b = four_step_fft(kernel, chirp_keys).select(*chirp_keys, "k", F.col("re").alias("b_re"),
                                                  F.col("im").alias("b_im"))
    prod = a.join(b, [*chirp_keys, "k"])
    # Inverse by conjugation: ifft(y) = conj(fft(conj(y))) / m.
    p_re = F.col("re") * F.col("b_re") - F.col("im") * F.col("b_im")
    p_im = F.col("re") * F.col("b_im") + F.col("im") * F.col("b_re")
    conj = prod.select(*keys, *PLAN_COLUMNS, F.col("k").alias("t"), p_re.alias("re"), (-p_im).alias("im"))
    conv = four_step_fft(conj, keys).where(keep)
    c_re = F.col("re") / F.col("m")
    c_im = -F.col("im") / F.col("m")
    x_re, x_im = rotate(c_re, c_im, -_chirp_angle(F.col("k"), F.col("n")))
    chirped = conv.select(*keys, *PLAN_COLUMNS, "k", x_re.alias("re"), x_im.alias("im"))
    return direct.unionByName(chirped)
