"""Neighbour values in ordered series without one task per series.

A window partitioned by series sorts each series in a single task, so one
series holding a large share of the rows becomes one huge task. Here all
rows are range-sorted by ``(series keys, order)`` once and numbered with
global positions; a row then sends a copy of its values to each of the next
``width - 1`` positions, and copies are grouped by ``(target position,
series keys)``. Targets are unique, so the shuffle is uniform whatever the
series sizes, and since neighbours mostly sit in the same sorted partition
the copies are combined map-side before they move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.quantiles import global_positions


def trailing_frames(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                    values: Sequence[str], width: int) -> DataFrame:
    """For every row, the values of itself and the ``width - 1`` rows before it in the same series.

    Returns ``keys``, ``carry`` (of the row itself) and, per value column
    ``v`` and offset ``d`` in ``0..width-1``, a column ``v__d`` (null when that
    row does not exist or the value is null) plus ``_n`` (rows present in the
    frame, itself included).
    """
    keys, carry, values = list(keys), list(carry), list(values)
    pos = global_positions(df.select(*keys, *{*order, *carry, *values}), [*keys, *order])
    offsets = F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("_d")
    copies = pos.select(*keys, *carry, *values, "_pos", offsets).withColumn("_t", F.col("_pos") + F.col("_d"))
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.max(F.when(F.col("_d") == 0, F.col(c))).alias(c) for c in carry]
    aggs += [F.max(F.when(F.col("_d") == d, F.col(v))).alias(f"{v}__{d}") for v in values for d in range(width)]
    aggs += [F.max((F.col("_d") == 0).cast("int")).alias("_self")]
    framed = copies.groupBy("_t", *keys).agg(*aggs)
    return framed.where(F.col("_self") == 1).drop("_self", "_t")


def lag_difference(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str],
                   values: Sequence[str], prefix: str = "d_") -> DataFrame:
    """Each row's values minus the previous row's in the same series (null for a series' first row)."""
    f = trailing_frames(df, keys, order, carry, values, 2)
    return f.select(*keys, *carry, *[(F.col(f"{v}__0") - F.col(f"{v}__1")).alias(f"{prefix}{v}") for v in values])


def trailing_mean(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str], value: str,
                  width: int, out: str) -> DataFrame:
    """Mean of ``value`` over each row and the ``width - 1`` before it; null unless all are present and non-null."""
    f = trailing_frames(df, keys, order, carry, [value], width)
    parts: list[Column] = [F.col(f"{value}__{d}") for d in range(width)]
    complete = F.lit(True)
    total = F.lit(0.0)
    for p in parts:
        complete = complete & p.isNotNull()
        total = total + p
    return f.select(*keys, *carry, F.when(complete, total / width).alias(out))


def neighbours(pos: DataFrame, keys: Sequence[str], cols: Sequence[str], offsets: Sequence[int]) -> DataFrame:
    """For rows with a global ``_pos``, the values of the same-series rows ``d`` places earlier.

    Adds ``<col>__<d>`` for each ``d`` in ``offsets`` (``d`` may be negative: a
    later row; named ``m<|d|>``); null when that row is outside the series.
    Copies are grouped by (target position, series keys), a uniform shuffle.
    """
    keys, cols = list(keys), list(cols)
    offs = sorted({0, *offsets})
    name = lambda d: f"{d}" if d >= 0 else f"m{-d}"
    copies = pos.select(*keys, "_pos", *cols, F.explode(F.array(*[F.lit(d) for d in offs])).alias("_d")).withColumn(
        "_t", F.col("_pos") + F.col("_d"))
    aggs = [F.max(F.when(F.col("_d") == 0, F.col(c))).alias(c) for c in cols]
    aggs += [F.max(F.when(F.col("_d") == d, F.col(c))).alias(f"{c}__{name(d)}") for c in cols for d in offs if d != 0]
    aggs += [F.max((F.col("_d") == 0).cast("int")).alias("_self")]
    for d in offs:
        if d != 0:
            aggs.append(F.max(F.when(F.col("_d") == d, F.lit(1))).alias(f"_has__{name(d)}"))
    out = copies.groupBy(F.col("_t").alias("_pos"), *keys).agg(*aggs)
    return out.where(F.col("_self") == 1).drop("_self")


def running_max(pos: DataFrame, specs: dict[str, tuple[Column, bool]], bucket: int = 1 << 20) -> DataFrame:
    """Running maxima along the global ``_pos`` order: ``{out: (value, reverse)}``.

    A reverse maximum runs from the last position backwards. Positions are cut
    into buckets of ``bucket`` consecutive positions: a window within each
    bucket (bounded size, whatever the series) plus the maximum over all
    earlier buckets, whose list has one row per bucket. The input is
    materialised once, since the windows and the bucket totals both read it.
    """
    from pyspark.sql import Window

    from quarry.session import cut_lineage

    names = list(specs)
    b = pos.select("*", *[specs[n][0].alias(f"_v_{n}") for n in names],
                   F.floor(F.col("_pos") / bucket).alias("_b"))
    b = cut_lineage(b)
    inner = []
    for n in names:
        order = F.col("_pos").desc() if specs[n][1] else F.col("_pos")
        w = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        inner.append(F.max(f"_v_{n}").over(w).alias(f"_in_{n}"))
    b = b.select("*", *inner)
    per = b.groupBy("_b").agg(*[F.max(f"_v_{n}").alias(f"_bm_{n}") for n in names])
    carries = []
    for n in names:
        border = F.col("_b").desc() if specs[n][1] else F.col("_b")
        # One row per bucket of a million positions: the unpartitioned window is bounded by rows / bucket.
        carries.append(F.max(f"_bm_{n}").over(Window.orderBy(border).rowsBetween(Window.unboundedPreceding, -1))
                       .alias(f"_c_{n}"))
    carry = per.select("_b", *carries)
    out = b.join(F.broadcast(carry), "_b")
    out = out.select("*", *[F.greatest(f"_in_{n}", f"_c_{n}").alias(n) for n in names])
    return out.drop("_b", *[f"_{k}_{n}" for n in names for k in ("v", "in", "c")])


def count_peaks_by_position(series: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                            distance: int = 3) -> DataFrame:
    """Peaks of each series ``(keys, order..., value)`` without grouping a series into one task.

    Leading nulls of a series are dropped; a null after them makes the count
    null. Runs of equal values are found with running maxima of run starts
    and ends, candidates are runs higher than both neighbouring runs (ends
    excluded) placed at their middle, and the distance rule keeps peaks from
    the tallest down: on chains of peaks closer than ``distance`` a peak
    survives unless its higher neighbour does, which depends only on the
    parity of the run of rising priorities, again a running maximum.
    """
    if distance != 3:
        raise ValueError("count_peaks_by_position supports the distance of 3 samples")
    keys = list(keys)
    neg = F.lit(-1).cast("long")
    p = global_positions(series.select(*keys, *order, F.col(value).alias("x")), [*keys, *order])
    p = neighbours(p, keys, ["x"], [1, -1])
    # Series start (first row of its keys) and the first non-null value.
    p = p.withColumn("_first", F.col("_has__1").isNull())
    # Series start, last non-null position so far, and last non-null strictly before each row.
    prev_val = F.when(F.col("_has__1").isNotNull() & F.col("x__1").isNotNull(), F.col("_pos") - 1).otherwise(neg)
    p = running_max(p, {"_kstart": (F.when(F.col("_first"), F.col("_pos")).otherwise(neg), False),
                        "_lastval": (F.when(F.col("x").isNotNull(), F.col("_pos")).otherwise(neg), False),
                        "_prevval": (prev_val, False)})
    s = p.where(F.col("_lastval") >= F.col("_kstart"))
    frag = s.groupBy(*keys).agg(F.count_if(F.col("x").isNull()).alias("_nulls"))
    # Neighbours inside the trimmed series: the previous row counts only after the leading nulls.
    s = s.withColumn("_prev_in", F.col("_has__1").isNotNull() & (F.col("_prevval") >= F.col("_kstart")))
    s = s.withColumn("_next_in", F.col("_has__m1").isNotNull())
    start = ~F.col("_prev_in") | ~F.col("x__1").eqNullSafe(F.col("x"))
    end = ~F.col("_next_in") | ~F.col("x__m1").eqNullSafe(F.col("x"))
    s = running_max(s, {"_rs": (F.when(start, F.col("_pos")).otherwise(neg), False),
                        "_re_neg": (F.when(end, -F.col("_pos")).otherwise(F.lit(None).cast("long")), True)})
    runs = s.groupBy(*keys, "_rs").agg(
        F.max(-F.col("_re_neg")).alias("_re"),
        F.max(F.when(F.col("_pos") == F.col("_rs"), F.when(F.col("_prev_in"), F.col("x__1")))).alias("_prev"),
        F.max(F.when(F.col("_pos") == -F.col("_re_neg"), F.when(F.col("_next_in"), F.col("x__m1")))).alias("_next"),
        F.max(F.when(F.col("_pos") == F.col("_rs"), F.col("x"))).alias("h"))
    cand = runs.where((F.col("_prev") < F.col("h")) & (F.col("_next") < F.col("h"))).select(
        *keys, F.floor((F.col("_rs") + F.col("_re")) / 2).cast("long").alias("at"), "h")
    c = global_positions(cand, [*keys, "at"])
    c = neighbours(c, keys, ["at", "h"], [1, -1])
    left_hi = (F.col("at") - F.col("at__1") < distance) & (F.col("h__1") >= F.col("h"))
    right_hi = (F.col("at__m1") - F.col("at") < distance) & (F.col("h__m1") > F.col("h"))
    c = c.withColumn("_up_l", F.coalesce(left_hi, F.lit(False))).withColumn("_up_r", F.coalesce(right_hi, F.lit(False)))
    c = running_max(c, {"_lf": (F.when(~F.col("_up_l"), F.col("_pos")).otherwise(neg), False),
                        "_rf_neg": (F.when(~F.col("_up_r"), -F.col("_pos")).otherwise(F.lit(None).cast("long")), True)})
    run_l = F.col("_pos") - F.col("_lf")
    run_r = -F.col("_rf_neg") - F.col("_pos")
    kept = c.where(~((F.col("_up_l") & (run_l % 2 == 1)) | (F.col("_up_r") & (run_r % 2 == 1))))
    counts = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("_peaks"))
    return frag.join(counts, keys, "left").select(
        *keys, F.when(F.col("_nulls") > 0, F.lit(None).cast("int"))
        .otherwise(F.coalesce(F.col("_peaks"), F.lit(0)).cast("int")).alias("peaks"))
