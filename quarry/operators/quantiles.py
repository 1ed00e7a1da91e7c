"""Exact grouped quantiles that never gather an oversized group into one task.

Spark's ``percentile`` aggregate keeps every value of a group in one buffer,
and a window ordered within a group sorts the whole group in one task. Both
break down when one key holds a large share of the rows. Groups are therefore
counted first: bounded groups use ``percentile``. Of oversized ones, equal
values are counted where they lie, and the distinct values are range-partitioned on ``(group, value)``, so
neither a hot group nor a hot value ends up in one task; running totals of the
counts give each value's positions, and only those that a quantile needs are kept.
Interpolation is linear between order statistics (the ``(n-1)*q`` rule),
which equals pandas' default and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def global_positions(df: DataFrame, order_cols: Sequence) -> DataFrame:
    """Sort ``df`` by ``order_cols`` and add ``_pos``: the 0-based position in that order.

    The sorted rows are checkpointed, so every later read sees the same
    positions. The only driver-bound data is one count per partition.
    """
    ordered = (
        df.orderBy(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ordered = cut_lineage(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    # One row per partition of the sort: its size is bounded by the partition count.
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn("_pos", F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
        .drop("_pid", "_mid", "_off")
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str | Sequence[str],
    qs: Sequence[float],
    max_group_in_memory: int = 1_000_000,
) -> DataFrame:
    """Linearly interpolated quantiles of ``value_col`` per group.

    Nulls are ignored. Returns ``group_cols + [q, value]`` with one row per
    group that has at least one value and per ``q``. Of several value columns,
    each has its rows, named in ``column``; a row of ``df`` is then held once, not
    once per column.

    Groups are first counted (partial aggregation). Groups of at most
    ``max_group_in_memory`` values use Spark's exact ``percentile`` aggregate,
    whose buffer is then bounded; larger groups go through
    :func:`ranked_quantiles`, which never holds a group in one task. The set
    of oversized groups is at most rows / ``max_group_in_memory`` keys, so it
    is broadcast when that count is small and joined normally otherwise.
    """
    group_cols = list(group_cols)
    if not isinstance(value_col, str):
        return _quantiles_of_columns(df, group_cols, list(value_col), qs, max_group_in_memory)
    vals = df.where(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).alias("_v"))
    counts = vals.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > max_group_in_memory).select(*group_cols)
    n_hot = hot.count()
    q_list = [float(q) for q in qs]
    q_array = F.array(*[F.lit(q) for q in q_list])
    if n_hot:
        hot = F.broadcast(hot) if n_hot <= 100_000 else hot
        small = vals.join(hot, group_cols, "left_anti")
    else:
        small = vals
    exact = small.groupBy(*group_cols).agg(F.percentile("_v", q_array).alias("_qv")).select(
        *group_cols, F.inline(F.arrays_zip(q_array.alias("q"), F.col("_qv").alias("value"))))
    if not n_hot:
        return exact
    big = ranked_quantiles(vals.join(hot, group_cols, "left_semi"), group_cols, "_v", q_list)
    return exact.unionByName(big)


def _quantiles_of_columns(df: DataFrame, group_cols: list[str], columns: list[str], qs: Sequence[float], max_group_in_memory: int) -> DataFrame:
    """:func:`exact_quantiles` of several columns in one aggregation; only larger groups are taken apart by column.

    Spark's aggregation holds the values of a number of groups before it sorts rows instead. Groups are
    small enough here for all of these together to hold at most ``max_group_in_memory`` values.
    """
    at_once = int(df.sparkSession.conf.get("spark.sql.objectHashAggregate.sortBased.fallbackThreshold", "128"))
    most = max_group_in_memory // (max(1, at_once) * len(columns))
    hot = df.groupBy(*group_cols).count().where(F.col("count") > most).select(*group_cols)
    n_hot = hot.count()
    hot = F.broadcast(hot) if n_hot <= 100_000 else hot
    small = df.join(hot, group_cols, "left_anti") if n_hot else df
    q_array = F.array(*[F.lit(float(q)) for q in qs])
    found = small.groupBy(*group_cols).agg(*(F.percentile(c, q_array).alias(c) for c in columns))
    by_column = found.select(*group_cols, F.inline(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("_qv")) for c in columns))))
    exact = by_column.where(F.col("_qv").isNotNull()).select(
        *group_cols, "column", F.inline(F.arrays_zip(q_array.alias("q"), F.col("_qv").alias("value"))))
    if not n_hot:
        return exact
    long_df = df.join(hot, group_cols, "left_semi").unpivot(group_cols, columns, "column", "_value")
    return exact.unionByName(exact_quantiles(long_df, [*group_cols, "column"], "_value", qs, max_group_in_memory))


def ranked_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    qs: Sequence[float],
) -> DataFrame:
    """Exact quantiles of large groups from how often each distinct value occurs.

    Values are counted before they move, so a value that fills most of a group is one row per task. The
    distinct values are sorted by ``(group, value)`` over all tasks; running totals of their
    counts tell which value stands at each order statistic.
    """
    group_cols = list(group_cols)
    counts = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, F.col(value_col).alias("_v")).agg(F.count("*").alias("_times"))
    placed = running_positions(counts, [*group_cols, "_v"], "_times")
    bounds = placed.groupBy(*(F.col(c).alias(f"_of_{c}") for c in group_cols)).agg(F.min("_before").alias("_start"), F.sum("_times").alias("_n"))
    if bounds.limit(100_001).count() <= 100_000:
        bounds = F.broadcast(bounds)
    same = F.lit(True)
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    rows = placed.join(bounds, same).select(*group_cols, "_v", "_n", (F.col("_before") - F.col("_start")).alias("_first"),
                                            (F.col("_before") - F.col("_start") + F.col("_times")).alias("_end"))
    here = lambda rank: (rank >= F.col("_first")) & (rank < F.col("_end"))
    at = lambda q: q * (F.col("_n") - 1)
    asked = F.filter(F.array(*(F.lit(float(q)) for q in qs)), lambda q: here(F.floor(at(q))) | here(F.ceil(at(q))))
    found = rows.select("*", F.explode(asked).alias("q"))
    ends = found.groupBy(*group_cols, "q").agg(
        F.max(F.when(here(F.floor(at(F.col("q")))), F.col("_v"))).alias("_lo"), F.max(F.when(here(F.ceil(at(F.col("q")))), F.col("_v"))).alias("_hi"),
        F.max(at(F.col("q")) - F.floor(at(F.col("q")))).alias("_part"))
    return ends.select(*group_cols, "q", (F.col("_lo") + F.col("_part") * (F.col("_hi") - F.col("_lo"))).alias("value"))


def running_positions(df: DataFrame, order_cols: Sequence, amount: str) -> DataFrame:
    """Sort ``df`` by ``order_cols`` and add ``_before``: the sum of ``amount`` over all rows before each.

    Rows are added up within the tasks of the sort; one sum per task carries on to the next.
    """
    ordered = cut_lineage(df.orderBy(*order_cols).select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")))
    sums = ordered.groupBy("_pid").agg(F.sum(amount).alias("_sum"))
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_pid", F.coalesce(F.sum("_sum").over(before().orderBy("_pid")), F.lit(0)).alias("_off"))
    within = F.coalesce(F.sum(amount).over(before("_pid").orderBy("_mid")), F.lit(0))
    return ordered.withColumn("_within", within).join(F.broadcast(offsets), "_pid").withColumn(
        "_before", F.col("_off") + F.col("_within")).drop("_pid", "_mid", "_off", "_within")


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    qs: Sequence[float],
    relative_error: float = 0.001,
) -> DataFrame:
    """Quantiles within a rank error, one mergeable sketch per group.

    ``percentile_approx`` aggregates partially on the map side, so a hot group
    only ever moves one bounded sketch per map task. Each returned value is an
    actual value of the group.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    q_list = [float(q) for q in qs]
    agg = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx(value_col, F.array(*[F.lit(q) for q in q_list]), accuracy).alias("_qv")
    )
    return agg.select(
        *group_cols,
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in q_list]).alias("q"), F.col("_qv").alias("value"))),
    )
