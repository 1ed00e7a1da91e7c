"""Training-run metric tracking: running best, its epoch and a patience stop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordered import running_max
from quarry.operators.quantiles import global_positions

KEYS = ["run_id", "metric"]
COLUMNS = ["run_id", "metric", "epoch", "value", "best", "best_epoch", "since_best", "stopped"]


def early_stop_report(metrics: DataFrame, patience: int = 10, start: float = 0.0,
                      max_group_in_memory: int = 1_000_000) -> DataFrame:
    """Per run, metric and epoch: running best (from ``start``, strict gains only), its first epoch,
    epochs since, and whether patience has run out at or before this epoch.

    ``metrics`` holds one non-null ``value`` per ``(run_id, metric, epoch)``.
    Series are counted first: those of at most ``max_group_in_memory`` epochs
    use windows ordered by epoch; longer ones (a run holding a large share of
    the rows) use running maxima over global positions, so no task holds a
    whole series. The set of long series is broadcast only while it is small.
    """
    counts = metrics.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > max_group_in_memory).select(*KEYS)
    n_hot = hot.count()
    if not n_hot:
        return _windowed_report(metrics, patience, start)
    hot = F.broadcast(hot) if n_hot <= 100_000 else hot
    small = _windowed_report(metrics.join(hot, KEYS, "left_anti"), patience, start)
    big = _positioned_report(metrics.join(hot, KEYS, "left_semi"), patience, start)
    return small.unionByName(big)


def _finish(m: DataFrame) -> DataFrame:
    return m.select("run_id", "metric", F.col("epoch").cast("int"), "value", "best",
                    F.col("best_epoch").cast("int"), F.col("since_best").cast("int"), "stopped")


def _windowed_report(metrics: DataFrame, patience: int, start: float) -> DataFrame:
    """The report with windows over each ``(run_id, metric)`` series; series must fit one task."""
    w = Window.partitionBy(*KEYS).orderBy("epoch")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prev_best = F.greatest(F.lit(start), F.coalesce(F.max("value").over(before), F.lit(start)))
    m = metrics.withColumn("_new", F.col("value") > prev_best)
    m = m.withColumn("best", F.greatest(F.lit(start), F.max("value").over(upto)))
    m = m.withColumn("best_epoch", F.last(F.when(F.col("_new"), F.col("epoch")), True).over(upto))
    m = m.withColumn("since_best", F.col("epoch") - F.col("best_epoch"))
    m = m.withColumn("stopped", F.coalesce(F.max(F.col("since_best") >= patience).over(upto), F.lit(False)))
    return _finish(m)


def _positioned_report(metrics: DataFrame, patience: int, start: float) -> DataFrame:
    """The report from running maxima along positions sorted by ``(run_id, metric, epoch)``.

    A running maximum of ``(run_id, metric, value, -position, epoch)`` over all
    earlier positions stays inside the current series (earlier series sort
    lower on the key prefix); it gives the series' best value so far and,
    among equal values, the earliest position and so the first epoch reaching it.
    """
    p = global_positions(metrics.select(*KEYS, "epoch", "value"), [*KEYS, "epoch"])
    best: Column = F.struct(*[F.col(k) for k in KEYS], F.col("value").alias("v"), (-F.col("_pos")).alias("np"),
                            F.col("epoch").alias("e"))
    p = running_max(p, {"_best": (best, False)})
    beaten = F.col("_best.v") > F.lit(start)
    p = p.select(*KEYS, "epoch", "value", "_pos",
                 F.when(beaten, F.col("_best.v")).otherwise(F.lit(start)).cast("double").alias("best"),
                 F.when(beaten, F.col("_best.e")).alias("best_epoch"))
    p = p.withColumn("since_best", F.col("epoch") - F.col("best_epoch"))
    due = F.coalesce(F.col("since_best") >= patience, F.lit(False)).cast("int")
    p = running_max(p, {"_due": (F.struct(*[F.col(k) for k in KEYS], due.alias("d")), False)})
    return _finish(p.withColumn("stopped", F.col("_due.d") == 1))
