"""Exact quantiles of groups too large for one task."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.quantiles import ranked_quantiles, running_positions

QS = (0.0, 0.02, 0.25, 0.5, 0.77, 1.0)


def test_equal_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {"a": rng.normal(size=1000), "b": np.r_[np.full(3000, 2.5), rng.normal(size=40)], "c": np.array([7.0]), None: np.array([1.0, 2.0, 2.0, 4.0])}
    rows = [(g, float(x)) for g, values in groups.items() for x in values] + [("a", None), ("d", None)]
    got = {(r["g"], r["q"]): r["value"] for r in ranked_quantiles(spark.createDataFrame(rows, "g string, x double"), ["g"], "x", QS).collect()}
    assert set(got) == {(g, q) for g in groups for q in QS}
    assert all(got[g, q] == pytest.approx(np.quantile(values, q), abs=1e-12) for g, values in groups.items() for q in QS)


def test_one_value_is_counted_before_it_moves(spark):
    rows = spark.range(0, 200_000, 1, 8).select(F.lit(1).alias("g"), F.lit(0.5).alias("x"))
    counted = rows.groupBy("g", "x").count()
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.index("partial_count") > plan.index("Exchange")  # the partial counts lie below the shuffle
    assert {r["value"] for r in ranked_quantiles(rows, ["g"], "x", QS).collect()} == {0.5}


def test_running_positions(spark):
    rows = spark.createDataFrame([(k % 7, k, k % 3) for k in range(500)], "a int, b int, n int")
    got, total = sorted(running_positions(rows.repartition(9), ["a", "b"], "n").collect(), key=lambda r: (r["a"], r["b"])), 0
    for r in got:
        assert r["_before"] == total
        total += r["n"]
