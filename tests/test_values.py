"""Small operators against values worked out by hand or by numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.learn import linear
from quarry.operators import labels as L
from quarry.plans.sensor_models import rank_totals
from quarry.sources.manifest import clean_manifest


def test_clean_manifest(spark):
    rows = [("1", "a", "u"), ("x1", "b", "u"), (None, "c", "u"), ("", "d", "u"), ("007", None, "v"), ("1 ", "e", "u")]
    assert [tuple(r) for r in clean_manifest(spark.createDataFrame(rows, "idx string, title string, url string")).collect()] == [("a", "u"), (None, "v")]


def test_classification_metrics(spark):
    rows = [(0, 1, 1, [0.2, 0.8]), (0, 0, 1, [0.5, 0.5]), (1, 0, 0, [1.0, 0.0]), (1, 1, 0, [1.0, 0.0])]
    got = {r["fold"]: r for r in L.classification_metrics(spark.createDataFrame(
        rows, "fold int, truth int, label int, probability array<double>")).collect()}
    assert [(got[k]["n"], got[k]["accuracy"], got[k]["error_rate"]) for k in (0, 1, None)] == [(2, 0.5, 0.5), (2, 0.5, 0.5), (4, 0.5, 0.5)]
    assert got[0]["nll"] == pytest.approx(-(math.log(0.8) + math.log(0.5)) / 2)
    assert got[1]["nll"] == pytest.approx(-math.log(1e-15) / 2)


def test_rank_totals(spark):
    rows = [(0, "a", 0.5, 1), (1, "a", 0.1, 1), (0, "b", 0.3, 5), (1, "b", 0.3, 0), (0, "c", 0.9, 2)]
    got = {r["feature"]: tuple(r)[1:] for r in rank_totals(spark.createDataFrame(rows, "fold int, feature string, gain double, split int")).collect()}
    assert {k: v[1:] for k, v in got.items()} == {"a": (2, 2, 2), "b": (5, 3, 1), "c": (2, 1, 3)}


def test_weighted_logistic_equals_repeated_positives(spark):
    rng = np.random.default_rng(5)
    rows = [(float(x), float(x + rng.normal() > 0.5)) for x in rng.normal(size=300)]
    train = spark.createDataFrame(rows, "x double, y double")
    repeated = spark.createDataFrame(rows + [r for r in rows if r[1] == 1] * 4, "x double, y double")
    ask = spark.createDataFrame([(-1.0,), (0.0,), (2.0,)], "x double")
    chance = lambda model: [r["p"] for r in linear.positive_probability(model.transform(ask)).orderBy("x").collect()]
    assert chance(linear.weighted_logistic(train, ["x"], "y", 5.0)) == pytest.approx(chance(linear.weighted_logistic(repeated, ["x"], "y", 1.0)), abs=1e-3)


@pytest.mark.parametrize("family", ["forest", "boosted"])
def test_tree_regressors_learn_a_step(spark, family):
    rows = [(float(x), None if k % 10 == 0 else 1.0, 4.0 * float(x > 0)) for k, x in enumerate(np.linspace(-1, 1, 100))]
    data = spark.createDataFrame(rows, "x double, z double, y double")
    fitted = linear.tree_regressor(["x", "z"], "y", family).fit(data).transform(data)
    assert fitted.agg(F.avg(F.pow(F.col("prediction") - F.col("y"), 2))).first()[0] < 1.6  # the target's variance is 4
