"""Cross-validated choice of models, and boosting that stops in time."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from quarry.learn import fragments
from quarry.plans import sensor_models
from quarry.session import read_report


@pytest.fixture(scope="module")
def points(spark):
    """200 made-up rows: y follows a step in x, z is noise."""
    rng = np.random.default_rng(2)
    rows = [(k, k % 4, float(x), float(z), float((x > 0) * 5 + 0.5 * e)) for k, (x, z, e) in enumerate(rng.normal(size=(200, 3)))]
    return VectorAssembler(inputCols=["x", "z"], outputCol="features").transform(
        spark.createDataFrame(rows, "row_id long, fold int, x double, z double, y double")).cache()


def test_boosted_classes_stop_once_validation_loss_stalls(spark):
    rng = np.random.default_rng(4)
    rows = [(k, float(rng.integers(0, 3)), [float(x) for x in rng.normal(size=3)]) for k in range(240)]  # made-up labels that nothing tells apart
    train = spark.createDataFrame(rows, "fragment_id long, label double, x array<double>").select(
        "fragment_id", "label", fragments.array_to_vector("x").alias("features")).cache()
    model = fragments.fit_boosted(train, max_rounds=12, max_depth=3)
    assert sorted(model.rounds) == [0, 1, 2] and max(model.rounds.values()) < 12
    got = model.transform(train).select(fragments.padded_probability().alias("p")).collect()
    assert all(len(r["p"]) == 19 and abs(sum(r["p"]) - 1) < 1e-9 and min(r["p"]) >= 0 for r in got)


def test_tree_classifier_reports_out_of_fold_accuracy(spark, root):
    out = tempfile.mkdtemp(prefix="trees-")
    assert sensor_models.tree_classifiers(spark, root, k=2, report_dir=out).count() > 0
    report = read_report(spark, os.path.join(out, "out_of_fold"))
    assert 0.1 < report["accuracy"] <= 1 and len(report["fold_accuracy"]) == 2
