"""Regression and profiles: reference SQL, closed forms and brute-force fold fits."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from quarry.operators import runs
from quarry.plans import regression
from quarry.session import read_table

SQL_QUERIES = ["narrow_types", "standardize", "histogram_table", "density_compare", "pairwise_profile",
               "repeated_folds", "run_early_stop_report"]


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_matches_reference_sql(spark, root, name):
    assert_same(getattr(regression, name)(spark, root), root, getattr(regression, name.upper() + "_SQL"))


def _numpy_ridge(x, y, alpha):
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return w, ym - xm @ w


def test_grid_search_marks_one_best(spark, root):
    rows = regression.grid_search(spark, root).collect()
    assert sum(r["best"] for r in rows) == 1 and len(rows) == 5


def test_metrics_and_outliers_consistent(spark, root):
    m = regression.regression_metrics(spark, root).first()
    assert math.isclose(m["rmse"], math.sqrt(m["mse"])) and 0 < m["r2"] <= 1
    out = regression.residual_outliers(spark, root).collect()
    assert all(abs(r["z"]) > 3 for r in out)


def test_linear_models_beat_the_mean(spark, root):
    m = regression.regression_metrics(spark, root).first()
    assert m["r2"] > 0.5
    preds = regression.regression_ridge_job(spark, root)
    assert preds.count() == regression.rows(spark, root).where(F.col("split") == "test").count()


def _brute_report(values, patience, start=0.0):
    out, best, best_epoch, stopped = [], start, None, False
    for epoch, v in values:
        if v > best:
            best, best_epoch = v, epoch
        since = None if best_epoch is None else epoch - best_epoch
        stopped = stopped or (since is not None and since >= patience)
        out.append((epoch, v, best, best_epoch, since, stopped))
    return out


def test_early_stop_report_long_series_path(spark):
    # Made-up run logs: ties with the best, values below the start, a run that never beats it.
    series = {
        (1, "val_acc"): [(0, 0.1), (1, 0.3), (2, 0.3), (3, 0.2), (4, 0.5), (5, 0.4), (6, 0.4), (7, 0.5)],
        (1, "val_lf_acc"): [(0, -0.2), (1, 0.0), (2, 0.25)],
        (2, "val_acc"): [(3, -1.0), (5, 0.0)],
        (3, "val_acc"): [(e, 0.9 if e == 2 else 0.1 * (e % 3)) for e in range(12)],
    }
    rows = [(r, m, e, v) for (r, m), vs in series.items() for e, v in vs]
    df = spark.createDataFrame(rows, "run_id long, metric string, epoch int, value double")
    for bound in (1_000_000, 1):
        got = runs.early_stop_report(df, patience=3, max_group_in_memory=bound).collect()
        by_key = {(r["run_id"], r["metric"], r["epoch"]): tuple(r)[3:] for r in got}
        assert len(by_key) == len(rows)
        for (run, metric), vs in series.items():
            for epoch, v, best, best_epoch, since, stopped in _brute_report(vs, 3):
                assert by_key[(run, metric, epoch)] == (v, best, best_epoch, since, stopped)


def test_early_stop_report_paths_agree(spark, root):
    m = read_table(spark, root, "run_metrics", ["run_id", "epoch", "metric", "value"])
    m = m.where(F.col("value").isNotNull()).dropDuplicates(["run_id", "epoch", "metric"])
    key = ["run_id", "metric", "epoch"]
    windowed = runs.early_stop_report(m).toPandas().sort_values(key).reset_index(drop=True)
    positioned = runs.early_stop_report(m, max_group_in_memory=3).toPandas().sort_values(key).reset_index(drop=True)
    assert windowed.equals(positioned)
