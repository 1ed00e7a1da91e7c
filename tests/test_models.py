"""Model jobs: exact kNN against brute force, probability shapes, spec learner round trip."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from quarry.learn.fragments import knn_vote
from quarry.operators import labels as L
from quarry.plans import sensor_models, table_qa


def test_knn_matches_brute_force(spark):
    rnd = random.Random(11)
    # Made-up points, with a dense cluster to force several rounds.
    train = [(i, rnd.randint(0, 4), rnd.gauss(0, 1), rnd.gauss(0, 1), rnd.gauss(0, 3)) for i in range(400)]
    train += [(1000 + i, 2, 5 + rnd.gauss(0, 0.01), 5.0, 5.0) for i in range(50)]
    test = [(10_000 + i, rnd.gauss(0, 2), rnd.gauss(0, 2), rnd.gauss(0, 3)) for i in range(60)]
    tr = spark.createDataFrame(train, "fragment_id long, behavior_id int, a double, b double, c double")
    te = spark.createDataFrame(test, "fragment_id long, a double, b double, c double")
    got = {r["fragment_id"]: (r["label"], r["nearest"]) for r in knn_vote(tr, te, ["a", "b", "c"], 5).collect()}
    X = np.array([t[2:] for t in train])
    for tid, *q in test:
        d = np.sqrt(((X - np.array(q)) ** 2).sum(1))
        order = sorted(range(len(train)), key=lambda i: (d[i], train[i][0]))[:5]
        labels = [train[i][1] for i in order]
        best = min(set(labels), key=lambda lab: (-labels.count(lab), lab))
        assert got[tid][0] == best and math.isclose(got[tid][1], d[order[0]], rel_tol=1e-9)


def test_soft_vote_means(spark):
    df = spark.createDataFrame([(1, [0.2, 0.8]), (1, [0.6, 0.4]), (2, [0.5, 0.5])], "fragment_id long, probability array<double>")
    got = {r["fragment_id"]: (list(r["probability"]), r["label"]) for r in L.soft_vote(df).collect()}
    assert np.allclose(got[1][0], [0.4, 0.6]) and got[1][1] == 1 and got[2][1] == 0


def test_tree_classifier_probabilities(spark, root):
    out = sensor_models.tree_classifiers(spark, root).collect()
    assert out and all(len(r["probability"]) == 19 and abs(sum(r["probability"]) - 1) < 1e-6 for r in out)


def test_activity_job_labels_every_test_fragment(spark, root):
    got = sensor_models.sensor_activity_job(spark, root)
    n_test = spark.read.parquet(f"{root}/accel_test.parquet").select("fragment_id").distinct().count()
    assert got.count() == n_test and got.where(~F.col("behavior_id").between(0, 18)).count() == 0


def test_spec_predictions_are_valid_and_reload_equal(spark, root):
    pred = table_qa.score_with_saved_model(spark, root)
    rows = pred.collect()
    assert rows
    for r in rows:
        assert len(r["sel"]) == len(r["agg"]) <= 3 and len(r["conds"]) <= 4
        assert (r["cond_conn_op"] == 0) == (len(r["conds"]) <= 1)


def test_knn_with_many_copies_of_one_vector(spark):
    rnd = random.Random(5)
    # Made-up points: 300 exact copies of one vector with mixed labels, plus scattered points.
    train = [(i, (i * 7) % 5, 1.0, 2.0, 3.0) for i in range(300)]
    train += [(500 + i, rnd.randint(0, 4), rnd.gauss(1, 1), rnd.gauss(2, 1), rnd.gauss(3, 1)) for i in range(100)]
    test = [(10_000 + i, 1.0 + rnd.gauss(0, 0.5), 2.0 + rnd.gauss(0, 0.5), 3.0 + rnd.gauss(0, 0.5)) for i in range(40)]
    test.append((20_000, 1.0, 2.0, 3.0))
    tr = spark.createDataFrame(train, "fragment_id long, behavior_id int, a double, b double, c double")
    te = spark.createDataFrame(test, "fragment_id long, a double, b double, c double")
    got = {r["fragment_id"]: (r["label"], r["nearest"]) for r in knn_vote(tr, te, ["a", "b", "c"], 5).collect()}
    X = np.array([t[2:] for t in train])
    for tid, *q in test:
        d = np.sqrt(((X - np.array(q)) ** 2).sum(1))
        order = sorted(range(len(train)), key=lambda i: (d[i], train[i][0]))[:5]
        labels = [train[i][1] for i in order]
        best = min(set(labels), key=lambda lab: (-labels.count(lab), lab))
        assert got[tid][0] == best and math.isclose(got[tid][1], d[order[0]], rel_tol=1e-9, abs_tol=1e-12)


def test_knn_dense_cluster_starts_on_finer_grid(spark):
    rnd = random.Random(9)
    # Made-up points: a tight cluster of near-copies with mixed labels inside a wide cloud.
    train = [(i, rnd.randint(0, 4), 4 + rnd.gauss(0, 1e-3), 4 + rnd.gauss(0, 1e-3), 4 + rnd.gauss(0, 1e-3))
             for i in range(400)]
    train += [(1000 + i, rnd.randint(0, 4), rnd.uniform(-10, 10), rnd.uniform(-10, 10), rnd.uniform(-10, 10))
              for i in range(300)]
    test = [(10_000 + i, 4 + rnd.gauss(0, 2e-3), 4 + rnd.gauss(0, 2e-3), 4 + rnd.gauss(0, 2e-3)) for i in range(20)]
    test += [(20_000 + i, rnd.uniform(-10, 10), rnd.uniform(-10, 10), rnd.uniform(-10, 10)) for i in range(20)]
    tr = spark.createDataFrame(train, "fragment_id long, behavior_id int, a double, b double, c double")
    te = spark.createDataFrame(test, "fragment_id long, a double, b double, c double")
    got = {r["fragment_id"]: (r["label"], r["nearest"])
           for r in knn_vote(tr, te, ["a", "b", "c"], 5, max_candidates=50).collect()}
    X = np.array([t[2:] for t in train])
    assert len(got) == len(test)
    for tid, *q in test:
        d = np.sqrt(((X - np.array(q)) ** 2).sum(1))
        order = sorted(range(len(train)), key=lambda i: (d[i], train[i][0]))[:5]
        labels = [train[i][1] for i in order]
        best = min(set(labels), key=lambda lab: (-labels.count(lab), lab))
        assert got[tid][0] == best and math.isclose(got[tid][1], d[order[0]], rel_tol=1e-9)
