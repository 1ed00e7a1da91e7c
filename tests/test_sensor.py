"""Sensor features: reference SQL at sf0.01, hand-worked cases and brute-force checks."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from oracle import assert_same
from quarry.functions.sensor import RAW_CHANNELS, derived_channel_columns
from quarry.learn.fragments import one_part_per_core
from quarry.operators import labels as L
from quarry.operators import series as S
from quarry.operators.quantiles import exact_quantiles
from quarry.operators.fft import dft, transform_plan, with_plan
from quarry.operators.spectral import fourier_resample, fragment_spectrum, spectrum
from quarry.plans import sensor

SQL_QUERIES = [
    "sensor_feature_table", "fragment_stats", "derived_channels", "union_splits", "first_difference",
    "rolling_mean", "fragment_labels", "class_distribution", "head_per_fragment", "fragment_spreads",
    "sigma_outlier_count", "describe_by_class", "stratified_folds", "hard_vote", "soft_vote",
    "partial_credit_score", "confusion_matrix", "confused_pairs", "one_hot_labels",
]


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_matches_reference_sql(spark, root, name):
    assert_same(getattr(sensor, name)(spark, root), root, getattr(sensor, name.upper() + "_SQL"))


def _samples(spark, rows):
    """Samples (fragment, time, six channels, label); values made up for the test."""
    return spark.createDataFrame(
        rows, "sample_id long, fragment_id long, time_point long, acc_x double, acc_y double, acc_z double, "
              "acc_xg double, acc_yg double, acc_zg double, behavior_id int")


def test_derived_channels_hand_case(spark):
    df = _samples(spark, [(1, 1, 0, 3.0, 4.0, 0.0, 3.0, 4.0, 12.0, 0)])
    r = df.select(*[v.alias(k) for k, v in derived_channel_columns().items()]).first()
    assert r["acc"] == 5 and r["accg"] == 13 and r["g"] == 12
    assert math.isclose(r["tilt_xy"], math.pi / 2) and r["tilt_xz"] == 0 and r["tilt_yz"] == 0


def test_stats_hand_case(spark):
    vals = [1.0, 2.0, 4.0, 9.0]
    df = _samples(spark, [(i, 1, i, v, 0.0, 0.0, 0.0, 0.0, 0.0, 0) for i, v in enumerate(vals)])
    long_df = S.feature_table_long(df.withColumn("split", F.lit("train")), channels=["acc_x"])
    got = {r["stat"]: r["value"] for r in long_df.collect()}
    assert got["mean"] == 4 and got["median"] == 3
    assert math.isclose(got["std"], 3.559026, rel_tol=1e-6)
    assert math.isclose(got["skew"], 1.330938, rel_tol=1e-6)
    assert math.isclose(got["q20"], 1.6, rel_tol=1e-9)


def test_power_rate_and_constant_skew(spark):
    rows = [(i, 1, i, v, 5.0, 0.0, 0.0, 0.0, 0.0, 0) for i, v in enumerate([0.1, -0.2, 0.0, 0.3])]
    long_df = S.feature_table_long(_samples(spark, rows).withColumn("split", F.lit("t")), channels=["acc_x", "acc_y"])
    got = {(r["channel"], r["stat"]): r["value"] for r in long_df.collect()}
    assert got[("acc_x", "power_rate")] == 0.5
    assert got[("acc_y", "skew")] == 0.0


def test_sigma_outliers_either_side(spark):
    rows = [(i, 1, i, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0) for i in range(19)] + [(19, 1, 19, 100.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0)]
    out = {r["channel"]: r["outliers"] for r in S.sigma_outlier_count(_samples(spark, rows)).collect()}
    assert out["acc_x"] == 1 and out["acc_y"] == 0


def test_rolling_mean_hand_case(spark):
    rows = [(i, 1, i, 0.0, 0.0, 0.0, float(i + 1), 0.0, 0.0, 0) for i in range(6)]
    got = [r["mean5"] for r in S.rolling_mean5(_samples(spark, rows)).orderBy("time_point").collect()]
    assert got[:4] == [None] * 4 and got[4:] == [3.0, 4.0]


def brute_peaks(x: list[float], distance: int = 3) -> int:
    """Peaks with plateaus and greedy distance suppression, written as a plain loop."""
    n, peaks, i = len(x), [], 1
    while i < n - 1:
        if x[i - 1] < x[i]:
            j = i + 1
            while j < n - 1 and x[j] == x[i]:
                j += 1
            if x[j] < x[i]:
                peaks.append((i + j - 1) // 2)
            i = j
        else:
            i += 1
    order = sorted(range(len(peaks)), key=lambda k: (-x[peaks[k]], peaks[k]))
    keep = [True] * len(peaks)
    for k in order:
        if not keep[k]:
            continue
        for m in range(len(peaks)):
            if m != k and abs(peaks[m] - peaks[k]) < distance:
                keep[m] = False
    return sum(keep)


def test_peak_hand_case(spark):
    series = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate([0, 2, 0, 3, 0, 0, 1, 1, 0])],
                                   "f long, _i long, x double")
    assert S.count_peaks(series, ["f"]).first()["peaks"] == 2


def test_peaks_match_brute_force(spark):
    rnd = random.Random(5)
    rows, expected = [], {}
    for f in range(60):
        n = rnd.randint(0, 40)
        x = [float(rnd.randint(0, 4)) for _ in range(n)]
        expected[f] = brute_peaks(x)
        rows += [(f, i, v) for i, v in enumerate(x)]
    series = spark.createDataFrame(rows, "f long, _i long, x double")
    got = {r["f"]: r["peaks"] for r in S.count_peaks(series, ["f"]).collect()}
    for f, e in expected.items():
        assert got.get(f, 0) == e, (f, got.get(f), e)


def test_features_gather_fragments_before_channels(spark, root):
    """One row per sample and channel is only made where a fragment's samples lie together, so few of them move."""
    plan = S.feature_table_long(sensor.all_samples(spark, root))._jdf.queryExecution().optimizedPlan().toString()
    # Once for the moments, once for the quantiles.
    assert plan.count("RepartitionByExpression [split#") == 2


def test_features_move_samples_once_and_spread_large_fragments(spark):
    rnd = random.Random(6)
    rows = [(f, 300_000 * i, *(rnd.uniform(-1, 1) for _ in RAW_CHANNELS)) for f, n in ((1, 40), (2, 5), (None, 3), (3, 90)) for i in range(n)]
    df = spark.createDataFrame(rows, "fragment_id long, time_point long, " + ", ".join(f"{c} double" for c in RAW_CHANNELS)).withColumn("split", F.lit("train"))
    plain = S.feature_table_long(df)
    # Samples are dealt by fragment for the moments and for the quantiles; nothing is dealt by channel after that.
    assert plain._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    spread = S.feature_table_long(df, max_group_in_memory=30)
    values = [{(r["fragment_id"], r["channel"], r["stat"]): r["value"] for r in x.collect()} for x in (plain, spread)]
    assert values[0].keys() == values[1].keys() and {k[0] for k in values[0]} == {1, 2, 3, None}
    for key, value in values[0].items():
        assert value == values[1][key] or math.isclose(value, values[1][key], rel_tol=1e-9, abs_tol=1e-12), key


def test_fragment_stats_hold_each_sample_once(spark, root):
    """Only the moments take samples apart by channel; medians come from whole samples, gathered by fragment."""
    plan = sensor.fragment_stats(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Expand [") == 1 and plan.count("RepartitionByExpression [split#") == 2


def test_fragment_stats_agree_however_fragments_are_spread(spark):
    rnd = random.Random(7)
    value = lambda: rnd.choice([None, 0.5, rnd.uniform(-1, 1)])
    rows = [(f, 300_000 * i, *(value() for _ in RAW_CHANNELS[1:]), None if f == 2 else 1.0) for f, n in ((1, 40), (2, 5), (None, 3), (3, 90), (4, 1)) for i in range(n)]
    df = spark.createDataFrame(rows, "fragment_id long, time_point long, " + ", ".join(f"{c} double" for c in RAW_CHANNELS)).withColumn("split", F.lit("train"))
    # Medians from whole samples; by channel in fragments of more than 13 samples; by position in those of more than 30.
    for most in (1_000_000, 10_000, 30):
        got = {(r["fragment_id"], r["channel"]): r for r in S.fragment_stats_wide(df, max_group_in_memory=most).collect()}
        assert len(got) == 5 * len(RAW_CHANNELS)
        for (f, c), r in got.items():
            held = [x[2 + RAW_CHANNELS.index(c)] for x in rows if x[0] == f]
            held = [x for x in held if x is not None]
            assert (r["min"], r["max"]) == ((min(held), max(held)) if held else (None, None))
            # Samples without a fragment have no median.
            assert r["median"] is None if f is None or not held else math.isclose(r["median"], np.median(held), rel_tol=1e-12)


def test_forests_learn_from_one_partition_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    assert one_part_per_core(spark.range(1000, numPartitions=5 * cores)).rdd.getNumPartitions() == cores
    assert one_part_per_core(spark.range(10, numPartitions=1)).rdd.getNumPartitions() == 1
    # Models that are fitted at once share the cores.
    assert one_part_per_core(spark.range(1000, numPartitions=5 * cores), fits=2).rdd.getNumPartitions() == cores // 2
    assert one_part_per_core(spark.range(1000, numPartitions=5 * cores), fits=5 * cores).rdd.getNumPartitions() == 1


def test_peak_frames_start_with_the_series(spark):
    """Spark scans a frame that ends with the series anew for every row, so a long series would take quadratic time."""
    series = spark.createDataFrame([(1, i, float(i % 3)) for i in range(30)], "f long, _i long, x double")
    counted = S.count_peaks(series, ["f"])
    assert "unboundedfollowing" not in counted._jdf.queryExecution().optimizedPlan().toString().lower()
    assert counted.first()["peaks"] == brute_peaks([float(i % 3) for i in range(30)])


def test_exact_quantiles_with_hot_group(spark):
    rnd = random.Random(1)
    rows = [("hot", rnd.random()) for _ in range(3000)] + [(f"g{i}", rnd.random()) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {(r["g"], r["q"]): r["value"]
           for r in exact_quantiles(df, ["g"], "v", [0.02, 0.5, 0.98], max_group_in_memory=1000).collect()}
    small = [v for g, v in rows if g == "g7"]
    assert math.isclose(got[("g7", 0.5)], float(np.quantile(small, 0.5)), rel_tol=1e-12)
    hot = np.array([v for g, v in rows if g == "hot"])
    for q in (0.02, 0.5, 0.98):
        assert math.isclose(got[("hot", q)], float(np.quantile(hot, q)), rel_tol=1e-12)


def test_fourier_resample_identity_and_formula():
    x = np.random.default_rng(0).normal(size=60)
    assert np.allclose(fourier_resample(x, 60), x)
    for n in (7, 8, 1, 59):
        x = np.random.default_rng(n).normal(size=n)
        y = fourier_resample(x, 60)
        spec = np.fft.rfft(x)
        full = np.zeros(31, dtype=complex)
        full[: n // 2 + 1] = spec
        if n % 2 == 0:
            full[n // 2] *= 0.5
        assert np.allclose(y, np.fft.irfft(full, 60) * 60 / n)
    sine = np.sin(2 * np.pi * 3 * np.arange(30) / 30)
    assert np.allclose(fourier_resample(sine, 60), np.sin(2 * np.pi * 3 * np.arange(60) / 60), atol=1e-9)


def test_spectrum_equals_dft_sums():
    x = np.random.default_rng(3).normal(size=13)
    amp, phase = spectrum(x)
    for k in range(7):
        xk = sum(x[t] * np.exp(-2j * np.pi * k * t / 13) for t in range(13))
        assert math.isclose(amp[k], abs(xk) / 13, rel_tol=1e-9)
        assert math.isclose(phase[k], math.atan2(xk.imag, xk.real), abs_tol=1e-9)


def test_partial_credit_and_votes(spark):
    pairs = spark.createDataFrame([(0, 0), (1, 0), (10, 0), (4, 0)], "predicted int, actual int")
    got = [r["c"] for r in pairs.select(L.partial_credit(F.col("predicted"), F.col("actual")).alias("c")).collect()]
    assert got == [1.0, 1 / 7, 1 / 3, 0.0]
    votes = spark.createDataFrame([(1, 2), (1, 1), (1, 2), (1, 1)], "fragment_id long, behavior_id int")
    assert L.hard_vote(votes).first()["label"] == 1


def test_resample_and_spectrum_queries_run(spark, root):
    res = sensor.resample_fragments(spark, root)
    counts = res.groupBy("split", "fragment_id", "channel").count().select(F.min("count"), F.max("count")).first()
    assert tuple(counts) == (60, 60)
    spec = sensor.fragment_spectrum(spark, root)
    assert spec.where(F.col("amplitude") < 0).count() == 0


def test_folds_are_balanced(spark, root):
    folds = sensor.stratified_folds(spark, root)
    sizes = folds.groupBy("behavior_id", "fold").count().groupBy("behavior_id").agg(
        (F.max("count") - F.min("count")).alias("d"))
    assert sizes.where(F.col("d") > 1).count() == 0


def test_position_peaks_match_brute_force(spark):
    from quarry.operators.ordered import count_peaks_by_position

    rnd = random.Random(9)
    rows, expected = [], {}
    for f in range(80):
        n = rnd.randint(0, 40)
        lead = rnd.randint(0, 3)
        x = [None] * lead + [float(rnd.randint(0, 4)) for _ in range(n)]
        if rnd.random() < 0.1 and n > 3:
            x[lead + 2] = None
        body = x[lead:]
        expected[f] = None if any(v is None for v in body) else brute_peaks(body)
        if not x:
            continue
        rows += [(f, i, v) for i, v in enumerate(x)]
    series = spark.createDataFrame(rows, "f long, t long, x double")
    got = {r["f"]: r["peaks"] for r in count_peaks_by_position(series, ["f"], ["t"], "x").collect()}
    for f, e in expected.items():
        if f in got:
            assert got[f] == e, (f, got[f], e)
        else:
            assert e in (0, None) or not any(r[0] == f for r in rows)


def test_approx_quantiles_within_rank_bound(spark, root):
    out = sensor.approx_fragment_quantiles(spark, root)
    vals = sensor.train_samples(spark, root).select("fragment_id", "acc_x").where(F.col("acc_x").isNotNull())
    data = {}
    for r in vals.collect():
        data.setdefault(r["fragment_id"], []).append(r["acc_x"])
    for r in out.where(F.col("channel") == "acc_x").collect():
        xs = sorted(data[r["fragment_id"]])
        n = len(xs)
        assert r["value"] in xs
        lo = xs.index(r["value"]) + 1
        hi = n - xs[::-1].index(r["value"])
        assert min(abs(k - r["q"] * n) for k in range(lo, hi + 1)) <= 0.01 * n + 1


def test_transform_plan_bounds_groups():
    for n in (1, 2, 12, 13, 64, 97, 360, 1009, 4096):
        m, n1, n2 = transform_plan(n, 16)
        assert m == n1 * n2 and m >= n
        if m == n:
            assert n2 <= 16 and n1 <= n2
        else:
            assert m >= 2 * n - 1 and m & (m - 1) == 0


def test_distributed_dft_equals_numpy(spark):
    # Made-up complex series: composite, prime (chirp method), power of two and tiny lengths.
    rng = np.random.default_rng(7)
    rows, expected = [], {}
    for key, n in [("a", 12), ("b", 13), ("c", 64), ("d", 1), ("e", 2), ("f", 31), ("g", 45)]:
        x = rng.normal(size=n) + 1j * rng.normal(size=n)
        expected[key] = np.fft.fft(x)
        rows += [(key, t, float(x[t].real), float(x[t].imag)) for t in range(n)]
    df = spark.createDataFrame(rows, "s string, t long, re double, im double")
    plan = with_plan(df.groupBy("s").agg(F.count(F.lit(1)).alias("n")), 4)
    got = dft(df.join(plan, "s"), ["s"], ["s"]).collect()
    assert len(got) == len(rows)
    for r in got:
        assert abs(complex(r["re"], r["im"]) - expected[r["s"]][r["k"]]) < 1e-9


def test_spectrum_of_long_recordings_matches_array_path(spark, root):
    samples = sensor.train_samples(spark, root)
    whole = fragment_spectrum(samples, ["fragment_id"]).toPandas()
    split = fragment_spectrum(samples, ["fragment_id"], max_in_memory=150).toPandas()
    m = whole.merge(split, on=["fragment_id", "channel", "k"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    za = m["amplitude_x"] * np.exp(1j * m["phase_x"])
    zb = m["amplitude_y"] * np.exp(1j * m["phase_y"])
    assert float(np.abs(za - zb).max()) < 1e-9


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_peak_count_paths_agree(spark, scale):
    samples = sensor.all_samples(spark, data_root(scale))
    key = ["split", "fragment_id"]
    windowed = S.peak_count(samples).toPandas().sort_values(key).reset_index(drop=True)
    positioned = S.peak_count(samples, max_group_in_memory=150).toPandas().sort_values(key).reset_index(drop=True)
    assert len(windowed) == samples.select(*key).distinct().count()
    assert windowed.equals(positioned)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_difference_and_mean_paths_agree(spark, scale):
    samples = sensor.train_samples(spark, data_root(scale))
    key = ["fragment_id", "sample_id"]
    for fn in (S.first_difference, S.rolling_mean5):
        windowed = fn(samples).toPandas().sort_values(key).reset_index(drop=True)
        positioned = fn(samples, max_group_in_memory=150).toPandas().sort_values(key).reset_index(drop=True)
        assert len(windowed) == samples.count()
        assert windowed.equals(positioned)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_sigma_outlier_paths_agree(spark, scale):
    samples = sensor.train_samples(spark, data_root(scale))
    key = ["fragment_id", "channel"]
    shuffled = S.sigma_outlier_count(samples).toPandas().sort_values(key).reset_index(drop=True)
    broadcast = S.sigma_outlier_count(samples, max_group_in_memory=150).toPandas().sort_values(key).reset_index(drop=True)
    assert len(shuffled) > 0 and shuffled.equals(broadcast)
