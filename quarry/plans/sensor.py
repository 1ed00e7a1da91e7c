"""Sensor activity queries: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder of Parquet tables holding ``accel_train`` (labelled
samples) and ``accel_test``. Reference SQL for DuckDB sits beside the
queries whose result SQL can state; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.sensor import ALL_CHANNELS, DERIVED_CHANNELS, RAW_CHANNELS, derived_channel_columns
from quarry.operators import labels as L
from quarry.operators import series as S
from quarry.operators.spectral import fragment_spectrum as _spectrum
from quarry.operators.spectral import resample_fragments as _resample
from quarry.sources.feature_store import add_rows_by_key, latest, write_version
from quarry.session import read_table, scratch_path

# Distinct samples of both tables with a split column, as DuckDB SQL.
SAMPLES_SQL = """
SELECT DISTINCT 'train' AS split, sample_id, fragment_id, time_point,
       acc_x, acc_y, acc_z, acc_xg, acc_yg, acc_zg FROM accel_train
UNION ALL
SELECT DISTINCT 'test' AS split, sample_id, fragment_id, time_point,
       acc_x, acc_y, acc_z, acc_xg, acc_yg, acc_zg FROM accel_test
"""

TRAIN_SAMPLES_SQL = "SELECT DISTINCT * FROM accel_train"


def train_samples(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labelled samples of ``accel_train``."""
    cols = S.SAMPLE_COLUMNS + ["behavior_id"]
    return S.distinct_samples(read_table(spark, root, "accel_train", cols))


def all_samples(spark: SparkSession, root: str) -> DataFrame:
    """Distinct samples of both tables with ``split``."""
    return S.load_samples(spark, root)


DERIVED_CHANNELS_SQL = f"""
WITH s AS ({SAMPLES_SQL}),
d AS (SELECT *, acc_xg - acc_x AS g_x, acc_yg - acc_y AS g_y, acc_zg - acc_z AS g_z FROM s),
e AS (SELECT *, sqrt(g_x * g_x + g_y * g_y + g_z * g_z) AS g FROM d)
SELECT split, sample_id, fragment_id, time_point,
       sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z) AS acc,
       sqrt(acc_xg * acc_xg + acc_yg * acc_yg + acc_zg * acc_zg) AS accg,
       g_x, g_y, g_z, g,
       CASE WHEN g <> 0 THEN asin(g_z / g) END AS tilt_xy,
       CASE WHEN g <> 0 THEN asin(g_y / g) END AS tilt_xz,
       CASE WHEN g <> 0 THEN asin(g_x / g) END AS tilt_yz
FROM e
"""


def derived_channels(spark: SparkSession, root: str) -> DataFrame:
    """Per sample: norms with and without gravity, gravity components, their norm and tilt angles."""
    s = all_samples(spark, root)
    d = derived_channel_columns()
    return s.select("split", "sample_id", "fragment_id", "time_point", *[d[c].alias(c) for c in DERIVED_CHANNELS])


UNION_SPLITS_SQL = """
SELECT 'train' AS split, sample_id, fragment_id, behavior_id FROM accel_train
UNION ALL
SELECT 'test' AS split, sample_id, fragment_id, CAST(NULL AS INTEGER) AS behavior_id FROM accel_test
"""


def union_splits(spark: SparkSession, root: str) -> DataFrame:
    """Every row of both tables by column name, with a split column; repeats kept."""
    train = read_table(spark, root, "accel_train", ["sample_id", "fragment_id", "behavior_id"])
    test = read_table(spark, root, "accel_test", ["sample_id", "fragment_id"])
    return S.union_splits(train, test).select("split", "sample_id", "fragment_id", "behavior_id")


FIRST_DIFFERENCE_SQL = f"""
WITH s AS ({TRAIN_SAMPLES_SQL})
SELECT sample_id, fragment_id,
{", ".join(f"{c} - lag({c}) OVER w AS d_{c}" for c in RAW_CHANNELS)}
FROM s WINDOW w AS (PARTITION BY fragment_id ORDER BY time_point, sample_id)
"""


def first_difference(spark: SparkSession, root: str) -> DataFrame:
    """Per training fragment and raw channel, each value minus the previous one in time order."""
    return S.first_difference(train_samples(spark, root))


ROLLING_MEAN_SQL = f"""
WITH s AS ({TRAIN_SAMPLES_SQL}),
a AS (SELECT sample_id, fragment_id, time_point, sample_id AS sid,
             sqrt(acc_xg * acc_xg + acc_yg * acc_yg + acc_zg * acc_zg) AS accg FROM s)
SELECT sample_id, fragment_id,
       CASE WHEN count(accg) OVER w = 5 THEN avg(accg) OVER w END AS mean5
FROM a WINDOW w AS (PARTITION BY fragment_id ORDER BY time_point, sid ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""


def rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    """Trailing five-sample mean of the gravity-inclusive norm per training fragment."""
    return S.rolling_mean5(train_samples(spark, root)).select("sample_id", "fragment_id", "mean5")


def peak_count(spark: SparkSession, root: str) -> DataFrame:
    """Peaks of the smoothed norm at least three samples apart, per fragment of both tables."""
    return S.peak_count(all_samples(spark, root))


FRAGMENT_LABELS_SQL = f"""
WITH s AS ({TRAIN_SAMPLES_SQL})
SELECT fragment_id, CAST(min(behavior_id) AS INTEGER) AS behavior_id, count(DISTINCT sample_id) AS n_samples
FROM s GROUP BY fragment_id
"""


def fragment_labels(spark: SparkSession, root: str) -> DataFrame:
    """One label per training fragment: the minimum behaviour id; distinct sample count."""
    return L.fragment_labels(train_samples(spark, root))


CLASS_DISTRIBUTION_SQL = f"""
WITH f AS ({FRAGMENT_LABELS_SQL}), c AS (
  SELECT behavior_id, count(*) AS fragments FROM f WHERE behavior_id IS NOT NULL GROUP BY behavior_id)
SELECT behavior_id, fragments, fragments / sum(fragments) OVER () AS share FROM c
"""


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Labelled training fragments per class, with their share."""
    return L.class_distribution(L.fragment_labels(train_samples(spark, root)))


HEAD_PER_FRAGMENT_SQL = f"""
WITH s AS ({SAMPLES_SQL}), r AS (
  SELECT split, fragment_id, sample_id, time_point,
         row_number() OVER (PARTITION BY split, fragment_id ORDER BY time_point, sample_id) AS rn FROM s)
SELECT split, fragment_id, CAST(rn - 1 AS INTEGER) AS step, sample_id, time_point FROM r WHERE rn <= 60
"""


def head_per_fragment(spark: SparkSession, root: str, n: int = 60) -> DataFrame:
    """The first ``n`` samples of every fragment of both tables, with their 0-based step."""
    return S.head_per_fragment(all_samples(spark, root), n=n).select(
        "split", "fragment_id", "step", "sample_id", "time_point"
    )


def _stats_sql(keys: str, channels: list[str], source: str) -> str:
    """DuckDB aggregate of the feature statistics per key and channel, in wide form."""
    return f"""
src AS ({source}),
l0 AS (FROM src UNPIVOT INCLUDE NULLS (value FOR channel IN ({", ".join(channels)}))),
l AS (SELECT *, value - avg(value) OVER (PARTITION BY {keys}, channel) AS dev FROM l0),
a AS (
  SELECT {keys}, channel,
         min(value) AS min, max(value) AS max, avg(value) AS mean,
         quantile_cont(value, 0.5) AS median, stddev_samp(value) AS std,
         CASE WHEN count(value) < 3 THEN NULL
              WHEN max(value) - min(value) <= 1e-12 * greatest(abs(max(value)), abs(min(value))) THEN 0.0
              ELSE sqrt(count(value) * (count(value) - 1)) / (count(value) - 2)
                   * (sum(dev * dev * dev) / count(value)) / pow(sum(dev * dev) / count(value), 1.5) END AS skew,
         quantile_cont(value, 0.02) AS q02, quantile_cont(value, 0.05) AS q05, quantile_cont(value, 0.2) AS q20,
         quantile_cont(value, 0.8) AS q80, quantile_cont(value, 0.95) AS q95, quantile_cont(value, 0.98) AS q98,
         count(*) FILTER (WHERE abs(value) > 0.1) / count(*) AS power_rate
  FROM l GROUP BY {keys}, channel)"""


SENSOR_FEATURE_TABLE_SQL = f"""
WITH w AS ({DERIVED_CHANNELS_SQL.replace("SELECT split, sample_id, fragment_id, time_point,", "SELECT split, fragment_id, acc_x, acc_y, acc_z, acc_xg, acc_yg, acc_zg,")}),
{_stats_sql("split, fragment_id", ALL_CHANNELS, "SELECT * FROM w")}
SELECT split, fragment_id, channel, stat, CAST(value AS DOUBLE) AS value
FROM a UNPIVOT INCLUDE NULLS (value FOR stat IN ({", ".join(S.FEATURE_STATS)}))
"""


def sensor_features(spark: SparkSession, root: str) -> DataFrame:
    """Per-fragment statistics of raw and derived channels of both tables, long form."""
    return S.feature_table_long(all_samples(spark, root))


BASE_STATS = ["min", "max", "mean", "median", "std", "skew"]
ADDED_STATS = ["q02", "q05", "q20", "q80", "q95", "q98", "power_rate"]


def sensor_feature_table(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Build the long feature table in two versions and return the latest.

    Version 1 holds the base statistics; version 2 adds the quantile and
    power-rate statistics by key, computing and writing only those.
    """
    base = base or scratch_path(spark, "sensor-features")
    samples = all_samples(spark, root)
    write_version(S.feature_table_long(samples, stats=BASE_STATS), base)
    add_rows_by_key(spark, base, S.feature_table_long(samples, stats=ADDED_STATS), ["split", "fragment_id", "channel", "stat"])
    return latest(spark, base)


FRAGMENT_STATS_SQL = f"""
WITH {_stats_sql("split, fragment_id", RAW_CHANNELS, "SELECT split, fragment_id, " + ", ".join(RAW_CHANNELS) + f" FROM ({SAMPLES_SQL})")}
SELECT split, fragment_id, channel, min, max, mean, median, std, skew FROM a
"""


def fragment_stats(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, mean, median, sample deviation and corrected skew per fragment and raw channel."""
    return S.fragment_stats_wide(all_samples(spark, root))


FRAGMENT_SPREADS_SQL = f"""
WITH {_stats_sql("split, fragment_id", RAW_CHANNELS, "SELECT split, fragment_id, " + ", ".join(RAW_CHANNELS) + f" FROM ({SAMPLES_SQL})")},
b AS (
  SELECT split, fragment_id, channel, max - min AS max_min, max - mean AS max_mean, mean - min AS mean_min,
         max - median AS max_median, median - min AS median_min, q95 - q05 AS q95_q05,
         q98 - q02 AS q98_q02, q80 - q20 AS q80_q20 FROM a)
SELECT *, CASE WHEN count(CASE WHEN channel IN ('acc_xg', 'acc_yg', 'acc_zg') THEN max_min END)
                      OVER (PARTITION BY split, fragment_id) = 3
               THEN sum(CASE WHEN channel IN ('acc_xg', 'acc_yg', 'acc_zg') THEN max_min END)
                      OVER (PARTITION BY split, fragment_id) END AS move_range
FROM b
"""


def fragment_spreads(spark: SparkSession, root: str) -> DataFrame:
    """Range-type features per fragment and raw channel, with the summed gravity ranges."""
    return S.fragment_spreads(all_samples(spark, root))


SIGMA_OUTLIER_COUNT_SQL = f"""
WITH s AS ({TRAIN_SAMPLES_SQL}),
p AS (SELECT fragment_id, {", ".join(RAW_CHANNELS)} FROM s),
l AS (FROM p UNPIVOT INCLUDE NULLS (value FOR channel IN ({", ".join(RAW_CHANNELS)}))),
m AS (SELECT fragment_id, channel, avg(value) AS mu, stddev_samp(value) AS sd FROM l GROUP BY ALL)
SELECT l.fragment_id, l.channel,
       count(*) FILTER (WHERE sd > 0 AND (value > mu + 3 * sd OR value < mu - 3 * sd)) AS outliers
FROM l JOIN m USING (fragment_id, channel) GROUP BY l.fragment_id, l.channel
"""


def sigma_outlier_count(spark: SparkSession, root: str) -> DataFrame:
    """Samples beyond three sample deviations from the mean per training fragment and raw channel."""
    return S.sigma_outlier_count(train_samples(spark, root))


DESCRIBE_BY_CLASS_SQL = f"""
WITH s AS ({TRAIN_SAMPLES_SQL}),
p AS (SELECT behavior_id, {", ".join(RAW_CHANNELS)} FROM s WHERE behavior_id IS NOT NULL),
l AS (UNPIVOT p
      ON {", ".join(RAW_CHANNELS)} INTO NAME channel VALUE value)
SELECT behavior_id, channel, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM l GROUP BY behavior_id, channel
"""


def describe_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max per class and raw channel."""
    return S.describe_by_class(train_samples(spark, root))


def approx_fragment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles 2..98% per training fragment and raw channel from mergeable sketches."""
    return S.approx_fragment_quantiles(train_samples(spark, root))


def resample_fragments(spark: SparkSession, root: str) -> DataFrame:
    """Fourier resampling of each fragment's first 60 samples to exactly 60 steps, per raw channel."""
    head = S.head_per_fragment(all_samples(spark, root), n=60)
    return _resample(head, ["split", "fragment_id"], n_out=60)


def fragment_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """Amplitude over N and phase per frequency of each training fragment's raw channels."""
    return _spectrum(train_samples(spark, root), ["fragment_id"])


STRATIFIED_FOLDS_SQL = f"""
WITH f AS ({FRAGMENT_LABELS_SQL})
SELECT fragment_id, behavior_id,
       CAST((row_number() OVER (PARTITION BY behavior_id ORDER BY md5('0:' || fragment_id), fragment_id) - 1) % 5
            AS INTEGER) AS fold
FROM f WHERE behavior_id IS NOT NULL
"""


def stratified_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Seeded stratified fold of every labelled training fragment."""
    return L.stratified_folds(L.fragment_labels(train_samples(spark, root)), k=k, seed=seed)


HARD_VOTE_SQL = f"""
WITH s AS ({TRAIN_SAMPLES_SQL}),
c AS (SELECT fragment_id, behavior_id, count(*) AS c FROM s WHERE behavior_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY fragment_id ORDER BY c DESC, behavior_id) AS rn,
             sum(c) OVER (PARTITION BY fragment_id) AS votes FROM c)
SELECT fragment_id, CAST(behavior_id AS INTEGER) AS label, CAST(votes AS BIGINT) AS votes, c / votes AS agreement
FROM r WHERE rn = 1
"""


def _votes(spark: SparkSession, root: str) -> DataFrame:
    return L.hard_vote(train_samples(spark, root))


def hard_vote(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent label per fragment over its labelled samples as votes, ties to the lowest."""
    return _votes(spark, root)


def _truth_and_prediction(spark: SparkSession, root: str) -> DataFrame:
    s = train_samples(spark, root)
    truth = L.fragment_labels(s).where(F.col("behavior_id").isNotNull())
    pred = L.hard_vote(s)
    return truth.join(pred, "fragment_id").select(
        "fragment_id", F.col("label").alias("predicted"), F.col("behavior_id").alias("actual")
    )


_CODES_SQL = "['A_0','A_1','A_2','A_3','D_4','A_5','B_1','B_5','B_2','B_3','B_0','A_6','C_1','C_3','C_0','B_6','C_2','C_5','C_6']"

TRUTH_PRED_SQL = f"""
SELECT f.fragment_id, v.label AS predicted, f.behavior_id AS actual
FROM ({FRAGMENT_LABELS_SQL}) f JOIN ({HARD_VOTE_SQL}) v USING (fragment_id)
WHERE f.behavior_id IS NOT NULL
"""

PARTIAL_CREDIT_SCORE_SQL = f"""
WITH t AS ({TRUTH_PRED_SQL}),
c AS (SELECT {_CODES_SQL}[predicted + 1] AS p, {_CODES_SQL}[actual + 1] AS a FROM t)
SELECT count(*) AS fragments,
       avg(CASE WHEN p = a THEN 1.0 WHEN split_part(p, '_', 1) = split_part(a, '_', 1) THEN 1.0 / 7
                WHEN split_part(p, '_', 2) = split_part(a, '_', 2) THEN 1.0 / 3 ELSE 0.0 END)::DOUBLE AS score
FROM c
"""


def partial_credit_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean partial credit of the per-fragment majority label against the fragment label."""
    return L.partial_credit_score(_truth_and_prediction(spark, root))


CONFUSION_MATRIX_SQL = f"""
WITH t AS ({TRUTH_PRED_SQL}),
g AS (SELECT p.predicted, a.actual FROM range(19) p(predicted), range(19) a(actual)),
c AS (SELECT predicted, actual, count(*) AS n FROM t GROUP BY ALL)
SELECT CAST(g.predicted AS INTEGER) AS predicted, CAST(g.actual AS INTEGER) AS actual,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.predicted = c.predicted AND g.actual = c.actual
"""


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Fragments per predicted and true class over all 19 by 19 pairs."""
    return L.confusion_matrix(_truth_and_prediction(spark, root))


CONFUSED_PAIRS_SQL = f"""
WITH m AS ({CONFUSION_MATRIX_SQL}),
p AS (SELECT least(predicted, actual) AS class_a, greatest(predicted, actual) AS class_b, sum(count) AS errors
      FROM m WHERE predicted <> actual GROUP BY ALL HAVING sum(count) > 0)
SELECT class_a, class_b, CAST(errors AS BIGINT) AS errors,
       CAST(dense_rank() OVER (ORDER BY errors DESC) AS INTEGER) AS rank FROM p
"""


def confused_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Unordered class pairs ranked by mutual confusion."""
    return L.confused_pairs(L.confusion_matrix(_truth_and_prediction(spark, root)))


def _one_hot_votes(spark: SparkSession, root: str) -> DataFrame:
    s = train_samples(spark, root).where(F.col("behavior_id").isNotNull())
    return s.select("fragment_id", L.one_hot(F.col("behavior_id")).alias("probability"))


def soft_vote(spark: SparkSession, root: str) -> DataFrame:
    """Mean of per-sample indicator vectors per fragment and the class with the highest mean."""
    return L.soft_vote(_one_hot_votes(spark, root))


SOFT_VOTE_SQL = f"""
WITH s AS ({TRAIN_SAMPLES_SQL}),
c AS (SELECT fragment_id, behavior_id, count(*) AS c FROM s WHERE behavior_id IS NOT NULL GROUP BY ALL),
t AS (SELECT fragment_id, sum(c) AS n FROM c GROUP BY ALL),
g AS (SELECT t.fragment_id, k.k, coalesce(c.c, 0) / t.n AS p
      FROM t, range(19) k(k) LEFT JOIN c ON c.fragment_id = t.fragment_id AND c.behavior_id = k.k)
SELECT fragment_id, list(p ORDER BY k) AS probability,
       CAST(arg_max(k, p * 1000 - k / 1000.0) AS INTEGER) AS label
FROM g GROUP BY fragment_id
"""

ONE_HOT_LABELS_SQL = f"""
WITH f AS ({FRAGMENT_LABELS_SQL})
SELECT fragment_id, list_transform(range(19), lambda i: CASE WHEN i = behavior_id THEN 1.0 ELSE 0.0 END::DOUBLE) AS onehot
FROM f WHERE behavior_id IS NOT NULL
"""


def one_hot_labels(spark: SparkSession, root: str) -> DataFrame:
    """A 19-long indicator vector per labelled training fragment."""
    f = L.fragment_labels(train_samples(spark, root)).where(F.col("behavior_id").isNotNull())
    return f.select("fragment_id", L.one_hot(F.col("behavior_id")).alias("onehot"))


def align_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Fragment label, majority prediction and peak count joined on the fragment key."""
    s = train_samples(spark, root)
    labels = L.fragment_labels(s).select("fragment_id", "behavior_id")
    pred = L.hard_vote(s).select("fragment_id", F.col("label").alias("predicted"))
    peaks = S.peak_count(s.withColumn("split", F.lit("train"))).select("fragment_id", "peaks")
    return labels.join(pred, "fragment_id").join(peaks, "fragment_id").select(
        "fragment_id", "behavior_id", "predicted", "peaks"
    )


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, error rate and log-loss of per-fragment mean vote vectors, overall and per fold."""
    s = train_samples(spark, root)
    labels = L.fragment_labels(s)
    folds = L.stratified_folds(labels, k=5, seed=0).select("fragment_id", "fold")
    votes = L.soft_vote(_one_hot_votes(spark, root))
    scored = votes.join(labels.select("fragment_id", F.col("behavior_id").alias("truth")), "fragment_id").join(
        folds, "fragment_id"
    )
    return L.classification_metrics(scored)
