"""Regression workload over ``regression_rows`` and run logs over ``run_metrics``.

``regression_rows`` has ``row_id``, ``split`` (train/test), features
``V0``..``V19`` and ``target`` (null for test rows).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import labels as L
from quarry.operators import regression as R
from quarry.operators.runs import early_stop_report
from quarry.session import read_table, scratch_path, write_report

FEATURES = [f"V{i}" for i in range(20)]
TARGET = "target"
ALPHAS = [0.01, 0.1, 1.0, 10.0, 100.0]


def rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "regression_rows", ["row_id", "split", *FEATURES, TARGET])


def training(spark: SparkSession, root: str) -> DataFrame:
    """Training rows with a target (features may be null)."""
    return rows(spark, root).where((F.col("split") == "train") & F.col(TARGET).isNotNull())


NARROW_TYPES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max,
  CASE WHEN count({c}) = 0 THEN '{'bigint' if c == 'row_id' else 'double'}'
       WHEN count(*) FILTER (WHERE {c} <> floor({c})) = 0 THEN
         CASE WHEN min({c}) > -128 AND max({c}) < 127 THEN 'tinyint'
              WHEN min({c}) > -32768 AND max({c}) < 32767 THEN 'smallint'
              WHEN min({c}) > -2147483648 AND max({c}) < 2147483647 THEN 'int' ELSE 'bigint' END
       ELSE 'double' END AS narrow_type
FROM regression_rows""" for c in ["row_id", *FEATURES, TARGET])


def narrow_types(spark: SparkSession, root: str) -> DataFrame:
    """Smallest integer or float type strictly containing each numeric column's values."""
    return R.narrow_types(rows(spark, root), ["row_id", *FEATURES, TARGET])


STANDARDIZE_SQL = "\nUNION ALL\n".join(
    f"""SELECT row_id, '{c}' AS "column",
  CASE WHEN {c} IS NULL THEN NULL WHEN s.sd = 0 THEN 0.0 ELSE ({c} - s.mu) / s.sd END AS z
FROM regression_rows, (SELECT avg({c}) AS mu, stddev_pop({c}) AS sd FROM regression_rows WHERE split = 'train') s"""
    for c in FEATURES)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of every feature with population mean and deviation fitted on training rows."""
    return R.standardize(rows(spark, root), FEATURES, F.col("split") == "train")


HISTOGRAM_TABLE_SQL = f"""
WITH v AS (FROM regression_rows SELECT {", ".join(FEATURES + [TARGET])}),
l AS (FROM v UNPIVOT (v FOR "column" IN ({", ".join(FEATURES + [TARGET])}))),
b AS (SELECT "column", min(v) AS lo, max(v) AS hi FROM l GROUP BY ALL),
c AS (SELECT l."column", CAST(CASE WHEN (hi - lo) / 50 > 0 THEN least(floor((v - lo) / ((hi - lo) / 50)) + 1, 50)
                               ELSE 1 END AS INTEGER) AS bin, count(*) AS n
      FROM l JOIN b USING ("column") GROUP BY ALL),
g AS (SELECT "column", lo, hi, CAST(unnest(range(1, 51)) AS INTEGER) AS bin FROM b)
SELECT g."column", g.bin, lo + (g.bin - 1) * ((hi - lo) / 50) AS lo, lo + g.bin * ((hi - lo) / 50) AS hi,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g."column" = c."column" AND g.bin = c.bin
"""


def histogram_table(spark: SparkSession, root: str) -> DataFrame:
    """Counts in 50 equal-width bins per column, all bins listed."""
    return R.histogram(rows(spark, root), [*FEATURES, TARGET], 50)


DENSITY_COMPARE_SQL = f"""
WITH v AS (FROM regression_rows SELECT split, {", ".join(FEATURES)}),
l AS (FROM v UNPIVOT (v FOR "column" IN ({", ".join(FEATURES)}))),
b AS (SELECT "column", min(v) AS lo, max(v) AS hi FROM l GROUP BY ALL),
g AS (SELECT "column", p AS point, lo + p * (hi - lo) / 99 AS x FROM b, range(100) t(p)),
h AS (SELECT "column", split, stddev_samp(v) * pow(count(*), -0.2) AS h FROM l GROUP BY ALL),
d AS (SELECT g."column", g.point, l.split, avg(exp(-0.5 * pow((g.x - l.v) / h.h, 2))) AS k, any_value(h.h) AS h
      FROM l JOIN h USING ("column", split) JOIN g USING ("column") WHERE h.h > 0 GROUP BY ALL)
SELECT g."column", CAST(g.point AS INTEGER) AS point, g.x, h.split, d.k / (d.h * sqrt(2 * pi())) AS density
FROM g JOIN h USING ("column") LEFT JOIN d ON d."column" = g."column" AND d.point = g.point AND d.split = h.split
"""


def density_compare(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of every feature for training and test rows on a shared grid."""
    return R.density_compare(rows(spark, root), FEATURES, "split", 100)


def _pairs_sql() -> str:
    cols = [*FEATURES, TARGET]
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            parts.append(f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
  count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
  CASE WHEN stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
       THEN corr({a}, {b}) END AS corr
FROM regression_rows""")
    return "\nUNION ALL\n".join(parts)


PAIRWISE_PROFILE_SQL = _pairs_sql()


def pairwise_profile(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation and pair count of every pair of numeric columns."""
    return R.pairwise_correlation(rows(spark, root), [*FEATURES, TARGET])


def linear_regressors(spark: SparkSession, root: str, models=("ols", "ridge"), alpha: float = 1.0) -> DataFrame:
    """Coefficients of least squares and ridge (and lasso / elastic net when asked) per feature."""
    train = R.complete_rows(training(spark, root), FEATURES, TARGET)
    out = []
    for model in models:
        if model in ("ols", "ridge"):
            m = R.fit_ridge(train, FEATURES, TARGET, 0.0 if model == "ols" else alpha)
            coefs = list(zip(FEATURES, m.coef.tolist())) + [("intercept", m.intercept)]
        else:
            from quarry.learn.linear import fit_sparse_linear

            coefs = fit_sparse_linear(train, FEATURES, TARGET, model, alpha)
        out += [(model, f, float(c)) for f, c in coefs]
    return spark.createDataFrame(out, "model string, feature string, coef double")


def ridge_scored(spark: SparkSession, root: str, alpha: float = 1.0) -> DataFrame:
    train = R.complete_rows(training(spark, root), FEATURES, TARGET)
    model = R.fit_ridge(train, FEATURES, TARGET, alpha)
    return R.residuals(train, model, TARGET)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE, R² and residual moments of ridge (alpha 1) on its training rows."""
    return R.regression_metrics(ridge_scored(spark, root), TARGET)


def residual_outliers(spark: SparkSession, root: str, sigma: float = 3.0) -> DataFrame:
    """Training rows whose ridge residual is more than ``sigma`` deviations from the mean residual."""
    return R.residual_outliers(ridge_scored(spark, root), TARGET, sigma)


REPEATED_FOLDS_SQL = """
WITH r AS (SELECT row_id FROM regression_rows WHERE split = 'train' AND target IS NOT NULL),
j AS (SELECT CAST(k AS INTEGER) AS "repeat", row_id FROM r, range(5) t(k))
SELECT "repeat", row_id,
       CAST((row_number() OVER (PARTITION BY "repeat" ORDER BY md5('0:' || "repeat" || ':' || row_id), row_id) - 1) % 5
            AS INTEGER) AS fold
FROM j
"""


def repeated_folds(spark: SparkSession, root: str, k: int = 5, repeats: int = 5, seed: int = 0) -> DataFrame:
    """Five reproducible unstratified 5-fold splits of the training rows."""
    return L.repeated_folds(training(spark, root), k=k, repeats=repeats, seed=seed)


def grid_search(spark: SparkSession, root: str, alphas=ALPHAS, model_dir: str | None = None) -> DataFrame:
    """Ridge over a grid of alphas, cross-validated on 5 × 5 folds; the best is refitted and saved."""
    train = training(spark, root)
    folds = L.repeated_folds(train, 5, 5, 0)
    res = R.grid_search(train, folds, FEATURES, TARGET, alphas)
    best = min(res, key=lambda r: (r["mean_mse"], r["alpha"]))
    model = R.fit_ridge(R.complete_rows(train, FEATURES, TARGET), FEATURES, TARGET, best["alpha"])
    out = model_dir or scratch_path(spark, "ridge-best")
    save_linear_model(spark, model, out, {"alpha": best["alpha"], "cv": res})
    return spark.createDataFrame(
        [(r["alpha"], r["mean_mse"], r["std_mse"], r["alpha"] == best["alpha"]) for r in res],
        "alpha double, mean_mse double, std_mse double, best boolean")


def save_linear_model(spark: SparkSession, model: R.LinearModel, path: str, extra: dict | None = None) -> None:
    """Save coefficients as a small JSON document in the folder ``<path>/model``."""
    doc = {"features": model.features, "coef": model.coef.tolist(), "intercept": model.intercept, **(extra or {})}
    write_report(spark, os.path.join(path, "model"), doc)


def regression_ridge_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Narrow types, fit ridge on training rows, report CV error and outliers, predict test rows.

    Writes ``types``, ``cv``, ``outliers`` and ``predictions`` under
    ``out_dir`` and returns the predictions (null where a feature is null).
    """
    out = out_dir or scratch_path(spark, "ridge-job")
    data = rows(spark, root)
    types = R.narrow_types(data, ["row_id", *FEATURES, TARGET])
    types.write.mode("overwrite").json(os.path.join(out, "types"))
    R.apply_types(data, types).write.mode("overwrite").parquet(os.path.join(out, "narrowed"))
    train = training(spark, root)
    folds = L.repeated_folds(train, 5, 1, 0)
    cv = R.grid_search(train, folds, FEATURES, TARGET, [1.0])[0]
    spark.createDataFrame([(cv["mean_mse"], cv["mean_mse"] ** 0.5, cv["fits"])],
                          "cv_mse double, cv_rmse double, folds int").write.mode("overwrite").json(os.path.join(out, "cv"))
    complete = R.complete_rows(train, FEATURES, TARGET)
    model = R.fit_ridge(complete, FEATURES, TARGET, 1.0)
    R.residual_outliers(R.residuals(complete, model, TARGET), TARGET, 3.0).write.mode("overwrite").parquet(
        os.path.join(out, "outliers"))
    preds = data.where(F.col("split") == "test").select("row_id", model.prediction().alias("prediction"))
    preds.write.mode("overwrite").parquet(os.path.join(out, "predictions"))
    return spark.read.parquet(os.path.join(out, "predictions"))


RUN_EARLY_STOP_REPORT_SQL = """
WITH m AS (SELECT DISTINCT run_id, metric, epoch, value FROM run_metrics
           WHERE metric IN ('val_acc', 'val_lf_acc') AND value IS NOT NULL),
a AS (SELECT *, greatest(0, coalesce(max(value) OVER (PARTITION BY run_id, metric ORDER BY epoch
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS prev_best,
             greatest(0, max(value) OVER (PARTITION BY run_id, metric ORDER BY epoch
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS best FROM m),
b AS (SELECT *, max(CASE WHEN value > prev_best THEN epoch END) OVER (PARTITION BY run_id, metric ORDER BY epoch
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_epoch FROM a),
c AS (SELECT *, epoch - best_epoch AS since_best FROM b)
SELECT run_id, metric, epoch, value, best, CAST(best_epoch AS INTEGER) AS best_epoch,
       CAST(since_best AS INTEGER) AS since_best,
       coalesce(bool_or(since_best >= 10) OVER (PARTITION BY run_id, metric ORDER BY epoch
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), false) AS stopped
FROM c
"""


def run_early_stop_report(spark: SparkSession, root: str, patience: int = 10) -> DataFrame:
    """Running best accuracy per run and metric, its epoch, and where patience would stop."""
    m = read_table(spark, root, "run_metrics", ["run_id", "epoch", "metric", "value"])
    m = m.where(F.col("metric").isin("val_acc", "val_lf_acc") & F.col("value").isNotNull()).dropDuplicates(
        ["run_id", "epoch", "metric"])
    return early_stop_report(m, patience)


def tree_regressors(spark: SparkSession, root: str, family: str = "forest", seed: int = 0,
                    report_dir: str | None = None) -> DataFrame:
    """Random-forest (or boosted) regression with imputed features; predictions for every test row.

    Reports the MSE on a hashed 20% hold-out of the training rows, next to the
    target's variance, as JSON under ``report_dir``.
    """
    from quarry.learn.linear import tree_regressor

    data = rows(spark, root)
    train = training(spark, root)
    hold = F.abs(F.hash("row_id", F.lit(seed))) % 5 == 0
    pipe = tree_regressor(FEATURES, TARGET, family, seed)
    m = pipe.fit(train.where(~hold))
    ev = m.transform(train.where(hold)).agg(F.avg(F.pow(F.col("prediction") - F.col(TARGET), 2)).alias("mse"),
                                            F.var_pop(TARGET).alias("var")).first()
    out = report_dir or scratch_path(spark, "tree-regressor")
    write_report(spark, os.path.join(out, "holdout"), {"holdout_mse": ev["mse"], "target_variance": ev["var"]})
    full = pipe.fit(train)
    return full.transform(data.where(F.col("split") == "test")).select("row_id", "prediction").where(
        F.col("prediction").isNotNull())


def weighted_logistic(spark: SparkSession, root: str, pos_weight: float = 5.0, report_dir: str | None = None) -> DataFrame:
    """Probability of a positive target per test row from a logistic model with positives weighted.

    The label is ``target > 0`` on training rows with all features present.
    Training log-loss with and without the weights is written as JSON.
    """
    from quarry.learn.linear import positive_probability, weighted_logistic as fit

    data = rows(spark, root)
    train = R.complete_rows(training(spark, root), FEATURES, TARGET).withColumn(
        "_y", (F.col(TARGET) > 0).cast("double"))
    model = fit(train, FEATURES, "_y", pos_weight)
    tr = positive_probability(model.transform(train))
    p = F.least(F.greatest(F.col("p"), F.lit(1e-15)), F.lit(1 - 1e-15))
    ll = -(F.col("_y") * F.log(p) + (1 - F.col("_y")) * F.log(1 - p))
    w = F.when(F.col("_y") == 1, F.lit(pos_weight)).otherwise(F.lit(1.0))
    st = tr.agg(F.avg(ll).alias("plain"), (F.sum(ll * w) / F.sum(w)).alias("weighted"), F.avg("p").alias("mean_p")).first()
    out = report_dir or scratch_path(spark, "weighted-logistic")
    write_report(spark, os.path.join(out, "train_logloss"), {
        "logloss": st["plain"], "weighted_logloss": st["weighted"], "mean_p": st["mean_p"], "pos_weight": pos_weight})
    test = R.complete_rows(data.where(F.col("split") == "test").withColumn("_t", F.lit(0.0)), FEATURES, "_t")
    return positive_probability(model.transform(test)).select("row_id", "p")


def pairwise_bins(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """2-D bin counts of every column pair (10 equal-width bins per column) for scatter matrices."""
    return R.pairwise_bins(rows(spark, root), [*FEATURES, TARGET], bins)
