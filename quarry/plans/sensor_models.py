"""Activity-recognition models over fragment features: forests, folds, votes, neighbours, sequences."""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.sensor import N_CLASSES, RAW_CHANNELS
from quarry.learn import fragments as M
from quarry.learn.sequences import Filters, filter_features
from quarry.operators import labels as L
from quarry.operators import series as S
from quarry.operators.spectral import resample_fragments
from quarry.plans.sensor import all_samples, train_samples
from quarry.session import cut_lineage, scratch_path, write_report
from quarry.sources.feature_store import write_version

def feature_matrix(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Wide per-fragment features of both tables, computed once and checkpointed."""
    wide, names = M.wide_features(S.feature_table_long(all_samples(spark, root)))
    return cut_lineage(wide), names


def labelled_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 0) -> DataFrame:
    return L.stratified_folds(L.fragment_labels(train_samples(spark, root)), k=k, seed=seed)


def tree_classifiers(spark: SparkSession, root: str, family: str = "forest", seed: int = 0,
                     subsampling: float = 0.8, k: int = 5, report_dir: str | None = None) -> DataFrame:
    """Class probabilities and label of every test fragment from a forest (or per-class boosted trees).

    The out-of-fold accuracy of the same model over ``k`` folds, and the boosting rounds used per class, are
    written as JSON under ``report_dir``.
    """
    wide, names = feature_matrix(spark, root)
    folds = labelled_folds(spark, root, k, seed)
    data = cut_lineage(M.assemble(wide, names).select("split", "fragment_id", "features"))
    train = cut_lineage(data.where(F.col("split") == "train").join(folds, "fragment_id").withColumn("label", F.col("behavior_id").cast("double")))

    def right(fold: int) -> tuple[int, int]:
        """Held-out fragments of a fold, and how many of them get their label."""
        rest, held = train.where(F.col("fold") != fold), train.where(F.col("fold") == fold)
        _, scored = M.fit_predict(rest, held, family, seed, subsampling, fits=k + 1)
        hit = L.argmax_first(F.col("probability")) == F.col("behavior_id")
        return tuple(scored.agg(F.count("*"), F.count(F.when(hit, 1))).first())

    with ThreadPoolExecutor(k + 1) as pool:
        final = pool.submit(M.fit_predict, train, data.where(F.col("split") == "test"), family, seed, subsampling, fits=k + 1)
        counts = list(pool.map(right, range(k)))
        model, scored = final.result()
    n = sum(c[0] for c in counts)
    write_report(spark, os.path.join(report_dir or scratch_path(spark, "tree-classifier"), "out_of_fold"), {
        "fragments": n, "accuracy": sum(c[1] for c in counts) / n if n else None,
        "fold_accuracy": [c[1] / c[0] if c[0] else None for c in counts], "rounds": getattr(model, "rounds", None)})
    return scored.select("fragment_id", "probability", L.argmax_first(F.col("probability")).alias("label"))


def out_of_fold(spark: SparkSession, root: str, k: int = 5, seed: int = 0, report_dir: str | None = None) -> DataFrame:
    """Held-out predictions of each fold model for training fragments and every fold's test predictions.

    Per-fold accuracy and importances are written as JSON under ``report_dir``.
    """
    wide, names = feature_matrix(spark, root)
    preds, accs, imps = M.out_of_fold(wide, names, labelled_folds(spark, root, k, seed), k, "forest", seed)
    out = report_dir or scratch_path(spark, "out-of-fold")
    write_report(spark, os.path.join(out, "fold_accuracy"), {"fold_accuracy": accs})
    preds = cut_lineage(preds)
    if imps:
        spark.createDataFrame([(i["fold"], i["feature"], i["gain"], i["split"]) for i in imps],
                              "fold int, feature string, gain double, split int").write.mode("overwrite").parquet(
            os.path.join(out, "importances"))
    return preds.select("fold", "split", "fragment_id", "probability")


def sensor_activity_job(spark: SparkSession, root: str, out_dir: str | None = None, k: int = 5,
                        seed: int = 0) -> DataFrame:
    """Whole activity job: clean samples, build and save features, cross-validate a forest,
    vote the fold models and label every test fragment.

    Writes under ``out_dir``: the versioned feature table, ``report``
    (out-of-fold partial credit against always predicting the most frequent
    class, fold accuracies), the confusion matrix and the submission CSV.
    """
    out = out_dir or scratch_path(spark, "activity-job")
    samples = all_samples(spark, root)
    feature_path = write_version(S.feature_table_long(samples), os.path.join(out, "features"))
    wide, names = M.wide_features(spark.read.parquet(feature_path))
    folds = labelled_folds(spark, root, k, seed)
    preds, accs, _ = M.out_of_fold(wide, names, folds, k, "forest", seed)
    preds = cut_lineage(preds.withColumn("label", L.argmax_first(F.col("probability"))))

    oof = preds.where(F.col("split") == "train").join(folds, "fragment_id").select(
        "fragment_id", F.col("label").alias("predicted"), F.col("behavior_id").alias("actual"))
    score = L.partial_credit_score(oof).first()
    top = folds.groupBy("behavior_id").count().orderBy(F.desc("count"), "behavior_id").first()["behavior_id"]
    base = L.partial_credit_score(oof.withColumn("predicted", F.lit(top))).first()
    write_report(spark, os.path.join(out, "report"), {
        "oof_fragments": score["fragments"], "oof_partial_credit": score["score"],
        "majority_class": top, "majority_partial_credit": base["score"], "fold_accuracy": accs})
    L.confusion_matrix(oof).write.mode("overwrite").option("header", True).csv(os.path.join(out, "confusion"))

    test_votes = preds.where(F.col("split") == "test").select("fragment_id", F.col("label").alias("behavior_id"))
    voted = L.hard_vote(test_votes).select("fragment_id", F.col("label").alias("behavior_id"))
    test_ids = samples.where(F.col("split") == "test").select("fragment_id").distinct()
    result = test_ids.join(voted, "fragment_id", "left").select(
        "fragment_id", F.coalesce("behavior_id", F.lit(top)).cast("int").alias("behavior_id"))
    sub = os.path.join(out, "submission")
    result.orderBy("fragment_id").write.mode("overwrite").option("header", True).csv(sub)
    return spark.read.schema("fragment_id bigint, behavior_id int").option("header", True).csv(sub)


def knn_predict(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Majority label of the k nearest labelled training fragments for each test fragment."""
    feats, names = M.fragment_moments(all_samples(spark, root), RAW_CHANNELS)
    labels = L.fragment_labels(train_samples(spark, root)).where(F.col("behavior_id").isNotNull())
    train = feats.where(F.col("split") == "train").join(labels.select("fragment_id", "behavior_id"), "fragment_id")
    test = feats.where(F.col("split") == "test")
    return M.knn_vote(train, test, names, k).select("fragment_id", "label", "nearest")


def rank_importance(spark: SparkSession, root: str, k: int = 5, seed: int = 0) -> DataFrame:
    """Gain and split importance per feature summed over the fold models, with their ranks."""
    wide, names = feature_matrix(spark, root)
    _, _, imps = M.out_of_fold(wide, names, labelled_folds(spark, root, k, seed), k, "forest", seed)
    df = spark.createDataFrame([(i["fold"], i["feature"], i["gain"], i["split"]) for i in imps],
                               "fold int, feature string, gain double, split int")
    return rank_totals(df)


def rank_totals(importances: DataFrame) -> DataFrame:
    from pyspark.sql import Window

    tot = importances.groupBy("feature").agg(F.sum("gain").alias("gain"), F.sum("split").alias("split"))
    # One row per feature: a few hundred rows, so a global ranking window is bounded.
    return tot.select(
        "feature", "gain", F.col("split").cast("long").alias("split"),
        F.row_number().over(Window.orderBy(F.desc("gain"), "feature")).alias("gain_rank"),
        F.row_number().over(Window.orderBy(F.desc("split"), "feature")).alias("split_rank"))


def feature_set_ops(spark: SparkSession, root: str, n: int = 30, in_use: Sequence[str] | None = None) -> DataFrame:
    """Top-n features by gain and by split count against the feature set in use.

    ``in_use`` names features as ``channel__statistic``; by default it is the set
    that the nearest-neighbour model works with.
    """
    names = in_use if in_use is not None else [f"{c}__{s}" for c in RAW_CHANNELS for s in ("mean", "std")]
    ranked = rank_importance(spark, root)
    by_gain = ranked.where(F.col("gain_rank") <= n).select("feature")
    by_split = ranked.where(F.col("split_rank") <= n).select("feature")
    in_use = spark.createDataFrame([(f,) for f in names], "feature string")
    top = by_gain.union(by_split).distinct()
    parts = [
        ("top_union", top),
        ("gain_and_split", by_gain.intersect(by_split)),
        ("top_and_in_use", top.intersect(in_use)),
        ("top_not_in_use", top.subtract(in_use)),
        ("in_use_not_top", in_use.subtract(top)),
    ]
    out = None
    for name, df in parts:
        d = df.select(F.lit(name).alias("set"), "feature")
        out = d if out is None else out.unionByName(d)
    return out


def sequence_classifier(spark: SparkSession, root: str, seed: int = 0, report_dir: str | None = None) -> DataFrame:
    """Class probabilities of test fragments from their resampled 60-step raw series.

    A multilayer perceptron over the responses of short filters that move along the series. Accuracy and mean negative
    log-likelihood on a hashed fifth of the labelled fragments are reported; the final fit uses all of them.
    """
    steps = 60
    head = S.head_per_fragment(all_samples(spark, root), n=steps)
    series = cut_lineage(resample_fragments(head, ["split", "fragment_id"], steps).groupBy("split", "fragment_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("channel", "step", "value"))), lambda x: x["value"]).alias("x")))
    scale = series.select(F.posexplode("x").alias("at", "v")).groupBy(F.expr(f"at div {steps}").alias("c")).agg(
        F.avg("v"), F.stddev_pop("v")).orderBy("c").collect()
    filters = Filters(len(RAW_CHANNELS), steps, seed=seed)
    data = cut_lineage(series.select("split", "fragment_id", array_to_vector(filter_features(
        series, "x", filters, [r[1] for r in scale], [r[2] for r in scale])).alias("responses")))
    labels = L.fragment_labels(train_samples(spark, root)).where(F.col("behavior_id").isNotNull())
    lab = data.where(F.col("split") == "train").join(labels, "fragment_id").withColumn("label", F.col("behavior_id").cast("double"))
    is_val = F.abs(F.hash("fragment_id", F.lit(seed))) % 5 == 0
    network = Pipeline(stages=[
        StandardScaler(inputCol="responses", outputCol="features", withMean=True),
        MultilayerPerceptronClassifier(layers=[2 * filters.count, 64, N_CLASSES], maxIter=100, seed=seed)])
    val = network.fit(lab.where(~is_val)).transform(lab.where(is_val)).withColumn("probability", M.padded_probability())
    m = L.classification_metrics(val.withColumn("truth", F.col("behavior_id")).withColumn(
        "label", L.argmax_first(F.col("probability"))), fold=None).first()
    out = report_dir or scratch_path(spark, "sequence-model")
    write_report(spark, os.path.join(out, "validation"), {"n": m["n"], "accuracy": m["accuracy"], "nll": m["nll"]})
    test = network.fit(lab).transform(data.where(F.col("split") == "test")).withColumn("probability", M.padded_probability())
    return test.select("fragment_id", "probability", L.argmax_first(F.col("probability")).alias("label"))
