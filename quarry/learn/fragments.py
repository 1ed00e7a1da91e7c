"""Fragment classifiers: features, cross-validated forests, votes and nearest neighbours.

Models are MLlib estimators fitted on distributed feature tables; nothing
collects training rows to the driver. The feature table is persisted once
and reused by every fold.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.sensor import N_CLASSES
from quarry.operators.labels import argmax_first
from quarry.session import cut_lineage


def wide_features(long_features: DataFrame, keys: Sequence[str] = ("split", "fragment_id")) -> tuple[DataFrame, list[str]]:
    """Pivot the long feature table to one column per ``<channel>__<stat>``; missing values become 0.

    The pivot values are read from the table (a few hundred names), so the
    plan has one aggregation and no per-feature loop.
    """
    keys = list(keys)
    named = long_features.select(*keys, F.concat_ws("__", "channel", "stat").alias("_f"), "value")
    names = sorted(r["_f"] for r in named.select("_f").distinct().collect())
    wide = named.groupBy(*keys).pivot("_f", names).agg(F.first("value"))
    return wide.fillna(0.0, subset=names), names


def assemble(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(names), outputCol="features", handleInvalid="keep").transform(df)


def padded_probability(col: str = "probability", n_classes: int = N_CLASSES):
    """Model probabilities as an ``n_classes``-long array (classes absent from training get 0)."""
    arr = vector_to_array(F.col(col))
    return F.slice(F.concat(arr, F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), F.lit(n_classes) - F.size(arr)))),
                   1, n_classes)


def forest(seed: int = 0, num_trees: int = 60, subsampling: float = 0.8, max_depth: int = 8):
    return RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees, seed=seed,
                                  subsamplingRate=subsampling, maxDepth=max_depth, featureSubsetStrategy="sqrt")


class BoostedClasses:
    """One binary gradient-boosted model per class, their positive probabilities scaled to sum to 1."""

    def __init__(self, models: dict[int, Model]):
        self.models = models
        self.rounds = {c: m.getNumTrees for c, m in models.items()}

    def transform(self, rows: DataFrame) -> DataFrame:
        for c, m in self.models.items():
            rows = m.transform(rows).withColumn(f"_p{c}", vector_to_array("probability")[1]).drop("probability", "rawPrediction", "prediction")
        total = sum((F.col(f"_p{c}") for c in self.models), F.lit(0.0))
        share = F.array(*(F.col(f"_p{c}") / total if c in self.models else F.lit(0.0) for c in range(max(self.models, default=0) + 1)))
        return rows.withColumn("probability", array_to_vector(share)).drop(*(f"_p{c}" for c in self.models))


def fit_boosted(train: DataFrame, seed: int = 0, subsampling: float = 0.8, max_rounds: int = 60, max_depth: int = 4,
                least_gain: float = 0.01) -> BoostedClasses:
    """Boosted trees for each class of ``train`` (fragment_id, label, features), since MLlib's are binary.

    Boosting stops once a further round doesn't lower the loss of a hashed eighth of the fragments
    by ``least_gain`` of it, or after ``max_rounds``.
    """
    train = train.withColumn("_held", F.pmod(F.xxhash64("fragment_id", F.lit(seed)), F.lit(8)) == 0)
    # A class needs rows to learn from; one that only the held-out fragments have can't be fitted.
    classes = sorted(r[0] for r in train.where(~F.col("_held")).select(F.col("label").cast("int")).distinct().collect())

    def fit(c: int) -> Model:
        gbt = GBTClassifier(labelCol="_y", featuresCol="features", maxIter=max_rounds, seed=seed, subsamplingRate=subsampling,
                            maxDepth=max_depth, validationIndicatorCol="_held", validationTol=least_gain)
        return gbt.fit(train.withColumn("_y", (F.col("label") == c).cast("double")))

    with ThreadPoolExecutor(max_workers=8) as pool:  # independent fits, submitted together
        return BoostedClasses(dict(zip(classes, pool.map(fit, classes), strict=True)))


def one_part_per_core(rows: DataFrame, fits: int = 1) -> DataFrame:
    """``rows`` in no more partitions than the cluster has cores for each of ``fits`` models that are fitted at once.

    For every level of the trees each partition sends its own counts of bins and classes, so
    what moves grows with the number of partitions rather than of rows.
    """
    return rows.coalesce(max(1, rows.sparkSession.sparkContext.defaultParallelism // fits))


def fit_predict(train: DataFrame, score: DataFrame, family: str = "forest", seed: int = 0,
                subsampling: float = 0.8, n_classes: int = N_CLASSES, fits: int = 1):
    """Fit on ``train`` (fragment_id, label, features) and return (model, ``score`` with a ``probability`` array).

    ``forest`` is one multiclass random forest, ``boosted`` is :func:`fit_boosted`. ``fits`` is the number of calls that run at once.
    """
    train = one_part_per_core(train, fits)
    model = forest(seed, subsampling=subsampling).fit(train) if family == "forest" else fit_boosted(train, seed, subsampling)
    return model, model.transform(score).withColumn("probability", padded_probability("probability", n_classes))


def split_counts(model, names: Sequence[str]) -> dict[str, int]:
    """Number of tree nodes splitting on each feature, read from the model description."""
    counts = {n: 0 for n in names}
    for m in re.finditer(r"feature (\d+) ", model.toDebugString):
        counts[names[int(m.group(1))]] += 1
    return counts


def out_of_fold(features: DataFrame, names: Sequence[str], folds: DataFrame, k: int = 5, family: str = "forest",
                seed: int = 0) -> tuple[DataFrame, list[dict], list[dict]]:
    """Per fold: fit on the other folds, predict the held-out fragments and every test fragment.

    ``features`` has ``split, fragment_id`` and the feature columns; ``folds``
    has ``fragment_id, behavior_id, fold``. Returns the predictions
    ``(fold, split, fragment_id, probability)``, per-fold accuracy and per-fold
    importances (gain and split count per feature).
    """
    data = assemble(features, names).select("split", "fragment_id", "features")
    data = cut_lineage(data)
    train = cut_lineage(data.where(F.col("split") == "train").join(folds, "fragment_id").withColumn(
        "label", F.col("behavior_id").cast("double")))
    test = data.where(F.col("split") == "test")
    preds, accs, imps = [], [], []

    def fit_fold(f: int):
        return fit_predict(train.where(F.col("fold") != f), train.where(F.col("fold") == f), family, seed, fits=k)

    # Fold fits are independent Spark jobs; submitting them together keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=k) as pool:
        fitted = list(pool.map(fit_fold, range(k)))
    for f in range(k):
        model, held_p = fitted[f]
        test_p = model.transform(test).withColumn("probability", padded_probability())
        hp = held_p.select(F.lit(f).alias("fold"), F.lit("train").alias("split"), "fragment_id", "probability",
                           "behavior_id")
        acc = hp.agg(F.avg((argmax_first(F.col("probability")) == F.col("behavior_id")).cast("double"))).first()[0]
        accs.append({"fold": f, "accuracy": acc})
        if family == "forest":
            gains = model.featureImportances.toArray().tolist()
            splits = split_counts(model, names)
            imps += [{"fold": f, "feature": n, "gain": float(g), "split": int(splits[n])} for n, g in zip(names, gains)]
        preds.append(hp.drop("behavior_id"))
        preds.append(test_p.select(F.lit(f).alias("fold"), F.lit("test").alias("split"), "fragment_id", "probability"))
    out = preds[0]
    for p in preds[1:]:
        out = out.unionByName(p)
    return out, accs, imps


def fragment_moments(samples: DataFrame, channels: Sequence[str], keys: Sequence[str] = ("split", "fragment_id")):
    """Mean and sample deviation of each channel per fragment; fragments with any null feature dropped."""
    aggs = [x for c in channels for x in (F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std"))]
    feats = samples.groupBy(*keys).agg(*aggs)
    names = [f"{c}_{s}" for c in channels for s in ("mean", "std")]
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return feats.where(cond), names


def knn_vote(train: DataFrame, test: DataFrame, names: Sequence[str], k: int = 5, key: str = "fragment_id",
             label: str = "behavior_id", projections: int = 3, seed: int = 7, max_candidates: int = 4096,
             finer_levels: int = 8) -> DataFrame:
    """Exact k-nearest-neighbour vote as a distributed join, without pairing every test row with every train row.

    Points are mapped to a grid of ``projections`` random unit directions with
    cell size ``r``. Any train point within distance ``r`` of a test point lies
    in one of the 3^m cells around it, so joining on those cells and keeping
    true distances ``<= r`` finds every neighbour within ``r``. Test points
    with at least ``k`` such neighbours are finished (their k nearest are
    exact); the rest go to the next round with their ``r`` doubled.

    ``r`` starts from the average density, halved for each test point (up to
    ``finer_levels`` times) while the train points in its 3^m cells exceed
    ``max_candidates``, so a point inside a dense cluster starts on a finer
    grid and meets fewer candidates; train counts per cell are aggregated
    first. Distance ties go to the lower train id; the vote takes the most
    frequent label, ties to the lowest.
    """
    import itertools

    import numpy as np

    rng = np.random.default_rng(seed)
    d = len(names)
    dirs = rng.normal(size=(projections, d))
    dirs /= np.linalg.norm(dirs, axis=1, keepdims=True)

    def proj(i: int):
        e = F.lit(0.0)
        for j, n in enumerate(names):
            e = e + F.col(n) * float(dirs[i, j])
        return e

    vec = F.array(*[F.col(n).cast("double") for n in names])
    pcols = [f"_p{i}" for i in range(projections)]
    ccols = [f"_c{i}" for i in range(projections)]
    tr = train.select(F.col(key).alias("_tid"), F.col(label).alias("_lab"), vec.alias("_x"),
                      *[proj(i).alias(f"_p{i}") for i in range(projections)])
    te = test.select(key, vec.alias("_q"), *[proj(i).alias(f"_p{i}") for i in range(projections)])
    # Identical vectors are equally far from any test point and ties go to the lower id, so only the k lowest
    # ids of each can be chosen; keeping those bounds the pairs a cluster of copies adds to a cell. The
    # filtered row number is planned as a group limit, applied per task before the shuffle.
    tr = tr.withColumn("_copy", F.row_number().over(Window.partitionBy("_x").orderBy("_tid"))).where(
        F.col("_copy") <= k).drop("_copy")
    tr = cut_lineage(tr)
    n_train = tr.count()
    if n_train == 0:
        return test.sparkSession.createDataFrame([], f"{key} bigint, label int, nearest double")
    stats = tr.agg(*[x for i in range(projections) for x in (F.min(f"_p{i}"), F.max(f"_p{i}"))]).first()
    # No test row is further from a train row than the diagonal of the box that holds both tables.
    sides = train.select(*names).union(test.select(*names)).agg(*[(F.max(n) - F.min(n)).cast("double") for n in names]).first()
    spans = [max(stats[2 * i + 1] - stats[2 * i], 1e-9) for i in range(projections)]
    r0 = max(min(spans) / max(1.0, (n_train / k) ** (1.0 / projections)), 1e-9)
    diameter = float(np.sqrt(sum((s or 0.0) ** 2 for s in sides))) * (1 + 1e-9) + 1e-9
    offsets = list(itertools.product([-1, 0, 1], repeat=projections))
    dist = F.sqrt(F.aggregate(F.zip_with("_x", "_q", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                              lambda acc, v: acc + v))
    # Level l means cell size r0 / 2^l; levels only decrease (the radius doubles) from a point's start.
    radius = F.lit(r0) * F.pow(F.lit(2.0), -F.col("_lv").cast("double"))
    own_cells = [F.floor(F.col(p) / radius).cast("long").alias(c) for p, c in zip(pcols, ccols)]
    around = F.array(*[F.struct(*[(F.floor(F.col(p) / radius) + o[i]).cast("long").alias(c)
                                  for i, (p, c) in enumerate(zip(pcols, ccols))]) for o in offsets])

    def at_levels(df: DataFrame, levels: list[int]) -> DataFrame:
        return df.withColumn("_lv", F.explode(F.array(*[F.lit(v) for v in levels])))

    # Start level per test point: the coarsest whose 3^m cells hold at most max_candidates train points.
    fine = list(range(finer_levels + 1))
    counts = at_levels(tr.select(*pcols), fine).select("_lv", *own_cells).groupBy("_lv", *ccols).agg(
        F.count(F.lit(1)).alias("_cnt"))
    near = at_levels(te.select(key, *pcols), fine).select(key, "_lv", F.explode(around).alias("_cell")).select(
        key, "_lv", *[F.col(f"_cell.{c}").alias(c) for c in ccols])
    crowd = near.join(counts, ["_lv", *ccols], "left").groupBy(key, "_lv").agg(
        F.coalesce(F.sum("_cnt"), F.lit(0)).alias("_near"))
    start = crowd.groupBy(key).agg(F.min(F.when(F.col("_near") <= max_candidates, F.col("_lv"))).alias("_s"))
    remaining = cut_lineage(te.join(start, key).select(
        key, "_q", *pcols, F.coalesce("_s", F.lit(finer_levels)).cast("int").alias("_lv")))
    done = []
    while True:
        # Distinct levels still in use: at most finer_levels + 1 plus the rounds so far.
        levels = sorted(r["_lv"] for r in remaining.select("_lv").distinct().collect())
        cell_tr = at_levels(tr, levels).select("_tid", "_lab", "_x", "_lv", *own_cells)
        cell_te = remaining.select(key, "_q", "_lv", radius.alias("_r"), F.explode(around).alias("_cell")).select(
            key, "_q", "_lv", "_r", *[F.col(f"_cell.{c}").alias(c) for c in ccols])
        cand = cell_te.join(cell_tr, ["_lv", *ccols]).select(key, "_tid", "_lab", "_r", dist.alias("_d")).where(
            F.col("_d") <= F.col("_r"))
        cand = cand.withColumn("_rk", F.row_number().over(Window.partitionBy(key).orderBy("_d", "_tid"))).where(
            F.col("_rk") <= k).drop("_rk")
        enough = cand.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.first("_r").alias("_r")).where(
            (F.col("_n") >= k) | (F.col("_r") >= diameter))
        fin = cut_lineage(cand.join(enough.select(key), key, "left_semi").drop("_r"))
        done.append(fin)
        # Points whose radius already spans the data are final, found neighbours or not.
        remaining = cut_lineage(remaining.join(enough.select(key), key, "left_anti").where(radius < diameter)
                                .withColumn("_lv", F.col("_lv") - 1))
        if remaining.limit(1).count() == 0:
            break
    allc = done[0]
    for x in done[1:]:
        allc = allc.unionByName(x)
    w = Window.partitionBy(key).orderBy("_d", "_tid")
    top = allc.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= k)
    votes = top.groupBy(key, "_lab").agg(F.count(F.lit(1)).alias("_c"), F.min("_d").alias("_dmin"))
    return votes.groupBy(key).agg(
        F.max_by(F.col("_lab"), F.struct(F.col("_c"), -F.col("_lab"))).cast("int").alias("label"),
        F.min("_dmin").alias("nearest"))
