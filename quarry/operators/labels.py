"""Fragment labels, folds, votes and classification scores.

All of these reduce per-sample or per-model rows to per-fragment rows with
two-level aggregation (first per fragment and class, then per fragment), so
a hot fragment never moves more than one partial row per map task and class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.sensor import BEHAVIOR_CODES, N_CLASSES
from quarry.operators.quantiles import global_positions


def fragment_labels(samples: DataFrame, key: str = "fragment_id", label: str = "behavior_id") -> DataFrame:
    """One label per fragment: the minimum non-null label; ``n_samples`` counts distinct samples."""
    return samples.groupBy(key).agg(
        F.min(label).cast("int").alias(label), F.count_distinct("sample_id").alias("n_samples")
    )


def class_distribution(labels: DataFrame, label: str = "behavior_id") -> DataFrame:
    """Labelled fragments per class and their share of all labelled fragments."""
    from pyspark.sql import Window

    counts = labels.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("fragments"))
    # One row per class: the unpartitioned window is bounded by the label set.
    total = F.sum("fragments").over(Window.partitionBy())
    return counts.select(label, "fragments", (F.col("fragments") / total).alias("share"))


def hash_rank_key(seed: int | str, *parts: Column) -> Column:
    """Hex md5 of ``seed:part:...:part``; the reproducible order behind folds."""
    pieces: list[Column] = [F.lit(str(seed))]
    for p in parts:
        pieces.extend([F.lit(":"), p.cast("string")])
    return F.md5(F.concat(*pieces))


def stratified_folds(labels: DataFrame, k: int = 5, seed: int = 0,
                     key: str = "fragment_id", label: str = "behavior_id") -> DataFrame:
    """Fold per labelled fragment: rank within its class by hashed id, modulo ``k``.

    Ranks come from one range-sorted pass over (class, hash, id), so even a
    class holding most fragments is ranked by many tasks.
    """
    lab = labels.where(F.col(label).isNotNull()).select(key, label, hash_rank_key(seed, F.col(key)).alias("_h"))
    pos = global_positions(lab, [label, "_h", key])
    start = pos.groupBy(label).agg(F.min("_pos").alias("_start"))
    # One row per class, bounded by the label set.
    return pos.join(F.broadcast(start), label).select(
        key, F.col(label).cast("int").alias(label), ((F.col("_pos") - F.col("_start")) % k).cast("int").alias("fold")
    )


def repeated_folds(rows: DataFrame, k: int = 5, repeats: int = 5, seed: int = 0, key: str = "row_id") -> DataFrame:
    """Unstratified folds repeated ``repeats`` times, each repeat its own hashed order.

    The whole table is one group per repeat, so ranks come from the
    range-sorted global position rather than a window over everything.
    """
    rep = rows.select(key).withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    rep = rep.withColumn("_h", hash_rank_key(seed, F.col("repeat"), F.col(key)))
    pos = global_positions(rep, ["repeat", "_h", key])
    start = pos.groupBy("repeat").agg(F.min("_pos").alias("_start"))
    return pos.join(F.broadcast(start), "repeat").select(
        F.col("repeat").cast("int").alias("repeat"), key, ((F.col("_pos") - F.col("_start")) % k).cast("int").alias("fold")
    )


def vote_counts(votes: DataFrame, key: str, label: str) -> DataFrame:
    """Votes per key and label, aggregated partially before the shuffle."""
    return votes.where(F.col(label).isNotNull()).groupBy(key, label).agg(F.count(F.lit(1)).alias("_c"))


def hard_vote(votes: DataFrame, key: str = "fragment_id", label: str = "behavior_id") -> DataFrame:
    """Most frequent label per key, ties to the lowest; vote count and winner's share."""
    c = vote_counts(votes, key, label)
    return c.groupBy(key).agg(
        F.max_by(F.col(label), F.struct(F.col("_c"), -F.col(label))).cast("int").alias("label"),
        F.sum("_c").alias("votes"),
        F.max("_c").alias("_top"),
    ).select(key, "label", "votes", (F.col("_top") / F.col("votes")).alias("agreement"))


def argmax_first(arr: Column) -> Column:
    """0-based index of the largest entry, the lowest index among ties."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def soft_vote(probs: DataFrame, key: str = "fragment_id", prob: str = "probability") -> DataFrame:
    """Element-wise mean of probability vectors per key, then the best class.

    ``Summarizer.mean`` is a mergeable vector aggregate, so models of one key
    are averaged partially on the map side.
    """
    mean = probs.groupBy(key).agg(Summarizer.mean(array_to_vector(F.col(prob))).alias("_m"))
    arr = vector_to_array(F.col("_m"))
    return mean.select(key, arr.alias("probability")).withColumn("label", argmax_first(F.col("probability")))


def one_hot(label: Column, n_classes: int = N_CLASSES) -> Column:
    """Indicator vector of length ``n_classes`` with 1.0 at ``label``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_classes - 1)), lambda i: F.when(i == label, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def code_of(label: Column) -> Column:
    """Behaviour code ``letter_digit`` of a 0-based label."""
    codes = F.array(*[F.lit(c) for c in BEHAVIOR_CODES])
    return F.element_at(codes, (label + 1).cast("int"))


def partial_credit(pred: Column, truth: Column) -> Column:
    """1 for equal codes, 1/7 for the same letter, 1/3 for the same digit, else 0."""
    p, t = code_of(pred), code_of(truth)
    pl, tl = F.substring_index(p, "_", 1), F.substring_index(t, "_", 1)
    pd, td = F.substring_index(p, "_", -1), F.substring_index(t, "_", -1)
    return (
        F.when(p == t, F.lit(1.0))
        .when(pl == tl, F.lit(1.0 / 7.0))
        .when(pd == td, F.lit(1.0 / 3.0))
        .otherwise(F.lit(0.0))
    )


def partial_credit_score(pairs: DataFrame, pred: str = "predicted", truth: str = "actual") -> DataFrame:
    """Mean partial credit over rows of predicted and true labels."""
    return pairs.agg(
        F.count(F.lit(1)).alias("fragments"), F.avg(partial_credit(F.col(pred), F.col(truth))).alias("score")
    )


def class_grid(n_classes: int = N_CLASSES) -> DataFrame:
    """All (predicted, actual) class pairs, generated from one row (no join)."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    rng = F.sequence(F.lit(0), F.lit(n_classes - 1))
    return (
        spark.range(1)
        .select(F.explode(rng).alias("predicted"))
        .select("predicted", F.explode(rng).alias("actual"))
    )


def confusion_matrix(pairs: DataFrame, pred: str = "predicted", truth: str = "actual",
                     n_classes: int = N_CLASSES) -> DataFrame:
    """Fragments per predicted and true class over every class pair; empty cells are 0."""
    counts = pairs.groupBy(F.col(pred).alias("predicted"), F.col(truth).alias("actual")).agg(
        F.count(F.lit(1)).alias("count")
    )
    # The grid has n_classes squared rows, a size fixed by the label set.
    return F.broadcast(class_grid(n_classes)).join(counts, ["predicted", "actual"], "left").select(
        F.col("predicted").cast("int"), F.col("actual").cast("int"), F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def confused_pairs(confusion: DataFrame) -> DataFrame:
    """Unordered class pairs by mutual confusion, both directions added once, dense-ranked."""
    off = confusion.where(F.col("predicted") != F.col("actual"))
    pairs = off.groupBy(
        F.least("predicted", "actual").alias("class_a"), F.greatest("predicted", "actual").alias("class_b")
    ).agg(F.sum("count").alias("errors")).where(F.col("errors") > 0)
    from pyspark.sql import Window

    # At most n_classes squared / 2 rows, so one ranking partition is bounded.
    w = Window.orderBy(F.desc("errors"))
    return pairs.select(
        F.col("class_a").cast("int"), F.col("class_b").cast("int"), F.col("errors").cast("long"),
        F.dense_rank().over(w).cast("int").alias("rank")
    )


def classification_metrics(scored: DataFrame, truth: str = "truth", prob: str = "probability",
                           pred: str = "label", fold: str | None = "fold") -> DataFrame:
    """Accuracy, error rate and mean negative log-likelihood overall and per fold.

    Probabilities are clipped to ``[1e-15, 1]`` before the logarithm.
    """
    p_true = F.element_at(F.col(prob), (F.col(truth) + 1).cast("int"))
    nll = -F.log(F.least(F.greatest(p_true, F.lit(1e-15)), F.lit(1.0)))
    base = scored.select(
        *( [F.col(fold).cast("int").alias("fold")] if fold else [F.lit(None).cast("int").alias("fold")] ),
        (F.col(pred) == F.col(truth)).cast("double").alias("_hit"),
        nll.alias("_nll"),
    )
    aggs = [F.count(F.lit(1)).alias("n"), F.avg("_hit").alias("accuracy"), F.avg("_nll").alias("nll")]
    per_fold = base.groupBy("fold").agg(*aggs) if fold else None
    overall = base.agg(*aggs).select(F.lit(None).cast("int").alias("fold"), "n", "accuracy", "nll")
    out = per_fold.unionByName(overall) if per_fold is not None else overall
    return out.select("fold", "n", "accuracy", (1 - F.col("accuracy")).alias("error_rate"), "nll")


def with_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Project ``keys`` first, keeping the remaining columns in order."""
    return df.select(*keys, *[c for c in df.columns if c not in keys])
