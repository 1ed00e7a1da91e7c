"""Per-fragment features of acceleration series.

A fragment is one recording: samples keyed by ``fragment_id`` and ordered by
``time_point`` then ``sample_id``. Repeated lines (the same ``sample_id``)
count once. Aggregates are built in one ``groupBy().agg`` so a hot fragment
only moves one partial buffer per map task; quantiles use the range-sorted
exact operator in :mod:`quarry.operators.quantiles`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.sensor import ALL_CHANNELS, RAW_CHANNELS, derived_channel_columns
from quarry.operators.ordered import count_peaks_by_position, lag_difference, trailing_mean
from quarry.operators.quantiles import approx_quantiles, exact_quantiles
from quarry.session import cut_lineage, read_table

SAMPLE_COLUMNS = ["sample_id", "fragment_id", "time_point", *RAW_CHANNELS]

# Quantile statistics of the feature table and their levels.
QUANTILE_STATS = {"median": 0.5, "q02": 0.02, "q05": 0.05, "q20": 0.2, "q80": 0.8, "q95": 0.95, "q98": 0.98}
MOMENT_STATS = ["min", "max", "mean", "std", "skew", "power_rate"]
FEATURE_STATS = ["min", "max", "mean", "median", "std", "skew",
                 "q02", "q05", "q20", "q80", "q95", "q98", "power_rate"]
# Time that one task holds of a recording at least, in ms.
STRETCH_MS = 1_000_000

POWER_THRESHOLD = 0.1
ROUNDING = 1e-12  # values that differ by less than this share of their size are equal up to rounding


def distinct_samples(df: DataFrame, keys: Sequence[str] = ("sample_id",)) -> DataFrame:
    """Keep one row per sample id; repeated lines are exact copies."""
    return df.dropDuplicates(list(keys))


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stack training and test rows by column name with a ``split`` column.

    Test rows lack ``behavior_id``, which becomes null. A split column replaces
    the id offsets one might use to tell the halves apart, since offsets can
    collide at scale.
    """
    return train.withColumn("split", F.lit("train")).unionByName(
        test.withColumn("split", F.lit("test")), allowMissingColumns=True
    )


def load_samples(
    spark,
    root: str,
    splits: Sequence[str] = ("train", "test"),
    with_label: bool = False,
) -> DataFrame:
    """Distinct samples of the chosen splits with a ``split`` column.

    Only sample columns (and the label when asked) are scanned.
    """
    parts = []
    for split in splits:
        cols = SAMPLE_COLUMNS + (["behavior_id"] if with_label and split == "train" else [])
        df = read_table(spark, root, f"accel_{split}", cols).withColumn("split", F.lit(split))
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return distinct_samples(out, ("split", "sample_id"))


def with_derived_channels(df: DataFrame) -> DataFrame:
    """Add the derived channels next to the raw ones, in one projection."""
    return df.withColumns(derived_channel_columns())


def to_long(df: DataFrame, keys: Sequence[str], channels: Sequence[str]) -> DataFrame:
    """One row per key and channel; null values are kept so counts of samples stay whole."""
    return df.select(*keys, *channels).unpivot(list(keys), list(channels), "channel", "value")


def moment_stats(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Min, max, mean, sample deviation, corrected skew and power rate per key and channel.

    Skew is the bias-corrected sample skewness: null below three values and 0
    when all values are equal. Power rate is the share of all samples (nulls
    in the denominator) with absolute value above 0.1.
    """
    keys = list(keys)
    agg = long_df.groupBy(*keys, "channel").agg(
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.skewness("value").alias("_g1"),
        F.var_pop("value").alias("_var"),
        F.count("value").alias("_n"),
        F.count(F.lit(1)).alias("_n_all"),
        F.count_if(F.abs("value") > POWER_THRESHOLD).alias("_n_power"),
    )
    n = F.col("_n").cast("double")
    skew = (
        F.when(F.col("_n") < 3, F.lit(None).cast("double"))
        .when(F.col("max") - F.col("min") <= ROUNDING * F.greatest(F.abs("max"), F.abs("min")), F.lit(0.0))
        .otherwise(F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2))
    )
    return agg.select(
        *keys,
        "channel",
        "min",
        "max",
        "mean",
        "std",
        skew.alias("skew"),
        (F.col("_n_power") / F.col("_n_all")).alias("power_rate"),
        "_n",
    )


def quantile_stats(long_df: DataFrame, keys: Sequence[str], stats: Sequence[str], approx: bool = False) -> DataFrame:
    """Quantile statistics in long form: ``keys, channel, stat, value``."""
    levels = {name: QUANTILE_STATS[name] for name in stats}
    fn = approx_quantiles if approx else exact_quantiles
    q = fn(long_df, [*keys, "channel"], "value", list(levels.values()))
    name_of = F.create_map(*[x for name, lvl in levels.items() for x in (F.lit(float(lvl)), F.lit(name))])
    return q.select(*keys, "channel", name_of[F.col("q")].alias("stat"), "value")


def feature_table_long(
    samples: DataFrame,
    keys: Sequence[str] = ("split", "fragment_id"),
    channels: Sequence[str] = ALL_CHANNELS,
    stats: Sequence[str] = FEATURE_STATS,
    max_group_in_memory: int = 1_000_000,
) -> DataFrame:
    """Per-fragment statistics in long form: ``keys, channel, stat, value``.

    ``samples`` are distinct samples with raw channels; derived channels are
    added here. Only the requested statistics are computed.

    The samples of a fragment move once, to one task that holds all its channels, so its values aren't dealt again by
    channel. A fragment of more than ``max_group_in_memory`` samples is spread over as many tasks as it has stretches
    of time, and only what those add up moves by channel.
    """
    keys = list(keys)
    return _where_added_up(samples, keys, lambda rows: _feature_rows(rows, keys, channels, stats), max_group_in_memory)


def _where_added_up(samples: DataFrame, keys: list[str], work: Callable[[DataFrame], DataFrame], max_group_in_memory: int) -> DataFrame:
    """What ``work`` returns for samples that lie together by fragment, or by stretch of time in fragments of more than ``max_group_in_memory``."""
    samples = cut_lineage(samples.select(*keys, *RAW_CHANNELS, F.floor(F.col("time_point") / STRETCH_MS).alias("_stretch")))
    large = samples.groupBy(*keys).count().where(F.col("count") > max_group_in_memory).select(*(F.col(c).alias(f"_of_{c}") for c in keys))
    n_large = large.count()
    if not n_large:
        return work(samples.repartition(*keys))
    large = F.broadcast(large) if n_large <= 100_000 else large
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in keys))
    small = work(samples.join(large, same, "left_anti").repartition(*keys))
    return small.unionByName(work(samples.join(large, same, "left_semi").repartition(*keys, "_stretch")))


def _feature_rows(samples: DataFrame, keys: list[str], channels: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """The statistics of :func:`feature_table_long` from samples that lie where they are added up."""
    wide = with_derived_channels(samples) if any(c not in RAW_CHANNELS for c in channels) else samples
    # Unlike an unpivot, this tells Spark that a fragment's rows stay in their task.
    long_df = wide.select(*keys, F.inline(F.array(*(F.struct(F.lit(c).alias("channel"), F.col(c).cast("double").alias("value")) for c in channels))))
    parts = []
    moments = [s for s in stats if s in MOMENT_STATS]
    if moments:
        m = moment_stats(long_df, keys)
        parts.append(m.unpivot([*keys, "channel"], moments, "stat", "value"))
    quants = [s for s in stats if s in QUANTILE_STATS]
    if quants:
        parts.append(quantile_stats(long_df, keys, quants))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*keys, "channel", "stat", F.col("value").cast("double").alias("value"))


def fragment_stats_wide(samples: DataFrame, keys: Sequence[str] = ("split", "fragment_id"), max_group_in_memory: int = 1_000_000) -> DataFrame:
    """Min, max, mean, median, sample deviation and corrected skew per fragment and raw channel.

    Samples are gathered by fragment first, so a task holds sums of whole fragments and not of single samples.
    """
    keys = list(keys)

    def stats(rows: DataFrame) -> DataFrame:
        m = moment_stats(to_long(rows, keys, RAW_CHANNELS), keys)
        med = exact_quantiles(rows, keys, RAW_CHANNELS, [0.5], max_group_in_memory).select(
            *keys, F.col("column").alias("channel"), F.col("value").alias("median")
        )
        return m.join(med, [*keys, "channel"], "left").select(
            *keys, "channel", "min", "max", "mean", "median", "std", "skew"
        )

    return _where_added_up(samples, keys, stats, max_group_in_memory)


def fragment_spreads(samples: DataFrame, keys: Sequence[str] = ("split", "fragment_id")) -> DataFrame:
    """Range-type features per fragment and raw channel.

    ``move_range`` sums the ``max - min`` of the three gravity-inclusive
    channels and is repeated on each of the fragment's rows.
    """
    keys = list(keys)
    long_df = to_long(samples, keys, RAW_CHANNELS)
    m = moment_stats(long_df, keys).select(*keys, "channel", "min", "max", "mean")
    q = quantile_stats(long_df, keys, ["median", "q02", "q05", "q20", "q80", "q95", "q98"])
    qw = q.groupBy(*keys, "channel").pivot("stat", ["median", "q02", "q05", "q20", "q80", "q95", "q98"]).agg(
        F.first("value")
    )
    j = m.join(qw, [*keys, "channel"], "left")
    rng = F.col("max") - F.col("min")
    out = j.select(
        *keys,
        "channel",
        rng.alias("max_min"),
        (F.col("max") - F.col("mean")).alias("max_mean"),
        (F.col("mean") - F.col("min")).alias("mean_min"),
        (F.col("max") - F.col("median")).alias("max_median"),
        (F.col("median") - F.col("min")).alias("median_min"),
        (F.col("q95") - F.col("q05")).alias("q95_q05"),
        (F.col("q98") - F.col("q02")).alias("q98_q02"),
        (F.col("q80") - F.col("q20")).alias("q80_q20"),
    )
    gravity = F.col("channel").isin("acc_xg", "acc_yg", "acc_zg")
    w = Window.partitionBy(*keys)
    # Three rows contribute; a null among them makes the sum null.
    move = F.when(
        F.sum(F.when(gravity & F.col("max_min").isNotNull(), 1).otherwise(0)).over(w) == 3,
        F.sum(F.when(gravity, F.col("max_min"))).over(w),
    )
    return out.withColumn("move_range", move)


def sigma_outlier_count(samples: DataFrame, keys: Sequence[str] = ("fragment_id",), sigma: float = 3.0,
                        max_group_in_memory: int = 1_000_000) -> DataFrame:
    """Samples beyond ``mean ± sigma * std`` per fragment and raw channel (0 when std is 0 or null).

    The moments are aggregated first (partially, before any shuffle) and
    joined back to the samples. Fragments of more than
    ``max_group_in_memory`` samples have their moments broadcast (a few rows
    each, at most 100,000 fragments), so their samples are counted where they
    are read instead of being shuffled to one join partition.
    """
    keys = list(keys)
    small, big, n_big = split_by_size_counted(samples, keys, max_group_in_memory)
    out = _outliers(small, keys, sigma, broadcast_moments=False)
    if big is None:
        return out
    return out.unionByName(_outliers(big, keys, sigma, broadcast_moments=n_big <= 100_000))


def _outliers(samples: DataFrame, keys: list[str], sigma: float, broadcast_moments: bool) -> DataFrame:
    long_df = to_long(samples, keys, RAW_CHANNELS)
    m = long_df.groupBy(*keys, "channel").agg(F.avg("value").alias("_mu"), F.stddev_samp("value").alias("_sd"))
    j = long_df.join(F.broadcast(m) if broadcast_moments else m, [*keys, "channel"])
    hit = (
        F.col("value").isNotNull()
        & F.col("_sd").isNotNull()
        & (F.col("_sd") > 0)
        & (
            (F.col("value") > F.col("_mu") + sigma * F.col("_sd"))
            | (F.col("value") < F.col("_mu") - sigma * F.col("_sd"))
        )
    )
    return j.groupBy(*keys, "channel").agg(F.count_if(hit).alias("outliers"))


def describe_by_class(samples: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per class and raw channel.

    Classes are hot groups by nature (every sample of a class), so quartiles
    come from the range-sorted exact operator.
    """
    labelled = samples.where(F.col("behavior_id").isNotNull())
    long_df = to_long(labelled, ["behavior_id"], RAW_CHANNELS)
    m = long_df.groupBy("behavior_id", "channel").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long_df, ["behavior_id", "channel"], "value", [0.25, 0.5, 0.75])
    qw = q.groupBy("behavior_id", "channel").agg(
        F.first(F.when(F.col("q") == 0.25, F.col("value")), True).alias("q25"),
        F.first(F.when(F.col("q") == 0.5, F.col("value")), True).alias("q50"),
        F.first(F.when(F.col("q") == 0.75, F.col("value")), True).alias("q75"),
    )
    return m.join(qw, ["behavior_id", "channel"], "left").select(
        "behavior_id", "channel", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def approx_fragment_quantiles(samples: DataFrame, keys: Sequence[str] = ("fragment_id",),
                              relative_error: float = 0.001) -> DataFrame:
    """Quantiles 2, 5, 20, 80, 95 and 98% per fragment and raw channel from mergeable sketches."""
    keys = list(keys)
    long_df = to_long(samples, keys, RAW_CHANNELS)
    return approx_quantiles(long_df, [*keys, "channel"], "value", [0.02, 0.05, 0.2, 0.8, 0.95, 0.98],
                            relative_error)


def time_window(keys: Sequence[str]) -> Window:
    """Samples of one fragment in time order, ties broken by sample id."""
    return Window.partitionBy(*keys).orderBy("time_point", "sample_id")


def split_by_size(samples: DataFrame, keys: Sequence[str], max_group_in_memory: int) -> tuple[DataFrame, DataFrame | None]:
    """Rows of groups with at most ``max_group_in_memory`` rows, and rows of larger groups (``None`` if there are none).

    Groups are counted with a partial aggregation; the set of oversized groups
    is at most rows / ``max_group_in_memory`` keys and is broadcast only while
    it has at most 100,000 of them.
    """
    small, big, _ = split_by_size_counted(samples, keys, max_group_in_memory)
    return small, big


def split_by_size_counted(samples: DataFrame, keys: Sequence[str],
                          max_group_in_memory: int) -> tuple[DataFrame, DataFrame | None, int]:
    """:func:`split_by_size` plus the number of oversized groups."""
    keys = list(keys)
    counts = samples.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > max_group_in_memory).select(*keys)
    n_hot = hot.count()
    if not n_hot:
        return samples, None, 0
    hot = F.broadcast(hot) if n_hot <= 100_000 else hot
    return samples.join(hot, keys, "left_anti"), samples.join(hot, keys, "left_semi"), n_hot


def first_difference(samples: DataFrame, keys: Sequence[str] = ("fragment_id",),
                     channels: Sequence[str] = RAW_CHANNELS, max_group_in_memory: int = 1_000_000) -> DataFrame:
    """Each sample's value minus the previous sample's, per fragment; the first sample gets null.

    Fragments of at most ``max_group_in_memory`` samples use a window per
    fragment; longer ones run on global positions (see
    :mod:`quarry.operators.ordered`), so a recording of any size is spread
    over many tasks.
    """
    keys = list(keys)
    small, big = split_by_size(samples, keys, max_group_in_memory)
    w = time_window(keys)
    out = small.select("sample_id", *keys, *[(F.col(c) - F.lag(c).over(w)).alias(f"d_{c}") for c in channels])
    if big is None:
        return out
    positioned = lag_difference(big, keys, ["time_point", "sample_id"], ["sample_id"], list(channels)).select(
        "sample_id", *keys, *[f"d_{c}" for c in channels])
    return out.unionByName(positioned)


def _windowed_mean5(keys: list[str]) -> Column:
    """Trailing five-row mean of ``accg``, null unless all five exist and are non-null.

    The current value is added first, then one to four rows back: the
    summation order of the positional path, so both give identical doubles.
    """
    w = time_window(keys)
    parts = [F.col("accg")] + [F.lag("accg", d).over(w) for d in range(1, 5)]
    complete = F.lit(True)
    total = F.lit(0.0)
    for p in parts:
        complete = complete & p.isNotNull()
        total = total + p
    return F.when(complete, total / 5)


def _norm_series(samples: DataFrame, keys: list[str]) -> DataFrame:
    accg = derived_channel_columns()["accg"]
    return samples.select("sample_id", *keys, "time_point", accg.alias("accg"))


def _positioned_mean5(samples: DataFrame, keys: list[str]) -> DataFrame:
    return trailing_mean(_norm_series(samples, keys), keys, ["time_point", "sample_id"], ["sample_id", "time_point"],
                         "accg", 5, "mean5")


def rolling_mean5(samples: DataFrame, keys: Sequence[str] = ("fragment_id",),
                  max_group_in_memory: int = 1_000_000) -> DataFrame:
    """Trailing five-sample mean of the gravity-inclusive norm, null unless all five values exist.

    Windows per fragment for bounded fragments, global positions for longer ones.
    """
    keys = list(keys)
    small, big = split_by_size(samples, keys, max_group_in_memory)
    out = _norm_series(small, keys).select(*keys, "sample_id", "time_point", _windowed_mean5(keys).alias("mean5"))
    return out if big is None else out.unionByName(_positioned_mean5(big, keys))


def peak_count(samples: DataFrame, keys: Sequence[str] = ("split", "fragment_id"), distance: int = 3,
               max_group_in_memory: int = 1_000_000) -> DataFrame:
    """Local maxima of the smoothed norm that are at least ``distance`` samples apart, per fragment.

    The series is the five-sample mean with its leading nulls dropped and
    values rounded to 9 decimals; a null after the lead makes the count null.
    A flat top counts once, at its middle rounded down; ends never count.
    Peaks are then kept from the tallest down (the earlier wins among equal
    heights), dropping any other within ``distance - 1`` positions of a kept
    one.

    Fragments are counted first. Those of at most ``max_group_in_memory``
    samples are handled with windows per fragment (:func:`count_peaks`); longer
    ones (a recording holding a large share of the rows) run on global
    positions (:func:`quarry.operators.ordered.count_peaks_by_position`), so
    no task holds a whole recording. Both paths sum the five values in the
    same order, so they give identical counts.
    """
    keys = list(keys)
    small, big = split_by_size(samples, keys, max_group_in_memory)
    counted = _windowed_peaks(small, keys, distance)
    if big is not None:
        m = _positioned_mean5(big, keys)
        series = m.select(*keys, "time_point", "sample_id", F.round("mean5", 9).alias("x"))
        counted = counted.unionByName(
            count_peaks_by_position(series, keys, ["time_point", "sample_id"], "x", distance))
    all_frags = samples.select(*keys).distinct()
    return all_frags.join(counted.withColumn("_has", F.lit(True)), keys, "left").select(
        *keys, F.when(F.col("_has").isNull(), F.lit(0)).otherwise(F.col("peaks")).cast("int").alias("peaks"))


def _windowed_peaks(samples: DataFrame, keys: list[str], distance: int) -> DataFrame:
    """Peak counts of fragments small enough for one window partition each."""
    w = time_window(keys)
    s = _norm_series(samples, keys)
    s = s.select(*keys, F.round(_windowed_mean5(keys), 9).alias("x"), F.row_number().over(w).alias("_i"))
    seen = F.max(F.col("x").isNotNull().cast("int")).over(
        Window.partitionBy(*keys).orderBy("_i").rowsBetween(Window.unboundedPreceding, 0))
    trimmed = s.withColumn("_seen", seen).where(F.col("_seen") == 1).drop("_seen")
    return count_peaks(trimmed, keys, distance).drop("_has")


def count_peaks(series: DataFrame, keys: Sequence[str], distance: int = 3) -> DataFrame:
    """Peaks of ordered series ``(keys, _i, x)``: one row per series with ``peaks`` (null if ``x`` has a null).

    Local maxima exclude the ends; a flat top counts once at its middle
    (rounded down). Peaks are then kept from the tallest down, the earlier
    winning among equal heights, dropping others closer than ``distance``.
    """
    if distance != 3:
        raise ValueError("count_peaks supports the distance of 3 samples")
    keys = list(keys)
    frag = series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_len"), F.count_if(F.col("x").isNull()).alias("_nulls")
    )
    # Runs of equal values.
    wi = Window.partitionBy(*keys).orderBy("_i")
    runs = (
        series.withColumn("_new", F.when(F.lag("x").over(wi).eqNullSafe(F.col("x")), 0).otherwise(1))
        .withColumn("_run", F.sum("_new").over(wi.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_run")
        .agg(F.min("_i").alias("_a"), F.max("_i").alias("_b"), F.first("x").alias("x"))
    )
    wr = Window.partitionBy(*keys).orderBy("_run")
    cand = (
        runs.withColumn("_prev", F.lag("x").over(wr))
        .withColumn("_next", F.lead("x").over(wr))
        .where((F.col("_prev") < F.col("x")) & (F.col("_next") < F.col("x")))
        .select(*keys, F.floor((F.col("_a") + F.col("_b")) / 2).cast("long").alias("pos"), F.col("x").alias("h"))
    )
    wp = Window.partitionBy(*keys).orderBy("pos")
    cand = (
        cand.withColumn("_lpos", F.lag("pos").over(wp))
        .withColumn("_lh", F.lag("h").over(wp))
        .withColumn("_rpos", F.lead("pos").over(wp))
        .withColumn("_rh", F.lead("h").over(wp))
        .withColumn("_k", F.row_number().over(wp))
    )
    # A neighbour conflicts when it lies closer than ``distance``; priority is height, then earlier position.
    left_hi = (F.col("pos") - F.col("_lpos") < distance) & (F.col("_lh") >= F.col("h"))
    right_hi = (F.col("_rpos") - F.col("pos") < distance) & (F.col("_rh") > F.col("h"))
    cand = cand.withColumn("_up_l", F.coalesce(left_hi, F.lit(False))).withColumn(
        "_up_r", F.coalesce(right_hi, F.lit(False))
    )
    run_l = F.col("_k") - F.last(F.when(~F.col("_up_l"), F.col("_k")), True).over(
        wp.rowsBetween(Window.unboundedPreceding, 0)
    )
    # Read backwards: a frame that ends with the series would be scanned anew for every row.
    run_r = F.last(F.when(~F.col("_up_r"), F.col("_k")), True).over(
        Window.partitionBy(*keys).orderBy(F.desc("pos")).rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("_k")
    kept = cand.withColumn("_run_l", run_l).withColumn("_run_r", run_r).where(
        ~((F.col("_up_l") & (F.col("_run_l") % 2 == 1)) | (F.col("_up_r") & (F.col("_run_r") % 2 == 1)))
    )
    counts = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("_peaks"))
    return frag.join(counts, keys, "left").select(
        *keys, F.lit(True).alias("_has"),
        F.when(F.col("_nulls") > 0, F.lit(None).cast("int"))
        .otherwise(F.coalesce(F.col("_peaks"), F.lit(0)).cast("int")).alias("peaks"))


def head_per_fragment(samples: DataFrame, keys: Sequence[str] = ("split", "fragment_id"), n: int = 60) -> DataFrame:
    """The first ``n`` samples of every fragment in time order, with 0-based ``step``.

    Catalyst plans this as a ``WindowGroupLimit`` so each task keeps only ``n``
    rows per fragment before the final window.
    """
    w = time_window(keys)
    return (
        samples.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select(*keys, (F.col("_rn") - 1).cast("int").alias("step"), "sample_id", "time_point", *[
            c for c in samples.columns if c in RAW_CHANNELS
        ])
    )
