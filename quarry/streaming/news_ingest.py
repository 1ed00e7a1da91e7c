"""Streaming ingest of fetched article pages into a partitioned news archive.

The archive keeps one row per url, from its earliest readable fetch, in
whatever order fetches arrive. Beside it lies an index of links by the day of
their fetch. Each micro-batch takes the earliest fetch of each of its urls and
looks the urls up in the index: unknown ones are appended, and one
that was fetched earlier than its stored row replaces it, which rewrites
only the partition that holds the row. With ``lateness``, the index is read only so
many days back from the batch's first fetch, so what a batch reads doesn't grow with
the archive. Pages without a readable publication time go to a quarantine
table with the reason.

The sink runs at least once per batch. The index is written last, and links
already stored in the partitions of the batch's publication days aren't appended again, so a
replayed batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import news as N
from quarry.operators.pages import extract_articles
from quarry.session import cut_lineage, stream_reader

ARCHIVE_COLUMNS = ["link", "title", "w_time", "n_time", "info", "date", "source"]


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, None before its first batch."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _links(archive: str) -> str:
    return f"{archive.rstrip('/')}-links"


def first_fetches(articles: DataFrame) -> DataFrame:
    """The earliest fetch of each url as an archive row."""
    first = articles.groupBy("url").agg(F.min(F.struct("fetched_at", "n_time", "title", "info", "source")).alias("a"))
    return first.select(F.col("url").alias("link"), "a.title", F.col("a.fetched_at").alias("w_time"), "a.n_time", "a.info",
                        F.date_format("a.n_time", "yyyy-MM-dd").alias("date"),
                        F.when(F.col("a.source") != "", F.col("a.source")).alias("source"))


def _replaced(rows: DataFrame, archive: str, lateness: int | None) -> DataFrame | None:
    """Index entries (link, w_time, date, source) of the urls in ``rows``, None before the first batch."""
    index = _stored(rows.sparkSession, _links(archive))
    if index is None:
        return None
    if lateness is not None:
        first = rows.agg(F.min("w_time")).first()[0]
        if first:
            index = index.where(F.col("fetched").cast("date") >= F.lit((first - dt.timedelta(days=lateness)).date()))
    index = index.join(rows.select("link"), "link", "left_semi")
    return index.groupBy("link").agg(F.min(F.struct("w_time", "date", "source")).alias("a")).select("link", "a.*")


def _same_partition(by: list[str]) -> Column:
    same = F.lit(True)
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"changed_{c}"))
    return same


def _by_folder(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` gathered by the columns that name their folder.

    Otherwise every task writes a file to every folder it has rows of, so files grow with tasks times folders.
    Spark joins small partitions and splits that of a large folder.
    """
    return rows.hint("rebalance", *(F.col(c) for c in by))


def _append(rows: DataFrame, path: str, by: list[str]) -> None:
    _by_folder(rows, by).write.mode("append").partitionBy(*by).parquet(path)


def _store(rows: DataFrame, replaced: DataFrame | None, path: str, by: list[str]) -> None:
    """Write ``rows`` to the table at ``path``, partitioned ``by`` columns, in place of the ``replaced`` rows (link and ``by``).

    Partitions that hold a replaced row are written anew; elsewhere rows are
    appended, without the links that their days already hold.
    """
    stored = _stored(rows.sparkSession, path)
    if stored is not None:
        stored = stored.withColumn("date", F.col("date").cast("string"))
        if replaced is not None and replaced.limit(1).count():
            changed = cut_lineage(replaced.select(*(F.col(c).alias(f"changed_{c}") for c in by)).distinct())
            days = [r[0] for r in changed.select("changed_date").distinct().collect()]  # bounded by the calendar; they select folders
            kept = stored.where(F.col("date").isin(days)).join(changed, _same_partition(by), "left_semi")
            kept = kept.join(replaced.select("link").union(rows.select("link")), "link", "left_anti").where(F.col("link").isNotNull())
            empty = changed.select(*(F.col(f"changed_{c}").alias(c) for c in by))  # without a row, a partition would stay as it is
            whole = kept.unionByName(rows.join(changed, _same_partition(by), "left_semi")).unionByName(empty, allowMissingColumns=True)
            cut_lineage(_by_folder(whole, by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
            rows = rows.join(changed, _same_partition(by), "left_anti")
        days = [r["date"] for r in rows.select("date").distinct().collect()]
        rows = rows.join(stored.where(F.col("date").isin(days)).select("link"), "link", "left_anti")
    _append(rows, path, by)


def ingest_batch(batch: DataFrame, archive: str, quarantine: str, signals: str | None = None, lateness: int | None = None) -> None:
    """Quarantine failed pages, and archive the articles of one micro-batch (and their signals)."""
    spark = batch.sparkSession
    batch = batch.persist()
    failed = batch.where(F.col("error").isNotNull()).select("url", "fetched_at", "error", F.to_date("fetched_at").alias("fetched")).distinct()
    stored = _stored(spark, quarantine)
    if stored is not None:
        days = [r[0] for r in failed.select("fetched").distinct().collect()]
        failed = failed.join(stored.where(F.col("fetched").isin(days)).select("url", "fetched_at"), ["url", "fetched_at"], "left_anti")
    _append(failed, quarantine, ["fetched"])

    rows, replaced = first_fetches(batch.where(F.col("error").isNull())), None
    known = _replaced(rows, archive, lateness)
    if known is not None:
        known = cut_lineage(known)
        earlier = rows.join(known.select("link", F.col("w_time").alias("known_time")), "link", "left")
        rows = earlier.where(F.col("known_time").isNull() | (F.col("w_time") < F.col("known_time"))).drop("known_time")
        replaced = known.join(rows.select("link"), "link", "left_semi")
    rows = cut_lineage(rows)
    _store(rows, replaced, archive, ["date", "source"])
    if signals is not None:
        found = N.with_signals(N.filter_title_date(rows)).select(*N.SIGNAL_COLUMNS, "date")
        _store(found, replaced, signals, ["date"])
    _append(rows.select("link", "w_time", "date", "source", F.to_date("w_time").alias("fetched")), _links(archive), ["fetched"])
    batch.unpersist()


def run_news_ingest(spark: SparkSession, pages_path: str, archive: str, quarantine: str, checkpoint: str,
                    available_now: bool = True, signals: str | None = None, lateness: int | None = None):
    """Stream ``pages_path`` (Parquet files of fetched pages) into the archive.

    With ``signals``, the keyword signals of each self-dated article are stored
    there in the same micro-batch, partitioned by publication day.
    ``lateness`` bounds, in days, how far apart two fetches of a url may lie and still be told to
    belong together wherever their rows are stored; without it, they always are.
    """
    schema = spark.read.parquet(pages_path).schema
    articles = extract_articles(stream_reader(spark, pages_path, schema))
    q = articles.writeStream.foreachBatch(lambda df, _id: ingest_batch(df, archive, quarantine, signals, lateness)).option(
        "checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="60 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


def read_signals(spark: SparkSession, signals: str) -> DataFrame:
    return spark.read.parquet(signals).where(F.col("link").isNotNull()).select(*N.SIGNAL_COLUMNS)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived articles; ``date`` is text, as written, though folder names read as dates."""
    return spark.read.parquet(archive).where(F.col("link").isNotNull()).withColumn("date", F.col("date").cast("string")).select(*ARCHIVE_COLUMNS)


def default_paths(base: str) -> tuple[str, str, str]:
    return os.path.join(base, "archive"), os.path.join(base, "quarantine"), os.path.join(base, "checkpoint")
