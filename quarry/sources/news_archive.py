r"""The news archive on disk: quoted pipe-delimited files under ``date=`` and ``source=`` folders.

Fields are always quoted, so pipes, quotes and newlines in titles or bodies
survive a round trip; edge spaces stay, and a missing
field is written as ``\N``, so an empty text stays empty. Appends skip records already stored (same link and
crawl time), which makes a rerun on the same input a no-op. A title and link
index sits beside the archive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = "title string, w_time timestamp_ntz, n_time timestamp_ntz, link string, info string"
CSV_OPTIONS = {"sep": "|", "quoteAll": "true", "escape": '"', "multiLine": "true", "header": "false", "nullValue": "\\N",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _read_opts(reader):
    for k, v in CSV_OPTIONS.items():
        if k != "quoteAll":
            reader = reader.option(k, v)
    return reader


def read_archive(spark: SparkSession, base: str, source: str | None = None, since: str | None = None) -> DataFrame:
    """Archive records with ``date`` and ``source`` from the folder names.

    ``source`` and ``since`` become partition filters, so only matching
    folders are listed and read; a day without a folder is simply absent.
    """
    schema = RECORD_SCHEMA + ", date string, source string"
    path = os.path.join(base, "records")
    try:
        df = _read_opts(spark.read.schema(schema)).csv(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    if source is not None:
        df = df.where(F.col("source") == source)
    if since is not None:
        df = df.where(F.col("date") >= since)
    return df


def append_articles(spark: SparkSession, base: str, records: DataFrame) -> int:
    """Append records not yet archived; returns how many were new.

    ``records`` has ``title, w_time, n_time, link, info, date, source``.
    """
    existing = read_archive(spark, base).select("link", "w_time")
    fresh = records.join(existing, ["link", "w_time"], "left_anti").dropDuplicates(["link", "w_time"]).cache()
    n = fresh.count()
    if n:
        # Gathered by folder, else every task writes a file to every folder. A fixed number keeps small appends spread over the cores.
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        rows = fresh.select("title", "w_time", "n_time", "link", "info", "date", "source").repartition(parts, "date", "source")
        w = rows.write.mode("append")
        for k, v in CSV_OPTIONS.items():
            w = w.option(k, v)
        w.partitionBy("date", "source").csv(os.path.join(base, "records"))
        idx = fresh.select("title", "link").dropDuplicates(["link"])
        wi = idx.write.mode("append")
        for k, v in CSV_OPTIONS.items():
            wi = wi.option(k, v)
        wi.csv(os.path.join(base, "index"))
    fresh.unpersist()
    return n


def read_index(spark: SparkSession, base: str) -> DataFrame:
    return _read_opts(spark.read.schema("title string, link string")).csv(os.path.join(base, "index"))
