"""Commodity news signal queries over the ``news_articles`` archive table.

The archive holds ``title, w_time, n_time, link, info, date, source``;
``date`` is the ``yyyy-MM-dd`` folder of the publication time and
``source`` the outlet, the two partition columns of a stored archive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import TOPIC_WORD
from quarry.operators import news as N
from quarry.operators.quantiles import global_positions
from quarry.session import read_table, scratch_path
from quarry.sources.delimited import write_delimited

ARCHIVE_COLUMNS = ["title", "w_time", "n_time", "link", "info", "date", "source"]


def archive(spark: SparkSession, root: str, source: str | None = None, since: str | None = None) -> DataFrame:
    """The archive, optionally restricted to one source and dates from ``since`` on.

    The restrictions are plain column predicates, so they reach the Parquet
    reader (and prune ``date``/``source`` folders of a partitioned archive).
    """
    df = read_table(spark, root, "news_articles", ARCHIVE_COLUMNS)
    if source is not None:
        df = df.where(F.col("source") == source)
    if since is not None:
        df = df.where(F.col("date") >= since)
    return df


DISTINCT_SQL = "SELECT DISTINCT title, w_time, n_time, link, info, date, source FROM news_articles"
DISTINCT_ARTICLES_SQL = DISTINCT_SQL


def distinct_articles(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows equal in all five record fields, once."""
    return N.distinct_articles(archive(spark, root))


CLEAN_TEXT_SQL = """
SELECT DISTINCT link, w_time,
       replace(replace(replace(replace(info, chr(10), ''), chr(13), ''), ' ', ''), chr(12288), '') AS info_clean
FROM news_articles
"""


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Article bodies without LF, CR, spaces and ideographic spaces, per (link, w_time)."""
    a = archive(spark, root).select("link", "w_time", "info").dropDuplicates(["link", "w_time"])
    return N.with_clean_info(a).select("link", "w_time", "info_clean")


FILTER_KEYWORD_SQL = f"""
SELECT link, w_time, title FROM ({DISTINCT_SQL}) WHERE contains(title, '{TOPIC_WORD}')
"""


def filter_keyword(spark: SparkSession, root: str, word: str = TOPIC_WORD) -> DataFrame:
    """Distinct articles whose title contains the topic word."""
    return N.filter_keyword(distinct_articles(spark, root), word).select("link", "w_time", "title")


_DAY_SQL = "CAST(month(n_time) AS VARCHAR) || '月' || CAST(day(n_time) AS VARCHAR) || '日'"

FILTER_TITLE_DATE_SQL = f"""
SELECT link, w_time, n_time, title FROM ({DISTINCT_SQL}) WHERE contains(title, {_DAY_SQL})
"""


def filter_title_date(spark: SparkSession, root: str) -> DataFrame:
    """Distinct articles whose title names their own publication day."""
    return N.filter_title_date(distinct_articles(spark, root)).select("link", "w_time", "n_time", "title")


def _tag_sql(col: str, words: list[str], value: int) -> str:
    cond = " OR ".join(f"contains({col}, '{w}')" for w in words)
    return f"CASE WHEN coalesce({cond}, false) THEN {value} END"


def _tags_sql() -> str:
    from quarry.functions.text import LEXICON

    parts = []
    for part in ("title", "info"):
        for name, (words, value) in LEXICON.items():
            parts.append(f"CAST({_tag_sql(part, words, value)} AS INTEGER) AS {part}_{name}")
    return ",\n       ".join(parts)


LEXICON_TAGS_SQL = f"""
SELECT link, w_time, {_tags_sql()} FROM ({DISTINCT_SQL})
"""


def lexicon_tags(spark: SparkSession, root: str) -> DataFrame:
    """Six keyword tags per distinct article, without the title-date filter."""
    tags = ["title_neutral", "title_buy", "title_sell", "info_neutral", "info_buy", "info_sell"]
    return N.with_lexicon_tags(distinct_articles(spark, root)).select("link", "w_time", *tags)


SIGNALS_SQL = f"""
WITH t AS (
  SELECT link, w_time, n_time, title, {_tags_sql()}
  FROM ({DISTINCT_SQL}) WHERE contains(title, {_DAY_SQL}))
SELECT *, CAST(coalesce(title_neutral, 0) + coalesce(title_buy, 0) + coalesce(title_sell, 0) AS INTEGER) AS pos_1,
       CAST(coalesce(title_neutral, 0) + coalesce(title_buy, 0) + coalesce(title_sell, 0)
          + coalesce(info_neutral, 0) + coalesce(info_buy, 0) + coalesce(info_sell, 0) AS INTEGER) AS pos_2
FROM t
"""
NEWS_SIGNAL_JOB_SQL = SIGNALS_SQL

SIGNAL_COLUMNS = N.SIGNAL_COLUMNS


def signals(spark: SparkSession, root: str, source: str | None = None, since: str | None = None,
            archive_dir: str | None = None) -> DataFrame:
    """Distinct articles naming their own day, tagged, with position sums and effective time.

    Reads the ``news_articles`` table under ``root``, or a stored archive
    (``date=``/``source=`` folders) when ``archive_dir`` is given.
    """
    if archive_dir is not None:
        from quarry.sources.news_archive import read_archive

        raw = read_archive(spark, archive_dir, source, since)
    else:
        raw = archive(spark, root, source, since)
    return N.with_signals(N.filter_title_date(N.distinct_articles(raw)))


def news_signal_job(spark: SparkSession, root: str, out_dir: str | None = None,
                    source: str | None = None, since: str | None = None, archive_dir: str | None = None) -> DataFrame:
    """Deduplicate, keep self-dated titles, tag and sum signals; write a CSV with header by ``n_time``.

    The archive scan is restricted by ``source`` and ``since`` when given,
    which prunes ``date``/``source`` partitions of a stored archive. The CSV
    is globally ordered by publication time (a range-partitioned sort, not a
    single task).
    """
    sig = signals(spark, root, source, since, archive_dir).select(*SIGNAL_COLUMNS)
    out = out_dir or scratch_path(spark, "news-signals")
    write_delimited(sig.orderBy("n_time", "link", "w_time"), os.path.join(out, "signals"))
    return sig


SIGNAL_TIME_SQL = f"""
SELECT link, w_time, n_time + INTERVAL 10 MINUTE AS effective, pos_1, pos_2 FROM ({SIGNALS_SQL})
"""


def signal_time(spark: SparkSession, root: str) -> DataFrame:
    """Effective time (publication plus ten minutes) and position sums of each signal row."""
    return signals(spark, root).select("link", "w_time", "effective", "pos_1", "pos_2")


def city_prices(spark: SparkSession, root: str) -> DataFrame:
    """City and price pairs from the ``行情`` sentences of distinct articles."""
    return N.city_prices(distinct_articles(spark, root))


LATEST_NEWS_RANK_SQL = f"""
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY n_time DESC, link, w_time) AS INTEGER) AS rank,
       link, w_time, n_time
FROM ({DISTINCT_SQL})
"""


def latest_news_rank(spark: SparkSession, root: str) -> DataFrame:
    """Per source, distinct articles numbered from the newest publication time.

    Sources are few and skewed, so ranks come from one range-sorted pass
    rather than a window holding a whole source in one task.
    """
    d = distinct_articles(spark, root).select("source", "link", "w_time", "n_time")
    pos = global_positions(d, ["source", F.col("n_time").desc(), "link", "w_time"])
    start = pos.groupBy("source").agg(F.min("_pos").alias("_start"))
    return pos.join(start, "source").select(
        "source", (F.col("_pos") - F.col("_start") + 1).cast("int").alias("rank"), "link", "w_time", "n_time"
    )


def default_source(spark: SparkSession, root: str) -> str:
    """The outlet with the most archive rows (ties to the smallest name)."""
    r = archive(spark, root).groupBy("source").count().orderBy(F.desc("count"), "source").first()
    return r["source"]


def news_since_date(spark: SparkSession, root: str, source: str | None = None, since: str = "2024-01-01") -> DataFrame:
    """One source's archive rows from ``since`` on; days without data are simply absent."""
    src = source if source is not None else default_source(spark, root)
    return archive(spark, root, src, since).select("date", "source", "link", "w_time", "title")
