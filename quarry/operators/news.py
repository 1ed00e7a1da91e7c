"""News archive operators: dedup, filters, keyword tags and signals.

An archive record has ``title, w_time`` (crawl time), ``n_time``
(publication time), ``link``, ``info`` (body), and is stored under ``date``
and ``source`` partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import TOPIC_WORD, clean_text, lexicon_tags, month_day_text, position_sums

RECORD_FIELDS = ["title", "w_time", "n_time", "link", "info"]


# Columns of the per-article signal table.
SIGNAL_COLUMNS = ["link", "w_time", "n_time", "title", "title_neutral", "title_buy", "title_sell",
                  "info_neutral", "info_buy", "info_sell", "pos_1", "pos_2"]


def distinct_articles(archive: DataFrame) -> DataFrame:
    """Rows equal in all five record fields count once; date and source are carried."""
    return archive.dropDuplicates(RECORD_FIELDS).select(*RECORD_FIELDS, "date", "source")


def filter_keyword(articles: DataFrame, word: str = TOPIC_WORD) -> DataFrame:
    """Articles whose title contains ``word`` as an exact substring."""
    return articles.where(F.coalesce(F.instr("title", word) > 0, F.lit(False)))


def filter_title_date(articles: DataFrame, digit_boundary: bool = False) -> DataFrame:
    """Articles whose title names their own publication day as unpadded ``M月D日``.

    The test is a substring test, so ``1月2日`` also matches inside ``11月2日``;
    ``digit_boundary=True`` requires that no digit precede the month.
    """
    day = month_day_text(F.col("n_time"))
    if not digit_boundary:
        return articles.where(F.coalesce(F.instr("title", day) > 0, F.lit(False)))
    pattern = F.concat(F.lit("(^|[^0-9])"), day)
    return articles.where(F.coalesce(F.rlike(F.col("title"), pattern), F.lit(False)))


def with_lexicon_tags(articles: DataFrame) -> DataFrame:
    """Add the six keyword tags."""
    return articles.withColumns(lexicon_tags(F.col("title"), F.col("info")))


def with_signals(articles: DataFrame, shift_minutes: int = 10) -> DataFrame:
    """Add the six tags, both position sums and ``effective`` (publication time plus a shift)."""
    tags = lexicon_tags(F.col("title"), F.col("info"))
    return articles.withColumns(tags).withColumns(position_sums(tags)).withColumn(
        "effective", F.col("n_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(shift_minutes))
    )


def with_clean_info(articles: DataFrame) -> DataFrame:
    return articles.withColumn("info_clean", clean_text(F.col("info")))


def city_prices(articles: DataFrame) -> DataFrame:
    """City and price pairs from body sentences of the form ``<city>市...为<price>元``.

    Each text after a '：' (up to the next one) is split on '。' and its last
    piece dropped. A piece yields the text before its first '市' and the number
    between its first '为' and the next '元'; pairs with both present are kept.
    """
    segs = F.slice(F.split(F.col("info"), "："), 2, 1 << 30)
    s = articles.select("link", "w_time", F.posexplode(segs).alias("seg", "_seg"))
    pieces = F.split(F.col("_seg"), "。")
    p = s.select(
        "link", "w_time", "seg",
        F.posexplode(F.slice(pieces, 1, F.greatest(F.size(pieces) - 1, F.lit(0)))).alias("piece", "_p"),
    )
    after_wei = F.when(F.instr("_p", "为") > 0, F.col("_p").substr(F.instr("_p", "为") + 1, F.lit(1 << 30)))
    price_text = F.when(F.instr(after_wei, "元") > 0, F.substring_index(after_wei, "元", 1))
    price = F.when(price_text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), price_text.try_cast("double"))
    city = F.when(F.instr("_p", "市") > 0, F.substring_index(F.col("_p"), "市", 1))
    return p.select("link", "w_time", F.col("seg").cast("int"), F.col("piece").cast("int"),
                    city.alias("city"), price.alias("price")).where(
        F.col("city").isNotNull() & F.col("price").isNotNull()
    )
