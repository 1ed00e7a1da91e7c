"""News signals and page extraction: reference SQL, hand-worked cases, made-up pages."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import assert_same
from quarry.operators import news as N
from quarry.plans import news

SQL_QUERIES = ["distinct_articles", "clean_text", "filter_keyword", "filter_title_date", "lexicon_tags",
               "news_signal_job", "signal_time", "latest_news_rank"]


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_matches_reference_sql(spark, root, name):
    assert_same(getattr(news, name)(spark, root), root, getattr(news, name.upper() + "_SQL"))


ART = "title string, w_time timestamp_ntz, n_time timestamp_ntz, link string, info string, date string, source string"


def test_tags_and_sums(spark):
    t = dt.datetime(2024, 1, 2, 9, 0)
    a = spark.createDataFrame([("钢价先涨后跌", t, t, "l", "市场走高", "2024-01-02", "s")], ART)
    r = N.with_signals(a).first()
    assert (r["title_buy"], r["title_sell"], r["info_buy"], r["pos_1"], r["pos_2"]) == (1, -1, 1, 0, 1)
    assert r["effective"] == t + dt.timedelta(minutes=10)


def test_title_date_substring_and_boundary(spark):
    t = dt.datetime(2024, 1, 2, 9, 0)
    a = spark.createDataFrame([("11月2日钢价", t, t, "l", "", "2024-01-02", "s"),
                               ("01月02日钢价", t, t, "m", "", "2024-01-02", "s")], ART)
    assert [r["link"] for r in N.filter_title_date(a).collect()] == ["l"]
    assert N.filter_title_date(a, digit_boundary=True).count() == 0


def test_city_price_hand_case(spark):
    t = dt.datetime(2024, 1, 2)
    a = spark.createDataFrame([("x", t, t, "l", "行情：大连市均价为7.5元，持平。", "d", "s")], ART)
    r = N.city_prices(a).collect()
    assert [(x["city"], x["price"]) for x in r] == [("大连", 7.5)]


PAGE = "url string, fetched_at timestamp_ntz, status int, html string"
T0 = dt.datetime(2024, 3, 5, 10, 0)

# Made-up pages in the shapes the extractors read.
ARTICLE = ('<html><h1>3月5日钢价上涨</h1><div class="time-source"><div class="time">2024年03月05日 09:30</div>'
           '<div class="source data-source" data-source="某资讯">来源</div></div>'
           '<div class="Body"><p>\n 行情 ：　大连\t市 </p></div></html>')
NO_TIME = '<html><h1>x</h1><div class="time-source"><div class="source" data-source="s"></div></div></html>'
LIST = ('<ul id="newsListContent"><li id="newsTr0"><p class="title"><a href="http://n/a1">\n 钢 价 </a></p>'
        '<p class="time"> 12月31日 23:10 </p></li><li id="newsTr1"><a href="http://n/a2">b</a>'
        '<p class="time">03月01日 08:00</p></li></ul>')
CARDS = ('<ul class="card_dota2"><li><a href="/g/1" title="甲"><img/></a><strong class="f_Strong">￥5.91</strong></li>'
         '<li><a href="/g/2" title="乙"></a><strong class="f_Strong">￥暂无</strong></li></ul>'
         '<ul class="pager"><li>1</li><li>2</li><li>...</li><li>12</li><li>下一页</li></ul>')


def offers_html(prices):
    rows = "".join(f"<tr><td><img/></td><td>{i + 1}</td><td>\n 商品 </td><td> 卖家{i} </td><td>极速</td>"
                   f"<td>￥ {p}</td><td>出售</td></tr>" for i, p in enumerate(prices))
    return f"<table><tr><th></th><th></th><th>名称</th></tr>{rows}</table>"


def test_signal_job_reads_a_stored_archive(spark, root):
    import tempfile

    from quarry.sources import news_archive

    base = tempfile.mkdtemp(prefix="arch-sig-")
    news_archive.append_articles(spark, base, news.archive(spark, root))
    from_archive = news.news_signal_job(spark, root, archive_dir=base)
    from_table = news.news_signal_job(spark, root)
    cols = ["link", "w_time", "pos_1", "pos_2"]
    assert from_archive.select(*cols).exceptAll(from_table.select(*cols)).count() == 0
    assert from_table.select(*cols).exceptAll(from_archive.select(*cols)).count() == 0
