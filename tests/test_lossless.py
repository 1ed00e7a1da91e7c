"""Results that must not lose rows, text or digits."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.learn.fragments import knn_vote
from quarry.operators import specs as Q
from quarry.operators.series import moment_stats
from quarry.plans import news
from quarry.sources import news_archive
from quarry.sources.delimited import read_delimited, write_delimited
from quarry.streaming.news_ingest import ingest_batch


def test_far_test_rows_get_their_neighbours(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(20, 2))
    train = spark.createDataFrame([(i, int(i % 3), float(x), float(y)) for i, (x, y) in enumerate(points)],
                                  "fragment_id long, behavior_id int, x double, y double")
    test = spark.createDataFrame([(100, 0.0, 0.0), (101, 5000.0, 5000.0)], "fragment_id long, x double, y double")
    got = {r["fragment_id"]: r for r in knn_vote(train, test, ["x", "y"], k=3).collect()}
    assert set(got) == {100, 101}
    nearest = min(np.hypot(5000 - x, 5000 - y) for x, y in points)
    assert abs(got[101]["nearest"] - nearest) < 1e-6


def test_delimited_text_keeps_edge_spaces_and_empty_texts(spark):
    rows = [(1, " t "), (2, "\tt"), (3, ""), (4, None), (5, "  ")]
    out = os.path.join(tempfile.mkdtemp(prefix="delimited-"), "t")
    write_delimited(spark.createDataFrame(rows, "id long, text string"), out)
    assert sorted(tuple(r) for r in read_delimited(spark, out, "id long, text string").collect()) == rows


def test_archive_keeps_edge_spaces_and_empty_bodies(spark):
    # Made-up articles.
    t = dt.datetime(2024, 3, 5, 10)
    rows = [(f"title {k}", t, t, f"link{k}", body, "2024-03-05", "s") for k, body in enumerate([" a ", "", None, "\tb|\"c\"\n"])]
    schema = news_archive.RECORD_SCHEMA + ", date string, source string"
    base = tempfile.mkdtemp(prefix="archive-")
    assert news_archive.append_articles(spark, base, spark.createDataFrame(rows, schema)) == 4
    assert sorted((tuple(r) for r in news_archive.read_archive(spark, base).collect()), key=lambda r: r[3]) == rows


def test_numbers_print_shortest_text_that_reads_back(spark):
    values = [1 / 3, 1e-12, 3.0, -2.5, 1e20, 0.1 + 0.2]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "n double").select(Q.num_text(F.col("n"))).collect()]
    assert [float(x) for x in got] == values and got[2:4] == ["3", "-2.5"]


def test_skew_of_small_values_is_not_zero(spark):
    rows = [(g, "acc", v * s) for g, s in ((1, 1.0), (2, 1e-6)) for v in (1.0, 2.0, 3.0, 4.0, 10.0)] + [(3, "acc", 0.5)] * 4
    skew = {r["g"]: r["skew"] for r in moment_stats(spark.createDataFrame(rows, "g int, channel string, value double"), ["g"]).collect()}
    assert abs(skew[1] - 1.697) < 1e-3 and abs(skew[1] - skew[2]) < 1e-9 and skew[3] == 0


def test_valid_specs_without_rows_match(spark):
    questions = spark.createDataFrame([(1,)], "question_id long")
    none = spark.createDataFrame([], "question_id long, rank long, status string, vals array<struct<n: double, t: string>>")
    ok = spark.createDataFrame([(1, "ok")], "question_id long, status string")
    row = Q.compare_results(none, none, questions, ok, ok).first()
    assert (row["gold_status"], row["pred_status"], row["match"]) == ("ok", "ok", True)


def test_signal_file_keeps_edge_spaces(spark):
    base = tempfile.mkdtemp(prefix="signals-")
    t = dt.datetime(2024, 1, 2, 9)
    # A made-up article whose title has a space on either side.
    spark.createDataFrame([(" 1月2日稳 ", t, t, "u", "", "2024-01-02", "s")],
                          "title string, w_time timestamp_ntz, n_time timestamp_ntz, link string, info string, date string, source string"
                          ).write.parquet(f"{base}/news_articles.parquet")
    got = news.news_signal_job(spark, base, out_dir=f"{base}/out")
    back = read_delimited(spark, f"{base}/out/signals", got.schema.simpleString()[7:-1].replace(":", " "))
    assert back.first()["title"] == got.first()["title"] == " 1月2日稳 "


def test_replayed_batch_quarantines_once(spark):
    base = tempfile.mkdtemp(prefix="replay-")
    # Made-up failed page.
    batch = spark.createDataFrame([("u", dt.datetime(2024, 3, 5), None, None, None, None, "no time")],
                                  "url string, fetched_at timestamp_ntz, title string, n_time timestamp_ntz, info string, source string, error string")
    for _ in range(2):
        ingest_batch(batch, f"{base}/archive", f"{base}/quarantine")
    assert spark.read.parquet(f"{base}/quarantine").count() == 1
