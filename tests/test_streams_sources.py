"""Streams (restart without repeats), file sources (round trips) and line numbering."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from oracle import assert_same
from quarry.operators.mail import alert_text
from quarry.plans import mail
from quarry.sources import news_archive
from quarry.sources.delimited import read_delimited, write_delimited
from quarry.sources.embeddings import read_embedding_object
from quarry.sources.lines import numbered_lines
from quarry.sources.questions import number_question_lines, read_question_files, with_cond_structs
from quarry.sources.signal_matrix import read_signal_matrix
from quarry.streaming import mail_alerts, news_ingest


def test_alert_text(spark):
    df = spark.createDataFrame([("[a][b] x",), ("plain",), (None,), ("[t] a]b",)], "s string")
    assert [r[0] for r in df.select(alert_text(F.col("s"))).collect()] == [" x", "plain", None, "b"]


def test_mail_stream_restart_emits_nothing_twice(spark, root):
    base = tempfile.mkdtemp(prefix="mail-")
    src = os.path.join(base, "in")
    start = dt.datetime(2023, 6, 1)
    m = mail.mailbox(spark, root)
    m.where(F.col("received_at") < dt.datetime(2024, 1, 1)).write.parquet(os.path.join(src, "part1"))
    outbox, ckpt = mail_alerts.default_paths(base)
    mail_alerts.run_mail_alerts(spark, os.path.join(src, "*"), outbox, ckpt, start)
    first = mail_alerts.read_outbox(spark, outbox).count()
    mail_alerts.run_mail_alerts(spark, os.path.join(src, "*"), outbox, ckpt, start)
    assert mail_alerts.read_outbox(spark, outbox).count() == first
    m.where(F.col("received_at") >= dt.datetime(2024, 1, 1)).write.parquet(os.path.join(src, "part2"))
    mail_alerts.run_mail_alerts(spark, os.path.join(src, "*"), outbox, ckpt, start)
    out = mail_alerts.read_outbox(spark, outbox)
    assert out.count() == out.select("message_id").distinct().count()
    expected = m.where(F.col("received_at") > start).select("message_id").distinct().count()
    assert out.count() == expected


def test_mail_stream_matches_sql(spark, root):
    assert_same(mail.mail_alert_stream(spark, root), root, mail.MAIL_ALERT_STREAM_SQL)
    assert_same(mail.snapshot_diff(spark, root), root, mail.SNAPSHOT_DIFF_SQL)


def test_news_archive_writes_one_file_to_a_folder(spark):
    base = tempfile.mkdtemp()
    rows = spark.range(0, 60, 1, 12).selectExpr(
        "'t' as title", "timestamp_ntz'2024-01-02 00:00:00' as w_time", "timestamp_ntz'2024-01-02 00:00:00' as n_time",
        "concat('l', id) as link", "'x' as info", "'2024-01-02' as date", "concat('s', id % 3) as source")
    assert news_archive.append_articles(spark, base, rows) == 60
    for source in ("s0", "s1", "s2"):
        folder = os.path.join(base, "records", "date=2024-01-02", f"source={source}")
        assert len([f for f in os.listdir(folder) if f.startswith("part-")]) == 1


def test_news_archive_round_trip(spark):
    base = tempfile.mkdtemp(prefix="arch-")
    t = dt.datetime(2024, 1, 2, 3, 4, 5)
    # Made-up records with a pipe, a quote and a newline inside fields.
    rows = spark.createDataFrame([("a|b \"q\"", t, t, "http://x/1", "line1\nline2|x", "2024-01-02", "s1"),
                                  ("c", t, t, "http://x/2", None, "2024-01-03", "s2")],
                                 "title string, w_time timestamp_ntz, n_time timestamp_ntz, link string, info string, "
                                 "date string, source string")
    assert news_archive.append_articles(spark, base, rows) == 2
    assert news_archive.append_articles(spark, base, rows) == 0
    back = {r["link"]: r for r in news_archive.read_archive(spark, base).collect()}
    assert back["http://x/1"]["title"] == 'a|b "q"' and back["http://x/1"]["info"] == "line1\nline2|x"
    assert back["http://x/1"]["w_time"] == t
    assert news_archive.read_archive(spark, base, source="s2").count() == 1
    assert news_archive.read_archive(spark, base, since="2024-01-03").count() == 1
    assert news_archive.read_index(spark, base).count() == 2


def test_numbered_lines_across_files(spark):
    base = tempfile.mkdtemp(prefix="lines-")
    for name, lines in [("a.txt", ["0", "1", "2"]), ("b.txt", ["3", "4"])]:
        with open(os.path.join(base, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    got = [(r["line"], r["value"]) for r in numbered_lines(spark, base).orderBy("line").collect()]
    assert got == [(i, str(i)) for i in range(5)]


def test_signal_matrix_round_trip(spark):
    base = tempfile.mkdtemp(prefix="sig-")
    for ch, lines in [("x", ["1 2 3", "4 5"]), ("y", ["7 8 9", "10 11"])]:
        os.makedirs(os.path.join(base, ch))
        with open(os.path.join(base, ch, "part"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    with open(os.path.join(base, "labels"), "w") as fh:
        fh.write("3\n1\n")
    df = read_signal_matrix(spark, {"x": os.path.join(base, "x"), "y": os.path.join(base, "y")},
                            os.path.join(base, "labels"))
    got = sorted((r["series_id"], r["step"], r["x"], r["y"], r["label"]) for r in df.collect())
    assert got == [(0, 0, 1.0, 7.0, 2), (0, 1, 2.0, 8.0, 2), (0, 2, 3.0, 9.0, 2), (1, 0, 4.0, 10.0, 0),
                   (1, 1, 5.0, 11.0, 0)]


def test_embedding_object_keeps_last_duplicate(spark):
    base = tempfile.mkdtemp(prefix="emb-")
    with open(os.path.join(base, "e.json"), "w", encoding="utf-8") as fh:
        fh.write('{"甲": [1.0, 2.0], "\\"q": [0.5], "甲": [3.0, 4.0]}')
    got = {r["token"]: list(r["vector"]) for r in read_embedding_object(spark, base).collect()}
    assert got == {"甲": [3.0, 4.0], '"q': [0.5]}


def test_question_files_quarantine(spark):
    base = tempfile.mkdtemp(prefix="q-")
    os.makedirs(os.path.join(base, "val"))
    with open(os.path.join(base, "val", "q.json"), "w", encoding="utf-8") as fh:
        fh.write(json.dumps({"question_id": 1, "question": "甲是多少", "table_id": "t",
                             "sql": {"sel": [0], "agg": [0], "conds": [["1", "x", "v"]], "cond_conn_op": 0}},
                            ensure_ascii=False) + "\n")
        fh.write("{broken\n")  # made-up malformed line
    good, bad = read_question_files(spark, {"val": os.path.join(base, "val")})
    assert good.count() == 1 and bad.count() == 1
    r = with_cond_structs(good).first()
    assert r["cond_structs"][0]["col"] == 1 and r["cond_structs"][0]["op"] is None and r["split"] == "val"


def test_delimited_round_trip_with_odd_fields(spark):
    # Made-up rows: separators, quotes and line feeds inside fields, nulls, non-ASCII text.
    rows = [(1, "plain", 1.5), (2, 'a|b "quoted"', None), (3, "line\nfeed", -2.0), (4, None, 0.0), (5, "价格", 3.25)]
    schema = "fragment_id bigint, text string, value double"
    df = spark.createDataFrame(rows, schema)
    for sep in (",", "\t", "|"):
        out = os.path.join(tempfile.mkdtemp(prefix="delimited-"), "t")
        write_delimited(df, out, sep=sep)
        back = read_delimited(spark, out, schema, sep=sep)
        assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def _article(day: str, title: str) -> str:
    # Made-up article page in the shape the extractor reads.
    return (f'<html><h1>{title}</h1><div class="time-source"><div class="time">{day} 09:30</div>'
            '<div class="source" data-source="src">s</div></div><div class="Body"><p>正文</p></div></html>')


def test_news_ingest_keeps_first_fetch_across_batches_and_restarts(spark):
    schema = "url string, fetched_at timestamp_ntz, status int, html string"
    base = tempfile.mkdtemp(prefix="ingest-batches-")
    src = os.path.join(base, "pages")
    archive, quarantine, ckpt = news_ingest.default_paths(base)
    t = dt.datetime(2024, 3, 5, 10, 0)
    first = [("u1", t, 200, _article("2024年03月05日", "a")), ("u1", t - dt.timedelta(hours=1), 200,
                                                                _article("2024年03月05日", "a0")),
             ("u2", t, 200, "<html><div class=\"time-source\"></div></html>")]
    spark.createDataFrame(first, schema).write.mode("append").parquet(src)
    news_ingest.run_news_ingest(spark, src, archive, quarantine, ckpt)
    # A later batch re-fetches u1 with another publication day and brings a new url.
    second = [("u1", t + dt.timedelta(days=2), 200, _article("2024年03月07日", "b")),
              ("u3", t + dt.timedelta(days=2), 200, _article("2024年03月07日", "c"))]
    spark.createDataFrame(second, schema).write.mode("append").parquet(src)
    news_ingest.run_news_ingest(spark, src, archive, quarantine, ckpt)
    got = {r["link"]: (r["title"], r["w_time"]) for r in news_ingest.read_archive(spark, archive).collect()}
    assert got == {"u1": ("a0", t - dt.timedelta(hours=1)), "u3": ("c", t + dt.timedelta(days=2))}
    assert [r["url"] for r in spark.read.parquet(quarantine).collect()] == ["u2"]


def test_news_ingest_corrects_stored_articles(spark):
    base = tempfile.mkdtemp(prefix="ingest-corrections-")
    archive, quarantine, ckpt = news_ingest.default_paths(base)
    src, signals = os.path.join(base, "pages"), os.path.join(base, "signals")
    t, hour = dt.datetime(2024, 3, 5, 10, 0), dt.timedelta(hours=1)
    # Made-up fetches: u1 alone on its day, u2 and u3 together; then earlier fetches of u1 (published a day before) and u2 come late.
    batches = [[("u1", t, 200, _article("2024年03月05日", "3月5日买")), ("u2", t, 200, _article("2024年03月07日", "3月7日买")),
                ("u3", t, 200, _article("2024年03月07日", "3月7日卖"))],
               [("u1", t - 5 * hour, 200, _article("2024年03月04日", "old")), ("u2", t - hour, 200, _article("2024年03月07日", "3月7日卖")),
                ("u3", t + hour, 200, _article("2024年03月07日", "later"))],
               [("u1", t - 2 * hour, 200, _article("2024年03月05日", "between")), ("u4", t, 200, _article("2024年03月05日", "new"))]]
    for batch in batches:
        spark.createDataFrame(batch, "url string, fetched_at timestamp_ntz, status int, html string").write.mode("append").parquet(src)
        news_ingest.run_news_ingest(spark, src, archive, quarantine, ckpt, signals=signals, lateness=3)
    want = [("u1", "old", "2024-03-04"), ("u2", "3月7日卖", "2024-03-07"), ("u3", "3月7日卖", "2024-03-07"), ("u4", "new", "2024-03-05")]
    archived = lambda: sorted((r["link"], r["title"], r["date"]) for r in news_ingest.read_archive(spark, archive).collect())
    assert archived() == want
    assert sorted(r["link"] for r in news_ingest.read_signals(spark, signals).collect()) == ["u2", "u3"]
    # All pages again, in one batch, change nothing.
    news_ingest.run_news_ingest(spark, src, archive, quarantine, ckpt + "-2", signals=signals)
    assert archived() == want


def test_news_ingest_writes_one_file_to_a_folder(spark):
    archive, quarantine, _ = news_ingest.default_paths(tempfile.mkdtemp(prefix="ingest-folders-"))
    # Made-up articles of two days and three sources, one of them missing, each fetched twice, and pages without a time.
    articles = spark.range(0, 120, 1, 12).selectExpr(
        "concat('u', id div 2) as url", "timestamp_ntz'2024-03-05 10:00:00' + make_interval(0, 0, 0, 0, 0, id % 2) as fetched_at",
        "concat('t', id) as title", "timestamp_ntz'2024-03-04 10:00:00' + make_interval(0, 0, 0, id div 2 % 2) as n_time", "'x' as info",
        "array('s0', 's1', null)[id div 2 % 3] as source", "cast(null as string) as error")
    failed = articles.selectExpr("concat('f', url) as url", "fetched_at", "title", "cast(null as timestamp_ntz) as n_time", "info", "source", "'no_time' as error")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        news_ingest.ingest_batch(articles.union(failed), archive, quarantine)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for path, folders in ((archive, 6), (f"{archive}-links", 1), (quarantine, 1)):
        files = [d for d, _, names in os.walk(path) for f in names if f.startswith("part-")]
        assert len(files) == len(set(files)) == folders
    assert sorted((r["link"], r["title"]) for r in news_ingest.read_archive(spark, archive).collect()) == sorted((f"u{k}", f"t{2 * k}") for k in range(60))
    assert spark.read.parquet(quarantine).count() == 120


def test_question_lines_are_numbered_however_files_are_read(spark):
    base = tempfile.mkdtemp(prefix="question-lines-")
    # Made-up questions with edge spaces, line breaks and quotes; equal lines; a broken line; missing and empty specs.
    texts = [" a\n\"b\" ", "　价格", "same", "same", ""]
    lines = [json.dumps({"question": t, "table_id": "t", "sql": {"sel": [k], "agg": [], "conds": [["0", "2", " v "]]}}, ensure_ascii=k % 2 > 0)
             for k, t in enumerate(texts * 40)] + ["{broken", "{}"]
    for split, rows in (("val", lines), ("test", lines[:3])):
        with open(os.path.join(base, split), "w") as out:
            out.write("\n".join(rows) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = number_question_lines(spark, {s: os.path.join(base, s) for s in ("val", "test")}).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r["line"] for r in got if r["split"] == "test") == [0, 1, 2]
    val = sorted((r for r in got if r["split"] == "val"), key=lambda r: r["line"])
    assert [r["line"] for r in val] == list(range(202)) and [r["question"] for r in val] == texts * 40 + [None, None]
    assert val[7]["sel"] == [7] and val[7]["agg"] == [] and val[7]["conds"] == [["0", "2", " v "]] and val[7]["cond_conn_op"] is None


def test_report_round_trip(spark):
    from quarry.session import read_report, write_report

    path = os.path.join(tempfile.mkdtemp(prefix="report-"), "report")
    doc = {"accuracy": 0.5, "folds": [1, 2], "name": "价格", "missing": None}
    write_report(spark, path, doc)
    write_report(spark, path, doc)
    assert read_report(spark, path) == doc


def test_embedding_object_split_across_tasks(spark):
    # Made-up vectors: a pretty-printed object large enough to span several splits, with a repeated token.
    rnd = np.random.default_rng(3)
    entries = [(f"t{i}", rnd.normal(size=8).round(6).tolist()) for i in range(3000)]
    entries.append(("t7", [9.0] * 8))
    base = tempfile.mkdtemp(prefix="emb-split-")
    with open(os.path.join(base, "e.json"), "w", encoding="utf-8") as fh:
        fh.write("{\n" + ",\n".join(f'  "{t}": [\n    ' + ",\n    ".join(map(str, v)) + "\n  ]" for t, v in entries)
                 + "\n}\n")
    expected = {t: v for t, v in entries}
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert spark.read.option("lineSep", "],").text(base).rdd.getNumPartitions() > 4
        got = {r["token"]: list(r["vector"]) for r in read_embedding_object(spark, base).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got.keys() == expected.keys() and got["t7"] == [9.0] * 8
    assert all(np.allclose(got[t], v, rtol=1e-6) for t, v in expected.items())


def test_embedding_object_with_delimiter_inside_a_token(spark):
    base = tempfile.mkdtemp(prefix="emb-odd-")
    with open(os.path.join(base, "e.json"), "w", encoding="utf-8") as fh:
        fh.write('{"a],b": [1.0], "c": [2.0, 3.0]}')
    got = {r["token"]: list(r["vector"]) for r in read_embedding_object(spark, base).collect()}
    assert got == {"a],b": [1.0], "c": [2.0, 3.0]}


def test_stream_reader_takes_a_file_uri(spark, root):
    from quarry.session import stream_reader

    src = "file://" + os.path.abspath(os.path.join(root, "mailbox.parquet"))
    schema = spark.read.parquet(src).schema
    out = os.path.join(tempfile.mkdtemp(prefix="uri-"), "copy")
    q = stream_reader(spark, src, schema).writeStream.format("parquet").option("path", out).option(
        "checkpointLocation", out + "-ckpt").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.read.parquet(out).count() == spark.read.parquet(src).count()
