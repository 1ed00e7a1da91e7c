"""Corpus operators on small made-up rows against brute-force versions, round trips and odd rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import chat, decontamination, exact_search, licenses, packing, quality, secrets, token_counts
from quarry.llm.tokens import Encoder, read_vocabulary

DOCS = "doc_id long, text string, lang string, leader long, gram string"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(("ka", "to", "mi", "ren", "sol", "du"), k=rng.randint(2, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, null and empty texts, repeated rows, a null id, clashing extra columns."""
    rng = random.Random(4)
    texts = [prose(rng, rng.choice((3, 30, 200))) for _ in range(30)]
    for k in range(10):
        near = list(texts[k])
        near[rng.randrange(len(near))] = "changed"
        texts += [near, texts[k]]
    out = [(k, " ".join(t), "en", 1, "x") for k, t in enumerate(texts)]
    return out + [(900, None, "en", 1, "x"), (901, "", None, 1, "x"), (902, " \n\t", "en", 1, "x"), (903, "one two", "en", 1, "x"),
                  (904, "One  TWO", "en", 1, "x"), (905, "é" * 50_000, "fr", 1, "x"), out[0], (None, "no id here at all", "en", 1, "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_token_ids_become_numbers_without_a_copy():
    ids = pa.array([b"", b"\1\0\0\0\2\0\0\0", b"\3\0\0\0"], pa.large_binary())
    for batch in (pa.record_batch([ids], ["ids"]), pa.record_batch([ids], ["ids"]).slice(2)):
        [out] = packing._as_numbers(iter([batch]))
        assert out.column("ids").to_pylist() == ([[], [1, 2], [3]] if len(batch) == 3 else [[3]])
        start = out.column("ids").values.buffers()[1].address - ids.buffers()[2].address
        assert start == (0 if len(batch) == 3 else 8)


def test_encoder_equals_whole_text_encoding():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    encode, rng = Encoder(read_vocabulary(None)), random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices(("a", "b's", " ", "  ", "\n", "\t", ".", "12", "é", "　", "<|endoftext|>"), k=rng.randrange(12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_holds_every_token_once(docs, none, rows):
    encode, pieces = Encoder(read_vocabulary(None)), packing.pack_documents(docs).collect()
    tokens = [encode(r[1] or "") + bytes(4) for r in rows]
    assert sum(p["length"] for p in pieces) == sum(len(t) // 4 for t in tokens)
    by_id = {r[0]: t for r, t in zip(rows, tokens, strict=True)}
    sequences = {}
    for p in pieces:
        assert np.array(p["ids"], "<u4").tobytes() == by_id[p["doc_id"]][4 * p["start"]:4 * (p["start"] + p["length"])]
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    totals = []
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == np.cumsum([0, *(n for _, n in parts[:-1])]).tolist()
        totals.append(sum(n for _, n in parts))
    assert max(totals) <= 1024 and sum(n < 1024 for n in totals) <= 3
    sums = packing.with_checksums(packing.pack_documents(docs)).collect()
    assert len(sums) == len(pieces)
    assert all(zlib.crc32(by_id[p["doc_id"]][4 * p["start"]:4 * (p["start"] + p["length"])]) == p["ids_crc32"] for p in sums)
    assert packing.pack_documents(none).count() == 0


def test_context_limits_equal_direct_sums(docs, rows):
    encode = Encoder(read_vocabulary(None))
    sizes = [len(encode(r[1] or "")) // 4 for r in rows if r[2] == "en"]
    for r in token_counts.context_limits(token_counts.length_histogram(docs)).where("lang = 'en'").collect():
        limit = r["tokens"]
        assert r["documents"] == sizes.count(limit) and r["documents_over"] == sum(n > limit for n in sizes)
        assert r["tokens_truncated"] == sum(min(n, limit) for n in sizes) and r["tokens_fitting"] == sum(n for n in sizes if n <= limit)


def test_leaks_survive_replaced_words(spark, docs, none):
    rng = random.Random(5)
    items = [(k, " ".join(prose(rng, 25))) for k in range(5)]
    benchmark, texts = spark.createDataFrame([*items, (8, None), (9, "short one")], "item_id long, text string"), []
    for k, item in items:
        words = item.upper().split()
        words[4] = words[15] = "replaced"
        texts.append((k, " ".join(prose(rng, 40) + words + prose(rng, 40)), "en", 1, "x"))
    found = decontamination.benchmark_leaks(docs.union(spark.createDataFrame([(k + 5000, *r) for k, *r in texts], DOCS)), benchmark)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(k + 5000, k) for k in range(5)]
    assert decontamination.benchmark_leaks(none, benchmark).count() == 0
    assert decontamination.without_leaks(docs, benchmark).count() == docs.count()


def test_short_and_unspaced_benchmark_items_are_found(spark):
    # Made-up questions and texts.
    items = [(1, "What is the tallest hill?"), (2, "哪一座山是这个国家最高的山峰呢"), (3, "Who was here")]
    texts = [(1, "He asked: what is the TALLEST hill"), (2, "他问哪一座山是这个国家最高的山峰呢然后走了"), (3, "what is the hill, who is here")]
    found = decontamination.benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (2, 2)]


def test_every_license_notice_is_found(spark, docs):
    # Made-up texts around each known notice.
    texts = [(k, f"some words before it\n{text.upper()} and some more after", "en", 1, "x") for k, (_, text) in enumerate(licenses.NOTICES)]
    found = {(r["doc_id"], r["license"]) for r in licenses.license_notices(spark.createDataFrame(texts, DOCS), licenses.notice_table(spark)).collect()}
    assert {(k, name) for k, (name, _) in enumerate(licenses.NOTICES)} <= found
    assert licenses.license_notices(docs, licenses.notice_table(spark)).count() == 0


def test_exact_search_equals_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = [(k, rng.normal(size=6).round(1).tolist()) for k in range(400)]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    table = np.array([np.floor(1024 * np.array(v, np.float32).astype(float)) for _, v in vectors]).astype(int)
    got = exact_search.top_scores(df, F.col("vec_id") % 100 == 0, k=10).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 400, 100):
        scores = table @ table[q]
        want += [(q, n + 1, k, int(scores[k])) for n, k in enumerate(sorted(set(range(400)) - {q}, key=lambda k: (-scores[k], k))[:10])]
    assert [tuple(r) for r in got] == want


def test_index_rules_out_vectors_and_keeps_the_best():
    rng = np.random.default_rng(2)
    dense = np.floor(1024 * rng.normal(size=(3000, 64))).astype(np.int64)
    sparse = np.where(rng.random((3000, 64)) < 0.05, dense, 0)
    for table, most in ((dense, 750), (sparse, 750), (dense[:30], 30), (np.repeat(dense[:50], 20, axis=0), 1000), (np.zeros((40, 3), np.int64), 40)):
        index = exact_search.ImpactIndex(table)
        for query in (*table[:8], -table[0], np.zeros_like(table[0])):
            scores = table @ query
            members = index.search(query, 10)
            assert set(np.flatnonzero(scores >= np.sort(scores)[-10])) <= set(members)
            assert len(members) <= most or not query.any()


def test_quality_rejects_text_unlike_trusted(spark, none):
    rng = random.Random(6)
    good = [(k, " ".join(prose(rng, 150)), "en", 1, "x") for k in range(60)]
    # Made-up junk: capitals with marks, and one word again and again.
    bad = [(k + 100, " ".join(w.upper() + "!!" for w in prose(rng, 80)), "en", 1, "x") for k in range(5)]
    bad += [(k + 200, " ".join(prose(rng, 1) * 80), "en", 1, "x") for k in range(5)]
    odd = [(300, None, "en", 1, "x"), (301, "", None, 1, "x"), (302, "texte", "fr", 1, "x")]
    labels = spark.createDataFrame([(k, 1, 0) for k in range(30)] + [(100, 0, 0)], "doc_id long, quality int, toxic int")
    judged = quality.judge_documents(spark.createDataFrame(good + bad + odd, DOCS), labels).collect()
    assert {r["doc_id"] for r in judged if not r["keep"]} == {r[0] for r in bad}
    assert quality.judge_documents(none, labels).count() == 0


def test_secrets_in_made_up_texts(spark, docs):
    # Invented credentials, made up for this test.
    key, code = "AKIA" + "Q7Z3" * 4, "9f3b" * 7
    texts = [(k, f"é Password = '{k}aX9/zz{k}' and {key} or {code}, password=abc") for k in range(40)] + [(99, None), (98, "secret: 12345")]
    got = {r["doc_id"]: r for r in secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    text = texts[3][1]
    spans = [("assign", "Password = '3aX9/zz3"), ("access", key), ("hex", code)]
    assert got[3]["spans"] == ",".join(f"{k}:{text.index(s)}:{text.index(s) + len(s)}" for k, s in spans)
    assert (got[99]["spans"], got[98]["spans"], got[3]["n_assign"]) == ("", "", 1)
    ratios = np.full((68, 68), 2.0)
    ratios[27:53, 27:53] = -1  # two small letters in a row are ordinary
    assert secrets.random_strings("xx 7Gh2kQ9zLm4Tr8Wp1 ordinarywordswithout", ratios) == [(3, 20)]
    assert secrets.find_secrets(docs).count() == docs.count()


def test_chat_template_round_trip():
    rng = random.Random(7)
    for _ in range(2000):
        turns = [tuple("".join(rng.choices(("### ", "#", "\\", "</turn>", "</turn>\n", "<", "/turn>", ": ", "a", "\n"), k=rng.randrange(7))) for _ in range(2))
                 for _ in range(rng.randrange(4))]
        text, mask = chat.format_turns(turns, learn="a")
        assert chat.read_turns(text) == turns
        assert [chat.unescape(text[a:a + n]) for a, n in mask] == [t for r, t in turns if r == "a"]


def test_best_branch_of_a_reply_tree(spark):
    # Made-up tree: two answers, the second with a better follow-up; 7 and 8 answer each other.
    rows = [(1, "1", None, "user", "q", 0.0), (1, "2", "1", "assistant", "a", 2.0), (1, "3", "1", "assistant", "b", 1.0),
            (1, "4", "3", "user", None, 5.0), (1, "7", "8", "user", "x", 9.0), (1, "8", "7", "user", "y", 9.0), (1, "9", "8", "user", "z", 9.0)]
    df = spark.createDataFrame(rows, "tree long, node string, parent string, role string, text string, score double")
    got = chat.format_conversations(df, branches=2).orderBy("branch").collect()
    assert [chat.read_turns(r["formatted"]) for r in got] == [[("user", "q"), ("assistant", "b"), ("user", "")], [("user", "q"), ("assistant", "a")]]
