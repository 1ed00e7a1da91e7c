"""The quality model against a plain version of it, junk in other scripts, and abusive words."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import quality

WORDS = ("ka", "to", "mi", "ren", "sol", "du")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(WORDS, k=rng.randint(2, 4))) for _ in range(n))


def plain_probability(texts: list[str]):
    """Interpolated modified Kneser-Ney probability of a gram's last character, from dictionaries."""
    counts = {4: Counter(("   " + t)[k:k + 4] for t in texts for k in range(len(t)))}
    for k in (3, 2, 1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    discounts, contexts = {}, {}
    for k, found in counts.items():
        n = [max(1, sum(c == i for c in found.values())) for i in range(1, 5)]
        share = n[0] / (n[0] + 2 * n[1])
        discounts[k] = [min(i, max(0.1, i - (i + 1) * share * n[i] / n[i - 1])) for i in (1, 2, 3)]
        contexts[k] = defaultdict(lambda: [0, 0.0])
        for g, c in found.items():
            contexts[k][g[:-1]][0] += c
            contexts[k][g[:-1]][1] += discounts[k][min(c, 3) - 1]

    def probability(gram: str) -> float:
        k = len(gram)
        if not k:
            return 1 / 65536
        lower = probability(gram[1:])
        if gram[:-1] not in contexts[k]:
            return lower
        total, left = contexts[k][gram[:-1]]
        c = counts[k][gram]
        return (c - (discounts[k][min(c, 3) - 1] if c else 0)) / total + left / total * lower

    return probability


def test_perplexities_equal_a_plain_model(spark):
    rng = random.Random(3)
    trusted = [prose(rng, 30) for _ in range(20)] + ["Ёлка ☃ 𝄞 und mehr", "x"]
    texts = [prose(rng, 20), "ka𝄞to Ёл", "Ünknown wörds", "q", trusted[0]]
    none = spark.createDataFrame([], "lang string, word long")
    counts = quality.count_grams(spark.createDataFrame([("en", t) for t in trusted], "lang string, text string"))
    rows = [(k * 40_000, "en", t) for k, t in enumerate(texts)] + [(7, "en", " \n"), (8, "fr", "mot"), (9, "en", None), (None, "en", texts[0])]
    got = {r["doc_id"]: r["perplexity"] for r in quality.perplexities(spark.createDataFrame(rows, "doc_id long, lang string, text string"), counts, none).collect()}

    def units(text: str) -> str:  # the model's characters are UTF-16 units; a repeated word stands after character 1
        text = re.sub(r"(?<!\S)(\S+) (?=\1(?!\S))", "\\1\x01", text)
        return "".join(map(chr, np.frombuffer(text.encode("utf-16-le"), np.uint16).tolist()))

    probability = plain_probability([units(t) for t in trusted])
    for k, text in enumerate(texts):
        padded = "   " + units(text)
        logs = [math.log(probability(padded[i:i + 4])) for i in range(len(padded) - 3)]
        assert got[k * 40_000] == pytest.approx(math.exp(-sum(logs) / len(logs)), rel=1e-5), text
    assert got[7] is got[8] is got[9] is None and got[None] == pytest.approx(got[0])


def test_junk_in_other_scripts_is_rejected(spark):
    rng = random.Random(5)
    syllables = ("при", "вет", "ми", "ро", "зна", "ком")
    good = [" ".join("".join(rng.choices(syllables, k=3)) for _ in range(60)) for _ in range(40)]
    # Made-up junk: characters of the same script in random order.
    junk = ["".join(rng.choices("абвгдежзийклмнопрстуфхцчшщъыьэюя ", k=300)) for _ in range(5)]
    docs = spark.createDataFrame([(k, "ru", t) for k, t in enumerate(good + junk)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([(k, 1, 0) for k in range(25)], "doc_id long, quality int, toxic int")
    assert {r["doc_id"] for r in quality.judge_documents(docs, labels).where("not keep").collect()} == set(range(40, 45))


def test_abusive_words_are_learned_from_labels(spark):
    rng = random.Random(9)
    clean = [prose(rng, 60) for _ in range(80)]
    # "grolk" is an insult made up for this test. One toxic text without it has many copies.
    toxic = [prose(rng, 30) + " Grolk! " + prose(rng, 30) for _ in range(20)]
    copied = prose(rng, 30) + " rarekami " + prose(rng, 30)
    rows = [(k, "en", t) for k, t in enumerate(clean + toxic + [copied] * 30)] + [(500, "en", "rarekami " + prose(rng, 40)), (501, "en", prose(rng, 40) + " grolk.")]
    labels = [(k, 1, 0) for k in range(60)] + [(k, 1, 1) for k in range(80, 95)] + [(k, 1, 1) for k in range(100, 130)]
    judged = quality.judge_documents(spark.createDataFrame(rows, "doc_id long, lang string, text string"),
                                     spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert {r["doc_id"] for r in judged.where("abusive > 0").collect()} == {*range(80, 100), 501}
    assert judged.where("keep").count() == len(rows) - 21


def test_counting_holds_little_more_than_the_distinct_grams():
    rng = random.Random(2)
    text = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12_000))
    batch = pa.record_batch([pa.array(["en"]), pa.array([text])], ["lang", "text"])
    tracemalloc.start()
    try:
        parts = list(quality._add_up((batch for _ in range(60)), 1))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    grams, cuts = quality.text_grams(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
    assert sum(int(n.sum()) for _, _, n in parts) == 60 * cuts[-1]
    assert {int(g) for _, found, _ in parts for g in found} == set(grams.tolist())
    assert peak < 60e6
