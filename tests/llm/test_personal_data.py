"""Personal data spans against the patterns as they read, on random texts."""

from __future__ import annotations

import random
import re

import pytest

from quarry.llm import personal_data

SCHEMA = "doc_id long, text string, found string, email_ends int"


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
}


def spans(spark, texts: list) -> list[list[tuple]]:
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA)
    return [[tuple(x) for x in r["found"]] for r in personal_data.find_personal_data(docs).orderBy("doc_id").collect()]


def test_spans_equal_plain_search(spark):
    rng = random.Random(3)
    # Made-up pieces that run together into addresses, numbers and near misses.
    parts = ["1", "2", "9", "25", "255", "4", "0", ".", " ", "-", "+", "(", ")", "@", "a", "b.", "%", "_", "é", "😀", "\n", ".com", "x@y.de",
             "4952935900253052", "1.2.3.4"]
    texts = ["".join(rng.choices(parts, k=k)) for k in (0, 1, 5, 20, 60, 200) * 40 + (9000,)] + [None]
    for text, got in zip(texts, spans(spark, texts), strict=True):
        want = [(kind, m.start(), m.end(), m[0]) for kind, (pattern, fits) in PLAIN.items() for m in re.finditer(pattern, text or "") if fits(m[0])]
        assert [x[:4] for x in got if x[0] in PLAIN] == want


def test_check_digits_and_context(spark):
    # Published sample account numbers, and numbers made up for the test.
    texts = ["IBAN GB82 WEST 1234 5698 7654 32 THEN", "GB82 WEST 1234 5698 7654 33", "DE89370400440532013000.", "XDE89370400440532013000",
             "number 123-45-6780", "her SSN is 123-45-6780", "social security 000-45-6780", "call me: +1 (017) 555-7713", "+1 (017) 555-7713"]
    got = spans(spark, texts)
    assert [[x[0] for x in row] for row in got] == [["iban"], [], ["iban"], [], [], ["ssn"], [], ["phone"], ["phone"]]
    assert got[0][0][1:4] == (5, 32, "GB82 WEST 1234 5698 7654 32")
    assert got[7][0][4] == pytest.approx(got[8][0][4] + personal_data.CONTEXT_SCORE)


def test_long_runs_take_linear_time(spark):
    got = spans(spark, ["a" * 1_000_000, "1" * 500_000, "a." * 100_000 + "@" + "b." * 50_000 + "c", "+1 " + "(" * 200_000, "4952935900253052, " * 20_000])
    assert [len(row) for row in got] == [0, 0, 1, 0, 20_000]
    assert got[4][-1][1:3] == (18 * 19_999, 18 * 19_999 + 16)


def test_empty_table(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
