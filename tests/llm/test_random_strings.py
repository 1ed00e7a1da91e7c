"""Random strings beyond the known kinds of secrets, on held-out samples."""

from __future__ import annotations

import random
import string

from quarry.llm import secrets


def test_keys_of_letters_are_told_from_words(spark):
    rng = random.Random(11)
    syllables = ("ka", "to", "mi", "ren", "sol", "du", "ing", "er", "an", "the")
    key = lambda alphabet, n=24: "".join(rng.choices(alphabet, k=n))  # made-up keys
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(7, 10)))
    every = [*map(str.capitalize, [*string.ascii_lowercase, *syllables]), *syllables, "2024", "A.M.", "NATO"]
    prose = lambda: " ".join(a + b for a, b in zip(rng.choices(every, k=300), rng.choices(syllables, k=300), strict=True))
    train = [f"{word()} {word()} secret = {key(string.ascii_letters + string.digits)} {prose()}" for _ in range(1000)]
    ratios = secrets.train_markov(spark.createDataFrame(list(enumerate(train)), "doc_id long, text string"))
    keys = [key(alphabet) for alphabet in (string.ascii_letters, string.ascii_uppercase, string.ascii_letters + string.digits) * 100]
    assert sum(secrets.random_strings(k, ratios) == [(0, 24)] for k in keys) >= 0.95 * len(keys)
    assert sum(bool(secrets.random_strings(w, ratios)) for w in (word() for _ in range(300))) <= 3
