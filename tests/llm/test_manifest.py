"""Merkle manifests against a tree built node by node."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, tree string, root string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: trees of 1 to 600 leaves, nulls, empty and long texts, a repeated row and a repeated id."""
    out = [(k, "en", f"text {k}", "x", "y") for k in range(600)] + [(1000 + k, "de", "ö" * k, "x", "y") for k in range(257)]
    out += [(2000, None, None, "x", "y"), (None, None, "", "x", "y"), (2001, "", "a" * 50_000, "x", "y"), (3000, "fr", "one", "x", "y")]
    return out + [out[5], (7, "en", "other text", "x", "y")]


def test_roots_and_proofs(spark, rows):
    found = manifest.merkle_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS, "doc_id", "lang")
    got = manifest.verify_leaves(found, "leaf").collect()
    trees: dict = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[1], []).append(leaf(row))
    subroots = {lang: root_of(leaves) for lang, leaves in trees.items()}
    assert sorted(r["leaf"] for r in got) == sorted(map(leaf, rows))
    assert {r["root"] for r in got} == {root_of(list(subroots.values()))}
    assert {r["subroot"] for r in got} == set(subroots.values())
    assert all(r["verified"] for r in got)
    assert all(r["proof_sha256"] == digest(*(left + right for left, right in r["proof"])) for r in got)
    assert len({r["proof_sha256"] for r in got}) == len(rows)
    assert max(len(r["proof"]) for r in got) == 10 + 3  # 602 leaves, five trees


def test_changed_rows_fail(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("text_now", F.when(F.col("doc_id") % 5 == 0, "changed for the test").otherwise(F.col("text")))
    docs = docs.withColumn("received", manifest.row_digest(F.col("doc_id"), F.col("lang"), F.col("text_now")))
    got = manifest.verify_leaves(manifest.merkle_manifest(docs, COLUMNS, "doc_id", "lang", keep=["received"]), "received").collect()
    assert all(r["verified"] == (r["doc_id"] is None or r["doc_id"] % 5 > 0) for r in got)


def test_smallest_tables(spark, rows):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.merkle_manifest(none, COLUMNS, "doc_id", "lang").count() == 0
    only = manifest.merkle_manifest(spark.createDataFrame(rows[:1], SCHEMA), COLUMNS, "doc_id", "lang").first()
    assert only["leaf"] == only["subroot"] == only["root"] == leaf(rows[0]) and only["proof"] == []
