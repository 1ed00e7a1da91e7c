"""Benchmark passages in training texts, found through spaced seeds in DataFrame operations.

A seed mask names some of nine words in a row and ignores the others, so a
replaced word breaks only the seeds that look at it. Words under each mask are
hashed at every position of texts and benchmark items; where hashes meet, both
are laid side by side and compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table

MASKS = ((0, 1, 3, 4, 8), (0, 1, 2, 7, 8), (0, 2, 4, 5, 6))
SPAN = 1 + max(m[-1] for m in MASKS)
WINDOW = 12
PERCENT = 75
BLOCK_SEEDS = 500_000
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def word_array(text: Column) -> Column:
    """Lower-case runs of letters and digits, in order; empty strings may stand at both ends.

    In scripts without spaces between words, each character is a word.
    """
    return F.split(F.regexp_replace(F.lower(text), UNSPACED, " $0 "), r"[^\p{L}\p{N}]+")


def seeds(texts: DataFrame) -> DataFrame:
    """A row for each position of ``words`` with nine words to come, and each mask: columns of ``texts``, position (from 0), seed."""
    at = texts.where(F.size("words") >= SPAN).withColumn("position", F.explode(F.sequence(F.lit(0), F.size("words") - SPAN)))
    marks = [F.xxhash64(F.lit(k), *(F.get("words", F.col("position") + o) for o in mask)) for k, mask in enumerate(MASKS)]
    return at.withColumn("seed", F.explode(F.array(*marks)))


def _equal_words(window: int) -> Column:
    """Most equal words in any ``window`` neighbouring places of text and item laid side by side (the whole item if shorter)."""
    side = F.transform("item_words", lambda w, k: F.when(
        F.coalesce(F.get("beside", F.when(k >= F.col("lead"), k - F.col("lead"))) == w, F.lit(False)), 1).otherwise(0))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("item_words") - F.lit(window - 1)))
    return F.array_max(F.transform(starts, lambda s: F.aggregate(F.slice(side, s, window), F.lit(0), lambda a, b: a + b)))


def _short_leaks(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Verbatim copies of items too short for the masks: doc_id, item_id, n, equal_words."""
    items = items.where(F.size("words").between(1, SPAN - 1)).select("item_id", F.col("words").alias("item_words"), F.size("words").alias("n"))
    sizes = {r["n"]: r["count"] for r in items.groupBy("n").count().collect()}
    blocks = max(1, -(-sum(sizes.values()) // BLOCK_SEEDS))
    at = texts.withColumn("position", F.explode(F.sequence(F.lit(1), F.size("words"))))
    runs = [F.slice("words", F.col("position"), n) for n in sorted(sizes)]
    at = at.select("doc_id", F.explode(F.array(*runs)).alias("item_words"))
    found = None
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k)
        hits = at.join(F.broadcast(part), "item_words").select("doc_id", "item_id", "n", F.col("n").alias("equal_words"))
        found = hits if found is None else found.union(hits)
    return found


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, percent: int = PERCENT) -> DataFrame:
    """Documents that hold benchmark passages: one row (doc_id, item_id, equal_words) per pair.

    A document holds a passage of an item if, in some ``window`` neighbouring
    words (or the whole item, if shorter), at least ``percent`` % are equal in
    place; equal_words is the largest number found. Case, punctuation and white
    space don't count. Items of fewer than nine words must occur word for word.
    Items without words, null texts and rows without ids are left out; repeated rows give one result.

    The benchmark is broadcast in blocks of about ``BLOCK_SEEDS`` seeds; each
    block is one pass over the documents.
    """
    items = benchmark.where("item_id is not null").select("item_id", F.filter(word_array(F.col("text")), lambda w: w != "").alias("words")).distinct()
    marked = seeds(items).select("seed", F.col("position").alias("item_position"), "item_id", F.col("words").alias("item_words"))
    blocks = -(-marked.count() // BLOCK_SEEDS)
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", word_array(F.col("text")).alias("words"))
    found = _short_leaks(texts, items) if items.where(F.size("words").between(1, SPAN - 1)).limit(1).count() else None
    for k in range(max(1, blocks)):
        part = marked.where(F.pmod(F.xxhash64("item_id"), F.lit(max(1, blocks))) == k)
        first = F.col("position") - F.col("item_position")  # where the item's first word would stand; before the text if negative
        # Many seeds lead to the same place of a text: it is cut out at once and compared once.
        places = seeds(texts).join(F.broadcast(part), "seed").select(
            "doc_id", "item_id", "item_words", first.alias("first"), F.greatest(F.lit(0), -first).alias("lead"),
            F.slice("words", F.greatest(F.lit(0), first) + 1, F.size("item_words")).alias("beside"))
        places = places.groupBy(*places.columns).agg(F.count("*").alias("seeds"))
        # Reading the count keeps the comparison behind the grouping; before it, Spark would compare at every seed.
        hits = places.select("doc_id", "item_id", F.size("item_words").alias("n"), F.when(F.col("seeds") > 0, _equal_words(window)).alias("equal_words"))
        hits = hits.where(F.col("equal_words") * 100 >= F.least("n", F.lit(window)) * percent)
        found = hits if found is None else found.union(hits)
    return found.groupBy("doc_id", "item_id").agg(F.max("equal_words").alias("equal_words"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold benchmark passages."""
    leaks = benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def leaking_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents that hold passages of the benchmark table."""
    return benchmark_leaks(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark", ["item_id", "text"]))
