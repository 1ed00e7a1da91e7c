"""Exact histogram of encoded document lengths, and what it answers for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import encoder, read_vocabulary
from quarry.session import read_table, ship_package


def length_histogram(docs: DataFrame, by: str = "lang", vocabulary: str | None = None) -> DataFrame:
    """Number of documents of each token length: (``by``, tokens, documents). A null text has length 0."""
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value)
        for batch in batches:
            sizes = [len(encode(x.as_py() or "")) // 4 for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64())], ["key", "tokens"])

    kind = docs.schema[by].dataType.simpleString()
    return (docs.select(F.col(by).alias("key"), "text").mapInArrow(measure, f"key {kind}, tokens long")
            .groupBy(F.col("key").alias(by), "tokens").agg(F.count("*").alias("documents")))


def context_limits(histogram: DataFrame, by: str = "lang") -> DataFrame:
    """Add to each length of a histogram what a context limit of that many tokens means for its group.

    documents_over: documents longer than the limit. quantile: share of
    documents that fit. tokens_fitting: tokens of the documents that fit.
    tokens_truncated: tokens left when every document is cut at the limit. For a
    limit between two lengths, truncated totals are linear between their rows.
    The windows hold one row per distinct length, not per document.
    """
    longer = Window.partitionBy(by).orderBy(F.desc("tokens")).rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(by)
    sums = histogram.select(
        by, "tokens", "documents",
        F.coalesce(F.sum("documents").over(longer), F.lit(0)).alias("documents_over"),
        F.coalesce(F.sum(F.col("tokens") * F.col("documents")).over(longer), F.lit(0)).alias("tokens_over"),
        F.sum("documents").over(group).alias("all_documents"),
        F.sum(F.col("tokens") * F.col("documents")).over(group).alias("all_tokens"))
    fitting = F.col("all_tokens") - F.col("tokens_over")
    return sums.select(
        by, "tokens", "documents", "documents_over",
        (1 - F.col("documents_over") / F.col("all_documents")).alias("quantile"),
        fitting.alias("tokens_fitting"),
        (fitting + F.col("documents_over") * F.col("tokens")).alias("tokens_truncated"))


def documents_by_length(spark: SparkSession, root: str) -> DataFrame:
    """Length histogram of all documents by language, with totals for every context limit."""
    return context_limits(length_histogram(read_table(spark, root, "documents", ["lang", "text"])))
