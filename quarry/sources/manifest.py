"""Backfill manifests: spreadsheet exports of index, title and url."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "idx string, title string, url string"


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """A manifest CSV with a header row, columns taken by position."""
    return spark.read.schema(MANIFEST_SCHEMA).option("header", True).option("multiLine", True).csv(path)


def clean_manifest(manifest: DataFrame) -> DataFrame:
    """Rows whose index is all digits, projected to title and url."""
    return manifest.where(F.coalesce(F.col("idx").rlike("^[0-9]+$"), F.lit(False))).select("title", "url")
