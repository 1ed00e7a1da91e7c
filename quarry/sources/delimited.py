"""Comma, tab or pipe separated files, with or without a header row.

Reads take an explicit schema, so no pass over the data is spent on type
inference and columns are pruned at the scan. Writes go to a folder of part
files, one per task, so a large result is never funnelled through one writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NO_TEXT = "\0"  # what an empty unquoted field reads as; no text that Spark writes to a file is equal to it


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Read delimited text with ``schema`` (columns by position); quoted fields may hold separators and line feeds.

    Text comes back as it was written: an empty field is null, a quoted empty one an empty text.
    """
    return (spark.read.schema(schema).option("sep", sep).option("header", header).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("nullValue", NO_TEXT).csv(path))


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True, mode: str = "overwrite") -> None:
    """Write ``df`` as delimited text under ``path``; nulls become empty fields, quoted as needed, and text keeps its edge spaces."""
    (df.write.mode(mode).option("sep", sep).option("header", header).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
