"""Line-numbered text files, numbered without gathering a file in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quantiles import global_positions


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with ``line``: the 0-based position in path order.

    Each line's place is (file, start of its split, order within the split);
    the hidden ``_metadata`` column gives the first two, so the files may be
    split across many tasks and still be numbered exactly.
    """
    df = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    pos = global_positions(df, ["_file", "_block", "_mid"])
    return pos.select(F.col("_pos").alias("line"), "value")
