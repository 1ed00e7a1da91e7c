"""Signal matrices: one space-separated text file (or folder) per channel, one series per line.

Line ``i`` of every channel file and of the label file belongs to series
``i``. Lines are numbered with ``numbered_lines``, so files are read by many
tasks; labels are stored 1-based and returned 0-based.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.lines import numbered_lines


def read_signal_matrix(spark: SparkSession, channel_paths: dict[str, str], label_path: str | None = None) -> DataFrame:
    """Rows ``(series_id, step, <channel>..., label)``: one per series and step."""
    out = None
    for ch, path in channel_paths.items():
        lines = numbered_lines(spark, path)
        vals = lines.select(F.col("line").alias("series_id"),
                            F.posexplode(F.split(F.trim("value"), r"\s+")).alias("step", "_t"))
        part = vals.select("series_id", F.col("step").cast("int"), F.col("_t").try_cast("double").alias(ch))
        out = part if out is None else out.join(part, ["series_id", "step"], "full")
    if label_path is not None:
        labels = numbered_lines(spark, label_path).select(
            F.col("line").alias("series_id"), (F.trim("value").try_cast("int") - 1).alias("label"))
        out = out.join(labels, "series_id", "left")
    return out
