"""Token embeddings stored as one JSON object ``{token: [floats...]}``.

The object is parsed with native regular expressions: each ``"token": [...]``
entry becomes a row, keys are JSON-unescaped, and a token that appears twice
keeps its last vector. A file is read as records ending at ``],`` (the end of
one entry's vector), so a large object is split across tasks like any text
file; entries are ordered by file, split start and row. Should a token itself
contain ``],``, some record would not parse, and the files are then read
whole, one task per file. The table is converted once and saved as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRY = r'"((?:[^"\\]|\\.)*)"\s*:\s*\[([^\]]*)\]'
# An entry inside a record: its vector ends at ']' or, where the record was cut at '],', at the record's end.
RECORD_ENTRY = r'"((?:[^"\\]|\\.)*)"\s*:\s*\[([^\]]*)(?:\]|$)'
DELIMITER = "],"


def _entries(text: DataFrame, pattern: str, order: list) -> DataFrame:
    keys = F.regexp_extract_all("value", F.lit(pattern), 1)
    vecs = F.regexp_extract_all("value", F.lit(pattern), 2)
    e = text.select(*order, F.posexplode(F.arrays_zip(keys.alias("k"), vecs.alias("v"))).alias("_i", "e"))
    token = F.from_json(F.concat(F.lit('{"k":"'), F.col("e.k"), F.lit('"}')), "k string")["k"]
    vector = F.transform(F.split(F.trim(F.col("e.v")), r"\s*,\s*"), lambda x: x.try_cast("float"))
    rows = e.select(token.alias("token"), vector.alias("vector"), F.struct(*order, "_i").alias("_order"))
    return rows.groupBy("token").agg(F.max_by("vector", "_order").alias("vector"))


def read_embedding_object(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``(token, vector array<float>)`` from JSON object files."""
    records = spark.read.option("lineSep", DELIMITER).text(path).select(
        "value", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_r"))
    blank = F.trim(F.regexp_replace("value", r"[{}\s]", "")) == ""
    unparsed = records.where(~blank & (F.size(F.regexp_extract_all("value", F.lit(RECORD_ENTRY), 1)) == 0))
    if unparsed.limit(1).count() == 0:
        return _entries(records, RECORD_ENTRY, ["_f", "_b", "_r"])
    whole = spark.read.text(path, wholetext=True).select("value", F.col("_metadata.file_path").alias("_f"))
    return _entries(whole, ENTRY, ["_f"])


def embedding_summary(vectors: DataFrame) -> DataFrame:
    """Per token: vector length and Euclidean norm."""
    return vectors.select("token", F.size("vector").alias("dims"),
                          F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)).alias("norm"))
