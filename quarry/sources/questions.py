"""Question files: JSON lines per split, read with a declared schema.

A line that does not parse goes to a quarantine table with its text and
file instead of failing the job or vanishing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quantiles import global_positions
from quarry.operators.specs import as_int

QUESTION_SCHEMA = (
    "question_id long, question string, table_id string, "
    "sql struct<sel: array<int>, agg: array<int>, conds: array<array<string>>, cond_conn_op: int>, "
    "_corrupt string"
)


def read_question_files(spark: SparkSession, paths: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Read JSON lines of each split; returns (questions, quarantined lines).

    Questions get ``split`` from the key of ``paths``. Files without ids are
    read by :func:`number_question_lines`.
    """
    parts = []
    for split, path in paths.items():
        df = (spark.read.schema(QUESTION_SCHEMA).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", "_corrupt").json(path))
        parts.append(df.withColumn("split", F.lit(split)).withColumn("_file", F.col("_metadata.file_path")))
    raw = parts[0]
    for p in parts[1:]:
        raw = raw.unionByName(p)
    raw = raw.cache()
    bad = raw.where(F.col("_corrupt").isNotNull()).select("split", F.col("_file").alias("file"),
                                                          F.col("_corrupt").alias("line"))
    good = raw.where(F.col("_corrupt").isNull()).drop("_corrupt", "_file")
    return good, bad


def number_question_lines(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Questions of files that carry no ids: (split, line, question, table_id, sel, agg, conds, cond_conn_op).

    ``line`` is the 0-based place among the lines of the split's path, in the order of
    its files' names; all splits are numbered by one sort over many tasks, so the numbers are the same however files are divided for reading.
    A line that isn't a question keeps its number, with nulls.
    """
    parts = [spark.read.text(path).select(
        F.lit(split).alias("split"), "value", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at")) for split, path in paths.items()]
    placed = global_positions(reduce(DataFrame.unionByName, parts), ["split", "_file", "_block", "_at"])
    starts = placed.groupBy("split").agg(F.min("_pos").alias("_start"))  # one row per path
    read = placed.join(F.broadcast(starts), "split").select(
        "split", (F.col("_pos") - F.col("_start")).alias("line"), F.from_json("value", QUESTION_SCHEMA.removesuffix(", _corrupt string")).alias("q"))
    return read.select("split", "line", "q.question", "q.table_id", "q.sql.sel", "q.sql.agg", "q.sql.conds", "q.sql.cond_conn_op")


def with_cond_structs(questions: DataFrame) -> DataFrame:
    """Flatten the spec and turn each condition into ``{col, op, val}`` (null col/op when not integers)."""
    conds = F.transform("sql.conds", lambda c: F.struct(as_int(c[0]).alias("col"), as_int(c[1]).alias("op"),
                                                        c[2].alias("val")))
    return questions.select(
        "question_id", "split", "question", "table_id", F.col("sql.sel").alias("sel"), F.col("sql.agg").alias("agg"),
        F.col("sql.cond_conn_op").alias("cond_conn_op"), conds.alias("cond_structs"))
