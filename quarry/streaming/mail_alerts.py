"""Streaming alerts for new mailbox messages.

Each message received after the start of watching is emitted once into an
outbox table, with the subject text after its last ']'. Messages present
when watching began (received at or before ``start``) are never emitted.
Repeated deliveries are dropped by message id within a watermark, and the
checkpoint makes a restart resume where it stopped, so nothing is emitted
twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import stream_reader

from quarry.operators.mail import alert_text

OUTBOX_COLUMNS = ["message_id", "received_at", "text"]


def alert_stream(messages: DataFrame, start, lateness: str = "36500 days") -> DataFrame:
    """Alerts of a streaming mailbox: new, deduplicated messages with their text."""
    ts = F.col("received_at").cast("timestamp")
    fresh = messages.where(F.col("received_at") > F.lit(start)).withColumn("_event", ts)
    deduped = fresh.withWatermark("_event", lateness).dropDuplicatesWithinWatermark(["message_id"])
    return deduped.select("message_id", "received_at", alert_text(F.col("subject")).alias("text"))


def run_mail_alerts(spark: SparkSession, source_path: str, outbox: str, checkpoint: str, start,
                    lateness: str = "36500 days", available_now: bool = True):
    """Watch ``source_path`` (Parquet files of messages) and append alerts to ``outbox``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps polling every two seconds.
    """
    schema = spark.read.parquet(source_path).schema
    stream = stream_reader(spark, source_path, schema)
    q = (
        alert_stream(stream, start, lateness)
        .writeStream.format("parquet")
        .option("path", outbox)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="2 seconds")
    handle = q.start()
    if available_now:
        handle.awaitTermination()
    return handle


def read_outbox(spark: SparkSession, outbox: str) -> DataFrame:
    return spark.read.parquet(outbox).select(*OUTBOX_COLUMNS)


def default_paths(base: str) -> tuple[str, str]:
    return os.path.join(base, "outbox"), os.path.join(base, "checkpoint")
