"""Mailbox snapshots and alert text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.quantiles import global_positions


def alert_text(subject: Column) -> Column:
    """The part of a subject after its last ']' (the whole subject if none); not trimmed."""
    return F.substring_index(subject, "]", -1)


def lower_median(df: DataFrame, col: str) -> dt.datetime | None:
    """Lower median of the distinct values of ``col``.

    The distinct values are range-sorted and only the one at position
    ``(n - 1) // 2`` comes back to the driver.
    """
    d = df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    pos = global_positions(d, ["_v"])
    n = pos.count()
    if n == 0:
        return None
    return pos.where(F.col("_pos") == (n - 1) // 2).first()["_v"]


def snapshot_diff(messages: DataFrame, prev, now) -> DataFrame:
    """Message ids present at ``now`` but not at ``prev`` (snapshots by receive time)."""
    current = messages.where(F.col("received_at") <= F.lit(now)).select("message_id").distinct()
    previous = messages.where(F.col("received_at") <= F.lit(prev)).select("message_id").distinct()
    return current.join(previous, "message_id", "left_anti")
