"""Mailbox queries: snapshot differences and the streaming alert job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import mail as M
from quarry.session import read_table, scratch_path
from quarry.streaming import mail_alerts


def mailbox(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "mailbox", ["message_id", "received_at", "subject", "sender"])


def snapshot_diff(spark: SparkSession, root: str, prev=None, now=None) -> DataFrame:
    """Ids in the mailbox at ``now`` but not at ``prev``.

    Defaults: ``prev`` is the lower median of the distinct receive times and
    ``now`` the latest receive time.
    """
    m = mailbox(spark, root)
    if prev is None:
        prev = M.lower_median(m, "received_at")
    if now is None:
        now = m.agg(F.max("received_at")).first()[0]
    return M.snapshot_diff(m, prev, now)


SNAPSHOT_DIFF_SQL = """
WITH d AS (SELECT DISTINCT received_at FROM mailbox),
p AS (SELECT received_at AS prev FROM d ORDER BY received_at
      LIMIT 1 OFFSET (SELECT (count(*) - 1) // 2 FROM d)),
n AS (SELECT max(received_at) AS now FROM mailbox)
SELECT DISTINCT message_id FROM mailbox, n WHERE received_at <= now
EXCEPT
SELECT DISTINCT message_id FROM mailbox, p WHERE received_at <= prev
"""


def mail_alert_stream(spark: SparkSession, root: str, start=None, work_dir: str | None = None) -> DataFrame:
    """Run the alert stream over the mailbox table to completion and return the outbox."""
    if start is None:
        start = M.lower_median(mailbox(spark, root), "received_at")
    base = work_dir or scratch_path(spark, "mail-alerts")
    outbox, checkpoint = mail_alerts.default_paths(base)
    mail_alerts.run_mail_alerts(spark, os.path.join(root, "mailbox.parquet"), outbox, checkpoint, start)
    return mail_alerts.read_outbox(spark, outbox)


MAIL_ALERT_STREAM_SQL = """
WITH d AS (SELECT DISTINCT received_at FROM mailbox),
p AS (SELECT received_at AS start FROM d ORDER BY received_at
      LIMIT 1 OFFSET (SELECT (count(*) - 1) // 2 FROM d))
SELECT DISTINCT message_id, received_at,
       CASE WHEN subject IS NULL THEN NULL
            WHEN strpos(subject, ']') = 0 THEN subject
            ELSE split_part(subject, ']', len(string_split(subject, ']'))) END AS text
FROM mailbox, p WHERE received_at > start
"""
