"""Stored lines laid out by session, so that audits read each session in one place.

Lines go to a table bucketed by session: an audit over it needs no shuffle of
lines, and the lines of single sessions come from their buckets alone. A bucket
is read by one task, so sessions with very many lines have a plain table of
their own, over which the audit spreads its work as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.operators.audit import audit_sessions

#: A session with more lines than this does not go into a bucket.
LONG_SESSION = 1_000_000
#: Lines of a bucket, on average, once there are more than fill LEAST_BUCKETS.
BUCKET_LINES, LEAST_BUCKETS = 100_000, 200


def store_by_session(scan_results: DataFrame, table: str, buckets: int | None = None, long_session: int = LONG_SESSION) -> None:
    """Write all lines to the new tables ``table`` (bucketed) and ``table``_long.

    The number of ``buckets`` follows that of the lines if it isn't given, so that
    the task that reads a bucket needs no more memory for a larger table.
    """
    if buckets is None:
        buckets = max(LEAST_BUCKETS, -(-scan_results.count() // BUCKET_LINES))
    long = scan_results.groupBy("logscan_id").count().where(F.col("count") > long_session).select("logscan_id")
    long = F.broadcast(long)  # so few that lines need not be sorted by session to tell them apart
    short = scan_results.join(long, "logscan_id", "left_anti").repartition(buckets, "logscan_id")
    short.write.bucketBy(buckets, "logscan_id").sortBy("logscan_id", "line_number").saveAsTable(table)
    scan_results.join(long, "logscan_id", "left_semi").write.saveAsTable(f"{table}_long")


def stored_lines(spark: SparkSession, table: str, sessions: list[str]) -> DataFrame:
    """The lines of a few sessions, read from their buckets."""
    wanted = F.col("logscan_id").isin(sessions)
    return spark.table(table).where(wanted).unionByName(spark.table(f"{table}_long").where(wanted))


def audit_by_session(spark: SparkSession, table: str) -> DataFrame:
    """``audit_sessions`` over tables that ``store_by_session`` wrote."""
    return audit_sessions(spark.table(table)).unionByName(audit_sessions(spark.table(f"{table}_long")))
