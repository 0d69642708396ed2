"""Incremental audit: which sessions are pending, the next batch, the cursor.

The audit mark is a pair (scan time, scan id). A session is pending when its
latest scan time at or after the mark, paired with its id, sorts after the
mark. Ordering by the pair (not the time alone) means sessions sharing one
scan time are neither skipped nor taken twice across batches, and blank
sessions still move the cursor.

The current mark is one row; it is read once and used as a literal so the
``scan_timestamp >= S`` filter reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.operators.audit import audit_export, audit_sessions

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def audit_mark(audit_marks: DataFrame) -> tuple[dt.datetime, str]:
    """The mark (scan time, scan id) of the latest-written mark row; the epoch
    and the empty id when there is none."""
    row = audit_marks.agg(
        F.max_by(
            F.struct("scan_timestamp", "logscan_id"),
            F.struct("marked_at", "scan_timestamp", "logscan_id"),
        ).alias("m")
    ).first()
    if row is None or row["m"] is None:
        return EPOCH, ""
    return row["m"]["scan_timestamp"], row["m"]["logscan_id"]


def _after(ts_col, id_col, mark: tuple[dt.datetime, str]):
    ts, sid = mark
    return (ts_col > F.lit(ts)) | ((ts_col == F.lit(ts)) & (id_col > F.lit(sid)))


def pending_sessions(scan_results: DataFrame, mark: tuple[dt.datetime, str]) -> DataFrame:
    """Sessions with rows at or after the mark time whose (latest such scan
    time, id) pair sorts after the mark; blank sessions included."""
    recent = scan_results.where(F.col("scan_timestamp") >= F.lit(mark[0]))
    latest = recent.groupBy("logscan_id").agg(F.max("scan_timestamp").alias("max_ts"))
    return latest.where(_after(F.col("max_ts"), F.col("logscan_id"), mark))


def oldest_pending(pending: DataFrame, batch_size: int | None = 100) -> DataFrame:
    """The next batch: the ``batch_size`` pending sessions smallest by
    (latest scan time, id); all of them when ``batch_size`` is None."""
    ordered = pending.orderBy("max_ts", "logscan_id")
    return ordered if batch_size is None else ordered.limit(batch_size)


def session_lines(scan_results: DataFrame, batch: DataFrame) -> DataFrame:
    """Every stored row of the batch's sessions, older rows included."""
    return scan_results.join(batch.select("logscan_id"), "logscan_id", "left_semi")


def next_mark(batch: DataFrame, mark: tuple[dt.datetime, str]) -> DataFrame:
    """The mark after a batch: its greatest (latest scan time, id) pair, or
    the current mark when the batch is empty. One row."""
    top = batch.agg(F.max(F.struct(F.col("max_ts").alias("scan_timestamp"), "logscan_id")).alias("m"))
    return top.select(
        F.coalesce(F.col("m.scan_timestamp"), F.lit(mark[0])).alias("scan_timestamp"),
        F.coalesce(F.col("m.logscan_id"), F.lit(mark[1])).alias("logscan_id"),
    )


def absent_from(rows: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Rows whose ``logscan_id`` the audit table does not hold yet."""
    return rows.join(audit_log.select("logscan_id"), "logscan_id", "left_anti")


def not_stored(versions: DataFrame, scan_results: DataFrame, column: str = "logscan_id", stored: str = "logscan_id") -> DataFrame:
    """Those of ``versions`` whose ``column`` no stored line has as its ``stored``
    column. Stored lines are first reduced to the values asked for."""
    lines = scan_results.select(F.col(stored).alias(column)).join(versions.select(column), column, "left_semi")
    return versions.join(lines.distinct(), column, "left_anti")


def batch_audit(scan_results: DataFrame, audit_log: DataFrame, batch: DataFrame) -> DataFrame:
    """Audit rows of a batch's sessions with content that the audit table
    lacks, each computed over all of the session's stored rows."""
    return absent_from(audit_sessions(session_lines(scan_results, batch)), audit_log)


def insert_if_absent(audit_log: DataFrame, new_export: DataFrame) -> DataFrame:
    """The audit table after one insert: existing rows unchanged, plus new
    rows only for ids it lacks (stored text form, no ``lastupdated``)."""
    existing = audit_log.drop("lastupdated")
    return existing.unionByName(absent_from(new_export, audit_log))


def refresh_rows(
    scan_results: DataFrame, audit_log: DataFrame, mark: tuple[dt.datetime, str], batch_size: int | None = 100
) -> DataFrame:
    """What one incremental run adds: audit rows of the next batch's sessions
    with content that the audit table lacks."""
    batch = oldest_pending(pending_sessions(scan_results, mark), batch_size)
    return batch_audit(scan_results, audit_log, batch)


def drain_rows(scan_results: DataFrame, audit_log: DataFrame, mark: tuple[dt.datetime, str]) -> DataFrame:
    """What running incremental batches until nothing is pending adds, for
    any batch size: every pending session with content the table lacks."""
    return refresh_rows(scan_results, audit_log, mark, batch_size=None)


def export_with_time(audit: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Stored text form of audit rows with their ``lastupdated`` time."""
    stamp = F.lit(now) if now is not None else F.current_timestamp()
    return audit_export(audit).withColumn("lastupdated", stamp)
