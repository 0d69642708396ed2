"""Kinds of errors: messages that differ only in case, spacing and words with digits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions import text as X
from runaudit.operators import session_parts as SP


def error_kind(message: Column) -> Column:
    """The lower-cased message with ``#`` for every word that holds a digit, and single spaces."""
    words = X.strip(F.regexp_replace(F.lower(F.coalesce(message, F.lit(""))), X.rx(r"\s+"), " "))
    return F.regexp_replace(words, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", "#")


def error_kinds(scan_results: DataFrame) -> DataFrame:
    """Every kind among the stored error lines and error records: its id, sessions, and when and where it was first and last seen."""
    message = F.when(F.col("session_json_route"), F.col("json_error_message")).otherwise(F.col("error_text"))
    is_error = F.when(F.col("session_json_route"), F.col("json_error")).otherwise(F.col("is_error"))
    errors = SP.routed_lines(scan_results).where(is_error).select("logscan_id", "scan_timestamp", error_kind(message).alias("kind"))
    # first per session, so that no kind with very many lines falls to one task
    per_session = errors.groupBy("kind", "logscan_id").agg(F.min("scan_timestamp").alias("first"), F.max("scan_timestamp").alias("last"))
    return per_session.groupBy("kind").agg(
        F.count(F.lit(1)).alias("sessions"), F.min(F.struct("first", "logscan_id")).alias("start"), F.max("last").alias("last_seen"),
    ).select(
        F.sha2("kind", 256).alias("error_id"), "kind", "sessions", F.col("start.first").alias("first_seen"), "last_seen",
        F.col("start.logscan_id").alias("first_session"),
    )


def marked_new(found: DataFrame, catalogue: DataFrame, latest: Column, days: int) -> DataFrame:
    """``found`` kinds with what the ``catalogue`` remembers of their first time, and
    whether that lies less than ``days`` days before ``latest``."""
    known = catalogue.groupBy("error_id").agg(F.min(F.struct("first_seen", "first_session")).alias("known"))
    start = F.least(F.struct("first_seen", "first_session"), F.col("known"))
    rows = found.join(known, "error_id", "left").withColumn("start", start)
    is_new = F.unix_micros(latest) - F.unix_micros("start.first_seen") < days * 86_400_000_000
    return rows.select("error_id", "kind", "sessions", "start.first_seen", "last_seen", "start.first_session", is_new.alias("is_new"))
