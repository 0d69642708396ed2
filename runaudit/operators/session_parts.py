"""The pieces of the session audit, each as its own table.

These expose what the audit computes internally (per line: markers, errors,
captures, JSON fields; per session: identity, span, flags, sets, loads) so a
single audit value can be traced back to the lines that produced it. They
share the per-line facts and the single per-session aggregate of
``runaudit.operators.audit``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runaudit.functions import text as X
from runaudit.operators import audit as A
from runaudit.operators import line_features as LF
from runaudit.operators.ordered import BUCKET_WIDTH, running

ROW_KEY = ["logscan_id", "line_number", "scan_timestamp"]


def session_routes(annotated: DataFrame) -> DataFrame:
    """Per session: the first line's system type and whether it reads JSON."""
    heads = annotated.groupBy("logscan_id").agg(F.min_by("system_type", LF.line_order()).alias("system_type"))
    return heads.select("logscan_id", "system_type", LF.json_route(F.col("system_type")).alias("json_route"))


def routed_lines(scan_results: DataFrame, stretch: int = BUCKET_WIDTH) -> DataFrame:
    """Annotated lines with their session's reading (``json_route``).

    The reading is handed to every stretch of line numbers of a session, so
    that the lines of a very long one are not joined by a single task."""
    annotated = LF.annotate(scan_results).withColumn("stretch", F.coalesce(F.floor(F.col("line_number") / stretch), F.lit(0)))
    heads = annotated.groupBy("logscan_id", "stretch").agg(F.min(LF.line_order()).alias("head"))
    head = F.min("head").over(Window.partitionBy("logscan_id"))
    routes = heads.select("logscan_id", "stretch", LF.json_route(head["system_type"]).alias("session_json_route"))
    return annotated.join(routes, ["logscan_id", "stretch"]).drop("stretch")


def text_lines(scan_results: DataFrame) -> DataFrame:
    return routed_lines(scan_results).where(~F.col("session_json_route"))


def json_lines(scan_results: DataFrame) -> DataFrame:
    return routed_lines(scan_results).where(F.col("session_json_route"))


def audit_route(scan_results: DataFrame) -> DataFrame:
    return session_routes(LF.annotate(scan_results))


def error_lines(scan_results: DataFrame) -> DataFrame:
    """Text-route rows that count as errors."""
    return text_lines(scan_results).where("is_error").select(*ROW_KEY, "matching_line")


def outcome_markers(scan_results: DataFrame) -> DataFrame:
    return text_lines(scan_results).where(F.col("success_marker") | F.col("failure_marker")).select(
        *ROW_KEY, "success_marker", "failure_marker"
    )


def level_classify(scan_results: DataFrame) -> DataFrame:
    df = json_lines(scan_results).where(F.col("json_error") | F.col("json_warning"))
    message = F.coalesce(F.col("json_error_message"), F.col("json_warning_message"))
    return df.select(*ROW_KEY, F.col("json_error").alias("is_error"), F.col("json_warning").alias("is_warning"),
                     message.alias("message"))


def json_fields(scan_results: DataFrame) -> DataFrame:
    return json_lines(scan_results).where("json_valid").select(*ROW_KEY, "service_name", "user_id")


def json_timestamp(scan_results: DataFrame) -> DataFrame:
    return json_lines(scan_results).where("json_valid").select(*ROW_KEY, "json_ts")


def json_parse_failures(scan_results: DataFrame) -> DataFrame:
    """JSON-route rows that are not valid JSON objects (ignored by the audit)."""
    return json_lines(scan_results).where(~F.col("json_valid")).select(*ROW_KEY, "matching_line")


def row_counts(scan_results: DataFrame) -> DataFrame:
    return text_lines(scan_results).where(F.col("counts").isNotNull()).select(*ROW_KEY, "counts.*")


def warning_text(scan_results: DataFrame) -> DataFrame:
    return text_lines(scan_results).where(F.col("warning").isNotNull()).select(*ROW_KEY, "warning")


def error_text(scan_results: DataFrame) -> DataFrame:
    return text_lines(scan_results).where("is_error").select(*ROW_KEY, F.col("error_text").alias("error"))


def identity_fields(scan_results: DataFrame) -> DataFrame:
    df = text_lines(scan_results)
    return df.where(F.col("run_id").isNotNull() | F.col("user").isNotNull() | F.col("task").isNotNull()).select(
        *ROW_KEY, "run_id", "user", "task"
    )


def lineage_fields(scan_results: DataFrame) -> DataFrame:
    df = text_lines(scan_results)
    return df.where((F.size("sources") > 0) | (F.size("targets") > 0)).select(*ROW_KEY, "sources", "targets")


def base_names(scan_results: DataFrame) -> DataFrame:
    """Each distinct captured source or target name with its base name."""
    names = lineage_fields(scan_results).select(F.explode(F.concat("sources", "targets")).alias("raw_name")).distinct()
    return names.select("raw_name", X.base_name(F.col("raw_name")).alias("base_name"))


def multi_format_timestamp(scan_results: DataFrame) -> DataFrame:
    line = F.coalesce(F.col("matching_line"), F.lit(""))
    return scan_results.select(*ROW_KEY, X.multi_format_timestamp(line, F.col("line_timestamp")).alias("event_ts"))


def _facts(scan_results: DataFrame) -> DataFrame:
    return A.session_facts(LF.annotate(scan_results))


def group_sessions(scan_results: DataFrame) -> DataFrame:
    return _facts(scan_results).select(
        "logscan_id", "file_name", "system_type", "line_count", "first_line_number", "last_line_number"
    )


def session_has_content(scan_results: DataFrame) -> DataFrame:
    return _facts(scan_results).select("logscan_id", "has_content")


def session_flags(scan_results: DataFrame) -> DataFrame:
    j = F.col("json_route")
    return _facts(scan_results).select(
        "logscan_id",
        (~j & F.col("text_success")).alias("has_success"),
        (~j & F.col("text_failure")).alias("has_failure"),
        F.coalesce(F.when(j, F.col("json_error")).otherwise(F.col("text_error")), F.lit(False)).alias("has_error"),
    )


def session_identity(scan_results: DataFrame) -> DataFrame:
    """First task, user and run id per session, before placeholder cleanup."""
    j = F.col("json_route")
    return _facts(scan_results).select(
        "logscan_id",
        F.when(j, F.col("json_task")).otherwise(F.col("text_task")).alias("task_name"),
        F.when(j, F.col("json_user")).otherwise(F.col("text_user")).alias("username"),
        F.when(~j, F.col("text_run_id")).alias("task_run_id"),
    )


def null_sentinels(scan_results: DataFrame) -> DataFrame:
    ident = session_identity(scan_results)
    return ident.select("logscan_id", *[X.null_sentinel(F.col(c)).alias(c) for c in ["task_name", "username", "task_run_id"]])


def session_span(scan_results: DataFrame) -> DataFrame:
    j = F.col("json_route")
    return _facts(scan_results).select(
        "logscan_id",
        F.when(j, F.least("min_line_ts", "min_json_ts")).otherwise(F.col("min_line_ts")).alias("session_start_ts"),
        F.when(j, F.greatest("max_line_ts", "max_json_ts")).otherwise(F.col("max_line_ts")).alias("session_end_ts"),
    )


def duration_text(scan_results: DataFrame) -> DataFrame:
    span = session_span(scan_results)
    return span.select("logscan_id", X.duration_text(F.col("session_start_ts"), F.col("session_end_ts")).alias("total_duration"))


def _filled_text_lines(scan_results: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    return running(
        text_lines(scan_results),
        keys=["logscan_id"],
        order=[F.col(c) for c in LF.LINE_ORDER],
        bucket=F.floor(F.col("line_number") / bucket_width),
        carry={"section": F.col("section_set"), "table_name": F.col("table_set")},
    )


def section_fill(scan_results: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    return _filled_text_lines(scan_results, bucket_width).select(*ROW_KEY, "section")


def table_fill(scan_results: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    return _filled_text_lines(scan_results, bucket_width).select(*ROW_KEY, "table_name")


def _session_loads(scan_results: DataFrame) -> DataFrame:
    """Per session (every session): load totals and detail, text route only."""
    routes = session_routes(LF.annotate(scan_results)).select("logscan_id", "json_route")
    return routes.join(A.session_loads(scan_results), "logscan_id", "left")


def row_totals(scan_results: DataFrame) -> DataFrame:
    j = F.col("json_route")
    zero = F.lit(0).cast("bigint")
    cols = ["source_success_rowcnt", "source_error_rowcnt", "target_success_rowcnt", "target_error_rowcnt"]
    return _session_loads(scan_results).select(
        "logscan_id", *[F.when(j, zero).otherwise(F.coalesce(F.col(c), zero)).alias(c) for c in cols]
    )


def table_detail(scan_results: DataFrame) -> DataFrame:
    j = F.col("json_route")
    empty = F.create_map().cast(A.DETAIL_TYPE)
    cols = ["source_row_detail", "target_row_detail"]
    return _session_loads(scan_results).select(
        "logscan_id", *[F.when(j, empty).otherwise(F.coalesce(F.col(c), empty)).alias(c) for c in cols]
    )


def message_sets(scan_results: DataFrame) -> DataFrame:
    j = F.col("json_route")
    return _facts(scan_results).select(
        "logscan_id",
        F.when(j, F.col("json_warnings")).otherwise(F.col("text_warnings")).alias("warnings"),
        F.when(j, F.col("json_errors")).otherwise(F.col("text_errors")).alias("errors"),
    )


def lineage_sets(scan_results: DataFrame) -> DataFrame:
    j = F.col("json_route")
    empty = F.array().cast("array<string>")
    return _facts(scan_results).select(
        "logscan_id",
        F.when(j, empty).otherwise(F.col("text_sources")).alias("source_name"),
        F.when(j, empty).otherwise(F.col("text_targets")).alias("target_name"),
    )


def run_status(scan_results: DataFrame) -> DataFrame:
    flags = session_flags(scan_results)
    code = A.run_status_code(F.col("has_failure"), F.col("has_success"), F.col("has_error"))
    return flags.select("logscan_id", code.alias("run_status_code"), A.run_status_label(code).alias("run_status"))


def ordered_lines(scan_results: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Stored rows with their 1-based position in their session's line order
    (line number, scan time, then text with NULL first), repeats included."""
    return running(
        scan_results,
        keys=["logscan_id"],
        order=[F.col(c) for c in LF.LINE_ORDER],
        bucket=F.floor(F.col("line_number") / bucket_width),
        sums={"position": F.lit(1)},
    ).select("logscan_id", F.col("position").cast("bigint").alias("position"), "line_number", "scan_timestamp",
             "matching_line")
