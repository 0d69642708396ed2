"""Session audit: reduce each session's stored lines to one audit row.

Plan shape: one narrow projection of per-line facts, one partial+final
aggregate on ``logscan_id`` (map-side combined, so a session holding a third
of all lines is pre-reduced in every map task), and a small side plan over the
few load-summary lines that carries the current section and table forward in
line order. The two meet in a join of one row per session each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions import patterns as P
from runaudit.functions import text as X
from runaudit.operators import line_features as LF
from runaudit.operators.ordered import BUCKET_WIDTH, running

COUNTS_TYPE = "struct<output:bigint,affected:bigint,applied:bigint,rejected:bigint>"
DETAIL_TYPE = f"map<string,{COUNTS_TYPE}>"

AUDIT_COLUMNS = [
    "logscan_id", "file_name", "system_type", "source_name", "target_name", "task_run_id",
    "username", "task_name", "warnings", "session_start_ts", "session_end_ts", "total_duration",
    "source_row_detail", "target_row_detail", "source_success_rowcnt", "source_error_rowcnt",
    "target_success_rowcnt", "target_error_rowcnt", "error_message", "run_status_code", "run_status",
]

#: Columns that the audit table stores as JSON text, and their types.
JSON_COLUMNS = {
    "source_name": "array<string>", "target_name": "array<string>", "warnings": "array<string>",
    "error_message": "array<string>", "source_row_detail": DETAIL_TYPE, "target_row_detail": DETAIL_TYPE,
}


def _first(value: Column, order: Column) -> Column:
    """Value of the earliest row in line order where it is not NULL."""
    return F.min_by(value, F.when(value.isNotNull(), order))


def _sorted_set(values: Column) -> Column:
    return F.array_sort(F.collect_set(values))


def _session_aggregates() -> list[Column]:
    order = LF.line_order()
    base_sources = F.transform(F.col("sources"), X.base_name)
    base_targets = F.transform(F.col("targets"), X.base_name)
    return [
        F.min_by(F.struct("file_name", "system_type"), order).alias("head"),
        F.count(F.lit(1)).alias("line_count"),
        F.min("line_number").alias("first_line_number"),
        F.max("line_number").alias("last_line_number"),
        F.bool_or("filled").alias("has_content"),
        F.bool_or("success_marker").alias("text_success"),
        F.bool_or("failure_marker").alias("text_failure"),
        F.bool_or("is_error").alias("text_error"),
        F.bool_or("json_error").alias("json_error"),
        _first(F.col("task"), order).alias("text_task"),
        _first(F.col("user"), order).alias("text_user"),
        _first(F.col("run_id"), order).alias("text_run_id"),
        _first(F.col("service_name"), order).alias("json_task"),
        _first(F.col("user_id"), order).alias("json_user"),
        F.min("line_timestamp").alias("min_line_ts"),
        F.max("line_timestamp").alias("max_line_ts"),
        F.min("json_ts").alias("min_json_ts"),
        F.max("json_ts").alias("max_json_ts"),
        _sorted_set(F.col("warning")).alias("text_warnings"),
        _sorted_set(F.col("error_text")).alias("text_errors"),
        _sorted_set(F.col("json_warning_message")).alias("json_warnings"),
        _sorted_set(F.col("json_error_message")).alias("json_errors"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(base_sources)))).alias("text_sources"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(base_targets)))).alias("text_targets"),
    ]


def session_facts(annotated: DataFrame, *more: Column) -> DataFrame:
    """One row per session with every fact of both readings (one aggregate),
    and any further aggregates given. Lines are sorted by session within a task,
    so the text is left behind once it is known whether there is any."""
    lines = annotated.withColumn("filled", F.col("text") != "").drop("text", "lower_text")
    return lines.groupBy("logscan_id").agg(*X.cached("audit.facts", _session_aggregates), *more).select(
        "*",
        F.col("head.file_name").alias("file_name"),
        F.col("head.system_type").alias("system_type"),
        LF.json_route(F.col("head.system_type")).alias("json_route"),
    ).drop("head")


# Plain phrases one of which every line that sets a load section or table, or
# reports load counts, contains (on the lower-cased line).
LOAD_HINTS = [P.SOURCE_SECTION, P.TARGET_SECTION, "table:", "output rows"]


def load_lines(scan_results: DataFrame) -> DataFrame:
    """The few stored lines that matter for load counts: those setting a
    section or table or carrying counts. A cheap substring filter runs first,
    so only these lines are shuffled."""
    text = X.audit_text(F.col("matching_line"))
    lower = F.lower(text)
    hinted = scan_results.where(X.contains_any(lower, LOAD_HINTS))
    t, lo = text, lower
    return hinted.select(
        *LF.LINE_ORDER,
        "logscan_id",
        LF.section_setting(lo).alias("section_set"),
        LF.table_setting(t, lo).alias("table_set"),
        LF.load_counts(t, lo).alias("counts"),
    )


def held_load_lines() -> Column:
    """Aggregate of annotated lines: a session's load lines, for ``loads_of_facts``."""
    sets = ["section_set", "table_set", "counts"]
    return F.collect_list(F.when(F.coalesce(*[F.col(c).cast("string") for c in sets]).isNotNull(), F.struct(*LF.LINE_ORDER, *sets))).alias("loads")


def loads_of_facts(facts: DataFrame) -> DataFrame:
    """``session_loads`` of sessions whose facts hold their load lines."""
    return load_totals(fill_load_lines(facts.selectExpr("logscan_id", "inline(loads)")))


def fill_load_lines(lines: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Load lines with the section and table in force at each (carried
    forward in line order, bucket by bucket)."""
    return running(
        lines,
        keys=["logscan_id"],
        order=[F.col(c) for c in LF.LINE_ORDER],
        bucket=F.floor(F.col("line_number") / bucket_width),
        carry={"section": F.col("section_set"), "table_name": F.col("table_set")},
    )


def counting_lines(filled: DataFrame) -> DataFrame:
    """Output-rows lines that count: a section and a non-empty table in force."""
    return filled.where(
        F.col("counts").isNotNull() & F.col("section").isNotNull()
        & F.col("table_name").isNotNull() & (F.col("table_name") != "")
    )


def session_loads(scan_results: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Load totals and details of the sessions among the stored lines."""
    return load_totals(fill_load_lines(load_lines(scan_results), bucket_width))


def load_totals(filled: DataFrame) -> DataFrame:
    """Per session with counting lines: source output and rejected and target
    applied and rejected totals (repeats add again), and per section each
    table's last reported counts."""
    counting = counting_lines(filled)
    per_table = counting.groupBy("logscan_id", "section", "table_name").agg(
        F.sum("counts.output").alias("output"),
        F.sum("counts.applied").alias("applied"),
        F.sum("counts.rejected").alias("rejected"),
        F.max_by("counts", LF.line_order()).alias("counts"),
    )
    src = F.col("section") == "SOURCE"
    tgt = F.col("section") == "TARGET"
    entry = F.struct(F.col("table_name"), F.col("counts"))
    return per_table.groupBy("logscan_id").agg(
        F.sum(F.when(src, F.col("output"))).alias("source_success_rowcnt"),
        F.sum(F.when(src, F.col("rejected"))).alias("source_error_rowcnt"),
        F.sum(F.when(tgt, F.col("applied"))).alias("target_success_rowcnt"),
        F.sum(F.when(tgt, F.col("rejected"))).alias("target_error_rowcnt"),
        F.map_from_entries(F.collect_list(F.when(src, entry))).alias("source_row_detail"),
        F.map_from_entries(F.collect_list(F.when(tgt, entry))).alias("target_row_detail"),
    )


def run_status_code(has_failure: Column, has_success: Column, has_error: Column) -> Column:
    """Failure marker: 3; else success marker: 1; else error: 3; else 1."""
    return (
        F.when(has_failure, F.lit(3)).when(has_success, F.lit(1)).when(has_error, F.lit(3)).otherwise(F.lit(1))
    ).cast("int")


def run_status_label(code: Column) -> Column:
    return F.when(code == 3, F.lit("Failed")).otherwise(F.lit("Success"))


def _audit_layout() -> list[Column]:
    j = F.col("json_route")
    empty_detail = F.create_map().cast(DETAIL_TYPE)
    empty_names = F.array().cast("array<string>")

    def text_only(c: Column, default: Column) -> Column:
        return F.when(j, default).otherwise(F.coalesce(c, default))

    has_failure = ~j & F.coalesce(F.col("text_failure"), F.lit(False))
    has_success = ~j & F.coalesce(F.col("text_success"), F.lit(False))
    has_error = F.coalesce(F.when(j, F.col("json_error")).otherwise(F.col("text_error")), F.lit(False))
    start = F.when(j, F.least("min_line_ts", "min_json_ts")).otherwise(F.col("min_line_ts"))
    end = F.when(j, F.greatest("max_line_ts", "max_json_ts")).otherwise(F.col("max_line_ts"))
    warnings = F.when(j, F.col("json_warnings")).otherwise(F.col("text_warnings"))
    errors = F.when(j, F.col("json_errors")).otherwise(F.col("text_errors"))
    code = run_status_code(has_failure, has_success, has_error)
    zero = F.lit(0).cast("bigint")
    return [
        F.col("logscan_id"),
        F.col("file_name"),
        F.col("system_type"),
        F.when(j, empty_names).otherwise(F.col("text_sources")).alias("source_name"),
        F.when(j, empty_names).otherwise(F.col("text_targets")).alias("target_name"),
        X.null_sentinel(F.when(~j, F.col("text_run_id"))).alias("task_run_id"),
        X.null_sentinel(F.when(j, F.col("json_user")).otherwise(F.col("text_user"))).alias("username"),
        X.null_sentinel(F.when(j, F.col("json_task")).otherwise(F.col("text_task"))).alias("task_name"),
        F.when(F.size(warnings) > 0, warnings).alias("warnings"),
        start.alias("session_start_ts"),
        end.alias("session_end_ts"),
        X.duration_text(start, end).alias("total_duration"),
        text_only(F.col("source_row_detail"), empty_detail).alias("source_row_detail"),
        text_only(F.col("target_row_detail"), empty_detail).alias("target_row_detail"),
        text_only(F.col("source_success_rowcnt"), zero).alias("source_success_rowcnt"),
        text_only(F.col("source_error_rowcnt"), zero).alias("source_error_rowcnt"),
        text_only(F.col("target_success_rowcnt"), zero).alias("target_success_rowcnt"),
        text_only(F.col("target_error_rowcnt"), zero).alias("target_error_rowcnt"),
        F.when(F.size(errors) > 0, errors).alias("error_message"),
        code.alias("run_status_code"),
        run_status_label(code).alias("run_status"),
    ]


def audit_from_facts(facts: DataFrame, loads: DataFrame) -> DataFrame:
    """Pick each session's reading and lay out the audit row."""
    df = facts.where(F.col("has_content")).join(loads, "logscan_id", "left")
    return df.select(*X.cached("audit.layout", _audit_layout))


def audit_sessions(scan_results: DataFrame, error_patterns: list[str] | None = None) -> DataFrame:
    """One audit row per session with content: task, user, run id, timing,
    lineage, load counts, warnings, errors and final status. ``error_patterns``
    take the place of the built-in ones."""
    return audit_from_facts(session_facts(LF.annotate(scan_results, error_patterns)), session_loads(scan_results))


RECORD_AUDIT_COLUMNS = [
    "logscan_id", "file_name", "system_type", "task_name", "username", "session_start_ts", "session_end_ts",
    "total_duration", "warnings", "error_message", "run_status_code", "run_status",
]


def mapped_record_audit(scan_results: DataFrame, mappings: dict[str, list[str]]) -> DataFrame:
    """Audit rows of the sessions read as JSON records, whose fields may have
    the names that ``mappings`` lists, the first one held by a record counting."""
    facts = session_facts(LF.annotate(scan_results, mappings=mappings)).where("json_route")
    no_loads = session_loads(scan_results.limit(0))
    return audit_from_facts(facts, no_loads).select(*RECORD_AUDIT_COLUMNS)


def audit_import(stored: DataFrame) -> DataFrame:
    """Audit rows from their stored text form (the inverse of ``audit_export``)."""
    return stored.select(*(
        F.from_json(c, JSON_COLUMNS[c]).alias(c) if c in JSON_COLUMNS else F.col(c) for c in AUDIT_COLUMNS
    ))


def audit_export(audit: DataFrame) -> DataFrame:
    """Render audit rows in the audit table's stored text form: collections as
    JSON text, no warnings as NULL, no errors as ``NA``, no names as ``[]``."""
    return audit.select(
        "logscan_id",
        "file_name",
        "system_type",
        F.to_json("source_name").alias("source_name"),
        F.to_json("target_name").alias("target_name"),
        "task_run_id",
        "username",
        "task_name",
        F.when(F.col("warnings").isNotNull(), F.to_json("warnings")).alias("warnings"),
        "session_start_ts",
        "session_end_ts",
        "total_duration",
        F.to_json("source_row_detail").alias("source_row_detail"),
        F.to_json("target_row_detail").alias("target_row_detail"),
        "source_success_rowcnt",
        "source_error_rowcnt",
        "target_success_rowcnt",
        "target_error_rowcnt",
        F.coalesce(F.to_json("error_message"), F.lit("NA")).alias("error_message"),
        "run_status_code",
        "run_status",
    )
