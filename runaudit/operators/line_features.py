"""Per-line facts the audit reads from stored scan lines.

A session is audited either from text lines or from JSON records, decided by
its first line's system type. Every fact here is a plain column expression of
one stored row, computed for both readings, so the session audit needs no join
of lines to sessions: the session-level aggregate picks the reading at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions import patterns as P
from runaudit.functions import text as X

# Fields read from a JSON log record; the last one receives malformed text.
JSON_RECORD_SCHEMA = (
    "struct<serviceName:string,userId:string,timestamp:string,level:string,"
    "message:string,_corrupt_record:string>"
)
JSON_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_corrupt_record", "mode": "PERMISSIVE"}

COUNT_FIELDS = ["output", "affected", "applied", "rejected"]


# Order of lines inside a session: line number, scan time, then the text
# (ascending puts NULL first); the rest only makes the order total.
LINE_ORDER = ["line_number", "scan_timestamp", "matching_line", "file_name", "system_type", "line_timestamp"]


def line_order() -> Column:
    """The session line order as one comparable struct."""
    return F.struct(*[F.col(c) for c in LINE_ORDER])


def json_route(system_type: Column) -> Column:
    """True when a session with this system type is read as JSON records."""
    return F.coalesce(F.upper(system_type).isin(*P.JSON_SYSTEM_TYPES), F.lit(False))


def is_error_text(lower_line: Column, patterns: list[str] | None = None) -> Column:
    """Error line: an error pattern matches (one of ``patterns``, if given, in
    place of the built-in ones) and no benign pattern does."""
    error = F.lit(False)
    if patterns is None:
        for pattern, hints in zip(P.ERROR_PATTERNS, P.ERROR_HINTS):
            error = error | (X.contains_any(lower_line, hints) & X.matches(lower_line, pattern))
    else:
        for pattern in patterns:
            error = error | X.matches(lower_line, pattern)
    benign = X.matches(lower_line, P.any_of(P.BENIGN_PATTERNS))
    return error & ~benign


def error_message_text(line: Column) -> Column:
    """Error line cleaned into its message: the leading date, then a
    ``level [thread] logger -`` prefix removed; colour codes stay."""
    no_date = F.regexp_replace(line, X.rx(P.DATE_PREFIX), "")
    return X.strip(F.regexp_replace(no_date, X.rx(P.LOGGER_PREFIX), ""))


def warning_message(line: Column, lower_line: Column) -> Column:
    """Warning text of a line mentioning ``warning``: colour codes removed,
    then the first warning pattern's capture, trimmed."""
    cleaned = F.regexp_replace(line, P.ANSI, "")
    found = F.coalesce(*[X.capture(cleaned, p, nocase=True) for p in P.WARNING_PATTERNS])
    return F.when(lower_line.contains("warning"), X.strip(found))


def identity_captures(lower_line: Column) -> tuple[Column, Column, Column]:
    """Run id, user and task written on a line; each NULL if missing or empty."""
    run_id = F.when(lower_line.contains("run id"), X.capture(lower_line, P.RUN_ID))
    user = F.when(
        lower_line.contains("user:") | lower_line.contains("started by:"),
        X.strip(X.capture(lower_line, P.USER)),
    )
    task_named = F.when(lower_line.contains("task name"), X.strip(X.capture(lower_line, P.TASK)))
    ingest = F.when(lower_line.contains("starting ingestion job"), X.strip(X.capture(lower_line, P.INGEST_JOB)))
    task = F.coalesce(F.nullif(task_named, F.lit("")), F.nullif(ingest, F.lit("")))
    return F.nullif(run_id, F.lit("")), F.nullif(user, F.lit("")), task


def lineage_captures(lower_line: Column) -> tuple[Column, Column]:
    """Source and target names named on a line (definitions first)."""
    src_def = F.when(lower_line.contains("importing source definition"), X.capture(lower_line, P.SRC_DEF))
    src = F.when(lower_line.contains("source:"), X.strip(X.capture(lower_line, P.SRC)))
    tgt_def = F.when(lower_line.contains("importing target definition"), X.capture(lower_line, P.TGT_DEF))
    tgt = F.when(lower_line.contains("target:"), X.strip(X.capture(lower_line, P.TGT)))
    return F.array_compact(F.array(src_def, src)), F.array_compact(F.array(tgt_def, tgt))


def section_setting(lower_line: Column) -> Column:
    """SOURCE or TARGET on a load-summary header line, else NULL."""
    return (
        F.when(lower_line.contains(P.SOURCE_SECTION), F.lit("SOURCE"))
        .when(lower_line.contains(P.TARGET_SECTION), F.lit("TARGET"))
    )


def table_setting(line: Column, lower_line: Column) -> Column:
    """Table name set by a ``table: [name]`` line (may be empty), else NULL."""
    return F.when(lower_line.contains("table:"), X.strip(X.capture(line, P.TABLE, nocase=True)))


def load_counts(line: Column, lower_line: Column) -> Column:
    """The first four bracketed numbers of an output-rows line as output,
    affected, applied, rejected; NULL with fewer than four."""
    nums = F.regexp_extract_all(line, F.lit(X.rx(P.COUNT)), 1)
    value = F.struct(*[F.get(nums, i).try_cast("bigint").alias(n) for i, n in enumerate(COUNT_FIELDS)])
    return F.when(lower_line.contains("output rows"), F.when(F.size(nums) >= 4, value))


def _first_pass() -> list[Column]:
    text = X.audit_text(F.col("matching_line"))
    return [text.alias("text"), F.lower(text).alias("lower_text")]


def _second_pass(patterns: list[str] | None = None) -> list[Column]:
    L, lo = F.col("text"), F.col("lower_text")
    run_id, user, task = identity_captures(lo)
    sources, targets = lineage_captures(lo)
    error = is_error_text(lo, patterns)
    return [
        X.contains_any(lo, P.SUCCESS_MARKERS).alias("success_marker"),
        X.contains_any(lo, P.FAILURE_MARKERS).alias("failure_marker"),
        error.alias("is_error"),
        F.when(error, error_message_text(L)).alias("error_text"),
        warning_message(L, lo).alias("warning"),
        run_id.alias("run_id"),
        user.alias("user"),
        task.alias("task"),
        sources.alias("sources"),
        targets.alias("targets"),
        section_setting(lo).alias("section_set"),
        table_setting(L, lo).alias("table_set"),
        load_counts(L, lo).alias("counts"),
        # as the only element of an array, so that text after a complete object makes the line invalid
        F.when(L.startswith("{") & L.endswith("}") & (F.json_array_length(F.concat(F.lit("["), L, F.lit("]"))) == 1), F.from_json(L, JSON_RECORD_SCHEMA, JSON_OPTIONS)).alias("record"),
    ]


def _third_pass() -> list[Column]:
    rec = F.col("record")
    valid = rec.isNotNull() & rec["_corrupt_record"].isNull()
    level = F.upper(F.coalesce(rec["level"], F.lit("")))
    j_error = valid & X.contains_any(level, P.ERROR_LEVEL_WORDS)
    j_warn = valid & level.contains(P.WARNING_LEVEL_WORD)
    user_id = rec["userId"]
    return [
        valid.alias("json_valid"),
        F.when(valid, F.nullif(rec["serviceName"], F.lit(""))).alias("service_name"),
        F.when(valid & (F.lower(user_id) != "null") & (user_id != ""), user_id).alias("user_id"),
        F.when(valid, X.json_record_timestamp(rec["timestamp"])).alias("json_ts"),
        j_error.alias("json_error"),
        j_warn.alias("json_warning"),
        F.when(j_error, F.coalesce(rec["message"], F.lit("Unknown error"))).alias("json_error_message"),
        F.when(j_warn, F.coalesce(rec["message"], F.lit("warning"))).alias("json_warning_message"),
    ]


def mapped_record(line: Column, record: Column, mappings: dict[str, list[str]]) -> Column:
    """``record`` with each field read from the first of its keys that the JSON
    object ``line`` holds; a key that occurs twice counts with its last value."""
    entries = F.map_entries(F.from_json(line, "map<string,string>"))

    def holds(key: str):
        return lambda entry: entry["key"] == key

    def value(keys: list[str]) -> Column:
        found = F.lit(None).cast("string")
        for key in reversed(keys):
            held = F.filter(entries, holds(key))
            found = F.when(F.size(held) > 0, F.element_at(held, -1)["value"]).otherwise(found)
        return found

    for field, keys in mappings.items():
        record = record.withField(field, value(keys))
    return record


def annotate(
    scan_results: DataFrame, error_patterns: list[str] | None = None, mappings: dict[str, list[str]] | None = None
) -> DataFrame:
    """Add the per-line facts of both readings to stored scan lines, with error
    patterns and names of JSON fields other than the built-in ones if given."""
    df = scan_results.select("*", *X.cached("annotate.1", _first_pass))
    second = X.cached("annotate.2", _second_pass) if error_patterns is None else _second_pass(error_patterns)
    df = df.select("*", *second)
    if mappings is not None:
        df = df.withColumn("record", mapped_record(F.col("text"), F.col("record"), mappings))
    return df.select("*", *X.cached("annotate.3", _third_pass)).drop("record")
