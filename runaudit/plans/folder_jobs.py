"""Every job as a function of a Spark session and a folder of tables.

Each function reads the tables it needs from ``root`` (see
``runaudit.sources.tables``), leaves them as they are and returns its result as
a DataFrame. Those named after a job of ``runaudit.plans.jobs`` run it, with a
new folder below ``spark.checkpoint.dir`` for what it writes. The audit-level
reports start from a fresh ``audit_sessions`` over all stored lines.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.functions import text as X
from runaudit.operators import approx as AP
from runaudit.operators import audit as A
from runaudit.operators import incremental as INC
from runaudit.operators import lineage as LG
from runaudit.operators import quality as Q
from runaudit.operators import record_fields as RF
from runaudit.operators import reports as RP
from runaudit.operators import rules as R
from runaudit.operators import run_times as RT
from runaudit.operators import scan as S
from runaudit.operators import session_parts as SP
from runaudit.operators import system_types as ST
from runaudit.operators import trials as TR
from runaudit.operators.csv_records import is_well_formed, record_json, record_timestamp
from runaudit.plans import jobs
from runaudit.plans import session_tables as BY
from runaudit.plans.store import TableStore, materialize, new_folder
from runaudit.sources import files as FS
from runaudit.sources.tables import Tables

# The window used by the time-range filter when none is given.
DEFAULT_WINDOW = (dt.datetime(2025, 5, 1, 0, 0, 0), dt.datetime(2025, 5, 31, 23, 59, 59, 999999))


def _results(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).scan_results


def _audit(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_sessions(_results(spark, root))


# --- scan -----------------------------------------------------------------

def rule_table(spark: SparkSession, root: str) -> DataFrame:
    return R.rule_table(Tables(spark, root).scan_rules)


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.file_manifest(t.scan_rules, t.log_files)


def read_log_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.read_log_lines(t.scan_rules, t.log_files, t.log_lines)


def format_route(spark: SparkSession, root: str) -> DataFrame:
    m = file_manifest(spark, root)
    return m.select("system_type", "file_path", R.is_csv_route(F.col("system_type"), F.col("file_path")).alias("is_csv"))


def scan_id(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    m = S.file_manifest(t.scan_rules, t.log_files, every_version=True, log_extensions_only=False)
    return m.select(
        "system_type", "file_path", "modified_at",
        S.scan_id(F.col("system_type"), F.col("file_path"), F.col("modified_at"), F.col("size_bytes")).alias("logscan_id"),
    )


def modified_after(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.modified_after(S.file_manifest(t.scan_rules, t.log_files), t.scan_marks).select(
        "system_type", "file_path", "modified_at"
    )


def skip_processed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.skip_processed(S.file_manifest(t.scan_rules, t.log_files), t.processed_files).select(
        "system_type", "file_path", "modified_at"
    )


def normalize_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.flat_lines(t.scan_rules, t.log_files, t.log_lines).select(
        "system_type", "file_path", F.col("line_no").alias("line_number"), "line"
    )


def _matching(spark: SparkSession, root: str, use_regex: bool) -> DataFrame:
    t = Tables(spark, root)
    rules = R.collect_rules(t.scan_rules)
    lines = S.flat_lines(t.scan_rules, t.log_files, t.log_lines)
    kept = R.matching_lines(lines, rules, use_regex, spark)
    return kept.select("system_type", "file_path", F.col("line_no").alias("line_number"), F.col("line").alias("matching_line"))


def keyword_match(spark: SparkSession, root: str) -> DataFrame:
    return _matching(spark, root, use_regex=False)


def regex_match(spark: SparkSession, root: str) -> DataFrame:
    return _matching(spark, root, use_regex=True)


def line_timestamp(spark: SparkSession, root: str) -> DataFrame:
    lines = normalize_lines(spark, root)
    return lines.select("file_path", "line_number", X.line_timestamp(F.col("line")).alias("line_timestamp"))


def csv_records(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.listed_csv_records(t.scan_rules, t.log_files, t.log_lines).select(
        "file_path", "record_number", "header", "cells"
    ).dropDuplicates(["file_path", "record_number"])


def _kept_records(spark: SparkSession, root: str) -> DataFrame:
    records = csv_records(spark, root)
    return records.where(is_well_formed(F.col("header"), F.col("cells")))


def csv_malformed_filter(spark: SparkSession, root: str) -> DataFrame:
    return _kept_records(spark, root).select("file_path", "record_number", "cells")


def csv_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return _kept_records(spark, root).select("file_path", "record_number", record_timestamp(F.col("cells")).alias("line_timestamp"))


def record_to_json(spark: SparkSession, root: str) -> DataFrame:
    return _kept_records(spark, root).select(
        "file_path", "record_number", record_json(F.col("header"), F.col("cells")).alias("matching_line")
    )


def csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return jobs.quarantine_csv(spark, root, sink=new_folder(spark, "quarantine"))


def scan_logs(spark: SparkSession, root: str, skip_processed: bool = False, use_regex: bool = True) -> DataFrame:
    rows = jobs.run_scan(spark, root, skip_processed, use_regex, sink=new_folder(spark, "scan"))
    return rows.drop("scan_timestamp")


def scan_path(spark: SparkSession, root: str, **settings) -> DataFrame:
    """Lines of one folder or file; ``settings`` as in ``jobs.scan_path``."""
    return jobs.scan_path(spark, root, **settings, sink=new_folder(spark, "scan-path")).drop("scan_timestamp")


def scan_missed_files(spark: SparkSession, root: str) -> DataFrame:
    """Lines of files that the scan marks passed over."""
    return jobs.scan_missed(spark, root, sink=new_folder(spark, "missed")).drop("scan_timestamp")


def new_errors(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Every kind of error, and whether it was first seen in the last ``days`` days."""
    return jobs.catalogue_errors(spark, root, days, sink=new_folder(spark, "errors"))


def run_time_trend(spark: SparkSession, root: str, period_days: int = 30) -> DataFrame:
    """Each task's usual and slow run times over a moving period, from stored daily summaries."""
    return RT.run_time_trend(jobs.summarize_run_times(spark, root, sink=new_folder(spark, "run-times")), period_days)


def record_field_history(spark: SparkSession, root: str) -> DataFrame:
    """The fields of structured logs, nested ones too, and since when they occur."""
    return RF.record_field_history(RF.parsed_records(_results(spark, root)))


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    """Kept lines of a default scan from flat and CSV files in one table,
    with the route that produced each."""
    t = Tables(spark, root)
    versions = S.selected_versions(t.scan_rules, t.log_files, t.scan_marks, t.processed_files)
    return S.routed_scan(versions, t.log_lines, R.collect_rules(t.scan_rules), True, spark)


def scan_results_append(spark: SparkSession, root: str) -> DataFrame:
    """The rows one default scan run appends to ``scan_results``."""
    sink = new_folder(spark, "scan")
    jobs.run_scan(spark, root, sink=sink)
    return _results(spark, sink)


def apply_rules(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.apply_rules(spark, t.scan_rules, t.log_files, t.log_lines)


def keyword_hits(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.keyword_hits(spark, t.scan_rules, t.log_files, t.log_lines)


def scan_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return S.scan_report(spark, t.scan_rules, t.log_files, t.log_lines, t.scan_marks)


def scan_watermark(spark: SparkSession, root: str) -> DataFrame:
    """The marks that one default scan run writes."""
    sink = new_folder(spark, "scan")
    jobs.run_scan(spark, root, sink=sink)
    return Tables(spark, sink).scan_marks


def ledger_append(spark: SparkSession, root: str) -> DataFrame:
    """The base names that one scan run with the ledger on writes to it."""
    sink = new_folder(spark, "scan")
    jobs.run_scan(spark, root, skip_processed=True, sink=sink)
    return Tables(spark, sink).processed_files


def time_range(spark: SparkSession, root: str, start: dt.datetime | None = DEFAULT_WINDOW[0],
               end: dt.datetime | None = DEFAULT_WINDOW[1]) -> DataFrame:
    return S.time_range(_results(spark, root), start, end)


def file_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.file_integrity_check(t.log_files, t.log_lines)


def scan_and_audit(spark: SparkSession, root: str) -> DataFrame:
    return jobs.scan_and_audit(spark, root, sink=new_folder(spark, "scan-and-audit"))


# --- audit pieces -----------------------------------------------------------

def audit_route(spark, root): return SP.audit_route(_results(spark, root))
def error_line(spark, root): return SP.error_lines(_results(spark, root))
def outcome_markers(spark, root): return SP.outcome_markers(_results(spark, root))
def level_classify(spark, root): return SP.level_classify(_results(spark, root))
def json_fields(spark, root): return SP.json_fields(_results(spark, root))
def json_timestamp(spark, root): return SP.json_timestamp(_results(spark, root))
def json_parse_failures(spark, root): return SP.json_parse_failures(_results(spark, root))
def row_counts(spark, root): return SP.row_counts(_results(spark, root))
def warning_text(spark, root): return SP.warning_text(_results(spark, root))
def error_text(spark, root): return SP.error_text(_results(spark, root))
def identity_fields(spark, root): return SP.identity_fields(_results(spark, root))
def lineage_fields(spark, root): return SP.lineage_fields(_results(spark, root))
def base_names(spark, root): return SP.base_names(_results(spark, root))
def multi_format_timestamp(spark, root): return SP.multi_format_timestamp(_results(spark, root))
def group_sessions(spark, root): return SP.group_sessions(_results(spark, root))
def session_flags(spark, root): return SP.session_flags(_results(spark, root))
def session_has_content(spark, root): return SP.session_has_content(_results(spark, root))
def session_identity(spark, root): return SP.session_identity(_results(spark, root))
def null_sentinels(spark, root): return SP.null_sentinels(_results(spark, root))
def session_span(spark, root): return SP.session_span(_results(spark, root))
def duration_text(spark, root): return SP.duration_text(_results(spark, root))
def section_fill(spark, root): return SP.section_fill(_results(spark, root))
def table_fill(spark, root): return SP.table_fill(_results(spark, root))
def row_totals(spark, root): return SP.row_totals(_results(spark, root))
def table_detail(spark, root): return SP.table_detail(_results(spark, root))
def message_sets(spark, root): return SP.message_sets(_results(spark, root))
def lineage_sets(spark, root): return SP.lineage_sets(_results(spark, root))
def run_status(spark, root): return SP.run_status(_results(spark, root))
def ordered_lines(spark, root): return SP.ordered_lines(_results(spark, root))


def audit_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _audit(spark, root)


def audit_export(spark: SparkSession, root: str) -> DataFrame:
    return A.audit_export(_audit(spark, root))


# --- incremental -------------------------------------------------------------

def _mark(spark: SparkSession, root: str):
    return INC.audit_mark(Tables(spark, root).audit_marks)


def pending_sessions(spark: SparkSession, root: str) -> DataFrame:
    return INC.pending_sessions(_results(spark, root), _mark(spark, root))


def oldest_pending(spark: SparkSession, root: str, batch_size: int | None = 100) -> DataFrame:
    return INC.oldest_pending(pending_sessions(spark, root), batch_size)


def session_lines(spark: SparkSession, root: str, batch_size: int | None = 100) -> DataFrame:
    return INC.session_lines(_results(spark, root), oldest_pending(spark, root, batch_size))


def audit_cursor(spark: SparkSession, root: str, batch_size: int | None = 100) -> DataFrame:
    """The mark after one incremental run: the one it writes, or the present one if nothing is pending."""
    store = TableStore(spark, root, new_folder(spark, "refresh"))
    jobs.refresh_audit(spark, root, batch_size, sink=store.sink)
    mark = INC.audit_mark(store.read("audit_marks"))
    return spark.createDataFrame([mark], "scan_timestamp timestamp, logscan_id string")


def refresh_audit(spark: SparkSession, root: str, batch_size: int | None = 100) -> DataFrame:
    return jobs.refresh_audit(spark, root, batch_size, sink=new_folder(spark, "refresh"))


def audit_drain(spark: SparkSession, root: str, batch_size: int | None = None) -> DataFrame:
    """Audit rows of all pending sessions, by default in one pass; the batch size doesn't change them."""
    return jobs.drain_audit(spark, root, batch_size, sink=new_folder(spark, "drain")).drop("lastupdated")


def insert_if_absent(spark: SparkSession, root: str, batch_size: int | None = 100) -> DataFrame:
    """The audit table after one incremental run."""
    store = TableStore(spark, root, new_folder(spark, "refresh"))
    jobs.refresh_audit(spark, root, batch_size, sink=store.sink)
    return store.read("audit_log").drop("lastupdated")


def upsert_audit(spark: SparkSession, root: str) -> DataFrame:
    return jobs.upsert_audit(spark, root, new_folder(spark, "upsert")).drop("lastupdated")


def compact_scan_results(spark: SparkSession, root: str) -> DataFrame:
    return jobs.compact_scan_results(spark, root, new_folder(spark, "compact"))


def orphan_audit_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.orphan_audit_rows(t.audit_log, t.scan_results)


def audit_drift(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return Q.audit_drift(t.audit_log, t.scan_results)


# --- stored-line checks --------------------------------------------------------

def rescanned_files(spark, root): return Q.rescanned_files(_results(spark, root))
def late_scan_lines(spark, root): return Q.late_scan_lines(_results(spark, root))
def duplicate_scan_rows(spark, root): return Q.duplicate_scan_rows(_results(spark, root))
def detect_system_type(spark: SparkSession, root: str) -> DataFrame:
    return ST.detect_system_type(_results(spark, root))


def hourly_error_rate(spark, root): return RP.hourly_error_rate(_results(spark, root))


def error_pattern_trial(spark: SparkSession, root: str, patterns: list[str] = TR.TRIAL_PATTERNS) -> DataFrame:
    return TR.error_pattern_trial(_results(spark, root), patterns)


def mapped_record_audit(spark: SparkSession, root: str, mapping_file: str | None = None) -> DataFrame:
    """Audit of structured logs by the field names of a JSON file (see ``files.field_mappings``)."""
    return A.mapped_record_audit(_results(spark, root), FS.field_mappings(spark, mapping_file))


def unfinished_runs(spark, root): return RP.unfinished_runs(_results(spark, root))


# --- reports over the audit ------------------------------------------------------

def failed_runs(spark, root): return RP.failed_runs(_audit(spark, root))
def daily_run_summary(spark, root): return RP.daily_run_summary(_audit(spark, root))
def task_run_history(spark, root): return RP.task_run_history(_audit(spark, root))
def error_message_counts(spark, root): return RP.error_message_counts(_audit(spark, root))
def warning_counts(spark, root): return RP.warning_counts(_audit(spark, root))
def lineage_edges(spark, root): return LG.lineage_edges(_audit(spark, root))
def dataset_mentions(spark, root): return LG.dataset_mentions(_results(spark, root), materialize(LG.own_data_sets(SP.lineage_sets(_results(spark, root)))))
def lineage_reach(spark, root): return LG.lineage_reach(LG.lineage_edges(_audit(spark, root)))
def row_count_reconciliation(spark, root): return RP.row_count_reconciliation(_audit(spark, root))
def concurrent_runs(spark, root): return RP.concurrent_runs(_audit(spark, root))
def failure_streaks(spark, root): return RP.failure_streaks(_audit(spark, root))
def user_run_counts(spark, root): return RP.user_run_counts(_audit(spark, root))
def slow_runs(spark, root): return RP.slow_runs(_audit(spark, root))
def approx_distinct_users(spark, root): return AP.approx_distinct_users(_audit(spark, root))
def approx_duration_quantiles(spark, root): return AP.approx_duration_quantiles(_audit(spark, root))
def approx_top_errors(spark, root): return AP.top_errors(_audit(spark, root))
def error_clusters(spark, root): return AP.error_clusters(_audit(spark, root))
def table_load_history(spark, root): return RP.table_load_history(_audit(spark, root))
def source_freshness(spark, root): return RP.source_freshness(_audit(spark, root))
def task_schedule_gaps(spark, root): return RP.task_schedule_gaps(_audit(spark, root))
def load_volume_anomalies(spark, root): return RP.load_volume_anomalies(_audit(spark, root))
def failure_root_cause(spark, root): return LG.failure_root_cause(_audit(spark, root))


def audit_by_session(spark: SparkSession, root: str) -> DataFrame:
    """The audit over lines that were first laid out by session, in new tables of the warehouse."""
    table = f"session_lines_{uuid.uuid4().hex}"
    BY.store_by_session(_results(spark, root), table)
    return BY.audit_by_session(spark, table)
