"""Reading the engine's tables from a folder.

A table named ``t`` lives at ``<root>/t.parquet``: either one Parquet file or a
folder of part files written by the engine's own jobs (see
``runaudit.plans.store``), whose ``run_id=…`` partition folder names are
bookkeeping and are dropped on read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES = [
    "scan_results", "log_files", "log_lines", "processed_files", "audit_log",
    "scan_rules", "scan_marks", "audit_marks",
]

RUN_ID = "run_id"

# Column types of every table, used when a table does not exist yet.
SCHEMAS = {
    "scan_results": "logscan_id string, file_name string, line_number bigint, line_timestamp timestamp_ntz, "
                    "matching_line string, scan_timestamp timestamp, system_type string",
    "log_files": "file_path string, modified_at timestamp, size_bytes bigint",
    "log_lines": "file_path string, modified_at timestamp, line_no bigint, line string",
    "processed_files": "file_name string",
    "audit_log": "logscan_id string, file_name string, system_type string, source_name string, "
                 "target_name string, task_run_id string, username string, task_name string, warnings string, "
                 "session_start_ts timestamp_ntz, session_end_ts timestamp_ntz, total_duration string, "
                 "source_row_detail string, target_row_detail string, source_success_rowcnt bigint, "
                 "source_error_rowcnt bigint, target_success_rowcnt bigint, target_error_rowcnt bigint, "
                 "error_message string, run_status_code int, run_status string, lastupdated timestamp",
    "scan_rules": "system_type string, key_words string, log_file_path string",
    "scan_marks": "system_type string, high_water timestamp",
    "audit_marks": "scan_timestamp timestamp, logscan_id string, marked_at timestamp",
    "csv_quarantine": "file_path string, record_number bigint, reason string, cell_count int, header_count int",
    "scanned_files": "file_path string, modified_at timestamp, n_lines bigint, a decimal(38,0), b decimal(38,0)",
    "error_kinds": "error_id string, kind string, first_seen timestamp, first_session string",
    "run_times": "task_name string, day date, runs bigint, sketch binary",
    "failure_alerts": "logscan_id string, file_name string, task_name string, error_message array<string>, "
                      "run_status string, event string, changed_at timestamp",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema=None, run_ids: bool = False) -> DataFrame:
    """The table ``name`` under ``root``, read with its schema (``schema`` or
    the known one), so no job runs to infer it; empty when absent. With
    ``run_ids``, the schema has the column ``run_id``, which then stays."""
    path = table_path(root, name)
    known = schema or SCHEMAS.get(name)
    reader = spark.read.schema(known) if known is not None else spark.read
    try:
        df = reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], known)
    if RUN_ID in df.columns and not run_ids:
        df = df.drop(RUN_ID)
    return df


class Tables:
    """Lazy accessors for the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
