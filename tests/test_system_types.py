"""System types learned from words, and runs told apart within one file."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import as_dicts, rows_by
from runaudit.operators.shared_logs import number_runs, split_shared_logs
from runaudit.operators.system_types import detect_system_type
from runaudit.sources.tables import read_table

SCHEMA = """logscan_id string, file_name string, line_number long, line_timestamp timestamp_ntz,
    matching_line string, scan_timestamp timestamp, system_type string"""
STORED = dt.datetime(2025, 5, 5, tzinfo=dt.timezone.utc)


def stored(spark, lines):
    """Stored lines from (session, number, text, system type)."""
    return spark.createDataFrame([(s, f"/logs/{s}.log", n, None, t, STORED, kind) for s, n, t, kind in lines], SCHEMA)


def test_types_are_predicted_in_any_case(spark, mid_dir):
    lines = read_table(spark, mid_dir, "scan_results")
    found = rows_by(detect_system_type(lines), "logscan_id")
    typed = [r for r in found.values() if r["system_type"]]
    kinds = [r["system_type"] for r in typed]
    commonest = max(kinds.count(k) for k in set(kinds))
    assert sum(r["system_type"] != r["predicted_type"] for r in typed) * 4 < len(typed) - commonest
    assert {r["predicted_type"] for r in found.values()} <= set(kinds)
    other_case = F.when(F.crc32("logscan_id") % 2 == 0, F.upper("matching_line")).otherwise(F.lower("matching_line"))
    assert rows_by(detect_system_type(lines.withColumn("matching_line", other_case)), "logscan_id") == found


def test_few_or_no_types(spark):
    lines = [("a", 1, "load one", "dbt"), ("b", 1, "17", None), ("c", 1, "  ", "X"), ("d", 1, None, "X")]
    found = rows_by(detect_system_type(stored(spark, lines)), "logscan_id")
    assert {k: (r["system_type"], r["predicted_type"]) for k, r in found.items()} == {"a": ("DBT", "DBT"), "b": (None, "DBT")}
    untyped = as_dicts(detect_system_type(stored(spark, lines[1:2])))
    assert untyped == [{"logscan_id": "b", "system_type": None, "predicted_type": None}]
    assert as_dicts(detect_system_type(stored(spark, []))) == []


#: A made-up file that three runs appended to.
SHARED = [
    "server ready", "task name: load_a", "run id : 1", "run id : 1", "error: disk full", None,
    "task name: load_b", "started by: eva", "session completed", "run id : 3", "done",
]


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_runs_are_numbered(spark, width):
    lines = stored(spark, [("s", n, t, "INFA") for n, t in enumerate(SHARED, 1)] + [("j", n, '{"m": "run id: 1"}', "CDGC") for n in (1, 2)])
    rows = number_runs(lines, width).orderBy("logscan_id", "line_number").collect()
    assert [r["run"] for r in rows] == [1, 1] + [1] * 6 + [2] * 3 + [3] * 2


def test_each_run_is_audited(spark):
    rows = as_dicts(split_shared_logs(stored(spark, [("s", n, t, "INFA") for n, t in enumerate(SHARED, 1)])))
    got = [(r["logscan_id"], r["run"], r["task_name"], r["username"], r["task_run_id"], r["run_status"]) for r in sorted(rows, key=lambda r: r["run"])]
    assert got == [
        ("s", 1, "load_a", None, "1", "Failed"), ("s", 2, "load_b", "eva", None, "Success"), ("s", 3, None, None, "3", "Success"),
    ]
