"""Rewritten tables, and settings tried out, on small made-up rows."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

import example_logs
from helpers import as_dicts, rows_by
from runaudit.functions import patterns as P
from runaudit.operators import audit as A
from runaudit.operators import maintenance as M
from runaudit.operators import reports as RP
from runaudit.operators import trials as TR
from runaudit.plans import jobs
from runaudit.plans.store import TableStore
from runaudit.sources import files as FS
from runaudit.sources.tables import SCHEMAS, read_table

DAY = example_logs.DAY


def stored(spark, *lines):
    """Lines given as (scan, file, number, text, system type)."""
    return spark.createDataFrame([(s, f, n, None, text, DAY, kind) for s, f, n, text, kind in lines], SCHEMAS["scan_results"])


def test_update_corrects_rows_but_keeps_values_that_are_now_blank(spark, tmp_path):
    root = example_logs.write(spark, str(tmp_path / "root"))
    store = TableStore(spark, root)
    fresh = A.audit_export(A.audit_sessions(store.read("scan_results")))
    old = {r["logscan_id"]: r | {"lastupdated": DAY} for r in as_dicts(fresh)}
    old["text"] |= {"task_run_id": "77", "username": "before", "source_row_detail": "{}", "source_success_rowcnt": 3, "target_success_rowcnt": 4}
    old["bad"]["error_message"] = '[ "error: disk full" ]'
    old["gone"] = old.pop("json") | {"logscan_id": "gone"}
    audit_schema = fresh.withColumn("lastupdated", F.lit(DAY)).schema
    store.append("audit_log", spark.createDataFrame([tuple(r.values()) for r in old.values()], audit_schema))
    new = rows_by(jobs.upsert_audit(spark, root, str(tmp_path / "new")), "logscan_id")
    assert set(new) == {"text", "bad", "json", "gone"}
    text = new["text"]
    assert (text["task_run_id"], text["username"], text["source_success_rowcnt"], text["target_success_rowcnt"]) == ("77", "etl_user", 10, 4)
    assert new["bad"]["error_message"] == '[ "error: disk full" ]'
    unchanged = DAY.replace(tzinfo=None)
    assert {k for k, r in new.items() if r["lastupdated"] == unchanged} == {"bad", "gone"}
    again = M.merged_audit(read_table(spark, str(tmp_path / "new"), "audit_log"), fresh, DAY)
    assert rows_by(again, "logscan_id") == new
    with pytest.raises(ValueError):
        jobs.upsert_audit(spark, root, root + "/")


def test_compacting_drops_copies_and_scans_that_a_later_one_repeats(spark, tmp_path):
    def scan(name, file, *texts):
        return [(name, file, n, text, "DBT") for n, text in enumerate(texts, 1)]

    rows = (scan("1", "grown", "a", None) + scan("2", "grown", "a", None, "b") + scan("3", "grown", "a", None, "b", "c")
            + scan("1", "other", "a", None) + scan("4", "reused", "x", "y") + scan("5", "reused", "x", "z")
            + scan("6", "reused", "x", "y", "w") + scan("7", "twice", "q") + scan("7", "twice", "q"))
    store = TableStore(spark, str(tmp_path / "root"))
    store.append("scan_results", stored(spark, *rows))
    left = jobs.compact_scan_results(spark, store.root, str(tmp_path / "new"))
    assert sorted((r.file_name, r.logscan_id, r.line_number) for r in left.collect()) == [
        ("grown", "3", 1), ("grown", "3", 2), ("grown", "3", 3), ("grown", "3", 4), ("other", "1", 1), ("other", "1", 2),
        ("reused", "5", 1), ("reused", "5", 2), ("reused", "6", 1), ("reused", "6", 2), ("reused", "6", 3), ("twice", "7", 1)]
    assert M.compacted_lines(left).count() == left.count()


def test_error_patterns_on_trial(spark, small_dir):
    lines = stored(spark, ("a", "a", 1, "http status 503", "DBT"), ("b", "b", 1, "rollback done", "DBT"), ("c", "c", 1, "error: x", "DBT"),
                   ("d", "d", 1, "http status 503", "DBT"), ("d", "d", 2, "session completed", "DBT"), ("e", "e", 1, "http status 503", "CDGC"))
    got = {r.logscan_id: tuple(r)[1:] for r in TR.error_pattern_trial(lines, TR.TRIAL_PATTERNS).collect()}
    assert got == {"a": ("Success", "Failed", None, ["http status 503"]), "b": ("Failed", "Success", ["rollback done"], None),
                   "d": ("Success", "Success", None, ["http status 503"])}
    results = read_table(spark, small_dir, "scan_results")
    assert TR.error_pattern_trial(results, P.ERROR_PATTERNS).isEmpty()
    audited = rows_by(A.audit_sessions(lines, TR.TRIAL_PATTERNS), "logscan_id")
    assert audited["a"]["run_status"] == "Failed" and audited["b"]["run_status"] == "Success"


def test_records_with_other_field_names(spark, small_dir, tmp_path):
    records = ['{"service": "s", "serviceName": null, "user": "u"}', '{"service": "t", "severity": "error", "msg": "m", "time": "2025-05-05T01:00:00.000Z"}']
    lines = stored(spark, *(("a", "a", n, text, "csv") for n, text in enumerate(records, 1)), ("b", "b", 1, "error", "DBT"))
    [row] = as_dicts(A.mapped_record_audit(lines, FS.field_mappings(spark)))
    assert (row["task_name"], row["username"], row["error_message"], row["session_end_ts"]) == ("t", "u", ["m"], example_logs.at("01:00:00"))
    path = tmp_path / "fields.json"
    path.write_text(json.dumps({key: [key] for key in FS.field_mappings(spark)}))
    results = read_table(spark, small_dir, "scan_results")
    got = rows_by(A.mapped_record_audit(results, FS.field_mappings(spark, str(path))), "logscan_id")
    plain = A.audit_sessions(results).where("upper(system_type) in ('CDGC', 'EXCEL', 'CSV')").select(*A.RECORD_AUDIT_COLUMNS)
    assert got and got == rows_by(plain, "logscan_id")


def test_rule_file_with_faults(spark, tmp_path):
    rules = [("APP", "error, ", "/logs/app"), ("APP", "(x", "/logs/none"), ("CDGC", "error", "/logs/cat"), ("CDGC", "", "/logs/cat"), ("APP", "ok", "/logs/app")]
    path = tmp_path / "rules.json"
    path.write_text(json.dumps([{"KEY_WORDS": k, "SYSTEM_TYPE": t, "LOG_FILE_PATH": f} for t, k, f in rules]))
    files = read_table(spark, example_logs.write(spark, str(tmp_path / "root")), "log_files")
    got = {(r.system_type, r.key_words): r.faults for r in TR.faulty_rules(FS.read_rule_file(spark, str(path)), files).collect()}
    assert got == {("APP", "error, "): ["empty_keyword"], ("APP", "(x"): ["invalid_pattern", "no_files"],
                   ("CDGC", "error"): ["unused_keywords"], ("CDGC", ""): ["empty_keyword"]}


def test_runs_that_never_reported_their_end(spark):
    lines = stored(spark, ("a", "a", 1, "task name: t", "DBT"), ("a", "a", 2, "session completed", "DBT"),
                   ("b", "b", 1, "task name: t", "DBT"), ("b", "b", 2, " Loading ", "DBT"), ("b", "b", 3, " ", "DBT"),
                   ("c", "a", 1, "task name: t", "DBT"), ("d", "d", 1, "task name: other", "DBT"))
    assert [(r.logscan_id, r.task_name, r.run_status, r.last_line) for r in RP.unfinished_runs(lines).collect()] == [("b", "t", "Success", " Loading ")]
