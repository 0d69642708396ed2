"""Single queries on the small made-up store, with the rows that each must return."""

from __future__ import annotations

import pytest

import example_logs as X
from helpers import as_dicts
from runaudit.operators import session_parts as SP
from runaudit.plans import folder_jobs as FJ
from runaudit.sources.tables import read_table

RECORD = '{"time": "2025-05-05 10:00:00", "level": "INFO", "msg": "a, \\"b\\""}'
EMPTY = '{"time": "x", "level": "WARN", "msg": ""}'
A, B, C = X.FILES
JSON = [line for session, _, _, line in X.LINES if session == "json"]
COUNTS = {"output": 10, "affected": 10, "applied": 9, "rejected": 1}

#: Of each query the rows without their scan times, in any order.
EXPECTED = {
    "audit_route": [("text", "INFA", False), ("json", "CDGC", True), ("bad", "DBT", False), ("blank", "INFA", False)],
    "outcome_markers": [("text", 8, True, False)],
    "level_classify": [("json", 2, True, False, "gone")],
    "json_fields": [("json", 1, "sync", "u1"), ("json", 2, "other", None)],
    "json_timestamp": [("json", 1, X.at("11:00:00")), ("json", 2, X.at("11:00:05"))],
    "json_parse_failures": [("json", 3, JSON[2]), ("json", 4, JSON[3]), ("json", 5, JSON[4])],
    "error_text": [("bad", 1, "error: disk full")],
    "warning_text": [("text", 7, "value truncated")],
    "identity_fields": [("text", 1, None, None, "load_orders"), ("text", 2, None, "etl_user", None)],
    "lineage_fields": [("text", 3, ["orders_opt_1"], [])],
    "base_names": [("orders_opt_1", "orders")],
    "group_sessions": [("text", "/logs/text.log", "INFA", 8, 1, 8), ("json", "/logs/json.log", "CDGC", 5, 1, 5),
                       ("bad", "/logs/bad.log", "DBT", 2, 1, 2), ("blank", "/logs/blank.log", "INFA", 1, 1, 1)],
    "session_flags": [("text", True, False, False), ("json", False, False, True), ("bad", False, False, True), ("blank", False, False, False)],
    "session_has_content": [("text", True), ("json", True), ("bad", True), ("blank", False)],
    "session_identity": [("text", "load_orders", "etl_user", None), ("json", "sync", "u1", None), ("bad", None, None, None), ("blank", None, None, None)],
    "session_span": [("text", X.at("10:00:00"), X.at("10:01:05")), ("json", X.at("11:00:00"), X.at("11:00:05")),
                     ("bad", X.at("12:00:00"), X.at("12:00:02")), ("blank", None, None)],
    "row_totals": [("text", 10, 1, 0, 0), ("json", 0, 0, 0, 0), ("bad", 0, 0, 0, 0), ("blank", 0, 0, 0, 0)],
    "table_detail": [("text", {"sq_orders": COUNTS}, {}), ("json", {}, {}), ("bad", {}, {}), ("blank", {}, {})],
    "message_sets": [("text", ["value truncated"], []), ("json", [], ["gone"]), ("bad", [], ["error: disk full"]), ("blank", [], [])],
    "lineage_sets": [("text", ["orders"], []), ("json", [], []), ("bad", [], []), ("blank", [], [])],
    "run_status": [("text", 1, "Success"), ("json", 3, "Failed"), ("bad", 3, "Failed"), ("blank", 1, "Success")],
    "normalize_lines": [("APP", A, 2, "2025-05-05 10:00:00.500 error one"), ("APP", A, 3, "fine"), ("APP", A, 4, "errors: two"), ("APP", B, 1, "nothing here")],
    "keyword_match": [("APP", A, 2, "2025-05-05 10:00:00.500 error one"), ("APP", A, 4, "errors: two")],
    "csv_malformed_filter": [(C, 1, ["2025-05-05 10:00:00", "INFO", 'a, "b"']), (C, 4, ["x", "WARN", ""])],
    "csv_timestamp": [(C, 1, X.at("10:00:00")), (C, 4, None)],
    "record_to_json": [(C, 1, RECORD), (C, 4, EMPTY)],
    "csv_quarantine": [(C, 2, "width", 2, 3), (C, 3, "blank", 0, 3)],
    "keyword_hits": [("APP", "/logs/app", "error", 2), ("CDGC", "/logs/cat", "none", 0)],
    "apply_rules": [("APP", "/logs/app", 2, 2, 5, 2), ("CDGC", "/logs/cat", 1, 1, 5, 2)],
}
KEPT = [(A, 2, X.at("10:00:00.500"), "2025-05-05 10:00:00.500 error one", "APP"), (A, 4, None, "errors: two", "APP"),
        (C, 1, X.at("10:00:00"), RECORD, "CDGC"), (C, 4, None, EMPTY, "CDGC")]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return X.write(spark, str(tmp_path_factory.mktemp("examples")))


@pytest.mark.parametrize("query", EXPECTED)
def test_rows(spark, root, query):
    rows = [tuple(v for k, v in r.items() if k != "scan_timestamp") for r in as_dicts(getattr(FJ, query)(spark, root))]
    assert sorted(rows, key=repr) == sorted(EXPECTED[query], key=repr)


@pytest.mark.parametrize("query", ["scan_logs", "union_sources", "scan_results_append"])
def test_kept_lines(spark, root, query):
    rows = as_dicts(getattr(FJ, query)(spark, root))
    columns = ["file_name", "line_number", "line_timestamp", "matching_line", "system_type"]
    assert sorted([tuple(r[c] for c in columns) for r in rows], key=repr) == sorted(KEPT, key=repr)
    assert len({(r["logscan_id"], r["file_name"]) for r in rows}) == 2


def test_new_audit_rows(spark, root):
    rows = {r["logscan_id"]: r for r in as_dicts(FJ.insert_if_absent(spark, root))}
    assert set(rows) == {"text", "json", "bad"}
    text = rows["text"]
    assert (text["source_name"], text["target_name"], text["warnings"], text["error_message"]) == ('["orders"]', "[]", '["value truncated"]', "NA")
    assert (text["total_duration"], text["run_status"], rows["bad"]["error_message"]) == ("0:01:05", "Success", '["error: disk full"]')


@pytest.mark.parametrize("width", [2, 1 << 18])
def test_values_carried_along_lines(spark, root, width):
    lines = read_table(spark, root, "scan_results")
    section = {r["line_number"]: r["section"] for r in as_dicts(SP.section_fill(lines, bucket_width=width)) if r["logscan_id"] == "text"}
    table = {r["line_number"]: r["table_name"] for r in as_dicts(SP.table_fill(lines, bucket_width=width)) if r["logscan_id"] == "text"}
    assert section == {n: "SOURCE" if n >= 4 else None for n in range(1, 9)}
    assert table == {n: "sq_orders" if n >= 5 else None for n in range(1, 9)}
