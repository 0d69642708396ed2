"""Rules, listings and stored lines: small made-up tables with the rows that each query must return."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import as_dicts
from runaudit.plans import folder_jobs as FJ
from runaudit.plans.store import TableStore
from runaudit.sources.tables import SCHEMAS

MARK = dt.datetime(2025, 5, 5, 12, tzinfo=dt.timezone.utc)
MICROSECOND = dt.timedelta(microseconds=1)
DAY = dt.timedelta(days=1)
RULES = [("GENERIC", r" Error\s+Code\s*\d+ ,[unclosed,", "/logs/a"), ("cdgc", "x", "/logs/b"), ("DBT", "fail.d", "/logs/c")]
FILES = {  # path: (time, listed bytes, lines)
    "/logs/a/at.log": (MARK, 3, ["ab"]), "/logs/a/after.csv": (MARK + MICROSECOND, 9, ["h", "é"]), "/logs/a/sub/no.log": (MARK + DAY, 3, ["ab"]),
    "/logs/a/no.gz": (MARK + DAY, 3, ["ab"]), "/logs/b/one.log": (MARK, 5, []), "/logs/b/empty.txt": (MARK, 0, []),
    "/logs/c/x.log": (MARK, 51, ["It FAILED", "error fail.d", "fail", "[unclosed", "error code  7"]),
}
STORED = [  # session, file, line number, time, line
    ("s1", "/f", 1, dt.datetime(2025, 5, 1), "a"), ("s1", "/f", 1, dt.datetime(2025, 5, 1), "a"), ("s1", "/f", 2, dt.datetime(2025, 4, 30, 23, 59, 59, 999999), "b"),
    ("s2", "/f", 1, None, "a"), ("s2", "/f", 2, dt.datetime(2025, 5, 31, 23, 59, 59, 999999), None), ("s2", "/f", 3, dt.datetime(2025, 6, 1), "c"),
    ("s3", "/g", 1, None, ""),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("listed")))
    tables = {
        "scan_rules": RULES, "scan_marks": [("GENERIC", MARK), ("CDGC", MARK)],
        "log_files": [(path, at, size) for path, (at, size, _) in FILES.items()],
        "log_lines": [(path, at, n, line) for path, (at, _, lines) in FILES.items() for n, line in enumerate(lines, 1)],
        "audit_log": [("s3", *[None] * 21), ("gone", "/old.log", *[None] * 20)],
        "scan_results": [(s, f, n, at, line, MARK, "DBT") for s, f, n, at, line in STORED],
    }
    for name, rows in tables.items():
        store.append(name, spark.createDataFrame(rows, SCHEMAS[name]))
    return store.root


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in as_dicts(df)), key=repr)


def test_rules_and_listing(spark, root):
    assert rows(FJ.rule_table(spark, root), "system_type", "keywords") == [
        ("DBT", ["fail.d"]), ("GENERIC", [r"error\s+code\s*\d+", "[unclosed", ""]), ("cdgc", ["x"])]
    listed = [("DBT", "/logs/c/x.log"), ("GENERIC", "/logs/a/after.csv"), ("GENERIC", "/logs/a/at.log"), ("cdgc", "/logs/b/empty.txt"), ("cdgc", "/logs/b/one.log")]
    assert rows(FJ.file_manifest(spark, root), "system_type", "file_path") == listed
    assert rows(FJ.format_route(spark, root), "file_path", "is_csv") == [
        ("/logs/a/after.csv", True), ("/logs/a/at.log", False), ("/logs/b/empty.txt", True), ("/logs/b/one.log", True), ("/logs/c/x.log", False)]
    # the mark itself is not after the mark, and marks count for types written alike only
    assert rows(FJ.modified_after(spark, root), "file_path") == [(p,) for _, p in sorted(listed, key=lambda r: r[1]) if p != "/logs/a/at.log"]
    assert rows(FJ.read_log_lines(spark, root), "file_path", "line_number", "line") == sorted(
        ((p, n, line) for p, (_, _, lines) in FILES.items() if ("sub" not in p and "gz" not in p) for n, line in enumerate(lines, 1)), key=repr)


def test_patterns_and_report(spark, root):
    plain, pattern = ({r["matching_line"] for r in as_dicts(q(spark, root))} for q in (FJ.keyword_match, FJ.regex_match))
    # the empty keyword of the first rule keeps every line of its folder
    assert plain == {"ab", "error fail.d"} and pattern == {"ab", "it failed", "error fail.d"}
    assert rows(FJ.scan_report(spark, root), "file_path", "is_csv", "selected", "kept_lines", "matched") == [
        ("/logs/a/after.csv", True, True, 1, True), ("/logs/a/at.log", False, False, 0, False), ("/logs/b/empty.txt", True, True, 0, False),
        ("/logs/b/one.log", True, True, 0, False), ("/logs/c/x.log", False, True, 2, True)]
    assert rows(FJ.file_integrity_check(spark, root), "file_path", "line_count", "content_bytes", "status") == [
        ("/logs/a/after.csv", 2, 5, "mismatch"), ("/logs/b/one.log", 0, 0, "vanished"), ("/logs/c/x.log", 5, 52, "mismatch")]


def test_stored_lines(spark, root):
    kept = rows(FJ.time_range(spark, root), "logscan_id", "line_number")
    assert kept == [("s1", 1), ("s1", 1), ("s2", 1), ("s2", 2), ("s3", 1)]
    assert rows(FJ.duplicate_scan_rows(spark, root), "logscan_id", "line_number", "copies") == [("s1", 1, 2)]
    assert rows(FJ.rescanned_files(spark, root), "file_name", "scans", "rows") == [("/f", 2, 6)]
    assert rows(FJ.orphan_audit_rows(spark, root), "logscan_id", "file_name") == [("gone", "/old.log")]
