"""Jobs that remember what they saw: missed and renamed files, kinds of errors, run times, record fields."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from helpers import as_dicts, rows_by
from runaudit.operators import record_fields as RF
from runaudit.operators import renamed as RN
from runaudit.operators import run_times as RT
from runaudit.operators.audit import audit_sessions
from runaudit.plans import jobs
from runaudit.plans.store import TableStore
from runaudit.sources.tables import SCHEMAS, read_table

DAY = dt.datetime(2025, 5, 5, tzinfo=dt.timezone.utc)


def days(n: float) -> dt.datetime:
    return DAY + dt.timedelta(days=n)


def add(store: TableStore, name: str, *rows: tuple) -> None:
    store.append(name, store.spark.createDataFrame(rows, SCHEMAS[name]))


def add_file(store: TableStore, path: str, day: float, *lines: str) -> None:
    add(store, "log_files", (path, days(day), len(lines)))
    if lines:
        add(store, "log_lines", *((path, days(day), n, x) for n, x in enumerate(lines, 1)))


def test_files_that_the_marks_passed_over(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "root"))
    add(store, "scan_rules", ("APP", "error", "/logs/app"), ("NEW", "error", "/logs/new"))
    add(store, "scan_marks", ("APP", days(3)))
    add(store, "scan_results", ("s", "/logs/app/stored.log", 1, None, "error", DAY, "OTHER"))
    for path, day in {"app/late.log": 1, "app/at_mark.log": 3, "app/next.log": 4, "app/stored.log": 1, "new/no_mark.log": 1}.items():
        add_file(store, f"/logs/{path}", day, "fine", "an Error")
    add_file(store, "/logs/app/empty.log", 1)
    found = as_dicts(jobs.scan_missed(spark, store.root))
    assert sorted((r["file_name"], r["line_number"], r["system_type"]) for r in found) == [
        ("/logs/app/at_mark.log", 2, "APP"), ("/logs/app/late.log", 2, "APP")]
    assert len({r["logscan_id"] for r in found}) == 2
    assert jobs.scan_missed(spark, store.root).isEmpty()
    assert store.read("scan_results").count() == 3 and store.read("scan_marks").count() == 1


def test_renamed_files_are_scanned_on_from_where_they_ended(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "root"))
    add(store, "scan_rules", ("APP", "error", "/logs"))
    run = lambda: sorted((r["file_name"][6:], r["continues"], r["line_number"], r["matching_line"]) for r in as_dicts(jobs.scan_renamed(spark, store.root)))
    add_file(store, "/logs/a.log", 0, "error 1", "x")
    add_file(store, "/logs/b.log", 0, "error 1", "x", "error 3")
    assert run() == [("a.log", None, 1, "error 1"), ("b.log", None, 1, "error 1"), ("b.log", None, 3, "error 3")]
    add_file(store, "/logs/old_b.log", 1, "error 1", "x", "error 3", "error 4")  # continues the longer of two
    add_file(store, "/logs/a.1.log", 1, "error 1", "x")  # only renamed
    add_file(store, "/logs/swapped.log", 1, "x", "error 1", "error 3")  # the same lines in another order
    assert run() == [("old_b.log", "/logs/b.log", 4, "error 4"), *[("swapped.log", None, n, f"error {m}") for n, m in ((2, 1), (3, 3))]]
    assert run() == []


def test_long_files_are_compared_piece_by_piece(spark):
    versions = {"/a": "abcde", "/b": "abcdefgh", "/c": "abcdx", "/d": "ab"}
    lines = spark.createDataFrame([(p, DAY, n, x) for p, v in versions.items() for n, x in enumerate(v, 1)], SCHEMAS["log_lines"])
    prints = RN.file_prints(lines.where("file_path in ('/a', '/d')"))
    for width in (2, 3, 100):
        found = {r["file_path"]: (r["continues"], r["seen"]) for r in as_dicts(RN.continued_files(lines, prints, width))}
        assert found == {"/a": ("/a", 5), "/b": ("/a", 5), "/c": ("/d", 2), "/d": ("/d", 2)}


def test_kinds_of_errors_keep_their_first_time(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "root"))
    line = lambda s, n, day, text, kind="DBT": (s, s, n, None, text, days(day), kind)
    add(store, "scan_results", line("a", 1, 0, "Error: row 17  lost"), line("b", 1, 20, "error: row x9 lost"), line("b", 1, 20, "error: row x9 lost"),
        line("c", 1, 19, '{"level": "ERROR", "message": "Disk full"}', "CDGC"), line("c", 2, 19, '{"level": "INFO", "message": "error"}', "CDGC"))
    first = rows_by(jobs.catalogue_errors(spark, store.root), "kind")
    assert {k: (r["sessions"], r["first_session"], r["is_new"]) for k, r in first.items()} == {
        "error: row # lost": (2, "a", False), "disk full": (1, "c", True)}
    # a later store without the old lines, but with the catalogue
    later = TableStore(spark, str(tmp_path / "later"))
    later.append("error_kinds", store.read("error_kinds"))
    add(later, "scan_results", line("d", 1, 21, "error: row 5 lost"), line("e", 1, 21, "error: new"))
    again = rows_by(jobs.catalogue_errors(spark, later.root), "kind")
    assert {k: (r["first_session"], r["is_new"]) for k, r in again.items()} == {"error: row # lost": ("a", False), "error: new": ("e", True)}
    assert again["error: row # lost"]["error_id"] == first["error: row # lost"]["error_id"]
    assert later.read("error_kinds").count() == 3


def test_run_times_of_a_period_come_from_daily_summaries(spark, mid_dir):
    audit = audit_sessions(read_table(spark, mid_dir, "scan_results"))
    runs = defaultdict(list)
    for r in as_dicts(audit.where("task_name is not null and session_end_ts is not null")):
        seconds = r["session_end_ts"] - r["session_start_ts"]
        runs[r["task_name"]].append((r["session_end_ts"].date(), math.floor(seconds.total_seconds())))
    got = {(r["task_name"], r["day"]): (r["runs"], r["p50_s"], r["p90_s"]) for r in as_dicts(RT.run_time_trend(RT.daily_run_times(audit), 30))}
    assert set(got) == {(task, day) for task, of_task in runs.items() for day, _ in of_task}
    for (task, day), (n, *quantiles) in got.items():
        period = sorted(d for at, d in runs[task] if 0 <= (day - at).days < 30)
        assert n == len(period)
        for share, value in zip((0.5, 0.9), quantiles):
            rank, slack = math.ceil(round(share * n, 6)), 0 if n < 100 else 0.01 * n
            assert period[max(0, math.ceil(rank - slack) - 1)] <= value <= period[min(n, math.floor(rank + slack)) - 1]


def test_fields_of_records_at_any_depth(spark):
    records = ['{"a": 1, "user": {"id": "x", "a/b~": {"deep": null}}, "tags": [{"no": 1}]}', '{"a": "", "user": null, "a": true}', '{"a": {}}', "{broken}"]
    lines = [("s", "s", n, dt.datetime(2025, 5, n), text, DAY, "cdgc") for n, text in enumerate(records, 1)] + [("t", "t", 1, None, '{"x": 1}', DAY, "DBT")]
    found = as_dicts(RF.record_field_history(RF.parsed_records(spark.createDataFrame(lines, SCHEMAS["scan_results"]))))
    assert {r["system_type"] for r in found} == {"CDGC"}
    assert {r["field"]: (r["records"], r["filled"], r["types"], r["first_seen"].day, r["last_seen"].day) for r in found} == {
        "/a": (3, 3, ["boolean", "number", "object"], 1, 3), "/user": (2, 1, ["null", "object"], 1, 2), "/tags": (1, 1, ["array"], 1, 1),
        "/user/id": (1, 1, ["text"], 1, 1), "/user/a~1b~0": (1, 1, ["object"], 1, 1), "/user/a~1b~0/deep": (1, 0, ["null"], 1, 1)}
