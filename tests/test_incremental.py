"""Incremental scan and audit jobs: batches, cursor, reruns and restarts."""

from __future__ import annotations

import datetime as dt

import pytest

import example_logs
from helpers import as_dicts, rows_by
from runaudit.operators import incremental as INC
from runaudit.plans import jobs
from runaudit.plans.store import TableStore
from runaudit.sources.tables import TABLES, Tables

UTC = dt.timezone.utc


@pytest.fixture()
def store(spark, small_dir, tmp_path):
    s = TableStore(spark, str(tmp_path / "store"))
    s.load_from(small_dir)
    return s


def _pending_by_hand(rows, mark):
    ts, sid = mark
    latest = {}
    for r in rows:
        if r["scan_timestamp"] >= ts:
            latest[r["logscan_id"]] = max(latest.get(r["logscan_id"], r["scan_timestamp"]), r["scan_timestamp"])
    return {k: v for k, v in latest.items() if (v, k) > (ts, sid)}


def test_pending_sessions_follow_the_mark(spark, small_dir):
    t = Tables(spark, small_dir)
    mark = INC.audit_mark(t.audit_marks)
    got = {r["logscan_id"]: r["max_ts"] for r in as_dicts(INC.pending_sessions(t.scan_results, mark))}
    rows = as_dicts(t.scan_results)
    naive_mark = (mark[0].replace(tzinfo=None) if mark[0].tzinfo else mark[0], mark[1])
    assert got == _pending_by_hand(rows, naive_mark)
    batch = as_dicts(INC.oldest_pending(INC.pending_sessions(t.scan_results, mark), 5))
    assert [b["logscan_id"] for b in batch] == [k for k, _ in sorted(got.items(), key=lambda kv: (kv[1], kv[0]))][:5]


def test_drain_equals_one_pass_for_any_batch_size(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    want = rows_by(INC.drain_rows(t.scan_results, t.audit_log, INC.audit_mark(t.audit_marks)), "logscan_id")
    assert want
    for size in (7, None):
        store = TableStore(spark, str(tmp_path / f"store-{size}"))
        store.load_from(small_dir)
        got = rows_by(jobs.drain_audit(spark, store.root, batch_size=size).drop("lastupdated"), "logscan_id")
        assert got == want
        again = jobs.drain_audit(spark, store.root, batch_size=size)
        assert again.count() == 0
        stored = store.read("audit_log").select("logscan_id")
        assert stored.count() == stored.distinct().count()


def test_refresh_restart_between_data_and_mark_adds_no_duplicates(spark, store, monkeypatch):
    real_append = TableStore.append
    calls = {"n": 0}

    def stop_before_mark(self, name, df, run_id=None):
        if name == "audit_marks" and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("stopped before the mark was written")
        return real_append(self, name, df, run_id)

    monkeypatch.setattr(TableStore, "append", stop_before_mark)
    with pytest.raises(RuntimeError):
        jobs.refresh_audit(spark, store.root, batch_size=10)
    first = store.read("audit_log").count()
    jobs.refresh_audit(spark, store.root, batch_size=10)
    log = store.read("audit_log").select("logscan_id")
    assert log.count() == log.distinct().count()
    assert log.count() >= first


def test_shared_scan_time_batches_are_exact(spark, tmp_path):
    # Made-up sessions that all share one scan time, plus one blank session.
    now = dt.datetime(2025, 5, 20, 2, 5, tzinfo=UTC)
    rows = [(f"s{i:03d}", f"/logs/{i}.log", 1, None, "error: x", now, "DBT") for i in range(150)]
    rows += [("s999", "/logs/b.log", 1, None, "   ", now, "DBT")]
    store = TableStore(spark, str(tmp_path / "shared"))
    store.append("scan_results", spark.createDataFrame(
        rows, "logscan_id string, file_name string, line_number bigint, line_timestamp timestamp_ntz, "
              "matching_line string, scan_timestamp timestamp, system_type string"), "initial")
    sizes = [jobs.refresh_audit(spark, store.root, batch_size=100).count() for _ in range(3)]
    assert sizes == [100, 50, 0]
    assert store.read("audit_log").count() == 150
    cursor = INC.audit_mark(store.read("audit_marks"))
    assert cursor[1] == "s999"


def test_scan_job_twice_adds_nothing(spark, store):
    now = dt.datetime(2025, 7, 2, tzinfo=UTC)
    first = jobs.run_scan(spark, store.root, now=now)
    n = first.count()
    assert n > 0
    again = jobs.run_scan(spark, store.root, now=now + dt.timedelta(hours=1))
    assert again.count() == 0
    marks = {r["system_type"]: r["high_water"] for r in store.read("scan_marks").groupBy("system_type").agg({"high_water": "max"}).withColumnRenamed("max(high_water)", "high_water").collect()}
    assert marks


def test_scan_restart_between_data_and_mark_adds_no_duplicates(spark, store, monkeypatch):
    real_append = TableStore.append
    calls = {"n": 0}

    def stop_before_mark(self, name, df, run_id=None):
        if name == "scan_marks" and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("stopped before the marks were written")
        return real_append(self, name, df, run_id)

    monkeypatch.setattr(TableStore, "append", stop_before_mark)
    before = store.read("scan_results").count()
    with pytest.raises(RuntimeError):
        jobs.run_scan(spark, store.root, now=dt.datetime(2025, 7, 2, tzinfo=UTC))
    mid = store.read("scan_results").count()
    jobs.run_scan(spark, store.root, now=dt.datetime(2025, 7, 3, tzinfo=UTC))
    assert store.read("scan_results").count() == mid > before


def test_scan_with_ledger_records_base_names(spark, store):
    before = store.read("processed_files").count()
    jobs.run_scan(spark, store.root, skip_processed=True, now=dt.datetime(2025, 7, 2, tzinfo=UTC))
    assert store.read("processed_files").count() > before


def test_scan_and_audit_inserts_new_sessions_once(spark, store):
    audit = jobs.scan_and_audit(spark, store.root, now=dt.datetime(2025, 7, 2, tzinfo=UTC))
    n = audit.count()
    assert n > 0
    log = store.read("audit_log").select("logscan_id")
    assert log.count() == log.distinct().count()


SESSION_LINE = ("logscan_id string, file_name string, line_number bigint, line_timestamp timestamp_ntz, "
                "matching_line string, scan_timestamp timestamp, system_type string")


@pytest.mark.parametrize("late_line", [False, True])
def test_no_session_is_lost_when_a_run_stops_before_its_mark(spark, tmp_path, monkeypatch, late_line):
    # Made-up sessions, one line each, scanned one minute apart.
    scanned = lambda i: dt.datetime(2025, 5, 20, 2, i, tzinfo=UTC)
    line = lambda i, when: (f"s{i:02d}", f"/logs/{i}.log", 1, None, "error: x", when, "DBT")
    store = TableStore(spark, str(tmp_path / "stopped"))
    store.append("scan_results", spark.createDataFrame([line(i, scanned(i)) for i in range(20)], SESSION_LINE))
    real_append = TableStore.append

    def stop_before_mark(self, name, df, run_id=None):
        if name == "audit_marks":
            raise RuntimeError("stopped before the mark was written")
        return real_append(self, name, df, run_id)

    with monkeypatch.context() as stopping, pytest.raises(RuntimeError):
        stopping.setattr(TableStore, "append", stop_before_mark)
        jobs.refresh_audit(spark, store.root, batch_size=10, now=scanned(30))
    if late_line:
        store.append("scan_results", spark.createDataFrame([line(3, scanned(40))], SESSION_LINE))
    jobs.refresh_audit(spark, store.root, batch_size=10 if late_line else 15, now=scanned(30))
    jobs.drain_audit(spark, store.root, now=scanned(30))
    stored = [r.logscan_id for r in store.read("audit_log").collect()]
    assert sorted(stored) == [f"s{i:02d}" for i in range(20)]


def test_two_scans_with_the_same_time_keep_each_others_rows(spark, store):
    now = dt.datetime(2025, 7, 2, tzinfo=UTC)
    before = store.read("scan_results").count()
    added = jobs.run_scan(spark, store.root, now=now).count()
    jobs.run_scan(spark, store.root, now=now)
    assert store.read("scan_results").count() == before + added > before


def test_snapshot_stores_lines_once_when_it_stops_halfway(spark, tmp_path, monkeypatch):
    folder = tmp_path / "logs [1]"
    folder.mkdir()
    (folder / "app[1] +x.log").write_text("one\ntwo\n")
    store = TableStore(spark, str(tmp_path / "snapshots"))
    real_append = TableStore.append

    def stop_before_listing(self, name, df, run_id=None):
        if name == "log_files":
            raise RuntimeError("stopped before the versions were listed")
        return real_append(self, name, df, run_id)

    listed = [str(folder).replace("[", "\\[").replace("]", "\\]")]
    with monkeypatch.context() as stopping, pytest.raises(RuntimeError):
        stopping.setattr(TableStore, "append", stop_before_listing)
        jobs.snapshot_folders(spark, store.root, listed)
    jobs.snapshot_folders(spark, store.root, listed)
    assert sorted((r.line_no, r.line) for r in store.read("log_lines").collect()) == [(1, "one"), (2, "two")]
    assert store.read("log_files").count() == 1


def test_jobs_write_to_a_sink_and_leave_the_root_alone(spark, tmp_path, monkeypatch):
    root, sink = example_logs.write(spark, str(tmp_path / "root")), str(tmp_path / "sink")
    order, real_append = [], TableStore.append
    monkeypatch.setattr(TableStore, "append", lambda self, name, df, run_id=None: order.append(name) or real_append(self, name, df, run_id))
    before = {name: TableStore(spark, root).read(name).count() for name in TABLES}
    kept = jobs.run_scan(spark, root, skip_processed=True, sink=sink)
    assert kept.count() == 4 and order == ["scan_results", "processed_files", "scan_marks"]
    both = TableStore(spark, root, sink)
    assert both.read("scan_results").count() == before["scan_results"] + 4
    assert sorted(r.file_name for r in both.read("processed_files").collect()) == ["a.log", "b.txt", "c.csv"]
    assert {r.system_type for r in both.read("scan_marks").collect()} == {"APP", "CDGC"}
    assert jobs.run_scan(spark, root, sink=sink).count() == 0

    order.clear()
    assert jobs.drain_audit(spark, root, batch_size=2, sink=sink).count() == 5
    assert order == ["audit_log", "audit_marks"] * 3
    assert {r.logscan_id for r in both.read("audit_log").collect()} >= {"text", "json", "bad"}
    assert {name: TableStore(spark, root).read(name).count() for name in TABLES} == before


def test_scan_then_audit_in_one_job_stores_lines_marks_and_rows(spark, tmp_path):
    root = example_logs.write(spark, str(tmp_path / "root"))
    rows = jobs.scan_and_audit(spark, root)
    assert sorted(r.file_name for r in rows.collect()) == ["/logs/app/a.log", "/logs/cat/c.csv"]
    store = TableStore(spark, root)
    assert store.read("audit_log").count() == 2 and store.read("scan_marks").count() == 2
    assert jobs.scan_and_audit(spark, root).count() == 0


def test_quarantined_records_are_stored_once_apart_from_scan_results(spark, tmp_path):
    root = example_logs.write(spark, str(tmp_path / "root"))
    lines = TableStore(spark, root).read("scan_results").count()
    for _ in range(2):
        assert jobs.quarantine_csv(spark, root).count() == 2
    stored = TableStore(spark, root)
    assert stored.read("csv_quarantine").count() == 2 and stored.read("scan_results").count() == lines


def test_scan_of_one_folder_or_file(spark, tmp_path):
    store = TableStore(spark, example_logs.write(spark, str(tmp_path / "root")))

    def scan(path, **settings):
        rows = jobs.scan_path(spark, store.root, path, "APP", **settings).collect()
        return sorted((r.file_name, r.line_number) for r in rows)

    a, b, c = example_logs.FILES
    assert scan(a, keywords=("fine",)) == [(a, 3)]
    assert store.read("scan_marks").count() == 0
    assert scan(a, keywords=("Err", "fine"), start=dt.datetime(2025, 5, 6)) == [(a, 3), (a, 4)]
    assert scan(c) == [(c, 1), (c, 4)]
    assert scan("/logs/none") == []
    assert scan("/logs/app/", keywords=("nothing", "fine")) == [(a, 3), (b, 1)]
    assert [r.system_type for r in store.read("scan_marks").collect()] == ["APP"]
    # the rules still take the same files, but not those before the mark
    assert {r.system_type for r in jobs.run_scan(spark, store.root).collect()} == {"CDGC"}
