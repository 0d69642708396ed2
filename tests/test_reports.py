"""Reports over audit rows against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from helpers import as_dicts
from runaudit.operators import approx as AP
from runaudit.operators import lineage as LG
from runaudit.operators import reports as RP
from runaudit.operators.audit import audit_sessions
from runaudit.operators.ordered import preceding
from runaudit.sources.tables import read_table


@pytest.fixture(scope="module")
def audit(spark, mid_dir):
    df = audit_sessions(read_table(spark, mid_dir, "scan_results")).cache()
    return df, as_dicts(df)


def secs(a, b):
    return math_floor((b - a).total_seconds())


def math_floor(x):
    import math

    return math.floor(x)


def test_failed_runs_and_daily_summary(audit):
    df, rows = audit
    failed = {r["logscan_id"] for r in as_dicts(RP.failed_runs(df))}
    assert failed == {r["logscan_id"] for r in rows if r["run_status"] == "Failed"}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        key = (r["system_type"], r["session_start_ts"].date() if r["session_start_ts"] else None)
        w = want[key]
        w[0] += 1
        w[1] += r["run_status"] == "Failed"
        w[2] += r["error_message"] is not None
        w[3] += r["target_success_rowcnt"]
    got = {(r["system_type"], r["run_date"]): [r["runs"], r["failed"], r["with_errors"], r["target_rows"]]
           for r in as_dicts(RP.daily_run_summary(df))}
    assert got == dict(want)


def test_task_history_and_users(audit):
    df, rows = audit
    by_task = defaultdict(list)
    for r in rows:
        if r["task_name"] is not None:
            by_task[r["task_name"]].append(r)
    got = {r["task_name"]: r for r in as_dicts(RP.task_run_history(df))}
    assert set(got) == set(by_task)
    for task, rs in by_task.items():
        g = got[task]
        assert g["runs"] == len(rs)
        assert g["failures"] == sum(r["run_status"] == "Failed" for r in rs)
        last = max(rs, key=lambda r: (r["session_end_ts"] is not None, r["session_end_ts"] or dt.datetime.min, r["logscan_id"]))
        assert g["last_status"] == last["run_status"]
        ds = [secs(r["session_start_ts"], r["session_end_ts"]) for r in rs if r["session_start_ts"] and r["session_end_ts"]]
        assert g["max_duration_s"] == (max(ds) if ds else None)
        assert (g["avg_duration_s"] is None and not ds) or abs(g["avg_duration_s"] - sum(ds) / len(ds)) < 1e-6
    users = {r["username"]: r for r in as_dicts(RP.user_run_counts(df))}
    for u in {r["username"] for r in rows if r["username"] is not None}:
        rs = [r for r in rows if r["username"] == u]
        assert users[u]["runs"] == len(rs)
        assert users[u]["tasks"] == len({r["task_name"] for r in rs if r["task_name"] is not None})


def test_message_counts(audit):
    df, rows = audit
    want = Counter(m for r in rows for m in (r["error_message"] or []))
    got = {r["message"]: r["sessions"] for r in as_dicts(RP.error_message_counts(df))}
    assert got == dict(want)
    wwant = Counter((r["system_type"], w) for r in rows for w in (r["warnings"] or []))
    wgot = {(r["system_type"], r["warning"]): r["sessions"] for r in as_dicts(RP.warning_counts(df))}
    assert wgot == dict(wwant)
    top = as_dicts(AP.top_errors(df, 20))
    assert [t["sessions"] for t in top] == sorted(want.values(), reverse=True)[:20]


def test_reconciliation_and_slow_runs(audit):
    df, rows = audit
    want = {r["logscan_id"] for r in rows if r["source_row_detail"] and r["target_row_detail"]
            and r["source_success_rowcnt"] - r["target_success_rowcnt"] - r["target_error_rowcnt"] != 0}
    assert {r["logscan_id"] for r in as_dicts(RP.row_count_reconciliation(df))} == want
    by_task = defaultdict(list)
    for r in rows:
        if r["task_name"] is not None and r["session_start_ts"] and r["session_end_ts"]:
            by_task[r["task_name"]].append((r["logscan_id"], secs(r["session_start_ts"], r["session_end_ts"])))
    slow = set()
    for task, ds in by_task.items():
        if len(ds) >= 5:
            med = statistics.median(d for _, d in ds)
            slow |= {sid for sid, d in ds if d > 3 * med}
    assert {r["logscan_id"] for r in as_dicts(RP.slow_runs(df))} == slow


def test_concurrency_peaks(audit):
    df, rows = audit
    events = defaultdict(list)
    for r in rows:
        s, e = r["session_start_ts"], r["session_end_ts"]
        if s is None or e is None:
            continue
        d = s.date()
        while d <= e.date():
            day0 = dt.datetime.combine(d, dt.time())
            events[d].append((max(s, day0), 0, 1))
            if e.date() == d:
                events[d].append((e, 1, -1))
            d += dt.timedelta(days=1)
    want = {}
    for d, evs in events.items():
        cur = best = 0
        for _, _, delta in sorted(evs):
            cur += delta
            best = max(best, cur)
        want[d] = best
    got = {r["run_date"]: r["peak"] for r in as_dicts(RP.concurrent_runs(df))}
    assert got == want


def test_failure_streaks(audit):
    df, rows = audit
    by_task = defaultdict(list)
    for r in rows:
        if r["task_name"] is not None and r["session_start_ts"] is not None:
            by_task[r["task_name"]].append((r["session_start_ts"], r["logscan_id"], r["run_status"] == "Failed"))
    want = {}
    for task, rs in by_task.items():
        longest = cur = 0
        for _, _, failed in sorted(rs):
            cur = cur + 1 if failed else 0
            longest = max(longest, cur)
        want[task] = (len(rs), longest, cur)
    got = {r["task_name"]: (r["runs"], r["longest_streak"], r["current_streak"]) for r in as_dicts(RP.failure_streaks(df))}
    assert got == want


def test_lineage_edges_and_reach(audit):
    df, rows = audit
    edges = Counter()
    for r in rows:
        for s in r["source_name"]:
            for t in r["target_name"]:
                edges[(s, t)] += 1
    got_edges = as_dicts(LG.lineage_edges(df))
    assert {(e["source"], e["target"]): e["sessions"] for e in got_edges} == dict(edges)
    graph = defaultdict(set)
    for s, t in edges:
        graph[s].add(t)
    want = {}
    for node in graph:
        dist = {}
        queue = deque((n, 1) for n in graph[node])
        while queue:
            n, d = queue.popleft()
            if n in dist:
                continue
            dist[n] = d
            queue.extend((m, d + 1) for m in graph.get(n, ()))
        want[node] = (len(dist), max(dist.values()))
    got = {r["node"]: (r["downstream"], r["depth"]) for r in as_dicts(LG.lineage_reach(LG.lineage_edges(df)))}
    assert got == want


def test_estimates_within_bounds(audit):
    df, rows = audit
    users = defaultdict(set)
    for r in rows:
        if r["username"] is not None:
            users[r["system_type"]].add(r["username"])
    for r in as_dicts(AP.approx_distinct_users(df)):
        exact = len(users[r["system_type"]])
        assert abs(r["users"] - exact) <= 0.05 * exact
    durations = defaultdict(list)
    for r in rows:
        if r["session_start_ts"] and r["session_end_ts"]:
            durations[r["system_type"]].append(secs(r["session_start_ts"], r["session_end_ts"]))
    import math

    for r in as_dicts(AP.approx_duration_quantiles(df)):
        ds = sorted(durations[r["system_type"]])
        n = len(ds)
        assert r["sessions"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ds) if v == r[col]]
            assert any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks), (col, r[col])
    clusters = as_dicts(AP.error_clusters(df))
    assert sum(c["messages"] for c in clusters) == len({m for r in rows for m in (r["error_message"] or [])})


def test_table_history_and_freshness(audit):
    df, rows = audit
    want = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        for table, c in r["target_row_detail"].items():
            w = want[table]
            w[0] += 1
            w[1] += c["applied"]
            w[2] += c["rejected"]
    got = {r["table_name"]: [r["loads"], r["rows_applied"], r["rows_rejected"]] for r in as_dicts(RP.table_load_history(df))}
    assert got == dict(want)
    fresh = Counter(s for r in rows for s in r["source_name"])
    assert {r["source"]: r["sessions"] for r in as_dicts(RP.source_freshness(df))} == dict(fresh)


def line_order(row):
    """Lines are ordered by number, scan time and text, a missing text first."""
    text = row["matching_line"]
    return row["line_number"], row["scan_timestamp"], text is not None, text or ""


def test_ordered_lines_positions(spark, small_dir):
    from runaudit.operators.session_parts import ordered_lines

    lines = read_table(spark, small_dir, "scan_results")
    got = Counter((r["logscan_id"], r["position"], r["line_number"]) for r in as_dicts(ordered_lines(lines, bucket_width=4)))
    by = defaultdict(list)
    for r in as_dicts(lines):
        by[r["logscan_id"]].append(r)
    want = Counter()
    for sid, rs in by.items():
        for i, r in enumerate(sorted(rs, key=line_order), start=1):
            want[(sid, i, r["line_number"])] += 1
    assert got == want


def test_results_do_not_depend_on_the_session_time_zone(spark, mid_dir):
    from runaudit.plans import folder_jobs as FJ

    names = ["hourly_error_rate", "daily_run_summary", "concurrent_runs", "scan_id", "late_scan_lines"]
    seen = {}
    try:
        for tz in ["UTC", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            for n in names:
                seen.setdefault(n, []).append(sorted(map(str, getattr(FJ, n)(spark, mid_dir).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for n in names:
        assert seen[n][0] == seen[n][1], n


def test_schedule_gaps(audit):
    df, rows = audit
    starts = defaultdict(set)
    for r in rows:
        if r["task_name"] is not None and r["session_start_ts"]:
            starts[r["task_name"]].add(r["session_start_ts"])
    got = {r["task_name"]: r for r in as_dicts(RP.task_schedule_gaps(df))}
    assert set(got) == {t for t, s in starts.items() if len(s) > 1}
    for task, r in got.items():
        times = sorted(starts[task])
        gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        at = gaps.index(max(gaps))
        assert (r["starts"], r["gap_start"], r["gap_end"]) == (len(times), times[at], times[at + 1])
        assert [r["longest_gap_s"], r["median_gap_s"]] == pytest.approx([max(gaps), statistics.median(gaps)])


def test_load_volume_anomalies(audit):
    df, rows = audit
    loads = defaultdict(list)
    for r in rows:
        if r["session_end_ts"]:
            for table, counts in r["target_row_detail"].items():
                loads[table].append((r["session_end_ts"], r["logscan_id"], counts["applied"]))
    want = {}
    for table, found in loads.items():
        found.sort()
        for i, (_, scan, applied) in enumerate(found[5:], 5):
            usual = statistics.median(x[2] for x in found[max(0, i - 20):i])
            if applied > 3 * usual or 3 * applied < usual:
                want[scan, table] = (applied, usual)
    got = {(r["logscan_id"], r["table_name"]): (r["applied"], r["usual_applied"]) for r in as_dicts(RP.load_volume_anomalies(df))}
    assert want and got == want


def test_preceding_rows_across_short_blocks(spark):
    df = spark.range(50).withColumn("k", F.lit("x"))
    got = preceding(df, ["k"], [F.col("id")], F.floor(F.col("id") / 7), F.col("id"), rows=3, width=4)
    assert {r.id: r.preceding for r in got.collect()} == {i: list(range(max(0, i - 3), i)) for i in range(50)}


def test_failures_lead_back_to_their_first_cause(spark):
    # made-up runs: (id, reads, writes, start hour, end hour, status)
    runs = [
        ("a", [], ["x"], 1, 2, "Failed"), ("b", ["x"], ["y"], 3, 4, "Failed"), ("c", ["y"], ["z"], 5, 6, "Failed"),
        ("d", ["z", "x"], ["w"], 7, 8, "Failed"), ("e", [], ["x"], 8, 9, "Success"), ("f", ["x"], [], 10, 11, "Failed"),
        ("g", ["w"], [], 8, 9, "Failed"), ("h", ["w"], [], None, None, "Failed"), ("i", ["w"], [], 9, 9, "Success"),
    ]
    at = lambda hour: hour and dt.datetime(2025, 5, 5, hour)
    df = spark.createDataFrame(
        [(i, f"task {i}", r, w, at(s), at(e), status) for i, r, w, s, e, status in runs],
        "logscan_id string, task_name string, source_name array<string>, target_name array<string>, "
        "session_start_ts timestamp_ntz, session_end_ts timestamp_ntz, run_status string",
    )
    got = {r.logscan_id: (r.cause_id, r.root_id, r.root_task, r.steps) for r in LG.failure_root_cause(df).collect()}
    alone = {i: (None, i, f"task {i}", 0) for i in "afgh"}
    assert got == alone | {"b": ("a", "a", "task a", 1), "c": ("b", "a", "task a", 2), "d": ("c", "a", "task a", 3)}
