"""Listing and reading real log folders into listing and line tables."""

from __future__ import annotations

import os

from helpers import as_dicts
from runaudit.sources.files import list_log_files, read_lines


def _write(path, data: bytes, mtime: int):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    os.utime(path, (mtime, mtime))


def test_listing_keeps_only_direct_log_files(spark, tmp_path):
    d = str(tmp_path / "logs")
    for name in ["a.log", "a b.json", "B.LOG", "c.gz", "sub/d.log", "k=v/e.log", "f.txt"]:
        _write(os.path.join(d, name), b"x\n", 1_700_000_000)
    listed = sorted(os.path.basename(r["file_path"]) for r in as_dicts(list_log_files(spark, [d, str(tmp_path / "missing")])))
    assert listed == ["a b.json", "a.log", "f.txt"]


def test_lines_are_numbered_in_file_order(spark, tmp_path):
    d = str(tmp_path / "logs")
    body = "".join(f"line {i}\r\n" if i % 3 == 0 else f"line {i}\n" for i in range(1, 5001)).encode()
    _write(os.path.join(d, "big.log"), body, 1_700_000_000)
    _write(os.path.join(d, "small.txt"), "\ufeffHeader\nsecond\rthird\n".encode(), 1_700_000_100)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        files = list_log_files(spark, [d])
        got = {(os.path.basename(r["file_path"]), r["line_no"]): r["line"] for r in as_dicts(read_lines(spark, files))}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [got[("big.log", i)] for i in range(1, 5001)] == [f"line {i}" for i in range(1, 5001)]
    # The text reader drops a byte-order mark at the start of a file.
    assert [got[("small.txt", i)] for i in range(1, 4)] == ["Header", "second", "third"]
    assert len(got) == 5003


def test_snapshot_then_scan_rescans_a_grown_file(spark, tmp_path):
    # A made-up log file that grows by one line between two scans.
    import datetime as dt

    from runaudit.plans import jobs
    from runaudit.plans.store import TableStore

    logs = str(tmp_path / "infa")
    store = TableStore(spark, str(tmp_path / "store"))
    store.append("scan_rules", spark.createDataFrame(
        [("INFA", "Task Name:,error", logs)], "system_type string, key_words string, log_file_path string"), "initial")
    _write(os.path.join(logs, "run.log"), b"Task Name: mt_a\nnoise\n", 1_700_000_000)
    assert jobs.snapshot_folders(spark, store.root).count() == 1
    first = jobs.run_scan(spark, store.root, now=dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    assert [r["matching_line"] for r in first.orderBy("line_number").collect()] == ["task name: mt_a"]
    _write(os.path.join(logs, "run.log"), b"Task Name: mt_a\nnoise\nERROR boom\n", 1_700_000_500)
    assert jobs.snapshot_folders(spark, store.root).count() == 1
    second = jobs.run_scan(spark, store.root, now=dt.datetime(2025, 1, 2, tzinfo=dt.timezone.utc))
    assert [r["line_number"] for r in second.orderBy("line_number").collect()] == [1, 3]
    ids = {r["logscan_id"] for r in store.read("scan_results").collect()}
    assert len(ids) == 2
    assert jobs.snapshot_folders(spark, store.root).count() == 0


def test_file_gone_since_the_listing_is_skipped(spark, tmp_path):
    from runaudit.sources import files as FS

    for name in ("a.log", "b[1].log", "gone.log"):
        (tmp_path / name).write_text("line\n")
    listed = FS.list_log_files(spark, [str(tmp_path)])
    listed = spark.createDataFrame(listed.collect(), listed.schema)
    (tmp_path / "gone.log").unlink()
    found = {r.file_path.rpartition("/")[2] for r in FS.read_lines(spark, listed).collect()}
    assert found == {"a.log", "b[1].log"}


def test_folders_are_looked_up_together(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameReader

    for i in range(16):
        _write(str(tmp_path / f"run {i}" / "a.log"), b"one\ntwo\n", 1_700_000_000)
    paths = [str(tmp_path / f"run {i}" / "a.log") for i in range(16)]
    listed = lambda names: spark.createDataFrame([(n,) for n in names], "file_path string")
    calls, load = [], DataFrameReader.load
    monkeypatch.setattr(DataFrameReader, "load", lambda self, *a, **k: calls.append(a) or load(self, *a, **k))
    assert read_lines(spark, listed(paths)).count() == 32 and len(calls) == 1
    # a missing folder is found by halves, and the others are still read
    assert read_lines(spark, listed([*paths, str(tmp_path / "missing" / "a.log")])).count() == 32 and len(calls) < 16
    assert read_lines(spark, listed([str(tmp_path / "missing" / "a.log")])).count() == 0
