"""The jobs that change the tables: scan, incremental audit, drain, both.

Each job reads the store, computes its rows as a DataFrame, materializes them
(cutting lineage to the tables it is about to append to), publishes them as
one partition, and only then appends the mark that moves past them. A job that
stops between the two writes is rerun safely: every attempt appends a partition
of its own, so it never replaces rows of an earlier one, and scan ids and audit
ids are derived from the data, so rows already stored are skipped.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.operators import error_kinds as EK
from runaudit.operators import follow as FW
from runaudit.operators import incremental as INC
from runaudit.operators import maintenance as M
from runaudit.operators import quality as Q
from runaudit.operators import renamed as RN
from runaudit.operators import rules as R
from runaudit.operators import run_times as RT
from runaudit.operators import scan as S
from runaudit.operators.audit import audit_export, audit_sessions
from runaudit.plans.store import TableStore, materialize
from runaudit.sources import files as FS


def _now(now: dt.datetime | None) -> dt.datetime:
    return now or dt.datetime.now(dt.timezone.utc)


def _store_lines(
    store: TableStore, versions: DataFrame, rules: list[R.Rule], use_regex: bool,
    start: dt.datetime | None, end: dt.datetime | None, now: dt.datetime,
) -> DataFrame:
    """Scan those of ``versions`` that are not stored yet into ``scan_results``
    and return the stored rows with their file's modification time."""
    new = INC.not_stored(versions, store.read("scan_results"))
    rows = S.scan_versions(new, store.read("log_lines"), rules, use_regex, start, end, store.spark)
    run_id = store.append("scan_results", rows.select(
        "logscan_id", "file_name", "line_number", "line_timestamp", "matching_line",
        F.lit(now).alias("scan_timestamp"), "system_type",
    ).sortWithinPartitions("logscan_id", "line_number"))
    times = versions.select("logscan_id", F.col("modified_at").alias("file_modified_at"))
    return store.read_run("scan_results", run_id).join(times, "logscan_id").select(*S.SCAN_COLUMNS, "scan_timestamp")


def run_scan(
    spark: SparkSession,
    root: str,
    skip_processed: bool = False,
    use_regex: bool = True,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    now: dt.datetime | None = None,
    sink: str | None = None,
) -> DataFrame:
    """Scan new file versions into ``scan_results`` and advance the marks.

    Kept lines get the scan time ``now``; versions already stored (same scan
    id) are left out before their lines are read. With ``skip_processed``,
    files whose base name ``processed_files`` holds are left out, and the
    others' base names are added there. Returns the stored rows, with their
    file's modification time.
    """
    store = TableStore(spark, root, sink)
    rules, marks = store.read("scan_rules"), store.read("scan_marks")
    # one listing for lines, ledger and marks: a file listed meanwhile waits for the next scan
    selected = materialize(S.selected_versions(rules, store.read("log_files"), marks, None))
    versions = S.skip_processed(selected, store.read("processed_files")) if skip_processed else selected
    names = materialize(versions.select(S.file_base_name(F.col("file_path")).alias("file_name"))) if skip_processed else None
    next_marks = materialize(S.advanced_marks(selected, marks))
    rows = _store_lines(store, versions, R.collect_rules(rules), use_regex, start, end, _now(now))
    if names is not None:
        store.append("processed_files", names)
    store.append("scan_marks", next_marks)
    return rows


def scan_path(
    spark: SparkSession,
    root: str,
    path: str = "/srv/etl/logs/dbt",
    system_type: str = "DBT",
    keywords: tuple[str, ...] = ("error", "failed", "exception"),
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    use_regex: bool = True,
    now: dt.datetime | None = None,
    sink: str | None = None,
) -> DataFrame:
    """Scan one listed folder or file with the given keywords into ``scan_results``.

    A folder is scanned like that of a rule: its new files, after which the
    system type's mark advances. Of a file, the latest version is scanned,
    whatever its name, time or the mark, and marks stay. The scan ids depend on
    the settings, so a later scan by the rules still takes the same files.
    """
    store = TableStore(spark, root, sink)
    path = path.rstrip("/")
    rule = R.Rule(system_type, path, tuple(k.strip().lower() for k in keywords))
    settings = json.dumps([rule.keywords, use_regex, str(start), str(end)])
    files, marks = store.read("log_files"), store.read("scan_marks")
    folder = spark.createDataFrame([(system_type, path)], "system_type string, log_file_path string")
    selected = materialize(S.modified_after(S.file_manifest(folder, files), marks))
    file = S.current_versions(files.where(F.col("file_path") == path)).select(
        F.lit(system_type).alias("system_type"), F.lit(path).alias("log_file_path"), "file_path", "modified_at", "size_bytes"
    )
    versions = materialize(S.with_route_and_id(selected.unionByName(file), settings))
    rows = _store_lines(store, versions, [rule], use_regex, start, end, _now(now))
    advanced = S.advanced_marks(selected, marks).join(selected.select("system_type").distinct(), "system_type", "left_semi")
    store.append("scan_marks", materialize(advanced))
    return rows


def scan_missed(
    spark: SparkSession, root: str, use_regex: bool = True, now: dt.datetime | None = None, sink: str | None = None
) -> DataFrame:
    """Scan the files that arrived with a modification time their system type's
    mark had already passed: listed, at or before the mark, and no line of their
    path stored. Marks stay as they are. Returns the stored rows."""
    store = TableStore(spark, root, sink)
    rules = store.read("scan_rules")
    files = S.with_marks(S.file_manifest(rules, store.read("log_files")), store.read("scan_marks"))
    files = materialize(files.where("modified_at <= high_water").drop("high_water"))
    versions = materialize(S.with_route_and_id(INC.not_stored(files, store.read("scan_results"), "file_path", "file_name")))
    return _store_lines(store, versions, R.collect_rules(rules), use_regex, None, None, _now(now))


def scan_renamed(
    spark: SparkSession, root: str, use_regex: bool = True, now: dt.datetime | None = None, sink: str | None = None
) -> DataFrame:
    """Scan the listed files that no run of this job has scanned, whatever the marks.

    A file that starts with all lines of one scanned before, under any name, is
    scanned on from where that one ended. ``scanned_files`` remembers the files
    by their number of lines and sums of hashes. Returns the rows stored, with
    the path of the file that each row's file continues, if any.
    """
    store = TableStore(spark, root, sink)
    rules, scanned = store.read("scan_rules"), store.read("scanned_files")
    files = S.file_manifest(rules, store.read("log_files"))
    files = materialize(files.join(scanned.select(*S.VERSION_KEY), S.VERSION_KEY, "left_anti"))
    lines = store.read("log_lines").join(files.select(*S.VERSION_KEY), S.VERSION_KEY, "left_semi")
    versions = files.join(RN.continued_files(lines, scanned), S.VERSION_KEY, "left").fillna(0, "seen").withColumn("began", F.col("modified_at"))
    versions = materialize(versions.withColumn("logscan_id", FW.followed_id(F.col("began"))))
    prints = materialize(RN.file_prints(lines))
    new = INC.not_stored(versions, store.read("scan_results")).drop("logscan_id", "continues")
    rows = FW.appended_rows(new, store.read("log_lines"), R.collect_rules(rules), use_regex, spark)
    run_id = store.append("scan_results", rows.drop("file_modified_at").withColumn("scan_timestamp", F.lit(_now(now))))
    store.append("scanned_files", prints)
    return store.read_run("scan_results", run_id).join(versions.select("logscan_id", "continues"), "logscan_id")


def catalogue_errors(spark: SparkSession, root: str, days: int = 7, sink: str | None = None) -> DataFrame:
    """Add error kinds not seen before to the table ``error_kinds``, and return all
    kinds among the stored lines. Those first seen within the last ``days`` days are
    new; the catalogue remembers the first time also when its lines are gone."""
    store = TableStore(spark, root, sink)
    results, catalogue = store.read("scan_results"), store.read("error_kinds")
    found = materialize(EK.error_kinds(results))
    latest = results.agg(F.max("scan_timestamp")).first()[0]
    rows = materialize(EK.marked_new(found, catalogue, F.lit(latest).cast("timestamp"), days))
    new = rows.join(catalogue.select("error_id"), "error_id", "left_anti")
    store.append("error_kinds", new.select("error_id", "kind", "first_seen", "first_session"))
    return rows


def summarize_run_times(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Write one small summary of run times per task and day to ``run_times``, in
    place of the earlier ones, and return the table (see ``run_times.run_time_trend``)."""
    store = TableStore(spark, root, sink)
    store.append("run_times", RT.daily_run_times(audit_sessions(store.read("scan_results"))), "daily")
    return store.read_run("run_times", "daily")


def quarantine_csv(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Add the CSV records that scans drop, with the reason, to
    ``csv_quarantine``, each once. Returns all of today's."""
    store = TableStore(spark, root, sink)
    found = materialize(Q.csv_quarantine(store.read("scan_rules"), store.read("log_files"), store.read("log_lines")))
    store.append("csv_quarantine", found.join(store.read("csv_quarantine"), found.columns, "left_anti"))
    return found


def _refresh(
    spark: SparkSession, root: str, batch_size: int | None, now: dt.datetime, sink: str | None
) -> tuple[DataFrame, bool]:
    store = TableStore(spark, root, sink)
    results, audit_log = store.read("scan_results"), store.read("audit_log")
    mark = INC.audit_mark(store.read("audit_marks"))
    batch = materialize(INC.oldest_pending(INC.pending_sessions(results, mark), batch_size))
    added = INC.batch_audit(results, audit_log, batch)
    if batch.isEmpty():
        return added.withColumn("lastupdated", F.lit(now)).limit(0), False
    added = materialize(added.withColumn("lastupdated", F.lit(now)))
    cursor = INC.next_mark(batch, mark).withColumn("marked_at", F.lit(now))
    store.append("audit_log", INC.export_with_time(added.drop("lastupdated"), now))
    store.append("audit_marks", cursor)
    return added, True


def refresh_audit(
    spark: SparkSession, root: str, batch_size: int | None = 100, now: dt.datetime | None = None,
    sink: str | None = None,
) -> DataFrame:
    """One incremental audit run: audit the next batch of pending sessions,
    insert rows only for absent ids, then append the new mark (past blank
    and already-audited sessions too). Returns the added rows (audit form
    plus ``lastupdated``); empty when nothing is pending."""
    return _refresh(spark, root, batch_size, _now(now), sink)[0]


def drain_audit(
    spark: SparkSession, root: str, batch_size: int | None = 100, now: dt.datetime | None = None,
    sink: str | None = None,
) -> DataFrame:
    """Run incremental audits until a run finds nothing pending; returns all
    rows added. The loop runs on the driver, one set of Spark jobs per batch."""
    now = _now(now)
    added, more = _refresh(spark, root, batch_size, now, sink)
    while more:
        rows, more = _refresh(spark, root, batch_size, now, sink)
        added = added.unionByName(rows)
    return added


def scan_and_audit(
    spark: SparkSession, root: str, now: dt.datetime | None = None, sink: str | None = None
) -> DataFrame:
    """Scan new file versions, then audit exactly the sessions that scan
    stored, inserting audit rows for absent ids. Returns the audit rows."""
    store = TableStore(spark, root, sink)
    now = _now(now)
    rows = run_scan(spark, root, now=now, sink=sink).drop("file_modified_at")
    audit = materialize(INC.absent_from(audit_sessions(rows), store.read("audit_log")))
    store.append("audit_log", INC.export_with_time(audit, now))
    return audit


def _new_table(spark: SparkSession, root: str, target: str) -> TableStore:
    if target.rstrip("/") == root.rstrip("/"):
        raise ValueError("the rewritten table needs a folder of its own, so that a stop midway loses nothing")
    return TableStore(spark, target)


def upsert_audit(spark: SparkSession, root: str, target: str, now: dt.datetime | None = None) -> DataFrame:
    """Write the whole audit table, brought up to date from all stored lines,
    to the folder ``target`` and return it. Added and changed rows get the time
    ``now``; the table under ``root`` stays as it is."""
    new = _new_table(spark, root, target)
    store = TableStore(spark, root)
    merged = M.merged_audit(store.read("audit_log"), audit_export(audit_sessions(store.read("scan_results"))), _now(now))
    return new.read_run("audit_log", new.append("audit_log", merged))


def compact_scan_results(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write the stored lines without copies and superseded scans to the folder
    ``target`` and return them; the table under ``root`` stays as it is."""
    new = _new_table(spark, root, target)
    rows = M.compacted_lines(TableStore(spark, root).read("scan_results"))
    return new.read_run("scan_results", new.append("scan_results", rows.sortWithinPartitions("logscan_id", "line_number")))


def snapshot_folders(
    spark: SparkSession, root: str, folders: list[str] | None = None
) -> DataFrame:
    """List the rule folders (or ``folders``) and record every file version
    not yet listed in ``log_files``, with its lines in ``log_lines``, so the
    next scan sees it. Returns the new versions."""
    store = TableStore(spark, root)
    if folders is None:
        folders = [r["log_file_path"] for r in store.read("scan_rules").select("log_file_path").distinct().collect()]
    listed = FS.list_log_files(spark, folders)
    new = materialize(listed.join(store.read("log_files").select("file_path", "modified_at"),
                                  ["file_path", "modified_at"], "left_anti"))
    version = ["file_path", "modified_at"]
    lines = FS.read_lines(spark, new).join(new.select(version), version, "left_semi")
    # a run that stopped before it recorded the versions may have stored their lines
    lines = materialize(lines.join(store.read("log_lines").select(version).distinct(), version, "left_anti"))
    store.append("log_lines", lines)
    store.append("log_files", new)
    return new
