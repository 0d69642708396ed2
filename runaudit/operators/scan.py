"""Log scan: from listed file versions and their lines to kept scan lines.

Per rule, the files directly inside its folder with a log extension are
listed; per path only the latest version counts. A version is scanned when it
is newer than its system type's mark (and, optionally, its base name is not in
the ledger). Flat files keep the lower-cased, trimmed lines that contain a
rule keyword (or match it as a regular expression); CSV files keep every
well-formed record as a JSON object. Every kept line of one version shares a
scan id derived from the version, so a rerun reproduces it.

Rules and marks are configuration-sized and are broadcast; file listings,
ledgers and lines are joined with joins the optimizer picks at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.functions import patterns as P
from runaudit.functions import text as X
from runaudit.operators import csv_records as C
from runaudit.operators import rules as R

SCAN_COLUMNS = ["logscan_id", "file_name", "file_modified_at", "line_number", "line_timestamp", "matching_line", "system_type"]
VERSION_KEY = ["file_path", "modified_at"]


def parent_folder(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def file_base_name(path: Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(path, "/", -1)


def has_log_extension(path: Column) -> Column:
    name = file_base_name(path)
    out = F.lit(False)
    for ext in P.LOG_EXTENSIONS:
        out = out | name.endswith(ext)
    return out


def current_versions(log_files: DataFrame) -> DataFrame:
    """Per path, the listing row with the latest modification time."""
    latest = log_files.groupBy("file_path").agg(
        F.max_by(F.struct("modified_at", "size_bytes"), F.struct("modified_at", "size_bytes")).alias("v")
    )
    return latest.select("file_path", F.col("v.modified_at").alias("modified_at"), F.col("v.size_bytes").alias("size_bytes"))


def file_manifest(
    scan_rules: DataFrame, log_files: DataFrame, every_version: bool = False, log_extensions_only: bool = True
) -> DataFrame:
    """Files each rule considers: directly inside its folder, with a log
    extension (unless ``log_extensions_only`` is off); current versions only
    unless ``every_version``."""
    files = log_files.dropDuplicates(["file_path", "modified_at"]) if every_version else current_versions(log_files)
    if log_extensions_only:
        files = files.where(has_log_extension(F.col("file_path")))
    files = files.withColumn("folder", parent_folder(F.col("file_path")))
    rules = F.broadcast(scan_rules.select("system_type", "log_file_path").dropDuplicates())
    return files.join(rules, files["folder"] == rules["log_file_path"]).select(
        "system_type", "log_file_path", "file_path", "modified_at", "size_bytes"
    )


def scan_id(
    system_type: Column, file_path: Column, modified_at: Column, size_bytes: Column, settings: str | None = None
) -> Column:
    """Scan id of one file version under one system type: uuid-shaped text
    from a SHA-256 of the four values, the same in every run. A scan with
    ``settings`` of its own gets another id than the scan by the rules."""
    parts = [system_type.alias("t"), file_path.alias("p"), F.unix_micros(modified_at).alias("m"), size_bytes.alias("s")]
    if settings is not None:
        parts.append(F.lit(settings).alias("settings"))
    key = F.to_json(F.struct(*parts))
    h = F.sha2(key, 256)
    return F.concat_ws("-", *[F.substring(h, a, n) for a, n in [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]])


def with_route_and_id(manifest: DataFrame, settings: str | None = None) -> DataFrame:
    key = [F.col(c) for c in ["system_type", "file_path", "modified_at", "size_bytes"]]
    return manifest.select(
        "*",
        R.is_csv_route(F.col("system_type"), F.col("file_path")).alias("is_csv"),
        scan_id(*key, settings).alias("logscan_id"),
    )


def with_marks(manifest: DataFrame, scan_marks: DataFrame) -> DataFrame:
    """Add each file's system-type mark (NULL when the type has none)."""
    marks = F.broadcast(scan_marks.groupBy("system_type").agg(F.max("high_water").alias("high_water")))
    return manifest.join(marks, "system_type", "left")


def modified_after(manifest: DataFrame, scan_marks: DataFrame) -> DataFrame:
    """Files modified strictly after their system type's mark (all, without one)."""
    m = with_marks(manifest, scan_marks)
    return m.where(F.col("high_water").isNull() | (F.col("modified_at") > F.col("high_water"))).drop("high_water")


def skip_processed(manifest: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Files whose base name the ledger does not hold (exact, case-sensitive)."""
    ledger = processed_files.select(F.col("file_name").alias("__base")).distinct()
    named = manifest.withColumn("__base", file_base_name(F.col("file_path")))
    return named.join(ledger, "__base", "left_anti").drop("__base")


def version_lines(versions: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Lines of the given file versions (one copy per rule that scans them)."""
    lines = log_lines.select("file_path", "modified_at", "line_no", "line")
    return versions.join(lines, VERSION_KEY)


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Flat lines lower-cased, banner lines (``====`` before trimming) dropped,
    a leading byte-order mark removed and white space trimmed."""
    return lines.where(~is_banner(F.col("line"))).withColumn("line", normal_line(F.col("line")))


def is_banner(line: Column) -> Column:
    return F.lower(line).startswith(P.BANNER)


def normal_line(line: Column) -> Column:
    return X.strip(F.regexp_replace(F.lower(line), "^" + P.BYTE_ORDER_MARK, ""))


def flat_scan(lines: DataFrame, rules: list[R.Rule], use_regex: bool, spark: SparkSession | None) -> DataFrame:
    """Kept flat lines: normalized, containing (or matching) a rule keyword."""
    norm = normalize_lines(lines)
    kept = R.matching_lines(norm, rules, use_regex, spark)
    return kept.select(
        "logscan_id",
        F.col("file_path").alias("file_name"),
        F.col("modified_at").alias("file_modified_at"),
        F.col("line_no").alias("line_number"),
        X.line_timestamp(F.col("line")).alias("line_timestamp"),
        F.col("line").alias("matching_line"),
        "system_type",
    )


def csv_version_records(lines: DataFrame) -> DataFrame:
    """CSV records of file versions given as lines with rule columns."""
    keys = ["logscan_id", "system_type", "file_path", "modified_at"]
    return C.csv_records(lines, keys)


def csv_scan(lines: DataFrame) -> DataFrame:
    """Kept CSV records as JSON object lines with their record time."""
    records = csv_version_records(lines)
    kept = records.where(C.is_well_formed(F.col("header"), F.col("cells")))
    return kept.select(
        "logscan_id",
        F.col("file_path").alias("file_name"),
        F.col("modified_at").alias("file_modified_at"),
        F.col("record_number").alias("line_number"),
        C.record_timestamp(F.col("cells")).alias("line_timestamp"),
        C.record_json(F.col("header"), F.col("cells")).alias("matching_line"),
        "system_type",
    )


def time_range(df: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Rows whose line time lies in the inclusive window; rows without a
    line time pass. Either bound may be absent."""
    ts = F.col("line_timestamp")
    cond = ts.isNull()
    inside = F.lit(True)
    if start is not None:
        inside = inside & (ts >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
    if end is not None:
        inside = inside & (ts <= F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz"))
    return df.where(cond | inside)


def scan_versions(
    versions: DataFrame,
    log_lines: DataFrame,
    rules: list[R.Rule],
    use_regex: bool = True,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Kept lines of the given versions (manifest rows with route and id)."""
    return time_range(routed_scan(versions, log_lines, rules, use_regex, spark).drop("route"), start, end)


def routed_scan(
    versions: DataFrame, log_lines: DataFrame, rules: list[R.Rule], use_regex: bool = True,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Kept flat lines and kept CSV records in one table, with the ``route``
    (``flat`` or ``csv``) that produced each row."""
    lines = version_lines(versions, log_lines)
    flat = flat_scan(lines.where(~F.col("is_csv")), rules, use_regex, spark).withColumn("route", F.lit("flat"))
    csv = csv_scan(lines.where(F.col("is_csv"))).withColumn("route", F.lit("csv"))
    return flat.unionByName(csv)


def selected_versions(
    scan_rules: DataFrame,
    log_files: DataFrame,
    scan_marks: DataFrame | None,
    processed_files: DataFrame | None,
    skip_processed_files: bool = False,
    every_version: bool = False,
) -> DataFrame:
    manifest = file_manifest(scan_rules, log_files, every_version=every_version)
    if scan_marks is not None:
        manifest = modified_after(manifest, scan_marks)
    if skip_processed_files and processed_files is not None:
        manifest = skip_processed(manifest, processed_files)
    return with_route_and_id(manifest)


def scan_logs(
    spark: SparkSession,
    scan_rules: DataFrame,
    log_files: DataFrame,
    log_lines: DataFrame,
    scan_marks: DataFrame | None,
    processed_files: DataFrame | None,
    skip_processed_files: bool = False,
    use_regex: bool = True,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """New scan lines of one scan run (``scan_results`` rows without their
    scan time): current versions after the marks, optionally not in the ledger."""
    rules = R.collect_rules(scan_rules)
    versions = selected_versions(scan_rules, log_files, scan_marks, processed_files, skip_processed_files)
    return scan_versions(versions, log_lines, rules, use_regex, start, end, spark)


def next_scan_marks(scan_rules: DataFrame, log_files: DataFrame, scan_marks: DataFrame) -> DataFrame:
    """Marks after one scan run: per system type the later of its mark and its
    latest selected file time (ledger-skipped and empty files included)."""
    return advanced_marks(modified_after(file_manifest(scan_rules, log_files), scan_marks), scan_marks)


def advanced_marks(selected: DataFrame, scan_marks: DataFrame) -> DataFrame:
    """The marks after a scan of the ``selected`` files."""
    newest = selected.groupBy("system_type").agg(F.max("modified_at").alias("newest"))
    old = scan_marks.groupBy("system_type").agg(F.max("high_water").alias("old"))
    both = old.join(newest, "system_type", "full")
    return both.select("system_type", F.greatest("old", "newest").alias("high_water"))


def ledger_rows(
    scan_rules: DataFrame, log_files: DataFrame, scan_marks: DataFrame, processed_files: DataFrame
) -> DataFrame:
    """Base names a ledger-skipping scan run records: every selected file it
    does not skip, whether or not it has lines or kept any."""
    selected = skip_processed(modified_after(file_manifest(scan_rules, log_files), scan_marks), processed_files)
    return selected.select(file_base_name(F.col("file_path")).alias("file_name"))


def read_log_lines(scan_rules: DataFrame, log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Lines of every listed current file version, unchanged, with numbers."""
    manifest = file_manifest(scan_rules, log_files)
    return version_lines(manifest, log_lines).select(
        "system_type", "file_path", F.col("line_no").alias("line_number"), "line"
    )


def flat_lines(scan_rules: DataFrame, log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Normalized lines of listed current flat files, with their rule."""
    versions = with_route_and_id(file_manifest(scan_rules, log_files)).where(~F.col("is_csv"))
    return normalize_lines(version_lines(versions, log_lines))


def listed_csv_records(scan_rules: DataFrame, log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Records of every listed current CSV-route file, before filtering."""
    versions = with_route_and_id(file_manifest(scan_rules, log_files)).where(F.col("is_csv"))
    return csv_version_records(version_lines(versions, log_lines))


def line_counts(
    spark: SparkSession, versions: DataFrame, log_lines: DataFrame, rules: list[R.Rule]
) -> DataFrame:
    """Per file version that has lines (``logscan_id``): how many it has, and
    how many lines or records a scan keeps. No kept line is built for it."""
    lines = version_lines(versions, log_lines)
    line = F.col("line")
    kept = ~F.col("is_csv") & ~is_banner(line) & R.rule_predicate(rules, normal_line(line), True, spark)
    counts = lines.groupBy("logscan_id").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(kept).alias("n_flat"))
    records = csv_version_records(lines.where("is_csv")).where(C.is_well_formed(F.col("header"), F.col("cells")))
    records = records.groupBy("logscan_id").agg(F.count(F.lit(1)).alias("n_records"))
    return counts.join(records, "logscan_id", "left").select(
        "logscan_id", "n_lines", (F.col("n_flat") + F.coalesce("n_records", F.lit(0))).alias("n_kept")
    )


def scan_report(
    spark: SparkSession, scan_rules: DataFrame, log_files: DataFrame, log_lines: DataFrame, scan_marks: DataFrame
) -> DataFrame:
    """Per listed file: its time, route, whether the scan selects it, and how
    many lines a default scan keeps from it."""
    newer = F.col("high_water").isNull() | (F.col("modified_at") > F.col("high_water"))
    files = with_marks(with_route_and_id(file_manifest(scan_rules, log_files)), scan_marks).withColumn("selected", newer)
    counts = line_counts(spark, files.where("selected"), log_lines, R.collect_rules(scan_rules))
    kept = F.coalesce("n_kept", F.lit(0)).cast("bigint")
    return files.join(counts, "logscan_id", "left").select(
        "system_type", "file_path", "modified_at", "is_csv", "selected", kept.alias("kept_lines"), (kept > 0).alias("matched")
    )


def apply_rules(spark: SparkSession, scan_rules: DataFrame, log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Per rule: files listed and read, lines read, and lines a scan without
    marks or ledger keeps."""
    rule_keys = ["system_type", "log_file_path"]
    files = with_route_and_id(file_manifest(scan_rules, log_files))
    counts = line_counts(spark, files, log_lines, R.collect_rules(scan_rules))
    totals = files.join(counts, "logscan_id", "left").groupBy(*rule_keys).agg(
        F.count(F.lit(1)).alias("files_listed"), F.count("n_lines").alias("files_read"),
        F.sum("n_lines").alias("lines_read"), F.sum("n_kept").alias("lines_kept"),
    )
    all_rules = scan_rules.select(*rule_keys).dropDuplicates()
    return all_rules.join(totals, rule_keys, "left").select(*rule_keys, *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["files_listed", "files_read", "lines_read", "lines_kept"]
    ])


def keyword_hits(spark: SparkSession, scan_rules: DataFrame, log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Per rule and distinct keyword, how many normalized flat lines of the
    rule's current files the keyword alone keeps (substring or regex)."""
    rules = R.collect_rules(scan_rules)
    lines = flat_lines(scan_rules, log_files, log_lines)
    line = F.col("line")
    counts = []
    for rule in rules:
        cond = F.col("system_type").eqNullSafe(F.lit(rule.system_type)) & (F.col("log_file_path") == F.lit(rule.log_file_path))
        for kw in dict.fromkeys(rule.keywords):
            hit = cond & R.keyword_hit(line, kw, True, spark)
            counts.append(F.struct(
                F.lit(rule.system_type).alias("system_type"),
                F.lit(rule.log_file_path).alias("log_file_path"),
                F.lit(kw).alias("keyword"),
                F.count(F.when(hit, F.lit(1))).alias("lines"),
            ))
    if not counts:
        return spark.createDataFrame([], "system_type string, log_file_path string, keyword string, lines bigint")
    totals = lines.agg(F.array(*counts).alias("hits"))
    return totals.select(F.explode("hits").alias("h")).select("h.*")
