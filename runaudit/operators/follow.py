"""Growing log files: which versions only add to the one before, and what they add.

A version's lines have a fingerprint that does not depend on the order they are read
in. A file grew if its first lines have the fingerprint of the whole version before
it. So of older versions only this fingerprint is needed, never their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runaudit.operators import rules as R
from runaudit.operators import scan as S

#: What is kept of the last version of each path.
HEADS_SCHEMA = "file_path string, modified_at timestamp, print struct<n:bigint,a:bigint,b:bigint>, began timestamp"


def _prints(lines: DataFrame) -> DataFrame:
    """Per file version: how many lines it has, and two sums of their hashes with their numbers."""
    sums = [F.bit_xor(F.xxhash64(*columns)) for columns in (["line_no", "line"], ["line", "line_no"])]
    return lines.groupBy(*S.VERSION_KEY).agg(F.struct(F.count(F.lit(1)).alias("n"), sums[0].alias("a"), sums[1].alias("b")).alias("print"))


def last_heads(heads: DataFrame) -> DataFrame:
    """Per path, the head of its latest version."""
    latest = heads.groupBy("file_path").agg(F.max_by(F.struct(*heads.columns), "modified_at").alias("h"))
    return latest.select("h.*")


def followed_versions(files: DataFrame, log_lines: DataFrame, heads: DataFrame) -> DataFrame:
    """The versions among ``files`` that have lines, each with its fingerprint, how
    many of its lines were ``seen`` in the version before it, and when the version
    ``began`` that it grew from, directly or through others (itself after a rewrite).

    ``heads`` has the latest version of each path before these.
    """
    by_time = Window.partitionBy("file_path").orderBy("modified_at")
    lines = log_lines.join(files.select(*S.VERSION_KEY).distinct(), S.VERSION_KEY, "left_semi")
    versions = _prints(lines).withColumn("began", F.lit(None).cast("timestamp")).withColumn("new", F.lit(True))
    versions = versions.unionByName(heads.withColumn("new", F.lit(False))).withColumn("before", F.lag("print").over(by_time))
    first = lines.join(versions.where("new").select(*S.VERSION_KEY, "before.n"), S.VERSION_KEY).where("line_no <= n")
    versions = versions.join(_prints(first).withColumnRenamed("print", "first"), S.VERSION_KEY, "left")
    grew = F.coalesce(F.col("first") == F.col("before"), F.lit(False))
    start = F.when(~F.col("new"), F.col("began")).when(~grew, F.col("modified_at"))
    versions = versions.withColumn("began", F.last(start, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return versions.where("new").select(*S.VERSION_KEY, "print", "began", F.when(grew, F.col("before.n")).otherwise(0).alias("seen"))


def numbered_tail(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Appended lines (``runaudit.sources.tail``) as ``log_lines`` rows whose numbers go
    on from the file's ``heads``, with the time at which the file ``began``."""
    chunks = lines.groupBy(*S.VERSION_KEY, "first", "chunk").agg(F.count(F.lit(1)).alias("n"))
    known = heads.select("file_path", F.col("print.n").alias("known"), "began")
    chunks = chunks.join(known, "file_path", "left")
    earlier = Window.partitionBy("file_path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    goes_on = (F.col("first") > 0) & F.col("known").isNotNull()
    before = F.when(goes_on, F.col("known")).otherwise(0) + F.coalesce(F.sum("n").over(earlier), F.lit(0))
    chunks = chunks.select("file_path", "chunk", before.alias("before"), F.when(goes_on, F.col("began")).otherwise(F.col("modified_at")).alias("began"))
    return lines.join(chunks, ["file_path", "chunk"]).select(*S.VERSION_KEY, (F.col("before") + F.col("place") + 1).alias("line_no"), "line", "began")


def followed_id(began: Column) -> Column:
    """Scan id shared by a file's version and all that grow from it, under one system type."""
    return S.scan_id(F.col("system_type"), F.col("file_path"), began, F.lit(0), "followed")


def tail_rows(
    numbered: DataFrame, scan_rules: DataFrame, rules: list[R.Rule], use_regex: bool = True, spark: SparkSession | None = None
) -> DataFrame:
    """Kept lines of numbered flat log lines under the rules of their folders."""
    folders = F.broadcast(scan_rules.select("system_type", "log_file_path").dropDuplicates())
    lines = numbered.join(folders, S.parent_folder(F.col("file_path")) == F.col("log_file_path"))
    lines = lines.where(~R.is_csv_route(F.col("system_type"), F.col("file_path"))).withColumn("logscan_id", followed_id(F.col("began")))
    return S.flat_scan(lines, rules, use_regex, spark)


def appended_rows(
    versions: DataFrame, log_lines: DataFrame, rules: list[R.Rule], use_regex: bool = True, spark: SparkSession | None = None
) -> DataFrame:
    """Kept lines of the given versions (manifest rows with ``seen`` and ``began``)
    that the version before did not give. A CSV record that grew over the end of the
    earlier version is given again, as it is now."""
    versions = versions.withColumn("is_csv", R.is_csv_route(F.col("system_type"), F.col("file_path")))
    lines = S.version_lines(versions.withColumn("logscan_id", followed_id(F.col("began"))), log_lines)
    flat = S.flat_scan(lines.where("not is_csv and line_no > seen"), rules, use_regex, spark)
    records = lines.where("is_csv")
    given = S.csv_scan(records.where("line_no <= seen"))
    same = ["logscan_id", "file_modified_at", "line_number", "matching_line"]
    return flat.unionByName(S.csv_scan(records).join(given, same, "left_anti").select(*flat.columns))
