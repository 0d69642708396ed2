"""Rewriting whole tables: the audit table brought up to date, and the stored
lines without what later scans repeat."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runaudit.operators.audit import AUDIT_COLUMNS, DETAIL_TYPE, JSON_COLUMNS
from runaudit.plans.store import materialize

#: Texts that say nothing.
BLANKS = ["", "[]", "{}", "NA"]


def _blank(value: Column) -> Column:
    return value.isNull() | value.cast("string").isin(*BLANKS)


def _comparable(value: Column, name: str) -> Column:
    if name not in JSON_COLUMNS:
        return value
    parsed = F.from_json(value, JSON_COLUMNS[name])
    if JSON_COLUMNS[name] == DETAIL_TYPE:
        parsed = F.array_sort(F.map_entries(parsed))
    return F.struct(parsed, F.when(parsed.isNull(), value))


def merged_audit(audit_log: DataFrame, fresh: DataFrame, now: dt.datetime) -> DataFrame:
    """The audit table after an update by ``fresh`` rows (stored text form).

    A fresh value replaces the stored one unless it is blank. Load counts
    follow the load detail of their side. A stored text that means the same as
    the fresh one stays, and so does ``lastupdated`` of rows without a change.
    """
    both = audit_log.select("logscan_id", F.struct("*").alias("old")).join(
        fresh.select("logscan_id", F.struct("*").alias("new")), "logscan_id", "full"
    )
    stored, added = F.col("old").isNotNull(), F.col("old").isNull()
    columns, changes = [F.col("logscan_id")], []
    for name in AUDIT_COLUMNS[1:]:
        old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
        side = name.split("_")[0]
        decider = F.col(f"new.{side}_row_detail") if name.endswith("_rowcnt") else new
        differs = ~_comparable(old, name).eqNullSafe(_comparable(new, name))
        takes = added | (~_blank(decider) & differs)
        columns.append(F.when(takes, new).otherwise(old).alias(name))
        changes.append(takes)
    changed = F.array_contains(F.array(*changes), True)
    stamp = F.when(stored & ~changed, F.col("old.lastupdated")).otherwise(F.lit(now))
    return both.select(*columns, stamp.alias("lastupdated"))


def _held(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Those scans of ``pairs`` (scan, later scan of the file) whose every line the later one has."""
    scan = ["file_name", "logscan_id"]
    size = lines.groupBy(*scan).agg(F.count(F.lit(1)).alias("n_lines"))
    later = lines.withColumnRenamed("logscan_id", "later_id")
    shared = pairs.join(lines, scan).join(later, ["file_name", "later_id", "line"])
    held = shared.groupBy(*scan, "later_id").agg(F.count(F.lit(1)).alias("held"))
    return held.join(size, scan).where("held = n_lines").select(*scan).distinct()


def superseded_scans(scan_results: DataFrame) -> DataFrame:
    """Scans (file and scan id) all of whose lines one later scan of the file holds.

    Scans that the very next scan repeats go first, as nearly all scans of a
    growing file do; whatever they repeat, the next one repeats too. A scan left
    over is compared with the later ones that hold its rarest line.
    """
    scan = ["file_name", "logscan_id"]
    times = scan_results.groupBy(*scan).agg(F.max("scan_timestamp").alias("at"))
    following = F.lead("logscan_id").over(Window.partitionBy("file_name").orderBy("at", "logscan_id"))
    next_scan = materialize(times.withColumn("later_id", following))
    several = next_scan.where("later_id is not null").select("file_name").distinct()
    line = F.sha2(F.to_json(F.struct("line_number", "matching_line"), {"ignoreNullFields": "false"}), 256)
    lines = materialize(
        scan_results.join(several, "file_name", "left_semi").select(*scan, line.alias("line")).repartition(*scan, "line").distinct()
    )
    repeated = materialize(_held(next_scan.where("later_id is not null").drop("at"), lines))

    left = lines.join(repeated, scan, "left_anti").join(next_scan.select(*scan, "at"), scan)
    holders = left.groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("holders"))
    rarest = left.join(holders, ["file_name", "line"]).groupBy(*scan, "at").agg(
        F.min(F.struct("holders", "line")).alias("rarest")
    ).where("rarest.holders > 1").select(*scan, "at", F.col("rarest.line").alias("line"))
    later = left.select("file_name", "line", F.col("logscan_id").alias("later_id"), F.col("at").alias("later_at"))
    pairs = rarest.join(later, ["file_name", "line"]).where(
        "later_at > at or (later_at = at and later_id > logscan_id)"
    ).select(*scan, "later_id")
    return repeated.unionByName(_held(pairs, lines))


def compacted_lines(scan_results: DataFrame) -> DataFrame:
    """Stored lines without superseded scans and exact copies."""
    left = scan_results.join(superseded_scans(scan_results), ["file_name", "logscan_id"], "left_anti").select(scan_results.columns)
    # the join leaves all lines of a scan in one place
    return left.repartition("logscan_id", "file_name", "line_number").distinct()
