"""Audit the runs that append to one log file each on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.functions import text as X
from runaudit.operators import line_features as LF
from runaudit.operators.audit import audit_sessions
from runaudit.operators.ordered import BUCKET_WIDTH, preceding, running


def number_runs(scan_results: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Stored lines with the number of their run within the file, from 1.

    A run begins where a text line names a run id, user or task and the line
    before it doesn't. Lines before the first such line belong to run 1, and so
    do all lines of JSON record logs.
    """
    names = F.lit(False)
    for found in LF.identity_captures(F.lower(X.audit_text(F.col("matching_line")))):
        names = names | found.isNotNull()
    lines = scan_results.withColumn("names_run", names & ~LF.json_route(F.col("system_type")))
    order = [F.col(c) for c in LF.LINE_ORDER]
    bucket = F.floor(F.col("line_number") / bucket_width)
    lines = preceding(lines, ["logscan_id"], order, bucket, F.col("names_run"), rows=1)
    begins = F.col("names_run") & ~F.coalesce(F.get("preceding", F.lit(0)), F.lit(False))
    numbered = running(lines, ["logscan_id"], order, bucket, sums={"begun": begins.cast("int")})
    return numbered.select(*scan_results.columns, F.greatest("begun", F.lit(1)).cast("int").alias("run"))


def split_shared_logs(scan_results: DataFrame) -> DataFrame:
    """One audit row per run of each file: ``logscan_id`` and ``run`` name it,
    the other columns are those of ``audit_sessions``."""
    runs = number_runs(scan_results).withColumn("logscan_id", F.concat_ws("#", "logscan_id", "run")).drop("run")
    audit = audit_sessions(runs)
    number = F.substring_index("logscan_id", "#", -1).cast("int").alias("run")
    scan = F.regexp_replace("logscan_id", "#[0-9]+$", "").alias("logscan_id")
    return audit.select(scan, number, *audit.columns[1:])
