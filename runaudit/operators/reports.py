"""Reports over audit rows: failures, daily summaries, task and user history,
messages, load reconciliation, concurrency and streaks, hourly error rates.

Every report is an aggregate over ``audit_sessions`` rows (one per session);
the ones that follow an order (concurrency, streaks) use the bucketed running
sums of ``runaudit.operators.ordered`` so a busy day or task is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runaudit.functions import text as X
from runaudit.operators import line_features as LF
from runaudit.operators.audit import run_status_code, run_status_label, session_facts
from runaudit.operators.ordered import preceding, running
from runaudit.plans.store import materialize


def _failed():
    return F.col("run_status") == "Failed"


def failed_runs(audit: DataFrame) -> DataFrame:
    """Every failed session with its task, user, end time and errors."""
    return audit.where(_failed()).select(
        "logscan_id", "file_name", "system_type", "task_name", "username", "session_end_ts", "error_message"
    )


def daily_run_summary(audit: DataFrame) -> DataFrame:
    """Per system type and start date: runs, failures, runs listing errors,
    and target rows applied."""
    return audit.groupBy("system_type", F.to_date("session_start_ts").alias("run_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(_failed(), F.lit(1))).alias("failed"),
        F.count("error_message").alias("with_errors"),
        F.sum("target_success_rowcnt").cast("bigint").alias("target_rows"),
    )


def _durations(audit: DataFrame) -> DataFrame:
    return audit.withColumn("duration_s", X.duration_seconds(F.col("session_start_ts"), F.col("session_end_ts")))


def task_run_history(audit: DataFrame) -> DataFrame:
    """Per task: runs, failures, the latest run's status and run durations."""
    latest = F.struct(F.col("session_end_ts").isNotNull(), F.col("session_end_ts"), F.col("logscan_id"))
    return _durations(audit).where(F.col("task_name").isNotNull()).groupBy("task_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(_failed(), F.lit(1))).alias("failures"),
        F.max_by("run_status", latest).alias("last_status"),
        F.avg("duration_s").alias("avg_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
    )


def error_message_counts(audit: DataFrame) -> DataFrame:
    """How many sessions (and failed sessions) list each error message."""
    msgs = audit.select(F.explode("error_message").alias("message"), "run_status")
    return msgs.groupBy("message").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(_failed(), F.lit(1))).alias("failed_sessions"),
    )


def warning_counts(audit: DataFrame) -> DataFrame:
    """How many sessions of each system type list each warning."""
    w = audit.select("system_type", F.explode("warnings").alias("warning"))
    return w.groupBy("system_type", "warning").agg(F.count(F.lit(1)).alias("sessions"))


def row_count_reconciliation(audit: DataFrame) -> DataFrame:
    """Loads with both source and target detail whose rows read differ from
    rows applied plus rejected at the targets."""
    gap = F.col("source_success_rowcnt") - F.col("target_success_rowcnt") - F.col("target_error_rowcnt")
    both = (F.size("source_row_detail") > 0) & (F.size("target_row_detail") > 0)
    return audit.where(both & (gap != 0)).select(
        "logscan_id", "task_name", "source_success_rowcnt", "target_success_rowcnt", "target_error_rowcnt", gap.alias("gap")
    )


def user_run_counts(audit: DataFrame) -> DataFrame:
    """Per user: runs, failures, distinct tasks and active period."""
    return audit.where(F.col("username").isNotNull()).groupBy("username").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(_failed(), F.lit(1))).alias("failures"),
        F.count_distinct("task_name").alias("tasks"),
        F.min("session_start_ts").alias("first_start"),
        F.max("session_end_ts").alias("last_end"),
    )


def slow_runs(audit: DataFrame, factor: float = 3.0, min_runs: int = 5) -> DataFrame:
    """Runs longer than ``factor`` times their task's median duration, for
    tasks with at least ``min_runs`` timed runs."""
    timed = _durations(audit).where(F.col("task_name").isNotNull() & F.col("duration_s").isNotNull())
    medians = timed.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("n"), F.median("duration_s").alias("task_median_s")
    ).where(F.col("n") >= min_runs)
    return timed.join(medians, "task_name").where(F.col("duration_s") > factor * F.col("task_median_s")).select(
        "logscan_id", "task_name", F.col("duration_s").cast("bigint").alias("duration_s"),
        F.col("task_median_s").cast("double").alias("task_median_s"),
    )


def concurrent_runs(audit: DataFrame) -> DataFrame:
    """Per calendar date, the most sessions running at one instant (closed
    intervals, so runs touching at an instant both count)."""
    timed = audit.where(F.col("session_start_ts").isNotNull() & F.col("session_end_ts").isNotNull())
    days = timed.select(
        "logscan_id", "session_start_ts", "session_end_ts",
        F.explode(F.sequence(F.to_date("session_start_ts"), F.to_date("session_end_ts"))).alias("run_date"),
    )
    day_start = F.col("run_date").cast("timestamp_ntz")
    starts = days.select(
        "run_date", "logscan_id", F.greatest("session_start_ts", day_start).alias("at"),
        F.lit(0).alias("kind"), F.lit(1).alias("delta"),
    )
    ends = days.where(F.to_date("session_end_ts") == F.col("run_date")).select(
        "run_date", "logscan_id", F.col("session_end_ts").alias("at"), F.lit(1).alias("kind"), F.lit(-1).alias("delta"),
    )
    events = starts.unionByName(ends)
    counted = running(
        events, keys=["run_date"], order=[F.col("at"), F.col("kind"), F.col("logscan_id")],
        bucket=F.hour("at"), sums={"open_runs": F.col("delta")},
    )
    return counted.groupBy("run_date").agg(F.max("open_runs").cast("bigint").alias("peak"))


def failure_streaks(audit: DataFrame) -> DataFrame:
    """Per task, ordered by start time then id: the longest run of
    consecutive failed sessions and the run of failures at the end."""
    rows = audit.where(F.col("task_name").isNotNull() & F.col("session_start_ts").isNotNull()).select(
        "task_name", "logscan_id", "session_start_ts", _failed().alias("failed")
    )
    week = F.floor(F.datediff(F.to_date("session_start_ts"), F.lit("1970-01-01")) / 7)
    counted = running(
        rows, keys=["task_name"], order=[F.col("session_start_ts"), F.col("logscan_id")], bucket=week,
        sums={"successes_so_far": (~F.col("failed")).cast("int")},
    )
    islands = counted.where("failed").groupBy("task_name", "successes_so_far").agg(F.count(F.lit(1)).alias("length"))
    per_task = rows.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("runs"), F.count(F.when(~F.col("failed"), F.lit(1))).alias("successes")
    )
    joined = per_task.join(islands, "task_name", "left")
    return joined.groupBy("task_name").agg(
        F.first("runs").alias("runs"),
        F.coalesce(F.max("length"), F.lit(0)).cast("bigint").alias("longest_streak"),
        F.coalesce(F.max(F.when(F.col("successes_so_far") == F.col("successes"), F.col("length"))), F.lit(0))
        .cast("bigint").alias("current_streak"),
    )


def hourly_error_rate(scan_results: DataFrame) -> DataFrame:
    """Per session system type and hour of line time: lines and error lines
    (text errors for text sessions, error records for JSON sessions)."""
    per_session_hour = LF.annotate(scan_results).groupBy("logscan_id", X.hour_of(F.col("line_timestamp")).alias("hour")).agg(
        F.min(LF.line_order()).alias("first"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_error").alias("text_errors"),
        F.count_if("json_error").alias("json_errors"),
    )
    # lines without a time count only for the session's first line
    first = F.min("first").over(Window.partitionBy("logscan_id"))
    typed = per_session_hour.withColumn("system_type", first["system_type"]).where(F.col("hour").isNotNull())
    errors = F.when(LF.json_route(F.col("system_type")), F.col("json_errors")).otherwise(F.col("text_errors"))
    out = typed.groupBy("system_type", "hour").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum(errors).cast("bigint").alias("errors")
    )
    return out.withColumn("error_rate", F.col("errors") / F.col("lines"))


def table_load_history(audit: DataFrame) -> DataFrame:
    """Per target table: how many loads wrote it, the rows they applied and
    rejected (each load's last reported counts for the table), and the end of
    its latest load."""
    loads = audit.select("logscan_id", "session_end_ts", F.explode("target_row_detail").alias("table_name", "counts"))
    return loads.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("counts.applied").cast("bigint").alias("rows_applied"),
        F.sum("counts.rejected").cast("bigint").alias("rows_rejected"),
        F.max("session_end_ts").alias("last_load_end"),
    )


def source_freshness(audit: DataFrame) -> DataFrame:
    """Per source data set: how many sessions read it and when the latest of
    them ended, to spot inputs that stopped arriving."""
    reads = audit.select("logscan_id", "session_end_ts", F.explode("source_name").alias("source"))
    return reads.groupBy("source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max("session_end_ts").alias("last_read_end"),
    )


def _week(ts: str):
    return F.floor(F.datediff(F.to_date(ts), F.lit("1970-01-01")) / 7)


def task_schedule_gaps(audit: DataFrame) -> DataFrame:
    """Per task with two starts or more: the longest time between a start and
    the next one, against the usual (median) time, to find missed runs."""
    starts = audit.where("task_name is not null and session_start_ts is not null").select(
        "task_name", F.col("session_start_ts").alias("start")
    ).distinct()
    timed = preceding(starts, ["task_name"], [F.col("start")], _week("start"), F.col("start"), rows=1)
    before = F.get("preceding", F.lit(0))
    micros = F.timestamp_diff("MICROSECOND", before, F.col("start"))
    gaps = timed.select("task_name", "start", before.alias("before"), (micros / 1_000_000).alias("gap"))
    # the greatest gap, and of equal ones the earliest
    rank = F.struct("gap", F.timestamp_diff("MICROSECOND", F.col("start"), F.lit("1970-01-01").cast("timestamp_ntz")))
    per_task = gaps.groupBy("task_name").agg(
        F.count(F.lit(1)).alias("starts"), F.median("gap").alias("median_gap_s"), F.max("gap").alias("longest_gap_s"),
        F.max_by(F.struct("before", "start"), F.when(F.col("gap").isNotNull(), rank)).alias("longest"),
    ).where("starts > 1")
    return per_task.select(
        "task_name", "starts", "median_gap_s", "longest_gap_s", F.col("longest.before").alias("gap_start"),
        F.col("longest.start").alias("gap_end"), (F.col("longest_gap_s") / F.col("median_gap_s")).alias("ratio"),
    )


def load_volume_anomalies(audit: DataFrame, earlier: int = 20, least: int = 5, factor: int = 3) -> DataFrame:
    """Table loads that applied over ``factor`` times as many rows as usual, or
    under a ``factor``-th: the median of up to ``earlier`` loads just before,
    where there are ``least`` of them."""
    loads = audit.where("session_end_ts is not null").select(
        "logscan_id", "task_name", "session_end_ts", F.explode("target_row_detail").alias("table_name", "counts")
    ).select("logscan_id", "table_name", "task_name", "session_end_ts", F.col("counts.applied").alias("applied"))
    order = [F.col("session_end_ts"), F.col("logscan_id")]
    seen = preceding(loads, ["table_name"], order, _week("session_end_ts"), F.col("applied"), rows=earlier)
    ranked, n = F.array_sort("preceding"), F.size("preceding")
    middle = [F.get(ranked, F.floor((n - 1) / 2).cast("int")), F.get(ranked, F.floor(n / 2).cast("int"))]
    usual = ((middle[0] + middle[1]) / 2).alias("usual_applied")
    judged = seen.where(n >= least).select("logscan_id", "table_name", "task_name", "session_end_ts", "applied", usual)
    return judged.where((F.col("applied") > factor * F.col("usual_applied")) | (factor * F.col("applied") < F.col("usual_applied")))


def unfinished_runs(scan_results: DataFrame) -> DataFrame:
    """Text sessions of tasks that normally report their outcome, whose file
    never did, each with the last line it wrote."""
    facts = session_facts(LF.annotate(scan_results)).where("has_content and not json_route").select(
        "logscan_id", "file_name", X.null_sentinel(F.col("text_task")).alias("task_name"),
        X.null_sentinel(F.col("text_user")).alias("username"), F.col("max_line_ts").alias("last_seen"),
        run_status_label(run_status_code(F.col("text_failure"), F.col("text_success"), F.col("text_error"))).alias("run_status"),
        (F.col("text_failure") | F.col("text_success")).alias("reported"),
    )
    sessions = materialize(facts)
    reported = sessions.where("reported")
    silent = sessions.join(reported.select("file_name"), "file_name", "left_anti").join(
        reported.select("task_name"), "task_name", "left_semi"
    )
    written = scan_results.where(X.audit_text(F.col("matching_line")) != "").join(silent, "logscan_id", "left_semi")
    last = written.groupBy("logscan_id").agg(
        F.max(F.struct("line_number", "scan_timestamp", "matching_line")).alias("last")
    )
    return silent.join(last, "logscan_id").select(
        "logscan_id", "file_name", "task_name", "username", "run_status", "last_seen",
        F.col("last.matching_line").alias("last_line"),
    )
