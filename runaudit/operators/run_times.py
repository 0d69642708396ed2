"""Run times over any period, from one small summary per task and day.

A summary holds a quantile sketch. Sketches merge, so the quantiles of a month
come from its days' summaries and never from the runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.functions import text as X

#: Size of a sketch: exact up to this many runs, and beyond that about 0.3 % of all ranks off.
SKETCH = 1024
#: Just below the wanted share, so that rounding never lifts a whole rank to the next.
QUANTILES = {"p50_s": 0.5 - 1e-10, "p90_s": 0.9 - 1e-10}


def daily_run_times(audit: DataFrame) -> DataFrame:
    """Per task and day on which runs of it ended: their number and a sketch of their seconds."""
    runs = audit.where(F.col("task_name").isNotNull() & F.col("session_end_ts").isNotNull())
    runs = runs.select("task_name", F.to_date("session_end_ts").alias("day"), X.duration_seconds(F.col("session_start_ts"), F.col("session_end_ts")).alias("d"))
    return runs.groupBy("task_name", "day").agg(F.count(F.lit(1)).alias("runs"), F.kll_sketch_agg_bigint("d", SKETCH).alias("sketch"))


def run_time_trend(daily: DataFrame, period_days: int = 30) -> DataFrame:
    """For each daily summary, the runs and run times of the ``period_days`` days that end with it."""
    later = F.explode(F.sequence("day", F.date_add("day", period_days - 1))).alias("day")
    parts = daily.select("task_name", later, "runs", "sketch").join(daily.select("task_name", "day"), ["task_name", "day"], "left_semi")
    merged = parts.groupBy("task_name", "day").agg(F.sum("runs").alias("runs"), F.kll_merge_agg_bigint("sketch", SKETCH).alias("sketch"))
    return merged.select("task_name", "day", "runs", *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(n) for n, q in QUANTILES.items()])
