"""Estimates and summaries over audit rows: distinct users, duration
quantiles, the most reported errors, and error templates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.functions import text as X


def approx_distinct_users(audit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per system type, a HyperLogLog++ estimate of distinct users."""
    users = audit.where(F.col("username").isNotNull())
    return users.groupBy("system_type").agg(F.approx_count_distinct("username", rsd).cast("double").alias("users"))


def approx_duration_quantiles(audit: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per system type, run-duration median, 90th and 99th percentiles from a
    mergeable quantile sketch (rank error at most n / ``accuracy``)."""
    d = X.duration_seconds(F.col("session_start_ts"), F.col("session_end_ts"))
    timed = audit.where(d.isNotNull()).withColumn("d", d)
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return timed.groupBy("system_type").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q")).select(
        "system_type", "sessions", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def top_errors(audit: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` error messages listed by the most sessions. Counting is exact
    (a partial-then-final aggregate, one row per distinct message) and the
    top ``k`` are taken without a global sort."""
    counts = audit.select(F.explode("error_message").alias("message")).groupBy("message").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    return counts.orderBy(F.col("sessions").desc(), F.col("message")).limit(k)


# Variable parts masked before templates are learned, in this order: ids, hex
# numbers, quoted text, paths, then any other numbers.
MASKS = [
    (r"\b[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\b", "<id>"),
    (r"\b0x[0-9a-f]+\b", "<hex>"),
    (r"'[^']*'|\"[^\"]*\"", "<str>"),
    (r"(?:[a-z]:)?(?:[/\\][\w.\-]+){2,}", "<path>"),
    (r"\b\d+(?:[.:,]\d+)*\b", "<num>"),
]


def mask_variables(message: Column) -> Column:
    """A message lower-cased with its variable parts masked and spaces collapsed."""
    out = F.lower(message)
    for pattern, token in MASKS:
        out = F.regexp_replace(out, X.rx(pattern), token)
    return F.regexp_replace(X.strip(out), X.rx(r"\s+"), " ")


def error_clusters(audit: DataFrame, min_values: int = 5) -> DataFrame:
    """Error templates learned from all sessions' error lists.

    Messages are lower-cased and obvious variables masked; masked messages
    with the same word count and first word form a group, and a word position
    that takes at least ``min_values`` distinct values within its group is
    masked as ``<*>``. Returns each template with the sessions and distinct
    messages it covers, the sessions among them that failed, and one example.
    """
    msgs = audit.select("logscan_id", "run_status", F.explode("error_message").alias("message"))
    msgs = msgs.withColumn("masked", mask_variables(F.col("message")))
    shapes = msgs.select("masked").distinct().select(
        "masked", F.split("masked", " ").alias("words")
    ).select("*", F.size("words").alias("n"), F.col("words")[0].alias("lead"))
    spread = shapes.select("n", "lead", F.posexplode("words").alias("pos", "word")).groupBy("n", "lead", "pos").agg(
        F.approx_count_distinct("word").alias("values")
    )
    variable = spread.where(F.col("values") >= min_values).groupBy("n", "lead").agg(
        F.collect_set("pos").alias("variable_positions")
    )
    learned = shapes.join(variable, ["n", "lead"], "left").select(
        "masked",
        F.array_join(
            F.transform(
                "words",
                lambda w, i: F.when(
                    F.coalesce(F.array_contains(F.col("variable_positions"), i), F.lit(False)) & (i > 0), F.lit("<*>")
                ).otherwise(w),
            ),
            " ",
        ).alias("template"),
    )
    return msgs.join(learned, "masked").groupBy("template").agg(
        F.count_distinct("logscan_id").alias("sessions"),
        F.count_distinct("message").alias("messages"),
        F.count_distinct(F.when(F.col("run_status") == "Failed", F.col("logscan_id"))).alias("failed_sessions"),
        F.min("message").alias("example"),
    )
