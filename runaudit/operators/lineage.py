"""Data-flow graph from the audit: which source feeds which target, and how
far each data set's influence reaches downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.operators.keyword_index import containing
from runaudit.operators.ordered import running
from runaudit.plans.store import materialize


def lineage_edges(audit: DataFrame) -> DataFrame:
    """Edges source -> target over sessions naming both (every pairing of a
    session's sources with its targets), with run count and latest end."""
    src = audit.select("logscan_id", "session_end_ts", "target_name", F.explode("source_name").alias("source"))
    pairs = src.select("logscan_id", "session_end_ts", "source", F.explode("target_name").alias("target"))
    return pairs.groupBy("source", "target").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.max("session_end_ts").alias("last_end"),
    )


def lineage_reach(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """For each node with an outgoing edge: how many distinct nodes it reaches
    by one or more edges (itself only on a cycle), and the greatest shortest
    distance to them.

    Breadth-first search from every node at once: each round joins the newest
    frontier to the edges and keeps only pairs not reached before. Every round
    is checkpointed, so the plan stays short and a lost executor recomputes
    one round, not the whole search.
    """
    graph = materialize(edges.select(F.col("source").alias("node"), F.col("target").alias("next")).distinct())
    reached = materialize(graph.select(F.col("node").alias("origin"), F.col("next").alias("node"), F.lit(1).alias("dist")))
    frontier = reached
    rounds = 1
    while max_rounds is None or rounds < max_rounds:
        step = frontier.join(graph, "node").select("origin", F.col("next").alias("node"), (F.col("dist") + 1).alias("dist"))
        new = step.groupBy("origin", "node").agg(F.min("dist").alias("dist")).join(
            reached.select("origin", "node"), ["origin", "node"], "left_anti"
        )
        frontier = materialize(new)
        if frontier.isEmpty():
            break
        reached = materialize(reached.unionByName(frontier))
        rounds += 1
    return reached.groupBy(F.col("origin").alias("node")).agg(
        F.count(F.lit(1)).alias("downstream"), F.max("dist").cast("int").alias("depth")
    )


def failure_causes(audit: DataFrame) -> DataFrame:
    """Per failed run (``logscan_id``) its cause: of the latest loads, before its
    start, of the data sets it read, the failed one that ended last; NULL if none failed."""
    run = F.struct(F.col("session_end_ts").alias("end"), "logscan_id", F.col("run_status").alias("status"))
    loads = audit.where("session_end_ts is not null").select(
        F.explode("target_name").alias("name"), F.col("session_end_ts").alias("at"), F.lit(1).alias("kind"),
        "logscan_id", run.alias("load"),
    )
    failed = audit.where("run_status = 'Failed'")
    reads = failed.where("session_start_ts is not null").select(
        F.explode("source_name").alias("name"), F.col("session_start_ts").alias("at"), F.lit(0).alias("kind"),
        "logscan_id", F.lit(None).cast(loads.schema["load"].dataType).alias("load"),
    )
    # a run's reads sort before the loads that end at its very start
    seen = running(
        loads.unionByName(reads), ["name"], [F.col(c) for c in ["at", "kind", "logscan_id"]],
        bucket=F.datediff(F.to_date("at"), F.lit("1970-01-01")), carry={"latest": F.col("load")},
    )
    causes = seen.where("kind = 0 and latest.status = 'Failed'").groupBy("logscan_id").agg(
        F.max("latest").alias("cause")
    )
    return failed.select("logscan_id").join(causes, "logscan_id", "left").select(
        "logscan_id", F.col("cause.logscan_id").alias("cause_id")
    )


def failure_root_cause(audit: DataFrame) -> DataFrame:
    """Every failed run with its cause, and the run and task where the trouble began.

    Each round joins every unfinished chain to the chain of the run it has
    reached, so chains double in length and a few rounds follow the longest.
    """
    audit = materialize(audit.select(
        "logscan_id", "task_name", "run_status", "source_name", "target_name", "session_start_ts", "session_end_ts"
    ))
    causes = materialize(failure_causes(audit))
    chains = causes.select(
        "logscan_id", F.coalesce("cause_id", "logscan_id").alias("root_id"),
        F.col("cause_id").isNotNull().cast("bigint").alias("steps"),
    )
    while True:
        further = chains.where("steps > 0").select(F.col("logscan_id").alias("root_id"), F.col("root_id").alias("next"),
                                                   F.col("steps").alias("more"))
        longer = materialize(chains.join(further, "root_id", "left").select(
            "logscan_id", F.coalesce("next", "root_id").alias("root_id"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("next").isNotNull().alias("moved"),
        ))
        chains = longer.drop("moved")
        if longer.where("moved").isEmpty():
            break
    tasks = audit.select("logscan_id", "task_name")
    roots = tasks.select(F.col("logscan_id").alias("root_id"), F.col("task_name").alias("root_task"))
    return causes.join(chains, "logscan_id").join(tasks, "logscan_id").join(roots, "root_id").select(
        "logscan_id", "task_name", "cause_id", "root_id", "root_task", "steps"
    )


def own_data_sets(lineage_sets: DataFrame) -> DataFrame:
    """Each session's data sets, sources and targets alike."""
    names = lineage_sets.select("logscan_id", F.explode(F.array_union("source_name", "target_name")).alias("data_set"))
    return names.where("data_set <> ''")


def dataset_mentions(scan_results: DataFrame, own: DataFrame) -> DataFrame:
    """Per data set and session, how many numbered lines mention the data set, and
    whether the session itself reads or writes it.

    A line of any session mentions a data set if it contains its name with no letter,
    digit or underscore next to it, in any case. ``own`` has each session's data sets.
    """
    lines = scan_results.select("logscan_id", "line_number", F.lower("matching_line").alias("line"))
    names = own.select(F.col("data_set").alias("term")).distinct()
    found = containing(lines, names, [], whole_words=True).withColumnRenamed("term", "data_set")
    counts = found.groupBy("data_set", "logscan_id").agg(F.count_distinct("line_number").alias("lines"))
    own = own.withColumn("own", F.lit(True))
    return counts.join(own, ["data_set", "logscan_id"], "left").select(
        "data_set", "logscan_id", "lines", F.col("own").isNotNull().alias("in_lineage"))
