"""A very long session or scan is spread over tasks, also after a join by session."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from runaudit.operators import audit as A
from runaudit.operators import line_features as LF
from runaudit.operators import maintenance as M
from runaudit.operators import session_parts as SP
from runaudit.operators.ordered import running


def shuffled_by(frame, capsys) -> list[list[str]]:
    frame.explain()
    found = re.findall(r"hashpartitioning\(([^)]*), \d+\)", capsys.readouterr().out)
    return [re.findall(r"(\w+)#", columns) for columns in found]


def test_running_values_of_a_long_sequence(spark, capsys):
    rows = spark.range(100).selectExpr("if(id < 100, 'a', 'b') session", "id place").repartition("session")
    filled = running(rows, ["session"], [F.col("place")], F.floor(F.col("place") / 10), sums={"n": F.lit(1)})
    assert ["session", "__bucket"] in shuffled_by(filled, capsys)
    assert {(r.place, r.n) for r in filled.collect()} == {(i, i + 1) for i in range(100)}


def test_compacting_a_long_scan(spark, capsys):
    rows = spark.range(50).selectExpr(
        "if(id < 50, 's', 't') logscan_id", "if(id < 50, 'f', 'g') file_name", "id % 25 line_number", "'text' matching_line",
        "timestamp'2025-05-01' scan_timestamp")
    compact = M.compacted_lines(rows)
    assert ["logscan_id", "file_name", "line_number"] in shuffled_by(compact, capsys)
    assert compact.count() == 25


def test_text_of_lines_is_sorted_once(spark, capsys):
    lines = spark.createDataFrame(
        [("a", "f", 1, None, " ", None), ("b", "f", 1, None, "user: me", None)],
        "logscan_id string, file_name string, line_number long, line_timestamp timestamp_ntz, matching_line string, system_type string",
    ).withColumn("scan_timestamp", F.lit("2025-05-01").cast("timestamp"))
    facts = A.session_facts(LF.annotate(lines)).select("logscan_id", "has_content", "text_user")
    facts.explain("formatted")
    sorts = re.findall(r"\(\d+\) Sort\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert sorts and not any(re.search(r"\btext#", columns) for columns in sorts)
    assert sorted(tuple(r) for r in facts.collect()) == [("a", False, None), ("b", True, "me")]


def test_lines_of_a_long_session_get_its_reading(spark, capsys):
    # made-up sessions: the first line decides, whatever later lines say
    rows = spark.range(60).selectExpr(
        "if(id < 40, 'text', 'json') logscan_id", "'f' file_name", "id % 40 line_number", "concat('line ', id) matching_line",
        "if(id < 40, if(id = 0, 'INFA', 'CSV'), if(id = 40, 'CSV', 'INFA')) system_type", "timestamp'2025-05-01' scan_timestamp",
        "timestamp_ntz'2025-05-01' line_timestamp")
    routed = SP.routed_lines(rows, stretch=10).select("logscan_id", "line_number", "session_json_route")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert shuffled_by(routed, capsys).count(["logscan_id", "stretch"]) >= 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {tuple(r) for r in routed.collect()} == {(s, i, s == "json") for s, n in (("text", 40), ("json", 20)) for i in range(n)}
