"""Lines laid out by session: the same audit, without a shuffle of lines."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from helpers import as_dicts, rows_by
from runaudit.operators import audit as A
from runaudit.operators import line_features as LF
from runaudit.plans import session_tables as ST
from runaudit.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_audit_over_lines_stored_by_session(spark, small_dir):
    lines, table = read_table(spark, small_dir, "scan_results"), f"lines_{uuid.uuid4().hex}"
    sizes = {r["logscan_id"]: r["count"] for r in lines.groupBy("logscan_id").count().collect()}
    long = sorted(sizes.values())[-3]
    ST.store_by_session(lines, table, buckets=4, long_session=long)
    assert {r.logscan_id for r in spark.table(f"{table}_long").collect()} == {s for s, n in sizes.items() if n > long} != set()
    assert rows_by(ST.audit_by_session(spark, table), "logscan_id") == rows_by(A.audit_sessions(lines), "logscan_id")
    assert "Exchange" in plan(A.session_facts(LF.annotate(lines)))
    assert "Exchange" not in plan(A.session_facts(LF.annotate(spark.table(table))))


def test_single_sessions_come_from_their_buckets(spark, small_dir):
    lines, table = read_table(spark, small_dir, "scan_results"), f"lines_{uuid.uuid4().hex}"
    ST.store_by_session(lines, table, buckets=4)
    [one] = lines.select("logscan_id").limit(1).collect()
    found = ST.stored_lines(spark, table, [one.logscan_id])
    order = lambda r: (r["line_number"], str(r))
    assert sorted(as_dicts(found), key=order) == sorted(as_dicts(lines.where(lines.logscan_id == one.logscan_id)), key=order)
    # one bucket's file is read, not four
    assert spark.table(table).rdd.getNumPartitions() == 4
    assert spark.table(table).where(F.col("logscan_id") == one.logscan_id).rdd.getNumPartitions() == 1


def test_buckets_follow_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(ST, "BUCKET_LINES", 10)
    monkeypatch.setattr(ST, "LEAST_BUCKETS", 2)
    lines = spark.range(95).selectExpr("cast(id % 30 as string) logscan_id", "id line_number")
    for part, buckets in ((lines.limit(5), 2), (lines, 10)):
        table = f"lines_{uuid.uuid4().hex}"
        ST.store_by_session(part, table)
        found = {r.col_name: r.data_type for r in spark.sql(f"describe extended {table}").collect()}
        assert found["Num Buckets"] == str(buckets) and spark.table(table).count() == part.count()
