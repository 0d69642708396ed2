"""Queries with a SQL statement of their result, compared with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from runaudit.plans import folder_jobs as FJ
from runaudit.sources.tables import TABLES
from runaudit.sql import oracle_queries

ORACLES = oracle_queries()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(x) for x in row) for row in rel.fetchall()]


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_query_matches_sql(spark, name, folder, request):
    root = request.getfixturevalue(folder)
    cols, want = duck_rows(root, ORACLES[name])
    df = getattr(FJ, name)(spark, root)
    assert df.columns == cols
    got = [tuple(norm(x) for x in r) for r in df.collect()]
    assert Counter(got) == Counter(want)
