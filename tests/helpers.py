"""Small conversions shared by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row


def plain(value):
    """Spark values as plain Python: Rows and maps as dicts, lists kept."""
    if isinstance(value, Row):
        return {k: plain(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [plain(v) for v in value]
    return value


def rows_by(df: DataFrame, key: str) -> dict:
    return {r[key]: plain(r) for r in df.collect()}


def as_dicts(df: DataFrame) -> list[dict]:
    return [plain(r) for r in df.collect()]
