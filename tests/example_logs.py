"""A small made-up log store: one text session, one JSON session, two short ones and a few files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from runaudit.plans.store import TableStore
from runaudit.sources.tables import SCHEMAS

DAY = dt.datetime(2025, 5, 5, tzinfo=dt.timezone.utc)


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-05-05 {text}")


#: (session, line number, time, line) of stored lines, in this order.
LINES = [
    ("text", 1, "10:00:00", "task name: load_orders"),
    ("text", 2, "10:00:01", "started by: etl_user"),
    ("text", 3, None, "importing source definition: orders_opt_1."),
    ("text", 4, None, "source load summary."),
    ("text", 5, None, "table: [sq_orders]"),
    ("text", 6, None, "output rows [10], affected rows [10], applied rows [9], rejected rows [1]"),
    ("text", 7, "10:00:09", "<warning> : value truncated"),
    ("text", 8, "10:01:05", "session run completed successfully"),
    ("json", 1, None, '{"timestamp": "2025-05-05T11:00:00.000Z", "level": "INFO", "serviceName": "sync", "userId": "u1", "message": "start"}'),
    ("json", 2, None, '{"timestamp": "2025-05-05T11:00:05.000Z", "level": "ERROR", "serviceName": "other", "userId": "null", "message": "gone"}'),
    ("json", 3, None, '{"level": "ERROR", "message": "a"} {"level": "ERROR", "message": "b"}'),
    ("json", 4, None, '{"level": "ERROR", "message": "c"}}'),
    ("json", 5, None, '{"level": "ERROR", "mess'),
    ("bad", 1, "12:00:00", "error: disk full"),
    ("bad", 2, "12:00:02", None),
    ("blank", 1, None, "  "),
]
TYPES = {"text": "INFA", "json": "CDGC", "bad": "DBT", "blank": "INFA"}

#: Files and their lines; the rules keep lines with "error" and all records of the CSV file.
FILES = {
    "/logs/app/a.log": ["==== banner", "  2025-05-05 10:00:00.500 ERROR one\t", "fine", "Errors: TWO"],
    "/logs/app/b.txt": ["nothing here"],
    "/logs/cat/c.csv": ["time,level,msg", '2025-05-05 10:00:00,INFO,"a, ""b"""', "broken,row", "", "x,WARN,"],
}
RULES = [("APP", " Error", "/logs/app"), ("CDGC", "none", "/logs/cat")]


def write(spark: SparkSession, root: str) -> str:
    """Write the tables below ``root``."""
    store = TableStore(spark, root)
    results = [(s, f"/logs/{s}.log", n, t and at(t), line, DAY, TYPES[s]) for s, n, t, line in LINES]
    tables = {
        "scan_results": ("logscan_id string, file_name string, line_number long, line_timestamp timestamp_ntz, matching_line string, "
                         "scan_timestamp timestamp, system_type string", results),
        "scan_rules": (SCHEMAS["scan_rules"], RULES),
        "log_files": ("file_path string, modified_at timestamp, size_bytes long", [(f, DAY, sum(len(x) + 1 for x in v)) for f, v in FILES.items()]),
        "log_lines": ("file_path string, modified_at timestamp, line_no long, line string",
                      [(f, DAY, n, x) for f, v in FILES.items() for n, x in enumerate(v, 1)]),
    }
    for name, (schema, rows) in tables.items():
        store.append(name, spark.createDataFrame(rows, schema))
    return root
