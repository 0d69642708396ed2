"""CSV record assembly against Python's csv reader on generated files."""

from __future__ import annotations

import csv
import io
import random

import pytest

from runaudit.operators.csv_records import csv_records, record_json, split_cells


def _files(seed: int, count: int):
    rnd = random.Random(seed)
    # Made-up cell fragments chosen to produce quotes, commas and blank lines.
    alphabet = ["a", "b", ",", '"', " ", '""']
    out = {}
    for f in range(count):
        lines = ['h1,h2,"h,3"']
        for _ in range(rnd.randint(0, 9)):
            lines.append("".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))))
        out[f"f{f}"] = lines
    return out


@pytest.mark.parametrize("width", [3, 1 << 18])
def test_records_match_python_csv(spark, width):
    files = _files(7, 600)
    rows = [(k, i + 1, line) for k, ls in files.items() for i, line in enumerate(ls)]
    df = spark.createDataFrame(rows, "file string, line_no bigint, line string")
    got = {(r.file, r.record_number): (r.header, r.cells) for r in csv_records(df, ["file"], bucket_width=width).collect()}
    want = {}
    for k, ls in files.items():
        header = next(csv.reader([ls[0]]))
        for i, row in enumerate(csv.reader(io.StringIO("\n".join(ls[1:]))), start=1):
            want[(k, i)] = (header, row)
    assert got == want


def test_cells_and_json_objects(spark):
    df = spark.createDataFrame(
        [('a,"b,c","say ""hi""",,"multi\nline"', "k,k,x,y,z")], "rec string, head string"
    )
    from pyspark.sql import functions as F

    row = df.select(split_cells(F.col("rec")).alias("c"), split_cells(F.col("head")).alias("h")).first()
    assert row.c == ["a", "b,c", 'say "hi"', "", "multi\nline"]
    text = df.select(record_json(split_cells(F.col("head")), split_cells(F.col("rec"))).alias("j")).first().j
    import json

    assert list(json.loads(text).items()) == [("k", "b,c"), ("x", 'say "hi"'), ("y", ""), ("z", "multi\nline")]
