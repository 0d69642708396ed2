"""Line dedup against a plain version on made-up documents, and filters against sets."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from runaudit.llm import cuckoo
from runaudit.llm import line_dedup as L

WS = " \t\n\v\f\r"


def plain(docs, min_docs=3):
    key = lambda line: line.strip(WS).encode().lower().decode()
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < min_docs or i == max(holders[key(x)])]
        out[i] = ("\n".join(left), len(lines), len(lines) - len(left))
    return out


def made_up(seed=3):
    rng = random.Random(seed)
    shared = [f"A line that documents share, number {i}é" for i in range(30)]
    docs = []
    for i in range(120):
        lines = [rng.choice(shared) for _ in range(rng.randrange(6))] + [f"only document {i} has this line {rng.random()}"]
        docs.append((i, "\n".join(rng.choice([x, x.upper(), f" {x}\t", x.replace("é", "É")]) for x in lines)))
    long = "\n".join(["a very long text repeats this line"] * 20_000)
    return docs + [(200, None), (201, ""), (202, "\n\n"), (203, "short\nshort"), (204, long), (205, long), (206, long)]


def result(docs, index):
    return {r.doc_id: tuple(r.deduped) for r in L.drop_repeated_lines(docs, index).collect()}


@pytest.fixture(scope="module")
def corpus(spark):
    docs = spark.createDataFrame(made_up(), "doc_id long, text string").withColumn("keys", F.lit("clash")).withColumn("id", F.lit(1))
    return docs, L.indexed(docs, batches=3)


def test_same_as_plain_version(corpus):
    assert result(*corpus) == plain(made_up())


def test_deleting_documents_is_the_same_as_never_adding_them(corpus):
    docs, index = corpus
    gone = F.expr("doc_id % 3 = 0 or doc_id in (119, 206)")
    index = L.remove_documents(index, docs.where(gone))
    left = [(i, t) for i, t in made_up() if i % 3 and i not in (119, 206)]
    assert result(docs.where(~gone), index) == plain(left)
    again = L.add_lines(index, L.extracted(docs.where(gone)))
    assert result(docs, again) == plain(made_up())
    keys = [bytes(r.key) for r in again.counts.collect()]
    tables = L.stored_tables(again.filters.toPandas())
    assert cuckoo.holds(tables, keys).all() and sum(map(np.count_nonzero, tables)) == len(keys)


def test_odd_rows(spark):
    line = "this line is in every document of the test"
    rows = [(None, line), (1, line), (1, line), (2, line), (2, line)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.deduped.n_dropped) for r in L.drop_repeated_lines(docs, L.indexed(docs)).collect()]
    assert sorted(got, key=str) == [(1, 1), (1, 1), (2, 0), (2, 0), (None, 0)]
    none = docs.where("false")
    assert L.drop_repeated_lines(none, L.indexed(none)).count() == 0


def test_filter_against_a_set():
    rng = np.random.default_rng(1)
    keys = [rng.bytes(16) for _ in range(150_000)]
    tables = cuckoo.add(cuckoo.add([], keys[:70_000]), keys[70_000:])
    assert len(tables) == 4 and cuckoo.holds(tables, keys).all()
    tables = cuckoo.remove(tables, keys[:100_000])
    assert cuckoo.holds(tables, keys[100_000:]).all()
    assert cuckoo.holds(tables, keys[:100_000]).mean() < 0.001
    assert sum(map(np.count_nonzero, tables)) == 50_000
