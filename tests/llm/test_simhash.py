"""SimHash near-duplicates against a brute-force version on small made-up rows."""

import random

import pytest
import xxhash

from runaudit.llm.components import components
from runaudit.llm import simhash


def plain_print(text):
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    h = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_components(nodes, linked):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and low[b] < low[a]:
                    low[a], changed = low[b], True
    return low


def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for i in range(12):
        base = rng.choices(words, k=150)
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(150)] = rng.choice(words)
            rows.append(" ".join(copy))
    return [*rows, *rows[:5], None, "", " \t\n", "one", "ONE", "two words", "É É É", "x " * 30_000]


@pytest.mark.parametrize("tile", [2048, 3])
def test_same_as_comparing_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rows = [(i * 3 + 1, t, "clash") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    bits = {i: plain_print(t) for i, t, _ in rows}
    low = plain_components(list(bits), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 2)
    got = {r.doc_id: (r.bits % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (bits[i], low[i]) for i in bits}
    assert len(set(low.values())) < len(low) - 10


def test_empty_table_and_missing_ids(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "other words entirely here")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 7), (7, 7), (7, 7)]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 900), (900, 3), (8, 8), (None, 4)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {3: 3, 5: 3, 900: 3}
