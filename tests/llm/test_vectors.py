"""Near-duplicate vectors against comparing all pairs, on made-up vectors."""

import numpy as np
import pytest

from runaudit.llm import vectors as V


def made_up(size, seed):
    rng = np.random.default_rng(seed)
    rows = []
    for group in range(25):
        base = rng.normal(size=size)
        for _ in range(8):
            v = base + rng.normal(size=size) * rng.choice([0.0, 0.1, 0.3, 0.4])
            rows.append((v * rng.uniform(0.1, 9)).tolist())
    nan, inf = float("nan"), float("inf")
    return rows + [None, [], [0.0] * size, [nan] * size, [inf] * size, [None] * size, rows[0][:-1], rows[0], rows[0], [1e-300] * size]


@pytest.mark.parametrize("size,tile", [(64, 1024), (64, 7), (3, 1024), (1, 1024)])
def test_same_as_comparing_all_pairs(spark, monkeypatch, size, tile):
    monkeypatch.setattr(V, "TILE", tile)
    made = [(i * 2 + 1, v, None if i % 11 == 5 else i % 2) for i, v in enumerate(made_up(size, size + tile))]
    unit = {}
    for i, v, label in made:
        if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v):
            w = np.array(v) / np.abs(v).max()
            unit[i] = (label, len(v), w / np.linalg.norm(w))
    links = {i: [j for j in unit if j != i and unit[i][:2] == unit[j][:2] and unit[i][2] @ unit[j][2] >= 0.93] if i in unit else [] for i, *_ in made}
    low = {i: i for i in links}
    for _ in links:
        new = {i: min([low[i], *(low[j] for j in links[i])]) for i in links}
        if new == low:
            break
        low = new
    frame = spark.createDataFrame([(*m, "clash") for m in made], "vec_id long, embedding array<double>, label int, rep string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in V.near_vectors(frame).collect()}
    assert got == {i: (len(links[i]), low[i]) for i in links}


def test_odd_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert V.near_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(7, [1.0, 0.0], 1), (7, [0.0, 1.0], 1), (9, [0.05, 1.0], 1), (7, [-1.0, 0.0], 1)]
    got = [(r.vec_id, r.n_links, r.component_id) for r in V.near_vectors(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got) == [(7, 0, 7), (7, 0, 7), (7, 1, 7), (9, 1, 7)]  # one id, several vectors
    rows = [(None, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (None, [0.0, 1.0], 1)]
    got = [(r.vec_id, r.n_links, r.component_id) for r in V.near_vectors(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=str) == [(4, 2, 4), (4, 2, 4), (None, 0, None), (None, 2, 4)]


def test_vectors_are_sent_once_per_tile_of_their_label(spark, monkeypatch):
    reps = spark.range(300).selectExpr("id rep", "1L n", "id % 3 label", "array(1D, id) v")
    assert V.meetings(reps).count() == 300
    monkeypatch.setattr(V, "TILE", 40)  # three tiles for the hundred vectors of a label
    parts = V.meetings(reps).groupBy("rep").count()
    assert parts.count() == 300 and parts.where("count <> 3").count() == 0
