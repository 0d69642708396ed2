"""Language-model scores: counts against a plain version, the model on held-out texts."""

import math
import random
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from runaudit.llm import language_model as M


def made_up():
    # two invented languages, and odd rows
    rng = random.Random(9)
    words = {l: [l + "".join(rng.choices("aeioumnr", k=3)) for _ in range(60)] for l in "xz"}
    rows = [(i, " ".join(rng.choices(words["xz"[i % 2]], range(60, 0, -1), k=150))) for i in range(200)]
    return rows + [(900, None), (901, ""), (902, "unseen WORDS only\there"), (903, rows[0][1].upper()), (904, "é\x1cÉ " * 30_000), (None, "xaaa"), (7, rows[7][1])]


@pytest.mark.parametrize("frequent", [1 << 17, 20])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(M, "FREQUENT", frequent)
    held = lambda i: i is not None and (i % 5 == 1 or i == 902)
    docs = spark.createDataFrame([(*r, "clash") for r in made_up()], "doc_id long, text string, row string")
    got = M.score_texts(docs, F.expr("doc_id % 5 = 1 or doc_id = 902")).collect()
    split = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for i, t in made_up() if not held(i) for w in split(t))
    total = sum(counts.values())
    plain = []
    for i, t in made_up():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in split(t))
        plain.append((str(i), held(i), len(split(t)), sum(counts[w] > 0 for w in split(t)), total, pytest.approx(base)))
    order = lambda r: (str(r[0]), r[2])
    assert sorted([(str(r.doc_id), *r[1:6]) for r in got], key=order) == sorted(plain, key=order)
    new = [r for r in got if r.held_out and r.n_tokens > 100]
    assert sum(r.score for r in new) > sum(r.base_score for r in new) + 10 * len(new)


def test_probabilities_add_up_to_one(monkeypatch):
    monkeypatch.setattr(M, "CLASSES", 3)
    n = np.array([50, 30, 29, 28, 27, 9, 8, 5, 4, 3])
    model = M.Model(np.arange(10)[::-1], n, total=199, distinct=13)
    model.classify(np.random.default_rng(2).integers(0, 9, (10, M.GUIDES)) * (np.arange(10)[:, None] % 2))
    assert max(model.place) == 3 and sum(model.place == 3) > 1  # words that share an outcome
    model.weights[:] = np.random.default_rng(1).normal(size=model.weights.shape)
    chance = lambda before, word: 10 ** model.log_chances(np.array([before, word]), np.array([2]))[1]
    for before in range(11):
        # ten frequent words, three others with counts 3, 2 and 1, and one for all unseen words
        total = sum(chance(before, word) for word in range(10)) + chance(before, 10) * (3.5 + 2.5 + 1.5 + 0.5)
        present = [*{*model.kind}]
        rows = model.features(np.array([before, 0]), np.array([2]))[1:]
        assert total == pytest.approx(model.chances(0, rows, model.prior[None])[0, present].sum(), rel=1e-5)


def test_the_word_before_tells_words_of_a_class_apart(spark):
    # "a b" and "c d" always go together; the made-up fillers make a, b, c and d equally frequent
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["aa bb", "cc dd"]) for _ in range(200))) for i in range(60)]
    rows += [(1000, "aa bb cc dd " * 50), (1001, "aa dd cc bb " * 50)]
    got = {r.doc_id: r for r in M.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.expr("doc_id >= 1000")).collect()}
    assert got[1000].base_score == pytest.approx(got[1001].base_score)
    assert got[1000].score > got[1001].score + 50


def test_the_word_before_tells_rare_words_apart(spark, monkeypatch):
    # made-up words x0.. only follow "aa", y0.. only "bb"; none of them is among the frequent ones
    monkeypatch.setattr(M, "FREQUENT", 3)
    rng = random.Random(5)
    text = lambda a, b: " ".join(f"aa {a}{rng.randrange(40)} bb {b}{rng.randrange(40)}" for _ in range(100))
    rows = [(i, text("x", "y")) for i in range(30)]
    rows += [(1000, "aa x1 bb y1 " * 50), (1001, "aa y1 bb x1 " * 50), (1002, "aa new bb new " * 50)]
    got = {r.doc_id: r for r in M.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.expr("doc_id >= 1000")).collect()}
    assert got[1000].base_score == pytest.approx(got[1001].base_score)
    assert got[1000].score > got[1001].score + 50 > got[1002].score


def test_shares_of_an_outcome_add_up_to_one(monkeypatch):
    monkeypatch.setattr(M, "CLASSES", 3)
    follows = np.random.default_rng(2).integers(0, 3, (50, M.GUIDES))
    model = M.Model(np.arange(50), follows.sum(axis=1) + np.arange(50) % 4, total=5000, distinct=60)
    model.classify(follows)
    outcomes = model.kind[:-1] * 4 + model.place[:-1]
    for k in {*outcomes}:
        assert np.allclose((10.0 ** model.within[:-1][outcomes == k]).sum(axis=0), 1, atol=1e-5)
    assert np.ptp(model.within[:-1], axis=1).max() > 0.5


def test_no_python_code_runs_for_single_words():
    texts, calls = [" ".join(f"Word{i % 700}" for i in range(20_000)), None, "word0 new"], []
    sys.setprofile(lambda frame, event, _: calls.append(event))
    try:
        (first, sizes, kind, hashes), = M.tokens(texts)
    finally:
        sys.setprofile(None)
    assert len(calls) < 1000
    assert (first, [*sizes], len(hashes)) == (0, [20_001, 1, 3], 702)
    assert [*kind[[0, 1, 700, 20_000, 20_001, 20_002, 20_003]]] == [0, 1, 0, 700, 700, 0, 701]


def test_empty_table(spark):
    assert M.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
