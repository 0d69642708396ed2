"""Sampled segmentations against all possible ones, and exact round trips."""

from collections import Counter

import numpy as np
import pytest

from runaudit.llm import pieces as P

ODD = ["", " ", "  a  b ", "line\nbreak\t\r\n", "é ß ñ 漢字 \U0001f600 ▁x", "a\0b", "x" * 40_000, "the end. " * 30_000, "\n", "=" * 70]


@pytest.fixture(scope="module")
def model():
    return P.Pieces(P.model_path())


def segmentations(model, word):
    if not word:
        return [(1.0, ())]
    out = []
    for n in range(1, len(word) + 1):
        if found := model.chance.get(word[:n]):
            out += [(found[0] * p, (found[1], *rest)) for p, rest in segmentations(model, word[n:])]
    return out


def test_sampled_as_often_as_probable(model):
    word, n = " tested", 40_000
    every = segmentations(model, word)
    chance = {s: p / sum(p for p, _ in every) for p, s in every}
    out, number = P.Sampler(model).sample([word] * n, np.arange(n).astype(np.uint64), np.zeros(n, int))
    got = Counter(tuple(x.tolist()) for x in np.split(out, np.cumsum(number)[:-1]))
    assert len(every) > 20 and set(got) <= set(chance)
    for s, p in chance.items():
        assert abs(got[s] - n * p) <= 5 * (n * p * (1 - p)) ** 0.5 + 1


def test_round_trip_and_steps(model, monkeypatch):
    keys = np.arange(len(ODD)).astype(np.uint64)
    whole = [x.tolist() for x in P.Sampler(model).encode(ODD, keys)]
    assert [model.decode(x) for x in whole] == ODD
    monkeypatch.setattr(P, "STEP", 7)
    few = ODD[:6]
    assert [x.tolist() for x in P.Sampler(model).encode(few, keys)] == whole[:6]


def test_documents(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] + [(3, ODD[3], ""), (None, "no id", ""), (50, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string").drop("pieces")
    got = P.encode_documents(docs, P.model_path())
    decode = P.decoder(spark, P.model_path())
    got = got.select("doc_id", "text", "encoded.*")
    back = got.select("*", decode("pieces").alias("back")).collect()
    assert len(back) == len(rows) and all(r.text == r.back and r.lossless is not False for r in back)
    assert len({tuple(r.pieces) for r in back if r.doc_id == 3}) == 1
    assert P.encode_documents(docs.where("false"), P.model_path()).count() == 0
