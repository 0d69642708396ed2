"""Personal data: patterns against a plain version, and what the trees add."""

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from runaudit.llm import personal as P
from runaudit.llm.boosting import Boosted
from runaudit.llm.storage import sample


def plain(text):
    text, out = text or "", []
    out += [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        total = sum(x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for i, x in enumerate(reversed(d)))
        if 16 <= len(d) <= 19 and total % 10 == 0:
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append(("phone", *m.span()))
    return out


def made_up():
    # invented people: no number or address here is real
    rng = random.Random(6)
    phone = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rows = [f"é call +1 {phone()} or write a.b{i}@mail.example.com ß" for i in range(300)]
    rows += [f"in {rng.randrange(1000, 9999)} they sold {rng.randrange(10**6, 10**7)} pieces 10-20-30-40" for i in range(300)]
    odd = [None, "", "a@b.c_d@e.f@g.h", "@x.y a@b", "10.0.0.256 10.0.0.25.1 0010.2.3.4", "4111 1111-1111 1111", "4111111111111112", "x" * 20_000 + "@",
           "1" * 20_000, "+1 (2) 3", "ü 4000-0000 0000-0000-006 ü +49.30.1234567 ü", "é a%b@c.de é", "+" * 50 + "1 2"]
    fuzz = ["".join(rng.choices("1234567890@.+- ()ab%", k=60)) for _ in range(300)]
    return rows + odd + fuzz + ["é call (724) 555-7058 or write"]


def test_known_patterns_same_as_plain_version(spark):
    rows = [(i, t, "clash") for i, t in enumerate(made_up())]
    found = P.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    got = found.withColumn("clean", F.expr(P.redacted("text", "personal.spans"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert [tuple(s) for s in r.personal.base] == plain(r.text)
    last = next(r for r in got if r.doc_id == len(rows) - 1)
    assert last.personal.spans and "7058" not in last.clean and last.clean.startswith("é call ") and last.clean.endswith(" or write")
    assert got[0].text and "[email]" in next(r.clean for r in got if r.doc_id == 0)


def test_common_formats_that_no_pattern_finds(spark):
    # invented people and numbers
    rng = random.Random(9)
    n = lambda k: "".join(rng.choices("0123456789", k=k))
    missed = {
        "phone": lambda i: f"({n(3)}) 555-{n(4)}", "dashes": lambda i: f"{n(3)}-555-{n(4)}", "no plus": lambda i: f"1 ({n(3)}) 555-{n(4)}",
        "at": lambda i: f"ann{i} (at) example.com", "id": lambda i: f"{n(3)}-{n(2)}-{n(4)}",
    }
    clean = {"date": lambda i: f"20{n(2)}-0{i % 9 + 1}-1{n(1)}", "amount": lambda i: f"{i % 9 + 1} {n(3)} {n(3)}", "number": lambda i: n(11), "price": lambda i: f"two @ {n(2)}"}
    usual = [("usual", f"ask +1 ({n(3)}) 555-{n(4)} or ann{i}@example.com today", "") for i in range(100)]
    for share in (usual, []):
        rows = share + [(k, f"ask {x} today", x) for k, make in (missed | clean).items() for i in range(400 if share else 2) for x in [make(i)]]
        got = P.find_personal_data(spark.createDataFrame(rows, "kind string, text string, part string")).collect()
        for kind in (*missed, *clean):
            found = [any(r.text[s.start : s.end] == r.part for s in r.personal.spans) for r in got if r.kind == kind]
            assert np.mean(found) >= 0.95 if kind in missed else np.mean(found) <= 0.02, (kind, np.mean(found))


def test_copies_of_a_passage_teach_once(spark):
    # an invented order number
    drawn = P.drawn(spark.createDataFrame([("about order 1234567890 of today",)] * 500 + [("see 2031-10-12",)], "text string"))
    own = len(P.drawn(spark.createDataFrame([], "text string")))
    assert len(drawn) == own + 3  # the order number, and the date as number and as groups


def test_long_texts_full_of_matches():
    # invented people
    rng = random.Random(2)
    parts = (f"call +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} or 724-555-{i % 9000 + 1000}, a{i}@example.com, @ann" for i in range(30_000))
    raw = ", ".join(parts).encode()
    began = time.process_time()
    judge = P.Judge.__new__(P.Judge)
    judge.least, judge.trees = dict.fromkeys(P.CANDIDATES, 0.0), type("Sure", (), {"predict": lambda self, x: np.ones(len(x))})()
    base = P.known(raw)
    assert len(base) == 60_000 and len(judge.select(raw, base)) >= 30_000
    assert time.process_time() - began < 30


def test_spans_by_kind_then_start(spark):
    # invented people and numbers
    made = [(f"ask ann{i} (at) example.com, ({200 + i}) 555-{1000 + i} or bob{i} (at) example.com, ({300 + i}) 555-{2000 + i}",) for i in range(300)]
    for row in P.find_personal_data(spark.createDataFrame(made, "text string")).collect():
        spans = [(list(P.CANDIDATES).index(s.kind), s.start) for s in row.personal.spans]
        assert len(spans) >= 3 and spans == sorted(spans)


def test_tasks_send_few_rows_to_the_driver(spark):
    rows = spark.range(0, 400_000, 1, 200).selectExpr("id", "id % 7 x")
    chosen = sample(rows, "shiftrightunsigned(xxhash64(id), 11) / 9007199254740992D", ["id"], 500)
    want = rows.orderBy(F.expr("shiftrightunsigned(xxhash64(id), 11)"), "id").limit(500).collect()
    assert chosen["id"].tolist() == [r.id for r in want]
    assert len(sample(rows.limit(3), "0.5D", ["id"], 500)) == 3 and len(sample(rows.limit(0), "0.5D", ["id"], 500)) == 0


def test_empty_table(spark):
    assert P.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_boosted_trees_on_held_back_rows():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 64, (4000, 6))
    y = ((x[:, 1] > 30) ^ (x[:, 4] > 40)).astype(float)
    trees = Boosted(x[:2000], y[:2000])
    assert ((trees.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
