"""Shared passages against a plain comparison of all windows, on made-up texts."""

import random
import re

from runaudit.llm import contamination as C

TEXT = "doc_id long, text string, found string"


def plain_words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain(text, items):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        wanted = plain_words(passage)
        size = min(10, len(wanted))
        windows = {tuple(wanted[i : i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), hit, sorted(found)


def made_up():
    rng = random.Random(4)
    say = lambda n: rng.choices(["the", "The", "of", "é", "x1", "Ünd", "a-b", "to", "is", "it", "we", "was"], k=n)
    items = [(i, " ".join(say(rng.choice([3, 4, 9, 10, 11, 40])))) for i in range(40)]
    items += [(40, "a a a a a a a a a a a a"), (41, None), (42, " ... "), (5, items[7][1]), (43, items[7][1]), (44, "unique")]
    docs = [None, "", "...", "a " * 30, "UNIQUE", "not unique, but unique", "b " * 5000 + "unique"]
    for _ in range(150):
        passage = rng.choice(items)[1] or ""
        part = passage.split()[rng.randrange(3) :][: rng.choice([8, 9, 10, 11, 99])]
        docs.append(", ".join(say(rng.randrange(30)) + part + say(rng.randrange(30))))
    return docs + docs[-1:] * 3, items


def test_same_as_plain_comparison(spark):
    docs, items = made_up()
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(docs)], TEXT)
    found = C.find_contamination(frame, spark.createDataFrame(items, "item_id int, text string"), ["doc_id", "text"]).collect()
    assert len(found) == len(docs)
    for r in found:
        n, hit, listed = plain(r.text, items)
        assert (r.found.n_words, r.found["items"]) == (n, listed), r.text
        assert {i for s in r.found.spans for i in range(s.start, s.end)} == hit
        assert all(a.end < b.start for a, b in zip(r.found.spans, r.found.spans[1:]))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "")], TEXT), spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert C.find_contamination(docs.limit(0), items, ["doc_id"]).count() == 0
    assert [(r.found.n_words, r.found.spans) for r in C.find_contamination(docs, items.limit(0), ["doc_id"]).collect()] == [(2, [])]


def test_documents_and_items_of_a_folder(spark, tmp_path):
    passage = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, f"So: {passage.upper()}!", ""), (2, passage[4:-7], "")], TEXT).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, passage), (10, passage)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {tuple(r)[:4] + (r.contaminated,) for r in C.contaminated_documents(spark, str(tmp_path)).collect()}
    assert got == {(1, 12, 11, 2, True), (2, 9, 0, 0, False)}
