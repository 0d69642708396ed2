"""The stages one after the other, on made-up documents with odd rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from runaudit.llm import pieces

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, mix string, d string, quality string"


def made_up():
    rng = random.Random(4)
    words = ["".join(rng.choices("ta ri mo ne lu sha ko".split(), k=rng.randrange(1, 4))) for _ in range(400)]
    rows = []
    for i in range(160):
        lines = [" ".join(rng.choices(words, k=30)) for _ in range(4)]
        if i % 3 == 0:
            lines.append("this line is shared by many of the documents")
        rows.append((i, "\n".join(lines), "xx", f"s{i % 4}" if i % 5 else None))
    rows += [(200 + i, rows[7][1], "xx", "s1") for i in range(5)]  # exact copies
    rows += [(300, None, None, None), (301, "", "xx", "s1"), (302, "bad " * 200, "xx", "s1"), (None, " ".join(rows[9][1].split()[::-1]), "xx", "s2")]
    return [(i, t, l, s, len(t or ""), "a", "b", "c") for i, t, l, s in rows]


@pytest.fixture(scope="module")
def stages(spark):
    docs = spark.createDataFrame(made_up(), COLUMNS)
    out = [docs]
    for _, stage in corpus_pipeline.STAGES:
        out.append(corpus_pipeline.keep(stage(spark, out[-1], "")))
    return out


def test_each_stage_does_its_part(stages):
    assert all(s.columns == stages[0].columns for s in stages[:-1])
    raw, good, lines, single, mixed, encoded = (s.collect() for s in stages)
    assert {r.doc_id for r in raw} - {r.doc_id for r in good} == {300, 301, 302}
    shared = "this line is shared by many of the documents"
    assert len(lines) == len(good) and [r.doc_id for r in lines if shared in r.text] == [159]
    assert all(r.n_chars == len(r.text) for r in lines)
    # copies lose all lines but the last one's, and of equal texts one stays
    assert {r.doc_id for r in single} <= {r.doc_id for r in lines} and len({r.text for r in single}) == len(single)
    words = lambda rows: Counter([r.source for r in rows for _ in r.text.split()])
    before, after = words(single), words(mixed)
    # documents are drawn whole, so each source ends within half a document of its target
    assert {r.doc_id: r.text for r in mixed}.items() <= {r.doc_id: r.text for r in single}.items()
    assert max(Counter(r.doc_id for r in mixed).values()) <= 3
    half = max(len(r.text.split()) for r in single) / 2 + 1
    assert sum(before.values()) == pytest.approx(sum(after.values()), abs=half * len(before))
    assert after["s1"] == pytest.approx(2 * after["s0"], abs=3 * half)
    model = pieces.Pieces(pieces.model_path())
    assert Counter(model.decode(r.pieces) for r in encoded) == Counter(r.text for r in mixed)


def test_files_hold_one_shard(spark):
    docs = spark.createDataFrame(made_up()[:160], COLUMNS).where("doc_id is not null")
    dealt = corpus_pipeline.mixing.mix_sources(docs, carry=["doc_id"], shards=corpus_pipeline.SHARDS)
    shards = {r.doc_id: {x.shard for x in r.mix.draws} for r in dealt.collect()}
    mixed = corpus_pipeline.keep(corpus_pipeline.mix_sources(spark, docs, "")).select("doc_id", "_metadata.file_name").collect()
    files = {r.file_name: set(range(corpus_pipeline.SHARDS)) for r in mixed}
    for r in mixed:
        files[r.file_name] &= shards[r.doc_id]
    assert len(files) > 1 and all(files.values())


def test_empty_table(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
