"""Merkle manifests against a plain version that keeps every level."""

from hashlib import sha256

import pytest

from runaudit.llm import merkle as M


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain(nodes):
    """The root of a list of hashes, and each one's proof as (before, after) per level."""
    proofs, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        new, held = [], []
        for at in range(0, len(nodes), 3):
            run = nodes[at : at + 3]
            for i in range(len(run)):
                for leaf in owners[at + i]:
                    proofs[leaf].append(("".join(run[:i]), "".join(run[i + 1 :])))
            new.append(h(*run))
            held.append(sum(owners[at : at + 3], []))
        nodes, owners = new, held
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [[1], [1, 2, 3, 4, 9, 10, 27, 28, 81, 82], [7000], [1] * 100])
def test_same_as_plain_version(spark, sizes):
    trees = {None if k == 0 else "é" * k: [(i * 3, h(f"{k} {i}")) for i in range(n)] for k, n in enumerate(sizes)}
    rows = [(t, i, leaf, (i, "clash")) for t, leaves in trees.items() for i, leaf in leaves]
    frame = spark.createDataFrame(rows[::-1], "tree string, id long, hash string, row struct<i: long, root: string>")
    subroots = {t: plain([leaf for _, leaf in leaves]) for t, leaves in trees.items()}
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    root, above = plain([subroots[t][0] for t in order])
    want = {}
    for t, path in zip(order, above):
        for (i, leaf), proof in zip(trees[t], subroots[t][1]):
            want[leaf] = (i, subroots[t][0], root, proof + path)
    found = M.prove(frame).selectExpr("*", f"{M.folded('hash', 'proof')} folded").collect()
    assert len(found) == len(rows) and all(r.folded == root for r in found)
    assert {r.hash: (r.row.i, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found} == want


def test_row_hash_tells_null_from_text(spark):
    frame = spark.createDataFrame([("é", None), ("-", 12), (None, 12)], "a string, b long")
    got = [r[0] for r in frame.selectExpr(M.row_hash({"a": "a", "b": "b"})).collect()]
    assert got == [h("2:é", "-"), h("1:-", "2:12"), h("-", "2:12")]


def test_odd_rows(spark):
    schema = "tree string, id long, hash string, row struct<x: int>"
    assert M.prove(spark.createDataFrame([], schema)).count() == 0
    rows = [("a", None, h("1"), (1,)), ("a", None, h("1"), (2,)), ("a", 3, h("2"), None), ("a", 3, h("0"), (4,))]
    found = M.prove(spark.createDataFrame(rows, schema)).selectExpr("root", f"{M.folded('hash', 'proof')} folded").collect()
    last = sorted([h("2"), h("0")])
    assert {(r.root, r.folded) for r in found} == {(h(h(h("1"), h("1"), last[0]), h(last[1])),) * 2} and len(found) == 4


def test_documents_whose_copies_changed(spark, tmp_path):
    texts = {1: "a\nb", 2: "ab", 3: None, 4: "", 5: "x\n", 6: "\n\n", 7: "é\r\n"}
    rows = [(i, t, "en", None, 3, "clash") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, root string").write.parquet(f"{tmp_path}/documents.parquet")
    from zlib import crc32

    found = {r.doc_id: r for r in M.document_proofs(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        broken = crc32(str(i).encode()) % 2 == 0 and "\n" in (text or "")
        assert found[i].verified is not broken and (found[i].folded_root == found[i].root) is not broken
        assert found[i].leaf == h(f"1:{i}", "-", "2:en", "1:3", "-" if text is None else f"{len(text.encode())}:{text}")
