"""A Merkle manifest of a table: one digest for all rows, and a proof for each of them.

The rows of each tree are its leaves, in order. Every run of ARITY nodes has a
parent, and the roots of all trees are the leaves of one more. Only every STEP-th
level is stored. A proof needs the levels between too: they are computed again
from the stored nodes below them, one aligned subtree at a time, and not kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.llm.storage import keep, read_table

ARITY, STEP = 3, 4
#: Most nodes at the foot of a subtree between two stored levels.
WIDTH = ARITY**STEP


def row_hash(columns: dict[str, str]) -> str:
    """SQL for the hash of a row: the bytes and the text of each column's expression, or - if it is null."""
    parts = [f"coalesce(concat(octet_length(cast({c} as string)), ':', cast({c} as string)), '-')" for c in columns.values()]
    return f"sha2(concat({', '.join(parts)}), 256)"


def placed(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, id, hash, row) with their place ``at`` in their tree, and the tree's size ``n``.

    Leaves are ordered by id, nulls first, then by hash. Ranges of the order are
    sorted apart, so no task holds a whole tree.
    """
    order = ["tree", "id", "hash"]
    rows = keep(rows).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = keep(rows.selectExpr("tree", "hash", "row", "spark_partition_id() part", "monotonically_increasing_id() line"))
    runs = rows.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("size"))
    runs = runs.selectExpr("tree", "part", "sum(size) over (partition by tree) n", """first - coalesce(sum(size) over (
        partition by tree order by part rows between unbounded preceding and 1 preceding), 0L) first""")
    return rows.join(runs, ["tree", "part"]).selectExpr("tree", "line - first at", "n", "hash", "row")


def with_tiers(subtrees: DataFrame) -> DataFrame:
    """Add the levels above the stored ``nodes`` of each subtree, up to one node, and that node as ``top``.

    A subtree rises STEP levels, or fewer if a single node of its tree is left before.
    """
    subtrees = subtrees.withColumn("tier0", F.expr("transform(nodes, x -> x.hash)"))
    for k in range(STEP):
        run = f"array_join(slice(tier{k}, cast({ARITY} * i + 1 as int), {ARITY}), '')"
        up = f"transform(sequence(0L, (size(tier{k}) - 1) div {ARITY}), i -> sha2({run}, 256))"
        subtrees = subtrees.withColumn(f"tier{k + 1}", F.expr(f"if(n > {ARITY ** k}, {up}, null)"))
    return subtrees.withColumn("top", F.expr(f"coalesce({', '.join(f'tier{k}' for k in range(STEP, -1, -1))})[0]"))


@dataclass
class Forest:
    """Trees by their stored levels, leaves first, and their roots (tree, level, hash)."""

    levels: list[DataFrame]
    roots: DataFrame


def grow(nodes: DataFrame) -> Forest:
    """Build the trees over placed leaves; ``row`` stays with each leaf."""
    levels, roots = [], []
    while True:
        # a subtree's nodes are at most WIDTH, however large its tree is
        foot = nodes.groupBy("tree", F.expr(f"at div {WIDTH}").alias("at"), "n")
        levels.append(keep(foot.agg(F.expr("array_sort(collect_list(struct(at, hash, row)), (a, b) -> cast(a.at - b.at as int)) nodes"))))
        tops = keep(with_tiers(levels[-1]).selectExpr("tree", "at", "n", "top hash"))
        roots.append(tops.where(f"n <= {WIDTH}").selectExpr("tree", f"{len(levels) - 1} level", "hash"))
        nodes = tops.where(f"n > {WIDTH}").selectExpr("tree", "at", f"(n + {WIDTH - 1}) div {WIDTH} n", "hash", "null row")
        if nodes.isEmpty():
            break
    for more in roots[1:]:
        roots[0] = roots[0].union(more)
    return Forest(levels, roots[0])


def siblings(k: int) -> str:
    """SQL for the siblings of node x of a subtree, or of its ancestor, at level k: those before it and those after it."""
    at = f"(x.at % {WIDTH}) div {ARITY ** k}"
    before = f"slice(tier{k}, cast({at} - {at} % {ARITY} + 1 as int), cast({at} % {ARITY} as int))"
    after = f"slice(tier{k}, cast({at} + 2 as int), cast({ARITY - 1} - {at} % {ARITY} as int))"
    return f"if(n > {ARITY ** k}, struct(array_join({before}, '') as before, array_join({after}, '') as after), null)"


def extend(forest: Forest, paths: DataFrame) -> DataFrame:
    """Proofs of all leaves, from those of their trees' roots: (tree, hash, row, proof) and the root as ``above``.

    ``paths`` has (tree, level, above, proof) per tree, with the level its root is stored under.
    """
    found = None
    own = f"array_compact(array({', '.join(map(siblings, range(STEP)))}))"
    for level in range(len(forest.levels) - 1, -1, -1):
        path = paths.where(F.col("level") == level).selectExpr("tree", "0L at", "above", "proof")
        path = path if found is None else path.union(found.selectExpr("tree", "at", "above", "proof"))
        subtrees = with_tiers(forest.levels[level]).join(path, ["tree", "at"])
        found = subtrees.selectExpr("tree", "above", f"inline(transform(nodes, x -> struct(x.at as at, x.hash as hash, x.row as row, concat({own}, proof) as proof)))")
        found = keep(found.drop("row")) if level else found  # few rows next to those of the level below
    return found


def prove(rows: DataFrame) -> DataFrame:
    """Per row of ``rows`` (tree string, id, hash string, row struct): its ``row`` and ``hash``, with
    the ``subroot`` of its tree, the ``root`` of all, and the ``proof`` that leads from the hash to the root.

    A proof lists, level by level, the joined hashes of the siblings before and after
    the node. Trees are ordered by name, null first. Rows with equal ids are ordered by
    hash; repeated rows are leaves of their own. An empty table has no root and no rows.
    """
    rows = rows.withColumn("tree", F.expr("coalesce(concat('=', tree), '')"))
    trees = grow(placed(rows))
    above = grow(placed(trees.roots.selectExpr("'' tree", "tree id", "hash", "struct(tree, level) row")))
    empty = "cast(array() as array<struct<before: string, after: string>>)"
    top = extend(above, above.roots.selectExpr("tree", "level", "hash above", f"{empty} proof"))
    paths = keep(top.selectExpr("row.tree", "row.level", "struct(hash as subroot, above as root) above", "proof"))
    return extend(trees, paths).selectExpr("row", "hash", "above.subroot", "above.root", "proof")


def folded(leaf: str, proof: str) -> str:
    """SQL for the root that a leaf's hash and its proof lead to."""
    return f"aggregate({proof}, {leaf}, (h, s) -> sha2(concat(s.before, h, s.after), 256))"


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's proof, tried on a copy of the table in which half the texts lost their line ends.

    ``verified`` tells whether the copy's document still leads to the root.
    """
    columns = {c: f"`{c}`" for c in ("doc_id", "source", "lang", "n_chars", "text")}
    copied = columns | {"text": "if(crc32(cast(doc_id as string)) % 2 = 0, replace(text, '\\n', ''), text)"}
    docs = read_table(spark, sf_dir, "documents")
    rows = docs.selectExpr("source tree", "doc_id id", f"{row_hash(columns)} hash", f"struct(doc_id, {row_hash(copied)} as copied) row")
    found = prove(rows).selectExpr("*", f"{folded('row.copied', 'proof')} folded_root")
    return found.selectExpr(
        "row.doc_id", "hash leaf", "subroot", "root", "sha2(array_join(transform(proof, s -> concat(s.before, s.after)), ''), 256) proof_sha256",
        "folded_root", "folded_root = root verified",
    )
