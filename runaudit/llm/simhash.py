"""Near-duplicate documents by SimHash fingerprints compared exactly, tile by tile."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.llm.components import components, local_roots
from runaudit.llm.storage import keep, read_table
from runaudit.llm.tiles import cut_rows, grid

SEED = 42
#: Most rows on either side of a compared tile pair, and rows that one call handles.
TILE, GROUP = 2048, 100_000
#: The fingerprint is cut into this many parts, whose bits are counted apart.
PARTS = 4


def fingerprint(text: str | None, shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def tiles(prints: DataFrame, radius: int) -> DataFrame:
    """Deal fingerprints (bits, rep) out to the tile pairs that can hold links.

    A tile is the set of fingerprints with the same bit count in every part.
    Two tiles whose counts differ by more than ``radius`` in total hold no link,
    so each fingerprint visits only tiles within it, on one side of its own.
    Tiles of many rows are cut (see ``grid``).
    """
    steps = [s for s in product(range(-radius, radius + 1), repeat=PARTS) if sum(map(abs, s)) <= radius]
    offsets = sorted(o for s in steps if (o := sum(x << (8 * k) for k, x in enumerate(s))) >= 0)
    width = 64 // PARTS
    own = " + ".join(
        f"shiftleft(cast(bit_count(shiftrightunsigned(bits, {k * width}) & {(1 << width) - 1}L) + {radius} as bigint), {8 * k})"
        for k in range(PARTS)
    )
    visits = prints.selectExpr("bits", "rep", f"{own} own", f"explode(array({', '.join(f'{o}L' for o in offsets)})) step")
    visits = visits.selectExpr("bits", "rep", "own + step tile", "step = 0 home")
    return grid(visits, TILE)


def linked(radius: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Per tile pair, links that connect what lies within the radius."""
        rows, cuts = cut_rows(rows)
        bits, rep, own = rows["bits"].to_numpy().view(np.uint64), rows["rep"].to_numpy(), rows["own"].to_numpy()
        a, b = [], []
        for start, end in cuts:
            left, right = start + np.flatnonzero(own[start:end]), start + np.flatnonzero(~own[start:end])
            for at in range(0, len(left), 256):
                near = np.bitwise_count(bits[left[at : at + 256], None] ^ bits[None, right]) <= radius
                i, j = np.nonzero(near)
                a.append(left[at + i])
                b.append(right[j])
        a, b = (np.concatenate(x) if x else np.zeros(0, int) for x in (a, b))
        ids, node = np.unique(rep, return_inverse=True)
        root = local_roots(len(ids), node[a], node[b])
        moved = np.flatnonzero(root != np.arange(len(ids)))
        return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})

    return compare


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, bits, component_id) for every row of ``docs`` (doc_id, text).

    ``bits`` is the fingerprint of all shingles of the whole text, lower-cased
    A-Z; ``component_id`` the smallest doc_id reachable over fingerprints with
    at most ``radius`` differing bits, the document itself included. Null and
    blank texts share fingerprint 0. Rows that repeat a doc_id are rows of one
    document. A document without an id links nothing; it gets the component of
    others with the same fingerprint, or null. Other columns are ignored.
    """
    simhash = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64"), "long")
    prints = keep(docs.select("doc_id", simhash("text").alias("bits")))
    reps = keep(prints.groupBy("bits").agg(F.min("doc_id").alias("rep")).where("rep is not null"))
    groups = reps.count() * 24 // GROUP + 1
    links = tiles(reps, radius).withColumn("g", F.expr(f"pmod(xxhash64(tile, r, c), {groups})"))
    links = links.groupBy("g").applyInPandas(lambda rows: linked(radius)(rows), "a long, b long")
    classes = reps.join(components(links).withColumnRenamed("node", "rep"), "rep", "left")
    classes = keep(classes.selectExpr("bits", "coalesce(component, rep) component_id"))
    return prints.join(classes, "bits", "left").select("doc_id", "bits", "component_id")


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate component."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.selectExpr("doc_id", "lower(lpad(hex(bits), 16, '0')) fingerprint", "component_id")
