"""Near-duplicate embeddings: every pair of vectors with equal labels is compared."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.llm.components import components, local_roots
from runaudit.llm.storage import keep, read_table

COSINE = 0.93
#: Most vectors on either side of a comparison; fewer if they have more than NUMBERS numbers.
#: A label's vectors are sent out once for every so many it has: larger tiles need less disk and more memory.
TILE, NUMBERS = 1 << 17, 64
#: Labels with fewer vectors are compared several at a time, about GROUP vectors in one call.
FEW, GROUP = 1000, 4000
#: Rows and columns of one matrix product.
STEP = 2048


class Side:
    """Vectors as they came, and at length 1 in single precision."""

    def __init__(self, vectors: pd.Series):
        self.values = np.stack(vectors)
        self.unit = np.empty(self.values.shape, np.float32)
        for at in range(0, len(self.unit), STEP):
            self.unit[at : at + STEP] = self.exact(slice(at, at + STEP))

    def exact(self, rows: slice | np.ndarray) -> np.ndarray:
        v = self.values[rows].astype(np.float64)
        v /= np.abs(v).max(axis=1, keepdims=True)
        return v / np.linalg.norm(v, axis=1, keepdims=True)


def near(left: Side, right: Side, cosine: float):
    """Pairs whose cosine is high enough, as (rows of left, rows of right), a block at a time.

    If both sides are the same, each pair comes once. Single precision decides
    unless its rounding could matter; such pairs are computed again in double precision.
    """
    slack = (left.unit.shape[1] + 8) * 2.0**-23
    for x in range(0, len(left.unit), STEP):
        for y in range(x if left is right else 0, len(right.unit), STEP):
            score = left.unit[x : x + STEP] @ right.unit[y : y + STEP].T
            at = np.flatnonzero(score >= cosine - slack)
            if not len(at):
                continue
            i, j = np.divmod(at, score.shape[1])
            close = np.flatnonzero(score.ravel()[at] <= cosine + slack)
            good = np.ones(len(at), bool)
            for part in np.array_split(close, len(close) // (8 * STEP) + 1):
                good[part] = (left.exact(x + i[part]) * right.exact(y + j[part])).sum(axis=1) >= cosine
            if left is right and x == y:
                good &= i < j
            yield x + i[good], y + j[good]


def compared(cosine: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Per vector, how many others it links to here, and one vector it is connected with."""
        rep, n = rows["rep"].to_numpy(), rows["n"].to_numpy()
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged():
            return local_roots(len(rows), *map(np.concatenate, zip(*held)))[root] if held else root

        for places in rows.groupby(["tile", "low", "high"]).indices.values():
            first = rows["first"].to_numpy()[places]
            one, other = places[first], places[~first]
            left = Side(rows["v"].iloc[one]) if len(one) else None
            if rows["low"].iloc[places[0]] == rows["high"].iloc[places[0]]:
                other, right = one, left
            elif len(one) and len(other):
                right = Side(rows["v"].iloc[other])
            else:
                continue
            for i, j in near(left, right, cosine):
                i, j = one[i], other[j]
                np.add.at(links, i, n[j])
                np.add.at(links, j, n[i])
                a, b = root[i], root[j]
                if (new := a != b).any():
                    held.append((a[new], b[new]))
                    if sum(len(a) for a, _ in held) > len(rows):
                        root, held = merged(), []
        root = merged()
        found = np.flatnonzero(links)
        return pd.DataFrame({"a": rep[found], "b": rep[root[found]], "links": links[found]})

    return compare


def meetings(reps: DataFrame) -> DataFrame:
    """Lay out the comparisons: all vectors of a tile meet in parts of bounded size.

    A tile is a label with one length of vectors. Its vectors are dealt into k
    classes, and part (low, high) holds those of two classes, or of one if these
    are equal; ``first`` marks the vectors of class low. Each vector is sent k times.
    """
    reps = reps.withColumn("tile", F.expr("xxhash64(label, size(v))")).drop("label")
    sizes = reps.groupBy("tile").agg(F.count("*").alias("rows"), F.expr(f"cast(ceil(count(*) * greatest(any_value(size(v)), {NUMBERS}) / {TILE * NUMBERS}) as int)").alias("k"))
    dealt = reps.join(sizes.where("rows > 1"), "tile").withColumn("own", F.expr("cast(pmod(xxhash64(rep), k) as int)"))
    return dealt.selectExpr("*", "explode(sequence(0, k - 1)) met").selectExpr(
        "tile", "rows", "rep", "n", "v", "least(own, met) low", "greatest(own, met) high", "own <= met first")


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding, label).

    Two vectors are linked if they have the same label and length and a cosine of
    at least ``cosine``. ``n_links`` counts the other rows linked to a row, and
    ``component_id`` is the smallest vec_id reachable over links, itself included.
    Vectors that are null, empty or zero, have null or non-finite components or
    no label have no links. Rows that repeat a vec_id are rows of their own, with
    links of their own, and so are those without a vec_id. Other columns are ignored.
    """
    values = F.expr("transform(embedding, x -> cast(x as double))")
    usable = F.expr("""label is not null and size(d) > 0 and forall(d, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))
        and exists(d, x -> x <> 0)""")
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("v"), values.alias("d")).withColumn("usable", F.coalesce(usable, F.lit(False)))
    rows = rows.withColumn("k", F.expr("if(usable, struct(xxhash64(label, d) as a, xxhash64(d, label, 1) as b), null)"))
    # equal vectors are one from here on
    reps = rows.where("usable").groupBy("k.a", "k.b").agg(
        F.min("vec_id").alias("lowest"), F.count("*").alias("n"), F.any_value("label").alias("label"), F.any_value("v").alias("v"))
    reps = keep(reps.withColumn("rep", F.monotonically_increasing_id()))
    groups = reps.count() // GROUP + 1
    group = F.expr(f"if(rows > {FEW}, xxhash64(tile, low, high), pmod(tile, {groups}))")
    parts = meetings(reps.select("rep", "n", "label", "v")).withColumn("g", group).drop("rows")
    compare = compared(cosine)
    found = keep(parts.groupBy("g").applyInPandas(lambda part: compare(part), "a long, b long, links long"))
    links = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    joined = reps.select("a", "b", "rep", "lowest", "n").join(links, "rep", "left")
    joined = joined.join(components(found.select("a", "b")).withColumnRenamed("node", "rep"), "rep", "left")
    joined = keep(joined.selectExpr("a", "b", "coalesce(links, 0) + n - 1 n_links", "coalesce(component, rep) group", "lowest"))
    lowest = joined.groupBy("group").agg(F.min("lowest").alias("component"))
    joined = joined.drop("lowest").join(lowest, "group")
    rows = rows.selectExpr("vec_id", "k.a", "k.b").join(joined, ["a", "b"], "left")
    return rows.selectExpr("vec_id", "coalesce(n_links, 0L) n_links", "coalesce(component, vec_id) component_id")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's number of links and component, and whether it is the one to keep."""
    found = near_vectors(read_table(spark, sf_dir, "embeddings"))
    return found.selectExpr("vec_id", "n_links", "component_id", "vec_id <=> component_id kept")
