"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.llm.storage import keep


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links (a, b) connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """``links`` (a long, b long) -> (node, component): the smallest node reachable.

    Alternates two steps until every node points at its component's smallest
    node: larger neighbours are linked to the smallest neighbour, then smaller
    ones are. Both only take minima per node, which Spark combines before the
    shuffle, and each round is written to the shared folder. Rows with a null
    end and links of a node to itself are ignored; nodes without links have no row.
    """
    edges = keep(links.where("a <> b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct())
    before = None
    while True:
        state = edges.select(F.count("*"), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
        if state == before or state[0] == 0:
            return edges.selectExpr("a node", "b component").union(edges.selectExpr("b node", "b component").distinct())
        before = state
        both = edges.union(edges.selectExpr("b a", "a b"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.join(low, "a").where("b > a").selectExpr("b a", "m b").distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(low, "a").selectExpr("explode(array(struct(a x, m y), struct(b x, m y))) e").select("e.*")
        edges = keep(smaller.where("x <> y").selectExpr("x a", "y b").distinct())
