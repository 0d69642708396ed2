"""Comparisons within tiles: groups of rows small enough to compare all of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grid(visits: DataFrame, most: int) -> DataFrame:
    """Lay out the comparisons of each tile, cut into parts of about ``most`` rows a side.

    ``visits`` has (tile long, home boolean, rep long, ...). Every row at home is
    to meet all rows of its tile. The result repeats the rows with the part
    (tile, r, c) they belong to and ``own``: in each part, the rows with ``own``
    meet those without it. Tiles without a row at home are left out.
    """
    sizes = visits.groupBy("tile").agg(
        F.expr(f"cast(ceil(count_if(home) / {most}) as int)").alias("rows"), F.expr(f"cast(ceil(count(*) / {most}) as int)").alias("cols")
    )
    return visits.join(sizes.where("rows > 0"), "tile").selectExpr(
        "*",
        """inline(concat(
            transform(sequence(0, rows - 1), r -> struct(r, cast(pmod(xxhash64(rep), cols) as int) c, false own)),
            if(home, transform(sequence(0, cols - 1), c -> struct(cast(pmod(xxhash64(rep), rows) as int) r, c, true own)), array())))""",
    ).drop("rows", "cols")


def cut_rows(rows: pd.DataFrame) -> tuple[pd.DataFrame, list[tuple[int, int]]]:
    """The rows ordered by part, and where each part starts and ends."""
    rows = rows.sort_values(["tile", "r", "c"], ignore_index=True)
    key = rows[["tile", "r", "c"]].to_numpy()
    cuts = np.flatnonzero(np.any(key[1:] != key[:-1], axis=1)) + 1
    return rows, list(zip([0, *cuts], [*cuts, len(rows)]))
