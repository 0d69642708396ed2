"""Running values along an ordered sequence, split so a long sequence is not
one task.

Carrying a value forward (the latest non-NULL so far) or summing along an order
is a window over the whole sequence. A single very long sequence (one huge log
file or session) would then be sorted and scanned by one task. Here each
sequence is cut into buckets of consecutive positions: a window runs inside
each bucket, a small per-bucket summary is carried across buckets, and the two
are combined. Work per task is bounded by the bucket width, whatever the
length of the sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 1 << 18


def running(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    carry: dict[str, Column] | None = None,
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Add inclusive running values per sequence ``keys`` in ``order``.

    ``bucket`` must not decrease along ``order`` (for example a position
    divided by a width). For each name in ``carry`` the new column holds the
    value of the latest row at or before this one where the expression is not
    NULL; for each name in ``sums`` the running sum up to and including this
    row (NULL counts as 0).
    """
    carry = carry or {}
    sums = sums or {}
    b = "__bucket"
    order_key = F.struct(*order)
    inside = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Without this, rows that are already together by ``keys`` stay so, and a whole sequence is one task's.
    base = df.select("*", bucket.alias(b), order_key.alias("__order")).repartition(*keys, b)
    local = base.select(
        "*",
        *[F.last(expr, ignorenulls=True).over(inside).alias(f"__lc_{name}") for name, expr in carry.items()],
        *[F.sum(F.coalesce(expr, F.lit(0))).over(inside).alias(f"__ls_{name}") for name, expr in sums.items()],
    )

    # The bucket summaries come from the windowed rows themselves, which are
    # already partitioned by (keys, bucket): no second shuffle of the input.
    summary = local.groupBy(*keys, b).agg(
        *[F.max_by(F.col(f"__lc_{n}"), F.when(F.col(f"__lc_{n}").isNotNull(), F.col("__order"))).alias(f"__bc_{n}")
          for n in carry],
        *[F.max_by(F.col(f"__ls_{n}"), F.col("__order")).alias(f"__bs_{n}") for n in sums],
    )
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    previous = summary.select(
        *keys, b,
        *[F.last(f"__bc_{n}", ignorenulls=True).over(before).alias(f"__pc_{n}") for n in carry],
        *[F.coalesce(F.sum(f"__bs_{n}").over(before), F.lit(0)).alias(f"__ps_{n}") for n in sums],
    )
    joined = local.join(previous, keys + [b], "left")
    return joined.select(
        *df.columns,
        *[F.coalesce(F.col(f"__lc_{n}"), F.col(f"__pc_{n}")).alias(n) for n in carry],
        *[(F.col(f"__ls_{n}") + F.coalesce(F.col(f"__ps_{n}"), F.lit(0))).alias(n) for n in sums],
    )


def preceding(
    df: DataFrame, keys: list[str], order: list[Column], bucket: Column, value: Column, rows: int,
    width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Add ``preceding``: ``value`` of the up to ``rows`` rows before each in
    ``order``, oldest first. A long sequence is cut into blocks of ``width``
    rows, each of which also gets the last rows of the one before."""
    placed = running(df, keys, order, bucket, sums={"__place": F.lit(1)}).withColumn("__value", value)
    block = F.floor((F.col("__place") - 1) / width)
    own = placed.select("*", block.alias("__block"), F.lit(True).alias("__own"))
    handed_on = placed.where((F.col("__place") - 1) % width >= width - rows).select(
        "*", (block + 1).alias("__block"), F.lit(False).alias("__own")
    )
    before = Window.partitionBy(*keys, "__block").orderBy("__place").rowsBetween(-rows, -1)
    seen = own.unionByName(handed_on).withColumn("preceding", F.collect_list("__value").over(before))
    return seen.where("__own").select(*df.columns, "preceding")
