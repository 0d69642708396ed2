"""Log files that go on under another name, told by the lines they start with.

Of a scanned file only its number of lines and two sums over their hashes are
kept. A new file continues it if its own running sums are the same at that line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runaudit.operators.ordered import BUCKET_WIDTH, running
from runaudit.operators.scan import VERSION_KEY


def _hashes() -> dict[str, Column]:
    pairs = {"a": ["line_no", "line"], "b": ["line", "line_no"]}
    return {name: F.xxhash64(*columns).cast("decimal(20,0)") for name, columns in pairs.items()}


def file_prints(lines: DataFrame) -> DataFrame:
    """Per file version: how many lines it has, and the sums of their hashes."""
    sums = [F.sum(h).cast("decimal(38,0)").alias(name) for name, h in _hashes().items()]
    return lines.groupBy(*VERSION_KEY).agg(F.count(F.lit(1)).alias("n_lines"), *sums)


def continued_files(lines: DataFrame, prints: DataFrame, bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """The file versions among ``lines`` that start with all lines of a file in
    ``prints``: its path (``continues``) and its number of lines (``seen``). If
    several fit, that with most lines counts, then the least path."""
    hashed = lines.select(*VERSION_KEY, "line_no", *[h.alias(f"hash_{name}") for name, h in _hashes().items()])
    sums = {"a": F.col("hash_a"), "b": F.col("hash_b")}
    starts = running(hashed, VERSION_KEY, [F.col("line_no")], F.floor(F.col("line_no") / bucket_width), sums=sums)
    starts = starts.select(*VERSION_KEY, "line_no", *[F.col(c).cast("decimal(38,0)").alias(c) for c in sums])
    files = prints.groupBy(F.col("n_lines").alias("line_no"), "a", "b").agg(F.min("file_path").alias("continues"))
    found = starts.join(files, ["line_no", "a", "b"]).groupBy(*VERSION_KEY)
    return found.agg(F.max_by("continues", "line_no").alias("continues"), F.max("line_no").alias("seen"))
