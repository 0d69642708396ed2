"""Log folders on a file system as ``log_files`` and ``log_lines`` rows.

Listing uses the ``binaryFile`` source with only path, modification time and
length selected, so no file content is read. Lines come from the ``text``
source (UTF-8, invalid bytes replaced, lines ending at LF, CRLF or CR) and are
numbered without a shuffle: each input split knows its byte offset in its
file, lines keep their order inside a split, and a small per-split count
table gives each split its first line number.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from runaudit.functions import patterns as P

FILES_SCHEMA = "file_path string, modified_at timestamp, size_bytes bigint"
LINES_SCHEMA = "file_path string, modified_at timestamp, line_no bigint, line string"


def _pattern(folder: str) -> str:
    """Glob for the files directly inside ``folder`` with a log extension."""
    endings = ",".join(ext.lstrip(".") for ext in P.LOG_EXTENSIONS)
    return f"{folder.rstrip('/')}/*.{{{endings}}}"


def _literal(folder: str) -> str:
    """A folder's name with the signs that patterns use taken literally."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", folder)


def _load(reader: DataFrameReader, patterns: list[str]) -> DataFrame | None:
    """What ``reader`` finds under all patterns at once; None if one of them matches no file."""
    try:
        return reader.load(patterns) if patterns else None
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return None


def _matching(spark: SparkSession, patterns: list[str]) -> list[str]:
    """The patterns that match a file, looked for by halves, as every lookup lists files."""
    if _load(spark.read.format("binaryFile"), patterns) is not None:
        return patterns
    half = len(patterns) // 2
    return _matching(spark, patterns[:half]) + _matching(spark, patterns[half:]) if half else []


def _local_path(uri: Column) -> Column:
    """Spark reports ``file:/x`` for local files; listings use ``/x``."""
    return F.regexp_replace(uri, "^file:(?=/)", "")


def list_log_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Files directly inside each folder whose name ends in a log extension
    (case-sensitive), as ``log_files`` rows; a missing folder lists nothing."""
    frames = []
    for folder in folders:
        try:
            found = (
                spark.read.format("binaryFile")
                .option("ignoreMissingFiles", "true")
                .load(_pattern(folder))
                .select(
                    _local_path(F.col("path")).alias("file_path"),
                    F.col("modificationTime").alias("modified_at"),
                    F.col("length").alias("size_bytes"),
                )
            )
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            continue
        frames.append(found)
    if not frames:
        return spark.createDataFrame([], FILES_SCHEMA)
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out.dropDuplicates(["file_path", "modified_at"])


def read_lines(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Numbered lines of the listed files as ``log_lines`` rows (one version
    per path: the file as it is now). Files gone since listing are skipped.
    The files' folders are listed anew, so only these few names pass through the
    driver, and file names may hold any signs."""
    folders = files.select(F.regexp_extract("file_path", "^(.*)/[^/]*$", 1).alias("folder")).distinct().collect()
    patterns = [_pattern(_literal(r["folder"])) for r in folders]
    reader = spark.read.format("text").option("ignoreMissingFiles", "true")
    found = _load(reader, patterns)
    if found is None:  # some pattern matches nothing
        found = _load(reader, _matching(spark, patterns))
    if found is None:
        return spark.createDataFrame([], LINES_SCHEMA)
    raw = found.select(
        F.col("value").alias("line"),
        # this path comes with percent signs for spaces, brackets and the like
        _local_path(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    blocks = raw.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("n")
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file_path", "block_start", "first_row_id",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before"),
    )
    numbered = raw.join(blocks, ["file_path", "block_start"])
    return numbered.join(files.select("file_path").distinct(), "file_path", "left_semi").select(
        "file_path", "modified_at",
        (F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1).alias("line_no"),
        "line",
    )


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Scan rules from a JSON file: an array of objects with the texts
    ``SYSTEM_TYPE``, ``KEY_WORDS`` (comma-separated) and ``LOG_FILE_PATH``."""
    schema = "SYSTEM_TYPE string, KEY_WORDS string, LOG_FILE_PATH string"
    rules = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    return rules.select(*(F.col(c).alias(c.lower()) for c in rules.columns))


def field_mappings(spark: SparkSession, path: str | None = None) -> dict[str, list[str]]:
    """Per field of a JSON log record, the keys that may hold it, from a JSON
    file of that form; without a path, from ``record_fields.json`` beside this module."""
    if path is None:
        return json.loads(Path(__file__).with_name("record_fields.json").read_text())
    return json.loads(spark.read.text(path, wholetext=True).first()["value"])
