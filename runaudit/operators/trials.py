"""Trying out settings before they are put to use: error patterns and rule files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runaudit.operators import audit as A
from runaudit.operators import line_features as LF
from runaudit.operators import rules as R
from runaudit.operators import scan as S

#: Stricter error patterns to compare with the built-in ones.
TRIAL_PATTERNS = [
    r"\b(error|fail(ed|ure)|exception)s?\b",
    r"\bexit code\s*[:=]?\s*[1-9]\d*\b",
    r"\binsufficient privileges\b",
    r"\bhttp status 5\d\d\b",
]


def error_pattern_trial(scan_results: DataFrame, patterns: list[str]) -> DataFrame:
    """Text sessions whose status or error list would differ with ``patterns``
    in place of the built-in error patterns, with both outcomes (one aggregate)."""
    lines = LF.annotate(scan_results)
    message = F.when(LF.is_error_text(F.col("lower_text"), patterns), LF.error_message_text(F.col("text")))

    def errors(text):
        found = F.array_sort(F.collect_set(text))
        return F.when(F.size(found) > 0, found)

    sessions = lines.groupBy("logscan_id").agg(
        F.min_by("system_type", LF.line_order()).alias("system_type"),
        F.bool_or(F.col("text") != "").alias("has_content"),
        F.bool_or("success_marker").alias("success"),
        F.bool_or("failure_marker").alias("failure"),
        errors(F.col("error_text")).alias("error_message"),
        errors(message).alias("new_error_message"),
    ).where(F.col("has_content") & ~LF.json_route(F.col("system_type")))

    def status(found: str):
        code = A.run_status_code(F.col("failure"), F.col("success"), F.col(found).isNotNull())
        return A.run_status_label(code)

    both = sessions.select(
        "logscan_id", status("error_message").alias("run_status"), status("new_error_message").alias("new_run_status"),
        "error_message", "new_error_message",
    )
    return both.where("run_status <> new_run_status or not (error_message <=> new_error_message)")


def _invalid(keyword: str) -> bool:
    try:
        re.compile(keyword)
    except re.error:
        return True
    return False


def faulty_rules(scan_rules: DataFrame, log_files: DataFrame) -> DataFrame:
    """Rules that keep every line, hold a broken pattern or have nothing to do,
    with their faults in ascending order."""
    broken = sorted({k for rule in R.collect_rules(scan_rules) for k in rule.keywords if _invalid(k)})
    keys = ["system_type", "log_file_path"]
    files = S.file_manifest(scan_rules, log_files).groupBy(*keys).agg(
        F.bool_and(R.is_csv_route(F.col("system_type"), F.col("file_path"))).alias("only_csv")
    )
    words = R.rule_table(scan_rules.select(*keys, "key_words").distinct(), keep=["key_words"])
    keyword = F.col("keywords")
    faults = F.array_compact(F.array(
        F.when(F.array_contains(keyword, ""), "empty_keyword"),
        F.when(F.arrays_overlap(keyword, F.array(*map(F.lit, broken)).cast("array<string>")), "invalid_pattern"),
        F.when(F.col("only_csv").isNull(), "no_files"),
        F.when(F.col("only_csv") & F.exists(keyword, lambda k: k != ""), "unused_keywords"),
    ))
    return words.join(files, keys, "left").select(*keys, "key_words", faults.alias("faults")).where("size(faults) > 0")
