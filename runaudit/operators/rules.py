"""Scan rules: which folders to scan and which keywords keep a flat line.

Rules are configuration (a handful of rows per system type), so they are
collected once and compiled into literal column predicates: each keyword
becomes a ``contains`` test and, where it carries regex syntax, an ``rlike``
with a constant pattern. Constant predicates stay inside generated code; a
keyword column joined onto every line would not. Rules with many hundreds of
keywords are looked up in an index instead.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.functions import patterns as P
from runaudit.functions import text as X
from runaudit.operators.keyword_index import containing

#: Most keywords that are tested one by one.
LITERALS = 300
#: What tells apart the lines that rules scan.
LINE_KEY = ["system_type", "log_file_path", "file_path", "modified_at", "line_no"]
REGEX_SYNTAX = set(".^$*+?{}[]\\|()")


def rule_table(scan_rules: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Rules with keywords split on every comma, trimmed and lower-cased
    (order, repeats and empty pieces kept), and the columns to ``keep``."""
    pieces = F.split(F.col("key_words"), ",", -1)
    return scan_rules.select(
        "system_type",
        "log_file_path",
        *(keep or []),
        F.transform(pieces, lambda k: F.lower(X.strip(k))).alias("keywords"),
    )


@dataclass(frozen=True)
class Rule:
    system_type: str
    log_file_path: str
    keywords: tuple[str, ...]


def collect_rules(rules: DataFrame) -> list[Rule]:
    """The (small) rule table on the driver, in a stable order."""
    rows = rule_table(rules).collect()
    out = [Rule(r["system_type"], r["log_file_path"], tuple(r["keywords"] or [])) for r in rows]
    return sorted(out, key=lambda r: (r.system_type or "", r.log_file_path or ""))


def java_pattern(keyword: str, spark: SparkSession | None = None) -> str | None:
    """The keyword as a Java pattern with Python's meaning, or None when it is
    not a valid regular expression in either dialect (it then matches only as
    a substring). With a session, the pattern is tried once on Spark."""
    try:
        re.compile(keyword)
    except re.error:
        return None
    pattern = re.sub(r"\(\?P<", "(?<", keyword)
    pattern = re.sub(r"\(\?P=(\w+)\)", r"\\k<\1>", pattern)
    pattern = X.rx(pattern)
    if spark is None:
        return pattern

    def check() -> str | None:
        try:
            spark.range(1).select(F.lit("").rlike(pattern)).collect()
        except Exception:
            return None
        return pattern

    return X.cached("pattern:" + pattern, check)


def keyword_hit(line: Column, keyword: str, use_regex: bool, spark: SparkSession | None = None) -> Column:
    """A single keyword kept the line: substring, or regex when enabled."""
    hit = line.contains(keyword)
    if use_regex and REGEX_SYNTAX & set(keyword):
        pattern = java_pattern(keyword, spark)
        if pattern is not None:
            hit = hit | line.rlike(pattern)
    return hit


def keywords_hit(line: Column, keywords: tuple[str, ...], use_regex: bool, spark: SparkSession | None = None) -> Column:
    out = F.lit(False)
    for kw in dict.fromkeys(keywords):
        out = out | keyword_hit(line, kw, use_regex, spark)
    return out


def rule_predicate(rules: list[Rule], line: Column, use_regex: bool, spark: SparkSession | None = None) -> Column:
    """For each row, whether its own rule (by system type and folder) keeps
    ``line``; rules that share both count together; rows of no rule are not kept."""
    keywords: dict[tuple, tuple] = {}
    for rule in rules:
        key = (rule.system_type, rule.log_file_path)
        keywords[key] = keywords.get(key, ()) + rule.keywords
    expr = None
    for (system_type, folder), words in keywords.items():
        cond = F.col("system_type").eqNullSafe(F.lit(system_type)) & (F.col("log_file_path") == F.lit(folder))
        pred = keywords_hit(line, words, use_regex, spark)
        expr = F.when(cond, pred) if expr is None else expr.when(cond, pred)
    return F.lit(False) if expr is None else expr.otherwise(F.lit(False))


def matching_lines(
    lines: DataFrame, rules: list[Rule], use_regex: bool, spark: SparkSession | None = None, literals: int = LITERALS
) -> DataFrame:
    """The normalized ``lines`` of file versions that their own rule keeps.

    Up to ``literals`` keywords are tested one by one; of more, all but patterns and
    empty ones are looked up in an index. The result is the same."""
    line = F.col("line")
    if sum(len(set(rule.keywords)) for rule in rules) <= literals:
        return lines.where(rule_predicate(rules, line, use_regex, spark))

    def indexed(rule: Rule, keyword: str) -> bool:
        return rule.system_type is not None and keyword != "" and not (use_regex and REGEX_SYNTAX & set(keyword))

    rest = [replace(rule, keywords=tuple(k for k in rule.keywords if not indexed(rule, k))) for rule in rules]
    terms = [(*key, k) for rule in rules for key in [(rule.system_type, rule.log_file_path)] for k in rule.keywords if indexed(rule, k)]
    terms = lines.sparkSession.createDataFrame(terms, "system_type string, log_file_path string, term string")
    found = containing(lines.select(*LINE_KEY, "line"), terms, ["system_type", "log_file_path"]).select(*LINE_KEY).distinct()
    marked = lines.join(found.withColumn("found", F.lit(True)), LINE_KEY, "left")
    return marked.where(F.col("found").isNotNull() | rule_predicate(rest, line, use_regex, spark)).drop("found")


def is_csv_route(system_type: Column, file_path: Column) -> Column:
    """CSV records when the type is CDGC or EXCEL (any case) or the path ends
    with .csv (any case); flat text otherwise."""
    by_type = F.coalesce(F.upper(system_type).isin(*P.CSV_SYSTEM_TYPES), F.lit(False))
    return by_type | F.lower(file_path).endswith(".csv")
