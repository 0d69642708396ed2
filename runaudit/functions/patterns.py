"""Regular expressions and phrase lists that decide audit values.

Every pattern is written for Java's regex engine (which Spark uses) with the
flags ``(?U)`` (Unicode classes, so ``\\w \\d \\s \\b`` follow Unicode like
Python's ``re``) and ``(?d)`` (only ``\\n`` ends a line, so ``.`` behaves as in
Python). ``UNICODE`` prefixes them; ``NOCASE`` adds case-insensitive matching.
"""

from __future__ import annotations

UNICODE = "(?Ud)"
NOCASE = "(?Udi)"


def any_of(patterns: list[str]) -> str:
    """One alternation that matches wherever any of ``patterns`` matches."""
    return "|".join(f"(?:{p})" for p in patterns)


# Time stamp written in a flat log line: yyyy-MM-dd HH:mm:ss.SSS.
LINE_TS = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}"

# A line is an error when one of these matches the lower-cased, trimmed line ...
ERROR_PATTERNS = [
    r"\b(error|fatal|fail(ed|ure)?|exception|traceback|rollback|abort|terminated)\b",
    r"\bexit code\s*[:=]?\s*\d+\b",
    r"\btask .* failed\b",
    r"\bnullpointerexception\b",
    r"\bunhandled\b",
    r"\bconnection.*(refused|timed out)\b",
    r"\bsegmentation fault\b",
]

# For each error pattern above, in the same order, plain fragments of which
# every match contains at least one: a line holding none of them cannot match
# that pattern, so its regular expression is not run.
ERROR_HINTS = [
    ["error", "fatal", "fail", "exception", "traceback", "rollback", "abort", "terminated"],
    ["exit code"],
    ["failed"],
    ["nullpointerexception"],
    ["unhandled"],
    ["refused", "timed out"],
    ["segmentation fault"],
]

# ... and none of these benign summary patterns does.
BENIGN_PATTERNS = [
    r"\bdone\..*?(pass|warn|error|skip|no-op|total)\s*=",
    r"\b(pass|success|ok)\s*\d*\b",
    r"\berror\s*=\s*0\b",
    r"\bcompleted successfully\b",
]

# Phrases (plain substrings of the lower-cased line) announcing the outcome.
SUCCESS_MARKERS = [
    "session run completed successfully",
    "session completed successfully",
    "session completed",
]
FAILURE_MARKERS = [
    "session run completed with failure",
    "session failed",
    "aborted",
    "terminated",
]

# JSON log levels: an error level contains one of these, a warning level WARN.
ERROR_LEVEL_WORDS = ["ERROR", "EXCEPTION", "FAIL"]
WARNING_LEVEL_WORD = "WARN"

# Load-summary section headers and the table name line (case-insensitive).
SOURCE_SECTION = "source load summary"
TARGET_SECTION = "target load summary"
TABLE = r"table:\s*\[(.*?)\]"

# Bracketed counts on an output-rows line (case-sensitive, on the original line).
COUNT = r"\[(\d+)]"

# Terminal colour sequence: ESC [ parameters intermediates final byte.
ANSI = "\u001b\\[[0-?]*[ -/]*[@-~]"

# Warning message patterns, tried in this order (case-insensitive).
WARNING_PATTERNS = [
    r"<warning>\s*:\s*(.*)",
    r"\[warning\]:\s*(.*)",
    r"warning\s*[:\-]?\s*(.*)",
]

# Prefixes removed from an error line: a leading date (the clock time stays),
# then a "level [thread] logger -" prefix.
DATE_PREFIX = r"^\[?\d{4}-\d{2}-\d{2}.*?]?\s*"
LOGGER_PREFIX = r"^\s*\w+\s+\[[^\]]+]\s+[^\s]+(?:\s+-)?"

# Identity captures, on the lower-cased line.
RUN_ID = r"run id\s*:\s*(\d+)"
TASK = r"task name\s*[:,]\s*(.*)"
INGEST_JOB = r"starting ingestion job\s*[:,]\s*(.*)"
USER = r"(?:user:|started by:)\s*(.*)"

# Lineage captures, on the lower-cased line.
SRC_DEF = r"importing source definition:\s*([^\s.]+)"
TGT_DEF = r"importing target definition:\s*([^\s.]+)"
SRC = r"source:\s*(.*)"
TGT = r"target:\s*(.*)"

# Name suffix cut off to get a base name (searched on the upper-cased name).
OPTION_SUFFIX = "_OPT_"

# Time stamp forms tried, in order, by the multi-format reader.
ISO_MILLIS = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}"
DAY_MONTH_NAME = r"(\d{2})-([A-Za-z]{3})-(\d{4}) (\d{2}:\d{2}:\d{2}\.\d{3})"
ISO_T_MILLIS = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z?"

# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Log file name endings the scan lists (case-sensitive).
LOG_EXTENSIONS = [".log", ".txt", ".csv", ".json", ".xml"]

# System types whose files are read as CSV records, and whose sessions are
# audited as JSON records (both compared upper-cased).
CSV_SYSTEM_TYPES = ["CDGC", "EXCEL"]
JSON_SYSTEM_TYPES = ["CDGC", "EXCEL", "CSV"]

# Flat log banner lines start with this (after lower-casing, before trimming).
BANNER = "===="

# Characters Python's str.strip() removes: Unicode white space.
WHITESPACE = (
    "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

BYTE_ORDER_MARK = "\ufeff"

# Placeholder identity values turned into NULL.
NULL_SENTINELS = ["", "NA"]
