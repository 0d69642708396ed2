"""Column expressions for log text: trimming, captures, time stamps and JSON.

All of them are built from Spark's own functions so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runaudit.functions import patterns as P


def strip(col: Column) -> Column:
    """Remove Unicode white space at both ends (Python's ``str.strip``)."""
    return F.btrim(col, F.lit(P.WHITESPACE))


def rx(pattern: str, nocase: bool = False) -> str:
    """Prefix a pattern with the flags that give it Python's meaning."""
    return (P.NOCASE if nocase else P.UNICODE) + pattern


def matches(col: Column, pattern: str, nocase: bool = False) -> Column:
    """True where ``pattern`` is found anywhere in ``col``."""
    return col.rlike(rx(pattern, nocase))


def capture(col: Column, pattern: str, group: int = 1, nocase: bool = False) -> Column:
    """Group ``group`` of the first match of ``pattern``; NULL without a match.

    An empty capture gives the empty string, unlike ``regexp_extract`` alone,
    which cannot tell "no match" from "empty match".
    """
    p = rx(pattern, nocase)
    return F.when(col.rlike(p), F.regexp_extract(col, p, group))


def contains_any(col: Column, phrases: list[str]) -> Column:
    """True where any of the plain ``phrases`` occurs in ``col``."""
    out = F.lit(False)
    for phrase in phrases:
        out = out | col.contains(phrase)
    return out


def audit_text(matching_line: Column) -> Column:
    """The line as the audit reads it: NULL as empty, white space trimmed."""
    return strip(F.coalesce(matching_line, F.lit("")))


def line_timestamp(line: Column) -> Column:
    """First ``yyyy-MM-dd HH:mm:ss.SSS`` in the line, zone-less; NULL if none
    or if that first one is not a real date and time."""
    found = F.regexp_extract(line, rx("(" + P.LINE_TS + ")"), 1)
    return F.when(found != "", found.try_cast("timestamp_ntz"))


def iso_timestamp(text: Column) -> Column:
    """Read ISO-like date/time text as a zone-less time, dropping any zone."""
    return text.try_cast("timestamp_ntz")


def json_record_timestamp(value: Column) -> Column:
    """First 23 characters read as ``yyyy-MM-ddTHH:mm:ss.SSS`` (fraction
    required); the rest, such as a trailing ``Z``, is ignored."""
    head = F.substring(value, 1, 23)
    shape = rx(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}$")
    return F.when(head.rlike(shape), F.regexp_replace(head, "T", " ").try_cast("timestamp_ntz"))


def month_number(abbrev: Column) -> Column:
    """Month number (1-12) of an English month abbreviation in any case."""
    pairs = []
    for i, name in enumerate(P.MONTHS, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), F.lower(abbrev))


def multi_format_timestamp(line: Column, fallback: Column) -> Column:
    """Event time from a line written in one of several formats, else ``fallback``.

    Tried in order, each on the first substring matching its pattern:
    ``yyyy-MM-dd HH:mm:ss.SSS``; ``dd-MMM-yyyy HH:mm:ss.SSS`` with an English
    month abbreviation in any case; ``yyyy-MM-ddTHH:mm:ss.SSS`` followed by Z.
    """
    first = F.regexp_extract(line, rx("(" + P.ISO_MILLIS + ")"), 1)
    ts1 = F.when(first != "", first.try_cast("timestamp_ntz"))

    dm = rx(P.DAY_MONTH_NAME)
    month = month_number(F.regexp_extract(line, dm, 2))
    second_text = F.format_string(
        "%s-%02d-%s %s",
        F.regexp_extract(line, dm, 3),
        month,
        F.regexp_extract(line, dm, 1),
        F.regexp_extract(line, dm, 4),
    )
    ts2 = F.when(line.rlike(dm) & month.isNotNull(), second_text.try_cast("timestamp_ntz"))

    third = F.regexp_extract(line, rx("(" + P.ISO_T_MILLIS + ")"), 1)
    ts3 = F.when(third.endswith("Z"), F.regexp_replace(F.regexp_replace(third, "Z$", ""), "T", " ").try_cast("timestamp_ntz"))
    return F.coalesce(ts1, ts2, ts3, fallback)


def base_name(name: Column) -> Column:
    """Base name of a source or target: spaces and dots trimmed at both ends,
    cut before the first ``_OPT_`` (found upper-cased), lower-cased."""
    upper = F.upper(F.btrim(name, F.lit(" .")))
    return F.lower(F.substring_index(upper, P.OPTION_SUFFIX, 1))


def duration_text(start: Column, end: Column) -> Column:
    """End minus start in whole seconds as ``H:MM:SS``, with ``1 day, `` or
    ``N days, `` in front for a day or more; NULL when either is NULL."""
    s = F.timestamp_diff("SECOND", start, end)
    days = F.floor(s / 86400)
    rest = s - days * 86400
    clock = F.format_string("%d:%02d:%02d", F.floor(rest / 3600), F.floor((rest % 3600) / 60), rest % 60)
    prefix = F.when(days == 1, F.lit("1 day, ")).when(days > 1, F.format_string("%d days, ", days)).otherwise(F.lit(""))
    return F.when(s.isNotNull(), F.concat(prefix, clock))


def duration_seconds(start: Column, end: Column) -> Column:
    """End minus start in whole seconds, fractions dropped."""
    return F.timestamp_diff("SECOND", start, end)


def hour_of(ts: Column) -> Column:
    """A zone-less time cut down to its hour, whatever the session time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def null_sentinel(col: Column) -> Column:
    """NULL for the placeholder values ``""`` and ``NA``, else the value."""
    return F.when(~col.isin(*P.NULL_SENTINELS), col)


def json_string(col: Column) -> Column:
    """The value written as one JSON string literal, quotes included."""
    text = F.to_json(F.array(col))
    return F.substring(text, F.lit(2), F.length(text) - 2)



_COLUMN_CACHE: dict = {}


def cached(key: str, build):
    """Column expressions built once per Spark context and reused.

    Building a few hundred expressions costs thousands of calls into the JVM;
    the expressions are unresolved, so the same objects can serve every
    DataFrame of the context."""
    from pyspark.sql import SparkSession

    session = SparkSession.getActiveSession()
    ctx = session.sparkContext if session is not None else None
    entry = _COLUMN_CACHE.get(key)
    if entry is None or entry[0] is not ctx:
        entry = (ctx, build())
        _COLUMN_CACHE[key] = entry
    return entry[1]
