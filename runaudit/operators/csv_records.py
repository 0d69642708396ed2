"""CSV log files as records under each file's own header.

Files arrive as numbered lines. Line 1 is the header; the rest is CSV with
double-quoted cells that may hold commas, doubled quotes and line breaks, so
one record can span several lines. Whether a line continues the previous
record depends only on whether the previous line ended inside an open quote.

Each line is a map of that one bit: from "at a record start" and from "inside
a quote" to "ends inside a quote". Such a map is a constant, the identity or
a negation, so the state after any prefix of lines is given by the last
constant line in it and the number of negating lines since. That is computed
in buckets of consecutive lines (so a huge CSV file is not one task) and the
buckets are chained per file. Lines are then grouped per record (a record is
a few lines) and cells are split with regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runaudit.functions import text as X
from runaudit.operators.ordered import BUCKET_WIDTH

# One CSV field: closed quoted field (and any text after its closing quote),
# an unclosed quoted field running to the end, an unquoted field, or nothing.
_QUOTED = r'"(?:[^"]|"")*+"[^,]*'
_OPEN = r'"(?:[^"]|"")*+\z'
_PLAIN = r'[^,"][^,]*'
# Consecutive fields, each with the separator after it (a comma, or nothing
# at the end of the text).
FIELD = rf"(?s)\G({_QUOTED}|{_OPEN}|{_PLAIN}|)(,|\z)"
# A line (read from a record start) that ends inside an open quoted field.
ENDS_OPEN = rf"(?s)^(?:(?:{_QUOTED}|{_PLAIN}|),)*+{_OPEN}"
# Parts of a quoted token: the quoted content and the text after the quote.
_TOKEN = r'(?s)^"((?:[^"]|"")*+)"?(.*)$'


def split_cells(record: Column) -> Column:
    """Cells of one record's text: quotes removed, doubled quotes read as one,
    nothing trimmed; a blank record has no cells."""
    tokens = F.regexp_extract_all(record, F.lit(FIELD), 1)
    separators = F.regexp_extract_all(record, F.lit(FIELD), 2)
    fields = F.slice(tokens, 1, F.array_position(separators, F.lit("")).cast("int"))

    def unquote(tok: Column) -> Column:
        inner = F.replace(F.regexp_extract(tok, _TOKEN, 1), F.lit('""'), F.lit('"'))
        return F.when(tok.startswith('"'), F.concat(inner, F.regexp_extract(tok, _TOKEN, 2))).otherwise(tok)

    return F.when(record == "", F.array().cast("array<string>")).otherwise(F.transform(fields, unquote))


def _odd(n: Column) -> Column:
    return (n % 2) == 1


def csv_records(lines: DataFrame, keys: list[str], bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Records of CSV files given as numbered lines.

    ``lines`` has the file key columns ``keys`` plus ``line_no`` and ``line``.
    The file text is its lines joined by line feeds, so a blank last line
    ends the text rather than forming a record. Returns one row per record
    after the header: the keys, ``record_number`` (1-based, blank records
    included), ``header`` and ``cells``.

    One ordered pass per bucket of ``bucket_width`` lines computes, for both
    possible states at the bucket's start, each line's end state and the
    running count of records ended. A per-file pass over the (few) bucket
    summaries then fixes each bucket's true starting state.
    """
    body = F.col("line_no") >= 2
    from_start = F.col("line").rlike(ENDS_OPEN)
    from_quote = F.concat(F.lit('"'), F.col("line")).rlike(ENDS_OPEN)
    df = lines.select(
        *keys, "line_no", "line",
        F.floor(F.col("line_no") / bucket_width).alias("bucket"),
        (body & (from_start == from_quote)).alias("is_const"),
        from_start.alias("const_value"),
        (body & from_start & ~from_quote).cast("int").alias("is_neg"),
    )
    w = Window.partitionBy(*keys, "bucket").orderBy("line_no")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("negs", F.sum("is_neg").over(upto))
    df = df.withColumn(
        "last_const",
        F.last(F.when(F.col("is_const"), F.struct(F.col("const_value").alias("v"), F.col("negs").alias("n"))), True).over(upto),
    )
    after_const = F.col("last_const.v") != _odd(F.col("negs") - F.col("last_const.n"))
    # State after each line (True: inside an open quote) if the bucket began
    # at a record start (0) or inside a quote (1).
    df = df.withColumn("out0", F.coalesce(after_const, _odd(F.col("negs"))))
    df = df.withColumn("out1", F.coalesce(after_const, ~_odd(F.col("negs"))))
    df = df.select(
        "*",
        F.sum((body & ~F.col("out0")).cast("int")).over(upto).alias("ends0"),
        F.sum((body & ~F.col("out1")).cast("int")).over(upto).alias("ends1"),
    )

    per_bucket = df.groupBy(*keys, "bucket").agg(
        F.max_by("out0", "line_no").alias("end0"),
        F.max_by("out1", "line_no").alias("end1"),
        F.max("ends0").alias("e0"),
        F.max("ends1").alias("e1"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header_line"),
        F.max("line_no").alias("bucket_last_line"),
    )
    wb = Window.partitionBy(*keys).orderBy("bucket")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    is_neg_b = (F.col("end0") & ~F.col("end1")).cast("int")
    is_const_b = F.col("end0") == F.col("end1")
    pb = per_bucket.withColumn("negs_b", F.sum(is_neg_b).over(wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pb = pb.withColumn(
        "last_const_b",
        F.last(F.when(is_const_b, F.struct(F.col("end0").alias("v"), F.col("negs_b").alias("n"))), True).over(before),
    )
    negs_before = F.col("negs_b") - is_neg_b
    start_state = F.coalesce(
        F.col("last_const_b.v") != _odd(negs_before - F.col("last_const_b.n")), _odd(negs_before)
    )
    pb = pb.withColumn("s_in", start_state)
    pb = pb.select(
        *keys, "bucket", "s_in",
        F.coalesce(F.sum(F.when(F.col("s_in"), F.col("e1")).otherwise(F.col("e0"))).over(before), F.lit(0)).alias("ends_before"),
        F.max("header_line").over(whole).alias("header_line"),
        F.max("bucket_last_line").over(whole).alias("last_line_no"),
    )

    lined = df.join(pb, keys + ["bucket"])
    s_in = F.col("s_in")
    end = body & ~F.when(s_in, F.col("out1")).otherwise(F.col("out0"))
    ended = F.col("ends_before") + F.when(s_in, F.col("ends1")).otherwise(F.col("ends0"))
    lined = lined.where(body).select(
        *keys, "line_no", "line", "header_line", "last_line_no",
        (ended - end.cast("int") + 1).cast("bigint").alias("record_number"),
    )
    records = lined.groupBy(*keys, "record_number").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"),
        F.first("header_line").alias("header_line"),
        F.max("line_no").alias("end_line"),
        F.first("last_line_no").alias("last_line_no"),
    )
    text = F.array_join(F.transform(F.col("parts"), lambda p: p["line"]), "\n")
    trailing_blank = (text == "") & (F.col("end_line") == F.col("last_line_no"))
    return records.where(~trailing_blank).select(
        *keys, "record_number",
        split_cells(F.col("header_line")).alias("header"),
        split_cells(text).alias("cells"),
    )


def is_well_formed(header: Column, cells: Column) -> Column:
    """Kept record: at least one cell and exactly as many as header names."""
    return (F.size(cells) > 0) & (F.size(cells) == F.size(header))


def drop_reason(header: Column, cells: Column) -> Column:
    """Why a record is dropped: ``blank`` (no cells), ``width``, or NULL."""
    return F.when(F.size(cells) == 0, F.lit("blank")).when(F.size(cells) != F.size(header), F.lit("width"))


def record_json(header: Column, cells: Column) -> Column:
    """JSON object text of a record: header names in first-seen order, each
    once, with the value of its last cell; ``", "`` and ``": "`` spacing."""
    names = F.array_distinct(header)
    n = F.size(header)

    def value_of(name: Column) -> Column:
        last_pos = n - F.array_position(F.reverse(header), name) + 1
        return F.coalesce(F.try_element_at(cells, last_pos.cast("int")), F.lit(""))

    pairs = F.transform(names, lambda k: F.concat(X.json_string(k), F.lit(": "), X.json_string(value_of(k))))
    return F.concat(F.lit("{"), F.array_join(pairs, ", "), F.lit("}"))


def record_timestamp(cells: Column) -> Column:
    """Time of a record: its first cell whose trimmed text starts with a
    yyyy-MM-dd date, read as a zone-less time (any zone dropped)."""
    dated = F.filter(cells, lambda c: X.strip(c).rlike(X.rx(r"^\d{4}-\d{2}-\d{2}")))
    return X.iso_timestamp(X.strip(F.try_element_at(dated, F.lit(1))))
