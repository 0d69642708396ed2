"""Benchmark items in documents, found by winnowing.

Of every window of SPAN words, the least hash of its groups of GROUP words is the
window's fingerprint. Neighbouring windows mostly share theirs, so a text has few,
and two texts that share SPAN words in a row always share one. Documents and items
are joined by fingerprint, and a hit is extended over the windows it stands for.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.llm.storage import keep, read_table

SPAN, GROUP = 10, 5
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Bits that tell tasks which fingerprints items may have, and how many bits a row of Spark's bitmaps holds.
BITS, BUCKET = 1 << 24, 1 << 15
FACTOR = np.uint64(0x9E3779B97F4A7C15)
PRINTS = "array<struct<print: long, span: int, start: int, windows: array<string>>>"


def words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, in lower case, digits and other characters beyond ASCII."""
    return WORD.findall((text or "").encode().lower())


def fingerprints(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint of each window of ``span`` words, and the group of words it comes from.

    Windows of fewer than SPAN words are groups themselves.
    """
    group = GROUP if span == SPAN else span
    count = len(hashes) - group + 1
    mixed = np.full(count, span, np.uint64)
    for i in range(group):
        mixed = (mixed ^ hashes[i : i + count]) * FACTOR
        mixed ^= mixed >> np.uint64(29)
    least = np.lib.stride_tricks.sliding_window_view(mixed, span - group + 1).argmin(1) + np.arange(count - span + group)
    return mixed[least], least


def marked(text: list[bytes], spans: list[int], bits: np.ndarray | None) -> Iterator[tuple[int, int, int, list[str]]]:
    """(fingerprint, span, start of its first window, all its windows) for those that ``bits`` has."""
    hashes = np.fromiter(map(crc32, text), np.uint64, len(text))
    for span in spans:
        if len(text) < span:
            continue
        prints, groups = fingerprints(hashes, span)
        first = np.flatnonzero(np.diff(groups, prepend=-1))
        last = np.append(first[1:], len(groups))
        at = prints[first] % np.uint64(BITS)
        for k in range(len(first)) if bits is None else np.flatnonzero(bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1):
            windows = (b" ".join(text[i : i + span]) for i in range(first[k], last[k]))
            yield int(prints[first[k]].view(np.int64)), span, int(first[k]), [blake2b(w, digest_size=16).hexdigest() for w in windows]


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(item string, print, span, window) of all items; one of fewer than SPAN words is a single window."""

    def scan(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list(marked(found, [min(SPAN, len(found))], None)) if (found := words(t)) else [])

    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.explode(F.pandas_udf(scan, PRINTS)("text")).alias("p"))
    return keep(rows.selectExpr("item", "p.print", "p.span", "explode(p.windows) window").distinct())


def bitmap(windows: DataFrame) -> np.ndarray:
    """BITS bits, of which those of the items' fingerprints are set."""
    at = windows.selectExpr(f"pmod(print, {BITS}) + 1 at")
    rows = at.groupBy(F.expr("bitmap_bucket_number(at)").alias("bucket")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(at))").alias("bits"))
    bits = np.zeros((BITS // BUCKET, BUCKET // 8), np.uint8)
    for row in rows.collect():  # BITS / BUCKET rows at most
        bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def merged(windows: pd.Series) -> pd.Series:
    """Windows (start, end) as ranges that do not touch each other."""

    def merge(found) -> list[tuple[int, int]]:
        start, end = np.array(sorted((w["start"], w["end"]) for w in found)).T
        end = np.maximum.accumulate(end)
        cut = np.flatnonzero(start[1:] > end[:-1]) + 1
        return list(zip(start[[0, *cut]].tolist(), end[[*(cut - 1), -1]].tolist()))

    return windows.map(merge)


def find_contamination(docs: DataFrame, benchmark: DataFrame, carry: list[str]) -> DataFrame:
    """The columns ``carry`` of ``docs`` (text) and one more, ``found`` (n_words, spans, items).

    ``spans`` are the ranges of words that ``benchmark`` (item_id, text) shares in
    windows of SPAN words, or in whole items of fewer words; ``items`` are the ids, as
    sorted strings, of the items with such windows. Null and empty texts have no words,
    and neither they nor such items share anything. Repeated rows get the same result; items
    that repeat an id are listed once, and those without an id are not listed.
    """
    items = item_windows(benchmark)
    spans = sorted(r.span for r in items.select("span").distinct().collect())  # SPAN numbers at most
    bits = docs.sparkSession.sparkContext.broadcast(bitmap(items))

    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = [(len(found), list(marked(found, spans, bits.value))) for found in map(words, texts)]
        return pd.DataFrame(rows, columns=["n_words", "prints"])

    scanned = F.pandas_udf(scan, f"n_words long, prints {PRINTS}")
    rows = docs.select(F.struct(*carry).alias("d"), scanned("text").alias("s"))
    rows = keep(rows.selectExpr("monotonically_increasing_id() line", "d", "s.n_words", "s.prints"))

    prints = rows.selectExpr("line", "inline(prints)").join(items.select("print", "span").distinct(), ["print", "span"], "left_semi")
    shared = prints.selectExpr("line", "span", "start", "posexplode(windows) (i, window)").join(items.select("window").distinct(), "window", "left_semi")
    hits = shared.groupBy("line").agg(
        F.expr("collect_list(struct(start + i as start, start + i + span as end)) windows"), F.expr("sort_array(collect_set(window)) kinds"))
    merge = F.pandas_udf(merged, "array<struct<start: int, end: int>>")
    # documents that share the same windows have the same items, however many there are
    hits = keep(hits.select("line", merge("windows").alias("spans"), "kinds", F.expr("sha2(array_join(kinds, ''), 256) same")))
    listed = hits.groupBy("same").agg(F.any_value("kinds").alias("kinds")).selectExpr("same", "explode(kinds) window")
    listed = listed.join(items.select("window", "item"), "window").groupBy("same").agg(F.expr("array_sort(collect_set(item)) items"))
    return rows.join(hits.join(listed, "same").drop("same", "kinds"), "line", "left").selectExpr(
        "d.*", "struct(n_words, coalesce(spans, array()) as spans, coalesce(items, array()) as items) found")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words, how many of them benchmark items share, and with how many items."""
    found = find_contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), ["doc_id"])
    return found.selectExpr(
        "doc_id", "found.n_words", "aggregate(found.spans, 0L, (n, s) -> n + s.end - s.start) n_hit", "cast(size(found.items) as long) n_items",
        "sha2(array_join(found.items, ','), 256) items_sha256", "size(found.spans) > 0 contaminated")
