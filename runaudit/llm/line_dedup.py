"""Lines that many documents share, dropped by an index that grows and shrinks with the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructType

from runaudit.llm import cuckoo
from runaudit.llm.storage import keep, read_table

BLANKS = " \t\n\v\f\r"
#: Shorter lines are never dropped.
MIN_CHARS = 20
#: A line is repeated once this many documents hold it.
MIN_DOCS = 3
#: Keys that one filter shard is planned for.
SHARD_KEYS = 40_000
COUNTS = "key binary, docs long, last long"
FILTERS = "shard int, tables array<binary>"


def line_key(line: str) -> bytes | None:
    """128 bits for a line without outer blanks and A-Z case; None if it is short."""
    line = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= MIN_CHARS else None


@F.pandas_udf(ArrayType(BinaryType()))
def line_keys(texts: pd.Series) -> pd.Series:
    """The distinct keys of each text's lines."""
    return texts.map(lambda t: list({k: None for x in (t or "").split("\n") if (k := line_key(x))}))


@F.pandas_udf(StructType().add("text", StringType()).add("n_lines", LongType()).add("n_dropped", LongType()))
def without_lines(rows: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Each text without the lines that have one of the given keys."""
    for texts, drops in rows:
        out = []
        for text, drop in zip(texts, drops):
            lines = (text or "").split("\n")
            drop = set(drop) if drop is not None else ()
            left = [x for x in lines if line_key(x) not in drop] if drop else lines
            out.append(("\n".join(left), len(lines), len(lines) - len(left)))
        yield pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])


@dataclass(frozen=True)
class LineIndex:
    """What is known of the lines of a corpus.

    ``lines`` has each document's keys, ``counts`` the exact number of documents
    and the largest doc_id for each key, and ``filters`` the keys of ``counts``
    as cuckoo tables, by shard. Keys that the filters don't know skip the join
    with ``counts`` when documents are added.
    """

    lines: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int

    def sharded(self, keys: DataFrame):
        return keys.withColumn("shard", F.expr(f"cast(pmod(xxhash64(key), {self.shards}) as int)")).groupBy("shard")


def probe(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    tables = stored_tables(filters)
    return keys.drop(columns="shard").assign(known=cuckoo.holds(tables, list(keys["key"])) if len(keys) else False)


def stored_tables(filters: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(t, np.uint16).reshape(-1, 4) for row in filters["tables"] for t in row]


def updated(change):
    def update(shard: tuple, keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        tables = stored_tables(filters)
        tables = change(tables, list(keys["key"])) if len(keys) else tables
        return pd.DataFrame({"shard": [shard[0]], "tables": [[t.tobytes() for t in tables]]})

    return update


def key_counts(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("doc_id", "explode(keys) key").groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last"))


def extracted(docs: DataFrame) -> DataFrame:
    """(doc_id, keys) of every document, written once."""
    return keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), line_keys("text").alias("keys")))


def new_index(spark: SparkSession, expected_keys: int) -> LineIndex:
    """An empty index with enough filter shards for ``expected_keys`` distinct lines."""
    none = [spark.createDataFrame([], s) for s in ("doc_id long, keys array<binary>", COUNTS, FILTERS)]
    return LineIndex(*none, expected_keys // SHARD_KEYS + 1)


def add_lines(index: LineIndex, lines: DataFrame) -> LineIndex:
    """The index with more documents, given as ``extracted`` returns them."""
    batch = index.sharded(key_counts(lines)).cogroup(index.filters.groupBy("shard"))
    batch = keep(batch.applyInPandas(probe, f"{COUNTS}, known boolean"))
    stored = index.counts.withColumn("stored", F.lit(True))
    merged = stored.union(batch.where("known").select("key", "docs", "last", F.lit(False)))
    merged = merged.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"), F.bool_or("stored").alias("stored"))
    merged = keep(merged.union(batch.where("not known")))
    new = index.sharded(merged.where("not stored").select("key")).cogroup(index.filters.groupBy("shard"))
    filters = keep(new.applyInPandas(updated(cuckoo.add), FILTERS))
    return LineIndex(index.lines.union(lines), merged.drop("stored"), filters, index.shards)


def remove_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """The index as if the documents in ``ids`` (doc_id) had never been added."""
    ids = ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    left = keep(index.lines.join(ids, "doc_id", "left_anti"))
    gone = key_counts(index.lines.join(ids, "doc_id", "left_semi")).selectExpr("key", "docs gone")
    gone = keep(gone)
    # the largest doc_id must be looked up anew for the keys of the documents that go
    last = left.selectExpr("doc_id", "explode(keys) key").join(gone, "key", "left_semi").groupBy("key").agg(F.max("doc_id").alias("next"))
    counts = index.counts.join(gone, "key", "left").join(last, "key", "left")
    counts = keep(counts.selectExpr("key", "docs - coalesce(gone, 0) docs", "if(gone is null, last, next) last"))
    old = index.sharded(counts.where("docs = 0").select("key")).cogroup(index.filters.groupBy("shard"))
    filters = keep(old.applyInPandas(updated(cuckoo.remove), FILTERS))
    return LineIndex(left, counts.where("docs > 0"), filters, index.shards)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with one more column, ``deduped`` (text, n_lines, n_dropped).

    Lines whose key at least ``min_docs`` documents of the index hold go, but for
    those of the largest doc_id that holds them. Null and empty texts are one
    empty line. Rows with equal doc_ids count as a document each and keep or lose
    a line together; a document without an id keeps all its lines.
    """
    repeated = index.counts.where(F.col("docs") >= min_docs).select("key", "last")
    drops = index.lines.selectExpr("doc_id id", "explode(keys) key").join(repeated, "key").where("id < last")
    drops = drops.groupBy("id").agg(F.collect_set("key").alias("keys"))
    rows = docs.alias("d").join(drops.alias("k"), F.col("d.doc_id") == F.col("k.id"), "left")
    return rows.select("d.*", without_lines(F.col("d.text"), F.col("k.keys")).alias("deduped"))


def indexed(docs: DataFrame, batches: int = 2) -> LineIndex:
    """An index of all ``docs``, added in ``batches`` parts as a growing corpus would be."""
    lines = extracted(docs)
    expected = lines.select(F.explode("keys").alias("key")).select(F.approx_count_distinct("key")).first()[0]
    index = new_index(docs.sparkSession, expected)
    for batch in range(batches):
        index = add_lines(index, lines.where(F.expr(f"pmod(xxhash64(doc_id), {batches})") == batch))
    return index


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: lines, dropped lines and the digest of the text that is left."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, indexed(docs)).selectExpr(
        "doc_id", "deduped.n_lines", "deduped.n_dropped", "sha2(deduped.text, 256) kept_sha256"
    )
