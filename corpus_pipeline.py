"""The corpus pipeline: from raw documents to mixed, encoded training text.

Each stage is a function of (spark, docs, sf_dir) and works on all that the one
before it kept. ``run`` writes each stage's rows to the shared folder. Columns
other than those of the documents table pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.llm import line_dedup, mixing, pieces, quality, simhash
from runaudit.llm.storage import keep, read_table

#: Parts of the mixed corpus that training can read apart from each other; a power of two.
SHARDS = 8


def with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """``columns`` of the documents (alias d) with another text, and its length where there is one."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*(new[c].alias(c) if c in new else F.col(f"d.`{c}`") for c in columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break a quality rule, or whose perplexity leaves their language's band, go."""
    good = quality.assess(docs.select(F.struct("*").alias("d"), "text", "lang"), carry=["d"])
    return good.where("quality.kept").select("d.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that three documents or more share stay only in the last of them."""
    rows = docs.select(F.struct("*").alias("d"), "doc_id", "text")
    rows = line_dedup.drop_repeated_lines(rows, line_dedup.indexed(docs))
    return with_text(rows, F.col("deduped.text"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, only the document with the smallest id stays."""
    found = simhash.near_duplicates(docs, shingle=3, radius=2)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix draws them, shuffled within shards.

    The one document of a source at which its target is met is drawn whole or not at
    all, whichever ends nearer to the target. Every partition, and so every file
    written from the result, holds part of one shard.
    """
    rows = docs.select(F.struct("*").alias("d"), "doc_id", "text", "source")
    rows = mixing.mix_sources(rows, carry=["d"], shards=SHARDS)
    rows = rows.selectExpr("d", "explode(filter(mix.draws, x -> 2 * x.words >= mix.size)) draw")
    parts = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // SHARDS)  # of each shard, by place
    part = F.expr(f"cast(draw.shard * {parts} + least({parts} - 1, floor((draw.place / 18446744073709551616D + 0.5D) * {parts})) as int)")
    return rows.repartitionById(parts * SHARDS, part).sortWithinPartitions("draw.place").select("d.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id, source and sampled pieces."""
    encoded = pieces.encode_documents(docs.select("doc_id", "source", "text"), pieces.model_path())
    return encoded.select("doc_id", "source", "encoded.pieces")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
