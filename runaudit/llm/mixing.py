"""Mix sources to target weights, and deal the mix out to shards of training text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.llm.storage import keep, read_table

WORD = r"[^\\x20\\x09-\\x0D]+"
#: Sources weigh 1, 2, 3, repeating; none gives more than this many times its own words.
WEIGHTS, MAX_EPOCHS = 3, 3
#: Documents of a block, on average, in a corpus of up to BLOCKS blocks; larger corpora have larger blocks.
BLOCK_DOCS, BLOCKS = 10, 1 << 16
SEED = 2024


def weighted(sources: DataFrame) -> DataFrame:
    """``sources`` (key, source, source_size, docs) with each one's target in words.

    The targets share all words by weight. Where one would exceed MAX_EPOCHS times
    its source's words it stops there, and the others share the excess: ordered by
    the level at which they stop, sources stop as long as that level lies below
    what all later ones would share.
    """
    return sources.sparkSession.sql(f"""
        with weights as (
            select *, (row_number() over (order by source nulls last) - 1) % {WEIGHTS} + 1 weight from {{sources}}),
        levels as (
            select *, {MAX_EPOCHS}D * source_size / weight stop, row_number() over (order by source_size / weight, source) at
            from weights),
        shares as (
            select *, (sum(source_size) over () - coalesce(sum({MAX_EPOCHS} * source_size) over (order by at
                rows between unbounded preceding and 1 preceding), 0))
                / sum(weight) over (order by at rows between current row and unbounded following) share from levels),
        level as (select *, min(if(stop >= share, struct(at, share), null)) over () first from shares)
        select key, source_size, docs, if(at < first.at, {MAX_EPOCHS}D * source_size, weight * first.share) target
        from level""", sources=sources)


def split_quotas(quotas: DataFrame, depth: int) -> DataFrame:
    """Deal each source's blocks out to 2 ** ``depth`` shards of equal numbers of blocks.

    ``quotas`` has one row (node long, left array<long>) with the blocks of every
    source. Each level of the tree halves its nodes: of a node's blocks, every one
    goes to the first half with the chance of the places left there among the
    blocks left, so the halves' quotas follow the multivariate hypergeometric law.
    """
    for level in range(depth):
        chance = f"shiftrightunsigned(xxhash64({SEED}, {level}, node, s.source, i), 11) / 9007199254740992D"
        drawn = f"""s.places - aggregate(if(q > 0, sequence(1L, q), array_repeat(0L, 0)), named_struct('blocks', s.blocks, 'places', s.places),
            (t, i) -> named_struct('blocks', t.blocks - 1L, 'places', t.places - if({chance} < t.places / t.blocks, 1L, 0L)), t -> t.places)"""
        drawn = f"""aggregate(left, named_struct('source', 0, 'blocks', total, 'places', total div 2, 'out', array_repeat(0L, 0)),
            (s, q) -> transform(array({drawn}), n -> named_struct(
                'source', s.source + 1, 'blocks', s.blocks - q, 'places', s.places - n, 'out', array_append(s.out, n)))[0], s -> s.out)"""
        quotas = quotas.selectExpr("node", "left", "aggregate(left, 0L, (a, q) -> a + q) total")
        quotas = quotas.selectExpr("node", "left", f"{drawn} half")
        quotas = quotas.selectExpr(
            "explode(array(struct(2 * node as node, half as left), struct(2 * node + 1 as node, zip_with(left, half, (a, b) -> a - b) as left))) n"
        ).select("n.*")
    return quotas


def mix_sources(docs: DataFrame, carry: list[str] | None = None, shards: int = 8) -> DataFrame:
    """The columns ``carry`` of ``docs`` (doc_id, text, source), or all, and one more, ``mix``.

    ``mix`` has the document's ``size`` in words, its ``source_size`` and
    ``target``, and ``draws``: where the mix takes it, as (shard, place, words).
    A source's documents are dealt into blocks at random. Blocks are taken whole,
    in as many passes as the target asks for; in the last pass one block per
    source is cut, and in it one document, so that each source meets its target
    to the word. ``shards``, a power of two, get equal numbers of blocks, and
    ``place`` shuffles each shard. Everything random follows from the doc_ids.

    A null source is a source; documents without words take up no words and are
    not drawn. Rows that repeat a doc_id are drawn alike; if they are where a
    source is cut, each takes up to the words that are left. The table of sources
    has to fit one task; no task holds more of the documents than a block.
    """
    carried = F.struct("d.*") if carry is None else F.struct(*(f"d.{c}" for c in carry))
    whole = docs.alias("d").select(
        carried.alias("d"), F.expr("coalesce(concat('=', d.source), '') key"), F.col("d.source").alias("source"),
        F.expr(f"cast(regexp_count(coalesce(d.text, ''), '{WORD}') as bigint) size"), F.expr(f"xxhash64({SEED}, d.doc_id) spot"),
    )
    rows = keep(whole.drop("d"))  # the texts are read once more at the end rather than written here
    sources = rows.groupBy("key", "source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    sources = weighted(keep(sources)).withColumn("blocks", F.expr(
        f"cast(ceil(least(docs / {BLOCK_DOCS}, docs * {BLOCKS}D / sum(docs) over ())) as bigint)"))
    sources = keep(sources.selectExpr("*", "cast(round(target) as bigint) goal"))
    placed = lambda r: r.join(sources.drop("docs", "goal"), "key").withColumn("block", F.expr("pmod(spot, blocks)"))
    rows = placed(rows)

    blocks = rows.groupBy("key", "block").agg(F.sum("size").alias("words")).where("words > 0").join(sources, "key")
    blocks = keep(blocks.selectExpr(
        "key", "block", "words", "goal div source_size passes",
        """greatest(0L, least(words, goal % source_size
            - coalesce(sum(words) over (partition by key order by block rows between unbounded preceding and 1 preceding), 0L))) rest""",
    ))
    cut = rows.join(blocks.where("0 < rest and rest < words").select("key", "block", "rest"), ["key", "block"])
    cut = cut.selectExpr("key", "spot", "size", "rest", "sum(size) over (partition by key order by spot, size rows unbounded preceding) upto")
    cut = cut.where("upto >= rest").groupBy("key").agg(F.min(F.expr("struct(spot, rest - (upto - size) words)")).alias("cut"))

    entries = blocks.selectExpr("key", "block", "rest < words as cuts", "passes", "explode(sequence(0L, passes)) pass", "rest")
    entries = entries.where("pass < passes or rest > 0").selectExpr(
        "key", "block", "pass = passes and cuts as cuts", f"row_number() over (partition by key order by xxhash64({SEED}, block, pass)) - 1 turn")
    entries = keep(entries)
    quotas = entries.groupBy("key").agg(F.count("*").alias("q")).agg(F.sort_array(F.collect_list(F.struct("key", "q"))).alias("all"))
    tree = split_quotas(quotas.selectExpr("0L node", "all.q left"), shards.bit_length() - 1)
    tree = tree.selectExpr("node", "posexplode(left) (at, q)")
    names = quotas.selectExpr("posexplode(all.key) (at, key)")
    turns = tree.join(names, "at").selectExpr("key", "node", "q", "sum(q) over (partition by key order by node) upto").where("q > 0")
    turns = turns.selectExpr("key", "node shard", "explode(sequence(upto - q, upto - 1)) turn")
    draws = entries.join(turns, ["key", "turn"]).groupBy("key", "block")
    draws = draws.agg(F.sort_array(F.collect_list(F.struct("cuts", "shard", "turn"))).alias("draws"))

    words = "case when not x.cuts or spot < cut.spot then size when spot = cut.spot then least(size, cut.words) else 0L end"
    place = f"xxhash64({SEED}, spot, x.turn)"
    return placed(whole).join(draws, ["key", "block"], "left").join(cut, "key", "left").select("d.*", F.expr(f"""struct(
        size, source_size, target, filter(transform(coalesce(draws, array()),
            x -> struct(x.shard as shard, {place} as place, {words} as words)), x -> x.words > 0) as draws) mix"""))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes from it."""
    mixed = mix_sources(read_table(spark, sf_dir, "documents"), carry=["doc_id"])
    return mixed.selectExpr(
        "doc_id", "mix.size", "mix.source_size", "mix.target", "aggregate(mix.draws, 0L, (a, x) -> a + x.words) taken", "mix.draws"
    )
