"""Score texts with a hashed maximum-entropy language model trained on the same corpus.

A word's probability is that of its class, given the words before it, times that
of the word within its class, given the same words. Frequent words form classes by
the words they follow; all others are one class. Within a class the most frequent
words are outcomes of their own, and the rest are one outcome. Words that have no
outcome of their own share it by how often each follows the word before it, if that
is one of the most frequent, or any other word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runaudit.llm.storage import keep, read_table

#: Words that form classes and are looked up in every task; counts of all others are joined.
FREQUENT = 1 << 17
#: Classes of frequent words, and the most frequent words by which they are told apart.
CLASSES, GUIDES = 15, 32
#: Rows of each parameter table, one for classes and one for words within them, that the features are hashed to; a power of two.
BUCKETS = 1 << 14
#: Tokens handled at once, and tokens of one gradient step.
STEP, BATCH = 200_000, 16_384
#: Table rows whose gradients are summed at once; so few stay in the processor's cache.
PART = 512
RATE = 0.5
#: What each word seen after a guide word gives up to all that share its outcome.
DISCOUNT = 0.75
#: The token that ends every text; no word can be equal to it.
END = b"\n"


def tokens(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first text, tokens per text, each token's place among the distinct ones, the hashes of these)."""
    words: list[bytes] = []
    sizes: list[int] = []

    def packed(first: int):
        encoded = pa.array(words, pa.large_binary()).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct)).view(np.int64)
        return first, np.array(sizes), encoded.indices.to_numpy().astype(np.int64), hashes

    for i, text in enumerate(texts):
        new = (text or "").encode().lower().split()
        words += new
        words.append(END)
        sizes.append(len(new) + 1)
        if len(words) >= STEP:
            yield packed(i + 1 - len(sizes))
            words, sizes = [], []
    if words:
        yield packed(len(texts) - len(sizes))


def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of a task's texts with their counts, added up before they leave it."""
    held, size = [], 0

    def summed():
        words, at = np.unique(np.concatenate([h for h, _ in held]), return_inverse=True)
        return words, np.bincount(at, np.concatenate([n for _, n in held]))

    for batch in batches:
        for _, _, kind, hashes in tokens(list(batch["text"])):
            held.append((hashes, np.bincount(kind)))
            size += len(hashes)
            if size > 8 * STEP:
                held = [summed()]
                size = len(held[0][0])
                if size > 4 * STEP:
                    yield pd.DataFrame({"word": held[0][0], "n": held[0][1].astype(np.int64)})
                    held, size = [], 0
    if held:
        words, n = summed()
        yield pd.DataFrame({"word": words, "n": n.astype(np.int64)})


class Model:
    """Frequent words by hash, their classes and places in them, and the parameters of the features."""

    def __init__(self, words: np.ndarray, n: np.ndarray, total: int, distinct: int):
        self.total, self.distinct = total, distinct
        order = np.argsort(words)
        self.words, self.n = words[order], n[order]
        self.guide = np.full(len(words) + 2, -1)
        top = np.argsort(-self.n, kind="stable")[:GUIDES]
        self.guide[top] = np.arange(len(top))
        self.weights = np.zeros((2, BUCKETS, CLASSES + 1), np.float32)
        self.classify(np.zeros((len(words), GUIDES)))

    def classify(self, follows: np.ndarray) -> None:
        """Group frequent words whose share of each guide word before them is alike."""
        share = np.sqrt(follows / np.maximum(follows.sum(axis=1, keepdims=True), 1))
        middle = share[np.argsort(-self.n, kind="stable")[:CLASSES]]
        kind = np.zeros(len(share), int)
        for _ in range(15 if len(share) else 0):
            kind = (share @ middle.T).argmax(axis=1)
            middle = np.stack([(self.n[kind == k, None] * share[kind == k]).sum(axis=0) for k in range(len(middle))])
            middle /= np.maximum(np.linalg.norm(middle, axis=1, keepdims=True), 1e-9)
        self.kind = np.append(kind, CLASSES)  # the last is that of all other words
        order = np.lexsort((-self.n, kind))
        rank = np.arange(len(order)) - np.searchsorted(kind[order], kind[order])
        self.place = np.zeros(len(self.kind), int)
        self.place[order] = np.minimum(rank, CLASSES)
        mass = np.bincount((self.kind * (CLASSES + 1) + self.place)[:-1], self.n + 0.5, (CLASSES + 1) ** 2).reshape(-1, CLASSES + 1)
        mass[CLASSES, 0] = max(self.total - self.n.sum() + 0.5 * (self.distinct - len(self.n) + 1), 0.5)
        self.rest = max(mass[CLASSES, 0], 0.5)
        self.within = np.log10(np.append(self.shared(follows, mass), np.full((1, GUIDES + 1), 1 / self.rest), axis=0)).astype(np.float32)
        whole = np.maximum(mass.sum(axis=1), 0.5)
        self.prior = np.log(whole / whole.sum()).astype(np.float32)
        self.inner = np.log(np.maximum(mass / whole[:, None], 1e-300)).astype(np.float32)
        self.logs = np.log10(self.n + 0.5)

    def shared(self, follows: np.ndarray, mass: np.ndarray) -> np.ndarray:
        """Each frequent word's part of its outcome after each guide word and, last, after any other."""
        outcome = self.kind[:-1] * (CLASSES + 1) + self.place[:-1]
        plain = (self.n + 0.5) / mass.ravel()[outcome]
        parts = np.empty((len(plain), GUIDES + 1))
        for k, n in enumerate([*follows.T, np.maximum(self.n - follows.sum(axis=1), 0)]):
            whole, kinds = (np.bincount(outcome, x, mass.size)[outcome] for x in (n, n > 0))
            parts[:, k] = np.where(whole > 0, (np.maximum(n - DISCOUNT, 0) + DISCOUNT * kinds * plain) / np.maximum(whole, 1), plain)
        return parts

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's place among the frequent ones, or their number for another word."""
        if not len(self.words):
            return np.zeros(len(hashes), int)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))

    def before(self, ids: np.ndarray, sizes: np.ndarray, back: int) -> np.ndarray:
        """The word ``back`` places before each token, or a mark where its text has none."""
        place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.where(place >= back, np.roll(ids, back), len(self.words) + 1)

    def features(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Rows of the parameter table: the last word, the last two, and single words further back."""
        a, b, c = (self.before(ids, sizes, k) for k in (1, 2, 3))
        mixed = [(a * 4 + 1), (b * 4 + 2), (c * 4 + 3), (a * 1_000_003 + b) * 4]
        return np.stack([((m * 0x9E3779B97F4A7C1) >> 20) & (BUCKETS - 1) for m in mixed], axis=1)

    def levels(self, ids: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
        """(table, tokens, their rows in it, their outcomes, logs of the outcomes' shares) for both softmaxes."""
        rows, kind = self.features(ids, sizes), self.kind[ids]
        yield 0, slice(None), rows, kind, np.broadcast_to(self.prior, (len(ids), CLASSES + 1))
        at = np.flatnonzero(kind < CLASSES)
        inner = ((rows[at] * (CLASSES + 1) + kind[at, None]) * 0x9E3779B97F4A7C1 >> 20) & (BUCKETS - 1)
        yield 1, at, inner, self.place[ids[at]], self.inner[kind[at]]

    def chances(self, table: int, rows: np.ndarray, shares: np.ndarray) -> np.ndarray:
        """The probability of each outcome for each token."""
        score = shares.copy()
        for column in rows.T:
            score += self.weights[table].take(column, axis=0)
        score -= reduce(np.maximum, score.T)[:, None]  # much faster than max() along short rows
        np.exp(score, out=score)
        score /= score.sum(axis=1, keepdims=True)
        return score

    def log_chances(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each token's log10 probability; that of a word that isn't frequent lacks its own count."""
        found = self.within[ids, self.guide[self.before(ids, sizes, 1)]].astype(float)
        for table, tokens, rows, outcome, shares in self.levels(ids, sizes):
            chance = np.empty(len(rows))
            for at in range(0, len(rows), BATCH):
                part = slice(at, at + BATCH)
                chance[part] = self.chances(table, rows[part], shares[part])[np.arange(len(rows[part])), outcome[part]]
            found[tokens] += np.log10(np.maximum(chance, 1e-30))
        return found


def numbered(model):
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each text as places of frequent words, and the hashes of its other words with the guide words before them."""
        own = model.value
        for batch in batches:
            for first, sizes, kind, hashes in tokens(list(batch["text"])):
                ids = own.look_up(hashes)[kind]
                other = ids == len(own.words)
                ends = np.cumsum(sizes)[:-1]
                at = np.cumsum(other)[ends - 1]
                yield pd.DataFrame({
                    "row": batch["row"].to_numpy()[first : first + len(sizes)],
                    "ids": np.split(ids.astype(np.int32), ends),
                    "others": np.split(hashes[kind[other]], at),
                    "guides": np.split(own.guide[own.before(ids, sizes, 1)[other]].astype(np.int8), at),
                })

    return number


def grouped(lists: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, tokens per text, all their tokens), about STEP tokens at a time."""
    sizes = lists.map(len).to_numpy()
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + STEP)))
        yield first, sizes[first:last], np.concatenate(lists.iloc[first:last].tolist()).astype(np.int64)
        first = last


def followers(model):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """How often frequent words follow each guide word."""
        total = np.zeros((len(model.value.words) + 1) * GUIDES, np.int64)
        for batch in batches:
            for _, sizes, ids in grouped(batch["ids"]):
                guide = model.value.guide[model.value.before(ids, sizes, 1)]
                total += np.bincount((ids * GUIDES + guide)[guide >= 0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"pair": seen, "n": total[seen]})

    return count


def row_sums(rows: np.ndarray, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows that tokens use, and for each the sum of these tokens' gaps."""
    flat = rows.ravel().astype(np.min_scalar_type(BUCKETS))  # short numbers sort fastest
    order = np.argsort(flat, kind="stable")
    flat = flat[order]
    starts = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
    sums, ends = np.empty((len(starts), gap.shape[1]), gap.dtype), np.append(starts, len(flat))
    for at in range(0, len(starts), PART):
        first, last = ends[at], ends[min(at + PART, len(starts))]
        np.add.reduceat(gap.take(order[first:last] // rows.shape[1], axis=0), starts[at : at + PART] - first, axis=0, out=sums[at : at + PART])
    return flat[starts], sums


def trained(model):
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Gradient steps over a task's texts; the sums of its parameters, weighted by its tokens per row."""
        own = model.value
        own.weights = np.zeros_like(own.weights)
        slope, used = np.full((2, BUCKETS), 1e-3, np.float32), np.zeros((2, BUCKETS))
        for batch in batches:
            for _, sizes, ids in grouped(batch["ids"]):
                for table, _, rows, outcome, shares in own.levels(ids, sizes):
                    weights = own.weights[table]
                    for at in range(0, len(rows), BATCH):
                        part = rows[at : at + BATCH]
                        gap = own.chances(table, part, shares[at : at + BATCH])
                        gap[np.arange(len(gap)), outcome[at : at + BATCH]] -= 1
                        hit, step = row_sums(part, gap)
                        slope[table, hit] += (step**2).sum(axis=1)
                        weights[hit] -= RATE * step / np.sqrt(slope[table, hit])[:, None]
                    used[table] += np.bincount(rows.ravel(), minlength=BUCKETS)
        used, weights = used.ravel(), own.weights.reshape(-1, CLASSES + 1)
        seen = np.flatnonzero(used)
        if len(seen):
            yield pd.DataFrame({"bucket": seen, "used": used[seen], "weights": list((weights[seen] * used[seen, None]).astype(np.float64))})

    return train


def frequent_words(counts: DataFrame) -> Model:
    """A model without parameters for the words in ``counts`` (word, n)."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    return Model(top["word"].to_numpy(), top["n"].to_numpy(), total, distinct)


def fit(model: Model, texts: DataFrame) -> None:
    """Give ``model`` its classes and parameters from ``texts`` (ids), as ``numbered`` returns them.

    Every task takes gradient steps over its own texts. Their parameters are
    averaged, each row by how often a task used it. What reaches the driver has a
    fixed size: the guide counts of frequent words and the parameter tables.
    """
    share = texts.sparkSession.sparkContext.broadcast
    follows = texts.select("ids").mapInPandas(followers(share(model)), "pair int, n long")
    size = len(model.words) * GUIDES
    follows = follows.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("pair") < size).toArrow()
    matrix = np.zeros(size)
    matrix[follows["pair"].to_numpy()] = follows["n"].to_numpy()
    model.classify(matrix.reshape(-1, GUIDES))
    parts = texts.select("ids").mapInPandas(trained(share(model)), "bucket int, used double, weights array<double>")
    sums = [F.sum(F.col("weights")[k]) / F.sum("used") for k in range(CLASSES + 1)]
    averaged = parts.groupBy("bucket").agg(F.array(*sums).alias("weights")).toArrow().to_pandas()
    if len(averaged):
        model.weights.reshape(-1, CLASSES + 1)[averaged["bucket"].to_numpy(int)] = np.stack(averaged["weights"])


def scored(model):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What each text's frequent words add to its scores."""
        own = model.value
        for batch in batches:
            for first, sizes, ids in grouped(batch["ids"]):
                known, start = ids < len(own.words), np.cumsum(sizes) - sizes
                count = np.append(own.logs, 0.0)[ids]
                n_known = np.add.reduceat(known.astype(np.int64), start)
                yield pd.DataFrame({
                    "row": batch["row"].to_numpy()[first : first + len(sizes)],
                    "n_tokens": sizes, "n_frequent": n_known, "counts": np.add.reduceat(count, start), "model": np.add.reduceat(own.log_chances(ids, sizes), start),
                })

    return score


def other_words(texts: DataFrame, rest: float) -> DataFrame:
    """Per row of ``texts``, as ``numbered`` returns them, what its other words add: how
    many are ``known``, the ``logs`` of their counts, and these ``shared`` out by the guide word before.

    ``rest`` is the sum of the counts of all such words, the unseen included.
    """
    tokens = texts.selectExpr("row.row", "row.held_out", "inline(arrays_zip(others, guides)) as (word, guide)")
    pairs = keep(tokens.where("not held_out").groupBy("word", "guide").agg(F.count("*").alias("n")))
    words = pairs.groupBy("word").agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("guide", "n"))).alias("after"))
    guides = F.broadcast(pairs.groupBy("guide").agg(F.sum("n").alias("whole"), F.count("*").alias("kinds")))
    count = "(coalesce(n, 0) + 0.5D)"
    share = f"(greatest(coalesce(after[guide], 0) - {DISCOUNT}D, 0D) * {rest}D + {DISCOUNT}D * kinds * {count}) / whole"
    return tokens.join(words, "word", "left").join(guides, "guide", "left").groupBy("row").agg(
        F.count("n").alias("known"), F.expr(f"sum(log10({count}))").alias("logs"), F.expr(f"sum(log10(coalesce({share}, {count})))").alias("shared"))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores for every row of ``docs`` (doc_id, text), learnt from the rows where ``held_out`` isn't true.

    A text's tokens are its words, lower-cased A-Z, and one end. ``base_score`` is
    the sum of the log10 probabilities that smoothed counts give them, ``score``
    that of the model; both share out all probability among the training words
    and one for all others. A null text is empty. Repeated rows count as often as
    they occur. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = keep(rows.where("not held_out").select("text").mapInPandas(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    model = frequent_words(counts)
    share = spark.sparkContext.broadcast
    # the row numbers tell rows with equal ids apart; they are written down with what they stand for
    row = f"row struct<row: long, doc_id: {docs.schema['doc_id'].dataType.simpleString()}, held_out: boolean>"
    texts = rows.select(F.struct(F.monotonically_increasing_id().alias("row"), "doc_id", "held_out").alias("row"), "text")
    texts = keep(texts.mapInPandas(numbered(share(model)), f"{row}, ids array<int>, others array<long>, guides array<byte>"))
    fit(model, texts.where("not row.held_out"))
    parts = texts.select("row", "ids").mapInPandas(scored(share(model)), f"{row}, n_tokens long, n_frequent long, counts double, model double")
    parts = parts.select("row.*", "n_tokens", "n_frequent", "counts", "model")
    whole = float(np.log10(model.total + 0.5 * (model.distinct + 1)))
    return parts.join(other_words(texts, model.rest), "row", "left").select(
        "doc_id", "held_out", "n_tokens", F.expr("n_frequent + coalesce(known, 0L) n_known"), F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("counts") + F.expr("coalesce(logs, 0D)") - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("model") + F.expr("coalesce(shared, 0D)")).alias("score"),
    )


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's score; a fifth of them is held out from training, by id."""
    docs = read_table(spark, sf_dir, "documents")
    return score_texts(docs, F.expr("crc32(cast(doc_id as string)) % 5 = 1"))
