"""Encode text into randomly sampled SentencePiece pieces, and decode it without loss."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from runaudit.llm.storage import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Words that are sampled at once.
STEP = 100_000
#: The chance of a character that is no piece, next to those of pieces.
SPELLED = 1e-6
SEED = 7


class Pieces:
    """The pieces of a model with their probabilities.

    A model lists its pieces from the most to the least frequent, so piece number
    r gets a probability in proportion to 1 / r. A piece with a space has it at
    its start: every space begins a new word, and words are segmented on their own.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.text, self.bytes, self.chance = [], {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                self.bytes[value] = i
                self.text.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i):
                self.text.append(b"")
            else:
                piece = piece.replace(SPACE, " ")
                self.text.append(piece.encode())
                if " " not in piece[1:]:
                    self.chance[piece] = (1.0 / (i + 1), i)
        self.longest = max(map(len, self.chance))
        self.grow()

    def grow(self) -> None:
        """Lay out the pieces as a prefix tree whose edges lie in small hash tables."""
        letters = sorted({c for piece in self.chance for c in piece})
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        nodes, edges = {"": 0}, {}
        for piece in self.chance:
            for n in range(1, len(piece) + 1):
                if piece[:n] not in nodes:
                    nodes[piece[:n]] = len(nodes)
                    edges[nodes[piece[: n - 1]] << 13 | int(self.letter[ord(piece[n - 1])])] = nodes[piece[:n]]
        assert len(letters) < 1 << 13
        self.piece, self.weight = np.full(len(nodes), -1, np.int32), np.zeros(len(nodes))
        for piece, (chance, number) in self.chance.items():
            self.piece[nodes[piece]], self.weight[nodes[piece]] = number, chance
        keys, to, self.tables = np.array(list(edges)), np.array(list(edges.values()), np.int32), []
        while len(keys):  # edges that meet in one table's slot go on to the next table
            slot = self.slot(keys, len(self.tables))
            first = np.unique(slot, return_index=True)[1]
            table, value = np.full(1 << 18, -1, np.int64), np.zeros(1 << 18, np.int32)
            table[slot[first]], value[slot[first]] = keys[first], to[first]
            self.tables.append((table, value))
            keys, to = np.delete(keys, first), np.delete(to, first)

    @staticmethod
    def slot(keys: np.ndarray, table: int) -> np.ndarray:
        return ((keys * (0x9E3779B97F4A7C15 % 2**62 + 2 * table)) >> 40) & ((1 << 18) - 1)

    def child(self, node: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """The tree's nodes one letter further; 0 where there is none."""
        keys = node.astype(np.int64) << 13 | letter
        out, left = np.zeros(len(keys), np.int32), slice(None)
        for number, (table, value) in enumerate(self.tables):
            slot = self.slot(keys, number)
            found = table[slot]
            out[left] = np.where(found == keys, value[slot], 0)
            other = np.flatnonzero((found != keys) & (found >= 0))
            if not len(other):
                break
            left = other if number == 0 else left[other]
            keys = keys[other]
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` were encoded from."""
        return b"".join(map(self.text.__getitem__, ids))[1:].decode()


def uniform(key: np.ndarray, word: np.ndarray, step: int) -> np.ndarray:
    """Numbers in [0, 1) that follow from the row's key, the word's place and the step."""
    x = key + word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(step * 0xD1B54A32D192ED03 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


class Sampler:
    """Samples segmentations of many words at once."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces

    def edges(self, points: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        """All pieces in the words, as (start, length, number, chance), by length.

        ``points`` are the words' characters and ``left`` how many each word still has there.
        A character that is no piece gets the number -1 minus its code point.
        """
        letter = self.pieces.letter[points]
        at, node = np.arange(len(points)), np.zeros(len(points), np.int32)
        for length in range(1, self.pieces.longest + 1):
            node = self.pieces.child(node, letter[at + length - 1])
            piece, chance = self.pieces.piece[node], self.pieces.weight[node]
            if length == 1:
                yield at, 1, np.where(piece >= 0, piece, -1 - points.astype(np.int32)), np.where(piece >= 0, chance, SPELLED)
            else:
                hit = np.flatnonzero(piece >= 0)
                yield at[hit], length, piece[hit], chance[hit]
            on = np.flatnonzero((node > 0) & (left[at] > length))
            at, node = at[on], node[on]

    def sample(self, words: list[str], key: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all ``words`` in order, and how many each word has.

        Forward filtering sums, for every position of each distinct word, the
        chances of all segmentations up to it. Backward sampling then walks all
        words from their ends, drawing one of the pieces that end where it stands.
        Positions are numbered by their distance from the word's start and the
        words by length, so that each distance is one run of positions.
        """
        distinct: dict[str, int] = {}
        kind = np.fromiter((distinct.setdefault(w, len(distinct)) for w in words), np.int64, len(words))
        size = np.fromiter(map(len, distinct), np.int64, len(distinct))
        order = np.argsort(-size, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        level = np.concatenate([[0], np.cumsum(np.searchsorted(np.sort(-size), -np.arange(size.max() + 1), side="right"))])

        points = np.frombuffer("".join(distinct).encode("utf-32-le"), np.uint32)
        depth = np.arange(len(points)) - np.repeat(np.cumsum(size) - size, size)
        of = np.repeat(rank, size)
        found = [(level[depth[at] + n] + of[at], n, i, p) for at, n, i, p in self.edges(points, np.repeat(size, size) - depth)]
        count = np.zeros(level[-1], np.int32)
        slots = []
        for end, *_ in found:  # ends are distinct within a length
            slots.append(count[end])
            count[end] += 1
        first = np.cumsum(count) - count
        total = int(count.sum())
        ids, length, chance = np.empty(total, np.int32), np.empty(total, np.int32), np.empty(total)
        for (end, n, i, p), slot in zip(found, slots):
            edge = first[end] + slot
            ids[edge], length[edge], chance[edge] = i, n, p
        del found, slots

        whole = np.ones(level[-1])
        for d in range(1, len(level) - 1):
            a, b = level[d], level[d + 1]
            edges = slice(first[a], first[b] if b < len(first) else total)
            word = np.repeat(np.arange(b - a), count[a:b])
            chance[edges] *= whole[level[d - length[edges]] + word]
            whole[a:b] = np.add.reduceat(chance[edges], first[a:b] - first[a])
            chance[edges] /= whole[a:b][word]
            low = np.flatnonzero(whole[a:b] < 1e-200)
            if len(low):  # only the ratios of a word's last sums matter
                for back in range(max(0, d + 1 - self.pieces.longest), d + 1):
                    whole[level[back] + low] *= 1e200
        # running sums of the chances at each position, taken apart so that they don't depend on the other words
        more = np.flatnonzero(count > 1)
        for n in range(1, self.pieces.longest):
            more = more[count[more] > n]
            chance[first[more] + n] += chance[first[more] + n - 1]

        rows, steps, drawn = np.arange(len(words)), [], []
        of, depth = rank[kind], size[kind]
        while len(rows):
            at = level[depth] + of
            goal = uniform(key[rows], place[rows], len(steps))
            edge, last = first[at], first[at] + count[at] - 1
            on = np.flatnonzero((chance[edge] <= goal) & (edge < last))
            while len(on):
                edge[on] += 1
                on = on[(chance[edge[on]] <= goal[on]) & (edge[on] < last[on])]
            steps.append(rows)
            drawn.append(ids[edge])
            depth = depth - length[edge]
            more = np.flatnonzero(depth)
            rows, of, depth = rows[more], of[more], depth[more]
        number = np.zeros(len(words), np.int64)
        for rows in steps:
            number[rows] += 1
        end = np.cumsum(number) - 1
        out = np.empty(int(number.sum()), np.int32)
        for step, (rows, piece) in enumerate(zip(steps, drawn)):
            out[end[rows] - step] = piece
        return self.with_bytes(out, number)

    def with_bytes(self, out: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        odd = np.flatnonzero(out < 0)
        if not len(odd):
            return out, number
        spelled = [[self.pieces.bytes[b] for b in chr(-1 - c).encode()] for c in out[odd].tolist()]
        extra = np.array([len(s) - 1 for s in spelled])
        word = np.searchsorted(np.cumsum(number), odd, side="right")
        np.add.at(number, word, extra)
        times = np.ones(len(out), np.int64)
        times[odd] += extra
        start = (np.cumsum(times) - times)[odd]
        out = np.repeat(out, times)
        for k in range(4):
            has = extra >= k
            out[start[has] + k] = [s[k] for s in spelled if len(s) > k]
        return out, number

    def encode(self, texts: list[str], keys: np.ndarray) -> Iterator[np.ndarray]:
        """The piece numbers of each text."""
        held, words, size = [], [], 0
        for i, text in enumerate([*texts, None]):
            if text is not None:
                new = [" " + w for w in text.split(" ")]
                held.append(len(new))
                words += new
            if held and (text is None or len(words) >= STEP):
                counts = np.array(held)
                key = np.repeat(keys[i + (text is not None) - len(held) : i + (text is not None)], counts)
                place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
                pieces, ends = [], []
                for at in range(0, len(words), STEP):
                    part = slice(at, at + STEP)
                    out, number = self.sample(words[part], key[part], place[part])
                    pieces.append(out)
                    ends.append(number)
                borders = np.concatenate([[0], np.cumsum(np.concatenate(ends))])[np.cumsum(counts)]
                yield from np.split(np.concatenate(pieces), borders[:-1])
                held, words = [], []


ENCODED = StructType().add("pieces", ArrayType(IntegerType())).add("lossless", BooleanType())


def encoder(spark: SparkSession, path: str):
    """A column function of (text, key): sampled ``pieces``, and whether they are ``lossless``.

    Of all segmentations into pieces, each is drawn with its share of their
    joint probability. The draw follows from ``key`` alone, so that reruns and
    copies of a row agree. ``lossless`` tells that decoding gave back the text to
    the letter, as it does for every text, also one with characters that the
    model lacks. A null text has null pieces; an empty one is a single space.
    """
    shared = spark.sparkContext.broadcast(Pieces(path))

    @F.pandas_udf(ENCODED)
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        pieces = shared.value
        for texts, keys in batches:
            texts = texts.where(texts.notna(), None).tolist()
            encoded = Sampler(pieces).encode([t or "" for t in texts], keys.to_numpy().view(np.uint64))
            rows, size = [], 0
            for text, ids in zip(texts, encoded):
                rows.append((None, None) if text is None else (ids, pieces.decode(ids) == text))
                size += len(ids)
                if size > 4 * STEP:  # the results go back in parts, to hold few at a time
                    yield pd.DataFrame(rows, columns=ENCODED.names)
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=ENCODED.names)

    return lambda text, key: encode(text, F.xxhash64(F.lit(SEED), key))


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` (doc_id, text) with one more column, ``encoded``, sampled by doc_id."""
    encode = encoder(docs.sparkSession, path)
    return docs.alias("d").select("d.*", encode(F.col("d.text"), F.col("d.doc_id")).alias("encoded"))


def decoder(spark: SparkSession, path: str):
    """A column function of an array of piece numbers: the text they were encoded from."""
    shared = spark.sparkContext.broadcast(Pieces(path))
    return F.pandas_udf(lambda pieces: pieces.map(lambda p: None if p is None else shared.value.decode(p)), "string")


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def sampled_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces, and whether decoding them gives the text back."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, model_path())
    return encoded.selectExpr("doc_id", "size(encoded.pieces) n_pieces", "encoded.pieces", "encoded.lossless")
