"""Secrets in text: known patterns, and strings that have the format of known secrets."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import log10
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from runaudit.llm.automata import Automaton
from runaudit.llm.spans import SPANS, Covered, Span, characters, span_text
from runaudit.llm.storage import keep, read_table, sample

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
NAMES = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = bytes(1 if chr(b) in "0123456789abcdef" else 0 for b in range(256))
#: Strings that may be secrets: the values after any name or quote, and whole strings with the signs of equality in them.
VALUE = re.compile(rb"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{8,}+={0,2}+")
WHOLE = re.compile(rb"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}+")
#: What words, names made of words, and numbers look like.
ORDINARY = re.compile(rb"(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+|[0-9]++|[+/_=-])++")
#: Formats keep hexadecimal digits, other small letters, capitals and signs apart.
FORMAT = bytes(
    ord("x") if chr(b) in "0123456789abcdef" else ord("l") if chr(b).islower() else ord("U") if chr(b).isupper() else ord("_") for b in range(128)
) + b"_" * 128
#: At most this many different secrets of a kind teach its automaton, and as many test it.
EXAMPLES = 1000
#: A candidate must be as likely as all but this share of the known secrets held back.
MISSED = 0.05
#: What looks ordinary must be so many times likelier as a secret than as an ordinary string.
ODDS = 1000


def known(raw: bytes) -> list[tuple[Span, bytes]]:
    """Spans in bytes that the patterns find, each with the secret itself."""
    found = []
    low = raw.lower()
    if any(name in low for name in NAMES):
        found += [(("assign", *m.span()), raw[m.start(2) : m.end(2)]) for m in ASSIGN.finditer(low) if len(m[2]) >= 8]
    if b"AKIA" in raw:
        found += [(("access", *m.span()), m[0]) for m in ACCESS.finditer(raw) if len(m[0]) >= 16]
    mask, run = raw.translate(HEX), b"\1" * 32
    start = mask.find(run)
    while start >= 0:
        end = mask.find(b"\0", start)
        end = len(raw) if end < 0 else end
        found.append((("hex", start, end), raw[start:end]))
        start = mask.find(run, end)
    return sorted(found, key=lambda x: (x[0][1], KINDS.index(x[0][0])))


def shape(secret: bytes) -> str:
    return secret.translate(FORMAT).decode()


@F.pandas_udf(ArrayType(StringType()))
def known_formats(texts: pd.Series) -> pd.Series:
    """Kind, format and hash of each secret that the patterns find."""

    def line(kind: str, secret: bytes) -> str:
        return f"{kind} {shape(secret)} {xxhash.xxh64_intdigest(f'{kind} {shape(secret)} {secret.decode()}', 42)}"

    return texts.map(lambda t: sorted({line(span[0], secret) for span, secret in known((t or "").encode())}))


def ordinary(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of each batch's different ordinary strings, the 2 * EXAMPLES with the smallest hashes."""
    for batch in batches:
        found: set[bytes] = set()
        for text in batch["text"]:
            found.update(VALUE.findall((text or "").encode()))
        chosen = []
        for hashed, word in sorted((crc32(w), w) for w in found):
            if ORDINARY.fullmatch(word):
                chosen.append((hashed, word.decode()))
                if len(chosen) == 2 * EXAMPLES:
                    break
        yield pd.DataFrame(chosen, columns=["hash", "word"])


class Formats:
    """For each kind an automaton of its formats, and the least likelihood to accept; and one of ordinary strings."""

    def __init__(self, examples: dict[str, list[str]], words: list[str]):
        self.kinds = {}
        self.words = Automaton(words) if words else None
        for kind, formats in examples.items():
            if formats:
                automaton = Automaton(formats[::2])
                self.kinds[kind] = automaton, float(np.quantile([automaton.score(f) for f in formats[1::2] or formats], MISSED))

    def accept(self, secret: bytes) -> bool:
        form = shape(secret)
        scores = [score for automaton, least in self.kinds.values() if (score := automaton.score(form)) >= least]
        if not scores or not self.words or not ORDINARY.fullmatch(secret):
            return bool(scores)
        return (max(scores) - self.words.score(form)) * (len(form) + 1) >= log10(ODDS)

    def select(self, raw: bytes, base: list[Span], accept) -> list[Span]:
        """The accepted strings that overlap none of ``base``: values, and whole strings without an accepted value."""
        values = [("format", *m.span()) for m in VALUE.finditer(raw) if accept(m[0])]
        covered = Covered(base)
        values = [span for span in values if not covered.overlaps(span)]
        whole = [("format", *m.span()) for m in WHOLE.finditer(raw) if b"=" in m[0] and accept(m[0])]
        covered = Covered(base + values)
        return values + [span for span in whole if not covered.overlaps(span)]


def learn(docs: DataFrame) -> Formats:
    """Learn formats from the secrets that the patterns label in all texts.

    Of the different secrets of each kind, the 2 * EXAMPLES with the smallest
    hashes are used: half of them to learn from, half to set the threshold. As
    many different ordinary strings show what is no secret.
    """
    labelled = keep(docs.select(F.explode(known_formats("text")).alias("s")).distinct())
    examples = {}
    for kind in KINDS:
        rows = sample(labelled.where(F.col("s").startswith(kind + " ")), f"pmod(cast(split(s, ' ')[2] as double) / {1 << 64}D + 0.5D, 1D)", ["s"], 2 * EXAMPLES)
        examples[kind] = [s.split(" ")[1] for s in rows["s"]]
    words = keep(docs.select("text").mapInPandas(ordinary, "hash long, word string").distinct())
    words = sample(words, "hash / 4294967296D", ["word"], 2 * EXAMPLES)
    return Formats(examples, [shape(word.encode()) for word in words["word"]])


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` (text) with one more column, ``secrets`` (base, spans).

    ``base`` has the spans of the patterns, ``spans`` also those of kind
    ``format``: strings that overlap none of them but are as likely to come from
    an automaton of known secrets as those are. Spans are in characters, by start.
    Null and empty texts have none; repeated rows get the same spans.
    """
    formats = docs.sparkSession.sparkContext.broadcast(learn(docs))

    def scan(texts: pd.Series) -> pd.DataFrame:
        accept, rows = lru_cache(1 << 16)(formats.value.accept), []
        for text in texts:
            raw = (text or "").encode()
            base = [span for span, _ in known(raw)]
            more = formats.value.select(raw, base, accept)
            rows.append((characters(raw, base), characters(raw, sorted(base + more, key=lambda s: s[1]))))
        return pd.DataFrame(rows, columns=["base", "spans"])

    found = F.pandas_udf(scan, StructType().add("base", SPANS).add("spans", SPANS))
    return docs.alias("d").select("d.*", found("d.text").alias("secrets"))


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets: how many of each known kind, and all spans."""
    found = find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    counts = [f"cast(size(filter(secrets.base, s -> s.kind = '{k}')) as bigint) n_{k}" for k in KINDS]
    return found.selectExpr("doc_id", *counts, f"sha2({span_text('secrets.base')}, 256) base_sha256", f"{span_text('secrets.spans')} spans")
