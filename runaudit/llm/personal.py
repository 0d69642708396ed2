"""Personal data in text: known patterns, and candidates that boosted trees judge."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runaudit.llm.boosting import Boosted
from runaudit.llm.spans import SPANS, Covered, Span, characters, span_text
from runaudit.llm.storage import keep, read_table, sample

KINDS = ("email", "ip", "card", "phone")
LOCAL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(rb"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(rb"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(rb"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(rb"[0-9]+")
#: What may be personal data: an address with a written-out or spaced sign, and two ways to group a number.
CANDIDATES = {
    "address": re.compile(rb"[^\s@<>()\[\]\"',;]{1,64}\x20?(?:@|\(at\)|\[at\])\x20?[^\s@<>()\[\]\"',;]{1,64}"),
    "number": re.compile(rb"(?<![A-Za-z0-9+(])[+(]?[0-9][\x20().0-9/-]{5,40}[0-9](?![A-Za-z0-9])"),
    "groups": re.compile(rb"(?<![A-Za-z0-9])[0-9]{2,6}(?:[\x20.-][0-9]{2,6}){1,5}(?![A-Za-z0-9])"),
}
SIGN = re.compile(rb"\x20?(?:@|\(at\)|\[at\])\x20?")
#: How dates, years, amounts, versions and book numbers are written; 0 stands for any digit. They are never taken for a way to write personal data.
ORDINARY = (
    b"0000-00-00", b"0000-00-00 00", b"0000.00.00", b"0000/00/00", b"00-00-0000", b"00.00.0000", b"00/00/0000", b"00.00.0000 00", b"0000-0000", b"0000 - 0000",
    b"0 000 000", b"00 000 000", b"000 000 000", b"0.000.000", b"00.000.000", b"000.000.000", b"00.0.00000", b"00-00-00-00", b"000-0-00-000000-0",
)
#: At most this many candidates teach the trees, and as many set the thresholds.
EXAMPLES = 20_000
#: From a threshold up, this share of any WINDOW held-back candidates of like score must be personal data.
PRECISION, WINDOW = 0.95, 40


def luhn(digits: bytes) -> bool:
    """Whether the check digit of a card number is right."""
    numbers = [d - 48 for d in digits[::-1]]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * d, 10)) for d in numbers[1::2])) % 10 == 0


def emails(raw: bytes) -> Iterator[Span]:
    """Addresses, found from their @ signs so that long runs of letters take no time."""
    start, sign = 0, raw.find(b"@")
    while sign >= 0:
        name = start + len(raw[start:sign].rstrip(LOCAL))
        domain = DOMAIN.match(raw, sign + 1)
        start = sign + 1
        if domain and name < sign:
            yield "email", name, domain.end()
            start = domain.end()
        sign = raw.find(b"@", start)


def known(raw: bytes) -> list[Span]:
    """Spans in bytes that the patterns find, by kind and start."""
    found = list(emails(raw))
    if DIGITS.search(raw):
        small = lambda part: len(part.lstrip(b"0")) <= 3 and int(part) <= 255
        found += [("ip", *m.span()) for m in IP.finditer(raw) if all(map(small, m[0].split(b".")))]
        for m in CARD.finditer(raw):
            if m.end() - m.start() >= 16:
                digits = m[0].replace(b" ", b"").replace(b"-", b"")
                if 16 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in PHONE.finditer(raw) if 8 <= sum(map(len, DIGITS.findall(m[0]))) <= 15]
    return found


def candidates(raw: bytes) -> list[Span]:
    """Spans in bytes that may be personal data; they can overlap."""
    found = []
    if DIGITS.search(raw):
        found += [(k, *m.span()) for k in ("number", "groups") for m in CANDIDATES[k].finditer(raw) if sum(map(len, DIGITS.findall(m[0]))) >= 7]
    if b"@" in raw or b"(at)" in raw or b"[at]" in raw:
        found += [("address", *m.span()) for m in CANDIDATES["address"].finditer(raw)]
    return found


def rewritten(kind: str, text: bytes) -> list[bytes]:
    """Personal data that a pattern found, written in ways that the patterns miss."""
    if kind == "email":
        return [text.replace(b"@", sign) for sign in (b" (at) ", b"(at)", b" [at] ", b"[at]", b" @ ")]
    digits = b"".join(DIGITS.findall(text))
    if kind == "card":
        return [b".".join(digits[i : i + 4] for i in range(0, len(digits), 4))]
    if kind == "phone":
        a, b, c, d = digits[-10:-7], digits[-7:-4], digits[-4:], digits[-6:-4]
        more = [b"(%s) %s-%s" % (a, b, c), *(sign.join((a, b, c)) for sign in (b"-", b".", b" ")), *(sign.join((a, d, c)) for sign in (b"-", b" "))]
        return [text[1:], *(more if len(digits) >= 10 else [])]
    return []


def form(kind: str, text: bytes) -> bytes:
    """How a candidate is written, if that alone leaves open whether it is personal data; else nothing."""
    if kind == "address":
        return b"@" if any(emails(SIGN.sub(b"@", text))) else b""
    digits, shape = b"".join(DIGITS.findall(text)), re.sub(rb"[0-9]", b"0", text)
    return b"" if text.isdigit() or shape in ORDINARY or len(digits) >= 16 and not luhn(digits) else shape


def features(raw: bytes, span: Span) -> list[int]:
    """Numbers from 0 to 63 that describe a candidate's format and what stands around it."""
    kind, start, end = span
    text = raw[start:end]
    groups = [len(g) for g in DIGITS.findall(text)] or [0]
    before, after = raw[max(0, start - 24) : start], raw[end : end + 1]
    word = before.split()[-1:] or [b""]
    around = lambda c: 0 if not c else 1 if c.isspace() else 2 if c.isalpha() else 3 if c.isdigit() else 4
    values = [
        list(CANDIDATES).index(kind), len(text), sum(groups), len(groups), max(groups), min(groups), groups[0], groups[-1],
        text.count(b"."), text.count(b"-"), text.count(b" "), text.count(b"("), sum(map(str.isalpha, text.decode(errors="replace"))),
        int(sum(groups) >= 16 and luhn(b"".join(DIGITS.findall(text)))), len(set(text)), around(before[-1:]), around(after), len(word[0]), int(word[0][-1:] in (b":", b"=")),
    ]
    return [min(v, 63) for v in values]


def labelled(raw: bytes) -> Iterator[tuple[int, list[int], bool, bytes, bytes]]:
    """A text's candidates as (kind, features, personal, form, hash of the place).

    Those that a pattern finds are personal data, and so is each of them rewritten
    in its place; only the latter have a form then. The others count as clean, with
    their form.
    """
    base = known(raw)
    place = lambda raw, s: blake2b(raw[max(0, s[1] - 24) : s[2]], digest_size=8).digest()
    row = lambda raw, s, y, how: (list(CANDIDATES).index(s[0]), features(raw, s), y, how, place(raw, s))
    covered = Covered(base)
    for s in candidates(raw):
        found = covered.overlaps(s)
        yield row(raw, s, found, b"" if found else form(s[0], raw[s[1] : s[2]]))
    for kind, start, end in base:
        before, after = raw[max(0, start - 24) : start], raw[end : end + 24]
        for text in rewritten(kind, raw[start:end]):
            new, last = before + text + after, len(before) + len(text)
            for s in candidates(new):
                if s[1] <= len(before) and s[2] >= last and (how := form(s[0], new[s[1] : s[2]])):
                    yield row(new, s, True, how)


def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The labelled candidates of all texts."""
    for batch in batches:
        yield pd.DataFrame([x for text in batch["text"] for x in labelled((text or "").encode())], columns=["kind", "x", "y", "form", "place"])


def common_knowledge() -> pd.DataFrame:
    """Examples from invented texts, so that a corpus with few of its own, or none, is judged too."""
    rng = random.Random(1)
    fill = lambda shape: re.sub("0", lambda _: str(rng.randrange(10)), shape)
    texts = []
    for i in range(60):
        card = fill("4" + "0" * 14)
        card += next(d for d in "0123456789" if luhn((card + d).encode()))
        word = rng.choice(["call", "at", "phone:", "or", "is", "und", "de", "(", "\n", "no.", "="])
        texts += [f"the {word} +1 ({fill('000')}) 555-{fill('0000')} and", f"{word} {rng.choice(['jo', 'ann.lee', 'info', 'k_b'])}{i}@{rng.choice(['mail.', ''])}example.com for", f"{word} {card} on"]
        texts += [f"{word} {fill(shape.decode())} {rng.choice(['they', 'and', 'pieces'])}" for shape in ORDINARY]
        texts += [f"{word} {fill('0' * rng.randrange(7, 20))} of", f"{word} two @ {fill('00')} each", f"{word} root@host{i} is", f"thanks @ann{i} and x @ home"]
    return next(examples(iter([pd.DataFrame({"text": texts})])))


class Judge:
    """Boosted trees with a threshold for each kind of candidate."""

    def __init__(self, kind: np.ndarray, x: np.ndarray, y: np.ndarray):
        self.least = {}
        self.trees = Boosted(x[::2], y[::2])
        score, kind, y = self.trees.predict(x[1::2]), kind[1::2], y[1::2]
        for k, name in enumerate(CANDIDATES):
            order = np.argsort(-score[kind == k], kind="stable")
            score_k, right = score[kind == k][order], np.convolve(y[kind == k][order], np.ones(WINDOW), "valid")
            wrong = np.flatnonzero(right < PRECISION * WINDOW)
            last = wrong[0] - 1 if len(wrong) else len(order) - 1
            if last >= 0 and score_k[last] > score_k[-1]:
                self.least[name] = float(score_k[last])

    def select(self, raw: bytes, base: list[Span]) -> list[Span]:
        """The best of the candidates above their thresholds; none overlaps another or ``base``."""
        covered = Covered(base)
        found = [s for s in candidates(raw) if s[0] in self.least and not covered.overlaps(s)]
        if not found:
            return []
        score = self.trees.predict(np.array([features(raw, s) for s in found]))
        chosen: list[Span] = []
        for i in np.argsort(-score, kind="stable"):
            if score[i] >= self.least[found[i][0]] and not covered.overlaps(found[i]):
                chosen.append(found[i])
                covered.add(found[i])
        return sorted(chosen, key=lambda s: (list(CANDIDATES).index(s[0]), s[1]))


def drawn(docs: DataFrame) -> pd.DataFrame:
    """Common knowledge and 2 * EXAMPLES different candidates at most, those with the smallest hashes of their own and the preceding text.

    Clean-looking candidates are left out if personal data can be written like
    them: no pattern finds it there, however often it occurs.
    """
    rows = keep(docs.select("text").mapInPandas(examples, "kind int, x array<int>, y boolean, form binary, place binary").distinct())
    own = common_knowledge()
    forms = docs.sparkSession.createDataFrame([(bytes(f),) for f in sorted({*own["form"][own["y"]]} - {b""})], "form binary")
    forms = rows.where("y and length(form) > 0").select("form").union(forms).distinct()
    rows = rows.where("y").union(rows.where("not y").join(forms, "form", "left_anti").select(rows.columns))
    rows = sample(rows, f"xxhash64(place, kind) / {1 << 64}D + 0.5D", ["place", "kind", "x", "y"], 2 * EXAMPLES)
    return pd.concat([rows, own[own["y"] | ~own["form"].isin(own["form"][own["y"] & (own["form"] != b"")])]])


def learn(docs: DataFrame) -> Judge:
    """Fit the trees to what is drawn from all texts."""
    rows = drawn(docs)
    return Judge(rows["kind"].to_numpy(int), np.array(rows["x"].tolist(), int), rows["y"].to_numpy(float))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` (text) with one more column, ``personal`` (base, spans).

    ``base`` has the spans of the patterns, by kind and start. ``spans`` adds
    candidates that look like them, of the kinds ``address``, ``number`` and
    ``groups``, likewise by kind and start. Spans are in characters. Null and empty texts have none; repeated
    rows get the same spans.
    """
    judge = docs.sparkSession.sparkContext.broadcast(learn(docs))

    def scan(text: str | None) -> tuple[list[Span], list[Span]]:
        raw = (text or "").encode()
        base = known(raw)
        return characters(raw, base), characters(raw, base + judge.value.select(raw, base))

    found = F.pandas_udf(lambda texts: pd.DataFrame(map(scan, texts), columns=["base", "spans"]), StructType().add("base", SPANS).add("spans", SPANS))
    return docs.alias("d").select("d.*", found("d.text").alias("personal"))


def redacted(text: str, spans: str) -> str:
    """SQL for a text column with every span of a column replaced by its kind in brackets."""
    parts = f"aggregate(array_sort({spans}, (a, b) -> cast(a.start - b.start as int)), named_struct('at', 0L, 'out', ''), "
    parts += f"(s, x) -> if(x.start < s.at, s, named_struct('at', x.end, 'out', concat(s.out, substring({text}, cast(s.at + 1 as int), "
    return parts + f"cast(x.start - s.at as int)), '[', x.kind, ']'))), s -> concat(s.out, substring({text}, cast(s.at + 1 as int))))"


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's personal data: how many of each known kind, and all spans."""
    found = find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    counts = [f"cast(size(filter(personal.base, s -> s.kind = '{k}')) as bigint) n_{k}" for k in KINDS]
    return found.selectExpr("doc_id", *counts, f"sha2({span_text('personal.base')}, 256) base_sha256", f"{span_text('personal.spans')} spans")
