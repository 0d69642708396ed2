"""Spans of text found by byte patterns, reported in characters."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql.types import ArrayType, LongType, StringType, StructType

#: Of a kind, from a character to the one after its last.
Span = tuple[str, int, int]
SPANS = ArrayType(StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType()))


def characters(raw: bytes, found: list[Span]) -> list[Span]:
    """Byte positions turned into character positions."""
    if raw.isascii() or not found:
        return found
    at, count, place = 0, 0, {}
    for end in sorted({p for _, *ends in found for p in ends}):
        count += len(raw[at:end].decode())
        at, place[end] = end, count
    return [(kind, place[a], place[b]) for kind, a, b in found]


def span_text(column: str) -> str:
    """SQL for the spans of an array column as kind:start:end, joined by commas."""
    return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


class Covered:
    """The parts of a text that spans cover, as ranges in order that do not overlap."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def overlaps(self, span: Span) -> bool:
        before = bisect_left(self.starts, span[2])
        return before > 0 and self.ends[before - 1] > span[1]

    def add(self, span: Span) -> None:
        """Cover a span that overlaps nothing covered so far."""
        at = bisect_left(self.starts, span[2])
        self.starts.insert(at, span[1])
        self.ends.insert(at, span[2])
