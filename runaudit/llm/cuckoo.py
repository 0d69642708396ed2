"""Cuckoo filters over 16-byte keys: small tables of fingerprints that allow deletion."""

from __future__ import annotations

import numpy as np

#: A table has this many buckets (a power of two) of four 16-bit fingerprints.
BUCKETS = 1 << 14


def marks(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each key's fingerprint (never 0) and first bucket."""
    parts = np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)
    return (parts[:, 0] % 65_535 + 1).astype(np.uint16), (parts[:, 1] % BUCKETS).astype(np.int64)


def other(mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """The second bucket of a fingerprint, from either of its buckets."""
    return bucket ^ (mark.astype(np.int64) * 0x5BD1 + 1) % BUCKETS


def empty() -> np.ndarray:
    return np.zeros((BUCKETS, 4), np.uint16)


def holds(tables: list[np.ndarray], keys: list[bytes]) -> np.ndarray:
    """Whether any table has each key; wrongly true for about one key in 8,000."""
    mark, bucket = marks(keys)
    found = np.zeros(len(keys), bool)
    for t in tables:
        for b in (bucket, other(mark, bucket)):
            found |= (t[b] == mark[:, None]).any(axis=1)
    return found


def one_per_bucket(bucket: np.ndarray) -> np.ndarray:
    """True for one entry of each bucket."""
    chosen = np.zeros(len(bucket), bool)
    chosen[np.unique(bucket, return_index=True)[1]] = True
    return chosen


def placed(table: np.ndarray, mark: np.ndarray, bucket: np.ndarray) -> bool:
    """Put fingerprints into ``table``, moving others to their second bucket; False if they don't fit."""
    for turn in range(400):
        if not len(mark):
            return True
        now = one_per_bucket(bucket)
        m, b = mark[now], bucket[now]
        free = table[b] == 0
        slot = np.where(free.any(axis=1), free.argmax(axis=1), turn % 4)
        out, table[b, slot] = table[b, slot], m
        moved = out != 0
        mark = np.concatenate([mark[~now], out[moved]])
        bucket = np.concatenate([bucket[~now], other(out[moved], b[moved])])
    return False


def add(tables: list[np.ndarray], keys: list[bytes]) -> list[np.ndarray]:
    """The tables with ``keys`` added; a new table starts when the last one is full."""
    mark, bucket = marks(keys)
    tables = tables or [empty()]
    step = BUCKETS * 3
    while len(mark):
        room = step - np.count_nonzero(tables[-1])
        last = tables[-1].copy()
        if room > 0 and placed(last, mark[:room], bucket[:room]):
            tables, mark, bucket = [*tables[:-1], last], mark[room:], bucket[room:]
        else:
            tables = [*tables, empty()]
    return tables


def remove(tables: list[np.ndarray], keys: list[bytes]) -> list[np.ndarray]:
    """The tables without ``keys``, one fingerprint less for each; the keys must have been added."""
    mark, first = marks(keys)
    tables = [t.copy() for t in tables]
    for t in tables:
        for second in (False, True):
            left = np.arange(len(mark))
            gone = np.zeros(len(mark), bool)
            bucket = other(mark, first) if second else first
            while len(left):  # one of each bucket at a time, as equal fingerprints need a slot each
                now = one_per_bucket(bucket[left])
                i = left[now]
                same = t[bucket[i]] == mark[i, None]
                hit = same.any(axis=1)
                t[bucket[i[hit]], same.argmax(axis=1)[hit]] = 0
                gone[i[hit]] = True
                left = left[~now]
            mark, first = mark[~gone], first[~gone]
    return tables
