"""Vectorised word access over Arrow batches of texts.

Texts are handled as UTF-8 bytes, many documents at a time, so that splitting and hashing
words costs a few array operations per byte instead of one Python object per word. All
separator classes used here are ASCII, which makes splitting bytes and splitting characters
the same thing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; temporary arrays take about forty times as much.
GROUP_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53))
_STEP = np.uint64(0x9FB21C651E98DF25)
_POWERS: list[np.ndarray] = []


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = byte_class((0x20, 0x20), (0x09, 0x0D))

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values, one to one."""
    h = h ^ (h >> np.uint64(33))
    h *= _MIX[0]
    h ^= h >> np.uint64(33)
    h *= _MIX[1]
    h ^= h >> np.uint64(33)
    return h


def _powers() -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, for positions in one group."""
    if not _POWERS:
        inverse = pow(int(_BASE), -1, 1 << 64)
        for base in (int(_BASE), inverse):
            steps = np.full(GROUP_BYTES + 1, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS.append(np.multiply.accumulate(steps))
    return _POWERS


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]``; equal contents give equal hashes anywhere.

    Spans must be ordered and must not overlap.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    up, down = _powers()
    first = 0
    while first < len(starts):
        low = int(starts[first])
        last = int(np.searchsorted(ends, low + GROUP_BYTES, side="right"))
        if last <= first:  # one span longer than a group
            digest = hashlib.blake2b(data[low : int(ends[first])].tobytes(), digest_size=8).digest()
            out[first] = int.from_bytes(digest, "little")
            first += 1
            continue
        part = data[low : int(ends[last - 1])].astype(np.uint64)
        part += np.uint64(1)
        part *= up[: len(part)]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part, dtype=np.uint64)))
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mix((sums[b] - sums[a]) * down[a])
        first = last
    return out


def spans(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that are no separators."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    steps = np.diff(inside)
    return np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)


def rolling_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive word hashes."""
    count = len(words) - width + 1
    out = np.zeros(max(0, count), np.uint64)
    for i in range(width if count > 0 else 0):
        out *= _STEP
        out += words[i : i + count]
    return mix(out)


@dataclass
class Group:
    """Several texts in one byte array, each followed by one line feed."""

    rows: range
    data: np.ndarray
    starts: np.ndarray  # of each text, and the end of the array

    def words(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, and for each text the number of words before it."""
        a, b = spans(self.data, separators)
        return a, b, np.searchsorted(a, self.starts)


def text_groups(texts: pa.Array) -> Iterator[Group]:
    """The texts of an Arrow column, in groups of about ``GROUP_BYTES``; null counts as empty.

    A text longer than that forms a group of its own.
    """
    texts = texts.cast(pa.binary())
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    first = size = 0
    for i, length in enumerate(lengths):
        if size and size + length >= GROUP_BYTES:
            yield _group(texts, first, i)
            first, size = i, 0
        size += length + 1
    if first < len(lengths):
        yield _group(texts, first, len(lengths))


def _group(texts: pa.Array, first: int, last: int) -> Group:
    part = [v or b"" for v in texts.slice(first, last - first).to_pylist()]  # the others are not copied yet
    data = np.frombuffer(b"\n".join(part) + b"\n", dtype=np.uint8)
    starts = np.zeros(len(part) + 1, dtype=np.int64)
    np.cumsum([len(v) + 1 for v in part], out=starts[1:])
    return Group(range(first, last), data, starts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, ``count`` from each, end to end."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total, dtype=np.int64) - np.repeat(before - starts, counts)
