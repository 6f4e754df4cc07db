"""Packing of tokenised documents into training sequences of several lengths.

Each task packs the documents it reads, a bounded buffer at a time, so packing needs no
shuffle and no view of the whole collection. Documents are routed by length to windows of
several sizes (tiers). Every tier is packed from its longest piece down; gaps in a window are
filled with the longest piece that fits, from the same or a shorter tier, and a gap that no
piece fits is filled by cutting one. Only the last window of a buffer can stay part empty.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokens import broadcast_file, shared_encoder

#: Window sizes in tokens. Full windows of these sizes need no padding.
TIERS = (128, 256, 512, 1024)

#: Tokens that are packed together; they take four bytes each in the task's memory.
BUFFER_TOKENS = 8_000_000

#: Tokens in one training step of :func:`pack_documents`.
STEP_TOKENS = 1 << 16


class Placement(NamedTuple):
    """A piece of item ``item``: ``length`` tokens from ``start``, at ``offset`` of a window."""

    item: int
    start: int
    length: int
    window: int
    offset: int


class _Lengths:
    """Pieces by length, with the longest piece up to a limit found quickly."""

    def __init__(self, longest: int):
        self._at: list[list[tuple[int, int]]] = [[] for _ in range(longest + 1)]
        self._used = 0  # bit n is set if there is a piece of length n

    def add(self, item: int, start: int, length: int) -> None:
        if length:
            self._at[length].append((item, start))
            self._used |= 1 << length

    def take(self, limit: int, least: int = 1) -> tuple[int, int, int] | None:
        """Remove and return the longest piece of at most ``limit`` and at least ``least``."""
        length = (self._used & ((2 << limit) - 1)).bit_length() - 1
        if length < least:
            return None
        item, start = self._at[length].pop()
        if not self._at[length]:
            self._used ^= 1 << length
        return item, start, length


def pack(lengths: Sequence[int], tiers: Sequence[int] = TIERS) -> tuple[list[Placement], list[int]]:
    """Place every token of items with these lengths; returns placements and window sizes.

    Items of length 0 get no placement. Every window is full but for one at most, which
    has the size of the longest tier.
    """
    tiers = sorted(tiers)
    longest = tiers[-1]
    placed: list[Placement] = []
    sizes: list[int] = []
    rest = _Lengths(longest)
    for item, length in enumerate(lengths):
        whole = length - length % longest
        for start in range(0, whole, longest):
            placed.append(Placement(item, start, longest, len(sizes), 0))
            sizes.append(longest)
        rest.add(item, whole, length - whole)
    left: list[tuple[int, int, int]] = []  # pieces of a window that could not be filled
    for size, below in zip(reversed(tiers), [*reversed(tiers[:-1]), 0]):
        while first := rest.take(size, below + 1):
            window, gap = [first], size - first[2]
            while gap and (piece := rest.take(gap)):
                window.append(piece)
                gap -= piece[2]
            if gap and (piece := rest.take(longest)):  # longer than the gap
                item, start, length = piece
                window.append((item, start, gap))
                rest.add(item, start + gap, length - gap)
                gap = 0
            if gap:
                left += window
                break
            _place(window, placed, sizes, size)
    # At most one part-filled window per tier is left; together they fill longest windows.
    window, gap = [], longest
    for item, start, length in left:
        while length:
            part = min(gap, length)
            window.append((item, start, part))
            start, length, gap = start + part, length - part, gap - part
            if not gap:
                _place(window, placed, sizes, longest)
                window, gap = [], longest
    if window:
        _place(window, placed, sizes, longest)
    return placed, sizes


def _place(window: list[tuple[int, int, int]], placed: list[Placement], sizes: list[int], size: int) -> None:
    offset = 0
    for item, start, length in window:
        placed.append(Placement(item, start, length, len(sizes), offset))
        offset += length
    sizes.append(size)


def balance(sizes: Sequence[int], step_tokens: int) -> list[int]:
    """A step for each window, so that steps hold about equal numbers of tokens.

    Windows go from the longest to the shortest, each to the step with the fewest tokens.
    """
    steps = [(0, step) for step in range(max(1, -(-sum(sizes) // step_tokens)))]
    out = [0] * len(sizes)
    for window in sorted(range(len(sizes)), key=lambda w: -sizes[w]):
        tokens, step = steps[0]
        out[window] = step
        heapq.heapreplace(steps, (tokens + sizes[window], step))
    return out


SCHEMA = (
    "doc_id long, doc_tokens long, start long, length long, ids binary, "
    "sequence_id long, offset long, sequence_size int, step_id long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 0,
    tiers: Sequence[int] = TIERS,
    buffer_tokens: int = BUFFER_TOKENS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """Tokenise documents and pack all their ids, one row per piece of a document.

    ``ids`` holds the piece as little-endian unsigned 32-bit integers. Pieces of one
    ``sequence_id`` follow each other by ``offset`` without gaps; a reader pads a sequence to
    ``sequence_size``, and takes the sequences of one ``step_id`` as one balanced training step.

    ``end_id`` closes every document, so null and empty texts give one token. Repeated rows
    are packed once each; a null id stays null. Other columns of ``docs`` play no part. The
    numbers of sequences depend on how the input is dealt to tasks: write the result before
    using it twice.
    """
    spec = broadcast_file(docs.sparkSession, tokenizer_path)
    end = end_id.to_bytes(4, "little")
    names = [f.split()[0] for f in SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(spec)
        next_id = next_step = TaskContext.get().partitionId() << 40
        ids: list[int | None] = []
        tokens: list[bytes] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id, next_step
            placed, sizes = pack([len(t) // 4 for t in tokens], tiers)
            steps = balance(sizes, step_tokens)
            for i in range(0, len(placed), 10_000):
                rows = [
                    (
                        ids[p.item], len(tokens[p.item]) // 4, p.start, p.length,
                        tokens[p.item][4 * p.start : 4 * (p.start + p.length)],
                        next_id + p.window, p.offset, sizes[p.window], next_step + steps[p.window],
                    )
                    for p in placed[i : i + 10_000]
                ]
                types = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 2 + [pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names
                )
            next_id += len(sizes)
            next_step += max(steps, default=-1) + 1

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                tokens.append(encoder.encode(text or "") + end)
                held += len(tokens[-1]) // 4
                if held >= buffer_tokens:
                    yield from flush()
                    ids, tokens, held = [], [], 0
        if ids:
            yield from flush()

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, SCHEMA)
