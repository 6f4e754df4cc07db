"""Columns of whole numbers as compressed bytes, so that many of them cross a shuffle as one row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard


def pack(*columns: np.ndarray) -> bytes:
    """Equally long columns of numbers as compressed byte planes."""
    planes = [np.ascontiguousarray(c.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes() for c in columns]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def unpack(data: bytes, columns: int) -> np.ndarray:
    """The columns that :func:`pack` got, as unsigned 64-bit numbers."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u8")[..., 0]


def bundles(place: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """The rows of each ``place``, packed, in their order."""
    if len(place) and place.max() < 1 << 16:
        place = place.astype(np.uint16)  # sorted much faster
    order = np.argsort(place, kind="stable")
    names, starts = np.unique(place[order], return_index=True)
    for name, part in zip(names.tolist(), np.split(order, starts[1:])):
        yield name, pack(*(c[part] for c in columns))
