"""Removal of benchmark passages from training texts.

Every run of ``width`` words of a benchmark item is a window. The windows are broadcast as a
hash set, and each task slides over the words of its documents. A hash that is found is verified
word by word before it counts. Where there are more windows than one broadcast may hold, the
documents pass several sets of windows, one after the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import LOWER, Group, byte_class, rolling_hashes, span_hashes, spans, text_groups

#: Consecutive words that count as copied.
WIDTH = 10

#: Windows in one broadcast (about 150 bytes each).
BLOCK_WINDOWS = 1_000_000

#: After A-Z are lower-cased, words are runs of digits, a-z and all characters beyond ASCII.
_SEPARATORS = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_FILTER_BITS = 20


def _words(text: bytes) -> list[bytes]:
    data = LOWER[np.frombuffer(text, np.uint8)]
    starts, ends = spans(data, _SEPARATORS)
    line = data.tobytes()
    return [line[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def _item_windows(items: DataFrame, width: int) -> DataFrame:
    """The distinct windows of every item: ``window`` (its words, joined by spaces), ``item``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                words = _words(text or b"")
                found = {b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} - {b""}
                columns = [pa.array(list(found), pa.binary()).cast(pa.string()), pa.array([item] * len(found), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["window", "item"])

    return items.mapInArrow(run, "window string, item string").distinct()


class _WindowSet:
    """Finds the windows of one broadcast in groups of texts."""

    def __init__(self, table: pa.Table):
        self.items: dict[bytes, list[str]] = {}
        for window, item in zip(table["window"].cast(pa.binary()).to_pylist(), table["item"].to_pylist()):
            self.items.setdefault(window, []).append(item)
        by_width: dict[int, list[bytes]] = {}
        for window in self.items:
            by_width.setdefault(window.count(b" ") + 1, []).append(window)
        self.widths = {}
        for width, windows in by_width.items():
            line = np.frombuffer(b" ".join(windows), np.uint8)
            words = span_hashes(line, *spans(line, _SEPARATORS)).reshape(-1, width)
            hashes = np.sort(np.concatenate([rolling_hashes(w, width) for w in words]))
            quick = np.zeros(1 << _FILTER_BITS, bool)
            quick[hashes >> np.uint64(64 - _FILTER_BITS)] = True
            self.widths[width] = (hashes, quick)

    def search(self, group: Group) -> tuple[np.ndarray, list[tuple[int, int, int, int, int, list[str]]]]:
        """Words in each text, and every hit: text, first and last word, its bytes, its items."""
        data = LOWER[group.data]
        starts, ends = spans(data, _SEPARATORS)
        first = np.searchsorted(starts, group.starts)
        words = span_hashes(data, starts, ends)
        hits = []
        for width, (known, quick) in self.widths.items():
            hashes = rolling_hashes(words, width)
            at = np.flatnonzero(quick[hashes >> np.uint64(64 - _FILTER_BITS)])
            at = at[known[np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)] == hashes[at]]
            text = np.searchsorted(first, at, side="right") - 1
            inside = at + width <= first[text + 1]
            for begin, row in zip(at[inside].tolist(), text[inside].tolist()):
                stop = begin + width
                window = b" ".join(data[a:b].tobytes() for a, b in zip(starts[begin:stop], ends[begin:stop]))
                if items := self.items.get(window):
                    low, high = starts[begin] - group.starts[row], ends[stop - 1] - group.starts[row]
                    hits.append((row, begin - int(first[row]), stop - int(first[row]), int(low), int(high), items))
        return np.diff(first), hits


_HIT = "struct<first: long, stop: long, low: long, high: long>"


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = WIDTH,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Benchmark passages in every text, row by row: ``row``, ``text``, ``n_words``, ``hits``, ``items``.

    ``row`` is the input row without its text. ``hits`` are the merged spans of copied words, by
    word number (``first``, ``stop``) and by UTF-8 byte (``low``, ``high``). ``items`` are the ids, as text and in
    order, of the items with a copied window. An item of fewer than ``width`` words is one window. Null texts
    and items have no words, and an empty benchmark gives no hits. Items without an id share the empty id.
    Repeated rows are all returned.
    """
    windows = _item_windows(items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias(item_id), F.col(item_text)), width).persist()
    blocks = max(1, -(-windows.count() // block_windows))
    others = [c for c in docs.columns if c != text_column]
    out = docs.select(
        F.struct(*[F.col(c) for c in others]).alias("row"),
        F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(f"array<{_HIT}>").alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(blocks)) == block)
        known = docs.sparkSession.sparkContext.broadcast(part.toArrow())  # about block_windows rows
        out = out.mapInArrow(_scanner(known), out.schema)
    windows.unpersist()
    return out


def _scanner(known: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _WindowSet(known.value)
        for batch in batches:
            words = np.zeros(len(batch), np.int64)
            hits, items = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            for group in text_groups(batch.column(1)):
                counts, found = windows.search(group)
                words[group.rows.start : group.rows.stop] = counts
                touched = set()
                for row, first, stop, low, high, names in found:
                    row += group.rows.start
                    touched.add(row)
                    hits[row].append({"first": first, "stop": stop, "low": low, "high": high})
                    items[row] += names
                for row in touched:
                    hits[row], items[row] = _merged(hits[row]), sorted(set(items[row]))
            columns = [
                batch.column(0), batch.column(1), pa.array(words),
                pa.array(hits, batch.schema.field(3).type), pa.array(items, batch.schema.field(4).type),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return run


def _merged(hits: list[dict[str, int]]) -> list[dict[str, int]]:
    """The same spans in order, with those that touch or overlap joined."""
    out: list[dict[str, int]] = []
    for hit in sorted(hits, key=lambda h: h["first"]):
        if out and hit["first"] <= out[-1]["stop"]:
            if hit["stop"] > out[-1]["stop"]:
                out[-1] |= {"stop": hit["stop"], "high": hit["high"]}
        else:
            out.append(dict(hit))
    return out


def passage_report(found: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One line per row of :func:`find_passages`: counts, and a digest of the items found."""
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["stop"] - h["first"])
    return found.select(
        F.col("row")[id_column].alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def remove_passages(docs: DataFrame, items: DataFrame, text_column: str = "text", most: float = 0.5, **options) -> DataFrame:
    """The documents without copied benchmark passages, in the same columns.

    A passage is cut out of its text. A document is dropped if more than the share ``most`` of its
    words is copied. All others stay as they are, null and empty texts included.
    """
    found = find_passages(docs, items, text_column, **options)
    copied = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["stop"] - h["first"])
    raw = F.encode("text", "UTF-8")
    # What lies between the spans: from the end of one to the start of the next.
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform("hits", lambda h: h["high"]))
    ends = F.concat(F.transform("hits", lambda h: h["low"]), F.array(F.octet_length("text").cast("long")))
    between = F.zip_with(starts, ends, lambda a, b: F.decode(F.substring(raw, (a + 1).cast("int"), (b - a).cast("int")), "UTF-8"))
    text = F.when(F.size("hits") == 0, F.col("text")).otherwise(F.array_join(between, ""))
    kept = found.where(copied <= most * F.col("n_words"))
    return kept.select(*[text.alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])
