"""Near-duplicate documents by SimHash fingerprints, compared in bit slices.

Fingerprints within ``radius`` bits agree on at least one of ``radius + 1`` equal parts, so
only fingerprints that share a part are compared. The members of many such groups are laid out
as bit planes: plane *n* holds bit *n* of all fingerprints. One pass over the planes then
compares every member with the one ``shift`` places further on, counting differing bits in
bitwise counters, and drops the bytes in which no pair can be within the radius any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import BLANKS, LOWER, Group, ranges, text_groups
from tessera.llm.blocking import join_roots, meeting_groups
from tessera.operators.components import connected_components
from tessera.session import materialize

def _fingerprints(group: Group, words: int, seed: int) -> np.ndarray:
    """The fingerprint of each text of a group."""
    starts, ends, first = group.words(BLANKS)
    lengths = ends - starts
    # The words again, each followed by one space.
    stops = np.cumsum(lengths + 1)
    begins = stops - lengths - 1
    line = np.full(int(stops[-1]) if len(stops) else 0, 0x20, dtype=np.uint8)
    line[ranges(begins, lengths)] = LOWER[group.data[ranges(starts, lengths)]]
    text = line.tobytes()
    n_words = np.diff(first)
    n_shingles = np.where(n_words > words, n_words - words + 1, np.minimum(n_words, 1))
    index = ranges(first[:-1], n_shingles)
    last = np.minimum(index + words, np.repeat(first[1:], n_shingles)) - 1
    digest = xxhash.xxh64_intdigest
    out = np.zeros(len(n_words), dtype=np.uint64)
    counts = np.zeros((len(n_words), 64), dtype=np.int64)
    doc = np.repeat(np.arange(len(n_words)), n_shingles)
    for at in range(0, len(index), 1 << 17):
        part = slice(at, at + (1 << 17))
        spans = zip(begins[index[part]].tolist(), (stops[last[part]] - 1).tolist())
        hashes = np.array([digest(text[a:b], seed) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        docs, edges = np.unique(doc[part], return_index=True)
        counts[docs] += np.add.reduceat(bits, edges, axis=0, dtype=np.int32)
    set_bits = 2 * counts > n_shingles[:, None]
    if len(out):
        out = np.packbits(set_bits, axis=1, bitorder="little").view("<u8").ravel()
    return out


def fingerprints(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """A 64-bit SimHash of every text: ``doc_id`` and ``fingerprint`` (signed).

    Words are runs without blanks, with A-Z in lower case. A bit is set if it is set in more than
    half of the XXH64 hashes of the word shingles. A text with fewer words than a shingle has one
    shingle of all of them; a null text, or one without words, has fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in text_groups(batch.column(1)):
                ids = batch.column(0).slice(group.rows.start, len(group.rows))
                prints = pa.array(_fingerprints(group, shingle_words, seed).view(np.int64), pa.int64())
                yield pa.RecordBatch.from_arrays([ids, prints], names=["doc_id", "fingerprint"])

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, fingerprint long")


def _shifted_planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes of the fingerprints, moved by 0 to 7 places: ``[move, plane, byte]``."""
    padded = np.concatenate((prints, np.zeros(16, np.uint64)))
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    return np.stack([np.packbits(bits[:, move : move + len(prints) + 8], axis=1) for move in range(8)])


def _within(planes: np.ndarray, shift: int, live: np.ndarray, radius: int) -> np.ndarray:
    """Rows whose fingerprint is within ``radius`` bits of the one ``shift`` rows further on.

    ``live`` holds a bit for each row that is to be compared. Differences are counted in
    bitwise counters that start so high that a row's count overflows once it exceeds the radius.
    """
    size = len(live)
    there = planes[shift % 8][:, shift // 8 : shift // 8 + size]
    here = planes[0][:, : there.shape[1]]
    over = ~live[: there.shape[1]]
    width = radius.bit_length()
    start = (1 << width) - 1 - radius
    counters = [np.full(len(over), 0xFF if start >> i & 1 else 0, np.uint8) for i in range(width)]
    place = np.arange(len(over))
    for first in range(0, 64, 8):
        for plane in range(first, first + 8):
            carry = here[plane] ^ there[plane]
            for counter in counters:
                carry, counter[:] = carry & counter, carry ^ counter
            over |= carry
        open_bytes = over != 0xFF
        if not open_bytes.any():
            return np.empty(0, np.int64)
        if open_bytes.mean() < 0.5:  # go on with the blocks that still hold a pair
            place, over = place[open_bytes], over[open_bytes]
            counters = [c[open_bytes] for c in counters]
            here, there = here[:, open_bytes], there[:, open_bytes]
    byte, bit = np.nonzero(np.unpackbits(~over[:, None], axis=1))
    return place[byte] * 8 + bit


def close_links(groups: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Row numbers of links that connect all fingerprints within ``radius`` bits of each other.

    Only rows with equal ``groups`` are compared. Returns, for every row that is linked to
    another one, the row and the first row of its cluster, not all pairs.
    """
    _, group, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.lexsort((group, -sizes[group]))  # large groups first: long shifts need only a prefix
    group, prints = group[order], prints[order]
    sizes = sizes[group]
    left = sizes - (np.arange(len(group)) - np.maximum.accumulate(
        np.where(np.r_[True, group[1:] != group[:-1]], np.arange(len(group)), 0))) - 1
    root = np.arange(len(group))
    planes = _shifted_planes(prints)
    for shift in range(1, int(sizes.max(initial=1))):
        rows = int(np.searchsorted(-sizes, -shift))  # rows of groups larger than the shift
        rows_here = _within(planes, shift, np.packbits(left[:rows] >= shift), radius)
        root = join_roots(root, rows_here, rows_here + shift)
    linked = np.flatnonzero(root != np.arange(len(root)))
    return np.stack((order[linked], order[root[linked]]))


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Groups of near-equal texts: ``doc_id``, ``fingerprint``, ``component_id``.

    Texts are linked if their fingerprints differ in at most ``radius`` bits, and a component
    holds all texts that a chain of links connects; it is named by its smallest id. All texts
    without words link to each other. Rows that repeat an id give one result row each and
    bind their fingerprints together. A row without an id has no component and links nothing.
    """
    rows = materialize(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    known = rows.where("doc_id is not null")
    prints = materialize(known.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")), "fingerprint-classes")

    # Parts: radius + 1 bit ranges, of which two fingerprints in the radius share at least one.
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    values = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    parts = prints.select("fingerprint", "rep", F.explode(values).alias("part"))

    members = meeting_groups(parts, "part", "rep")

    def compare(table: pa.Table) -> pa.Table:
        meetings, prints, reps = (table[c].to_numpy() for c in ("meeting", "fingerprint", "rep"))
        a, b = close_links(meetings, prints.view(np.uint64), radius)
        return pa.table({"src": reps[a], "dst": reps[b]})

    links = members.groupBy("task").applyInArrow(compare, "src long, dst long")
    # An id on several rows joins the classes of all its fingerprints.
    own = known.join(prints, "fingerprint").where("doc_id <> rep").select(F.col("doc_id").alias("src"), F.col("rep").alias("dst"))
    repeated = known.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("src"))
    links = links.unionByName(own.join(repeated, "src", "left_semi"))
    found = connected_components(links)
    classes = prints.join(found.withColumnRenamed("node", "rep"), "rep", "left")
    classes = classes.select("fingerprint", F.coalesce("component", "rep").alias("component_id"))
    named = rows.join(classes, "fingerprint", "left")
    return named.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_first_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: int) -> DataFrame:
    """One document of each group of :func:`near_duplicates`, in the same columns: that with the smallest id.

    Of several rows with that id, the one with the smallest text stays. Rows without an id all stay.
    """
    found = near_duplicates(docs, id_column, text_column, **options)
    later = found.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = materialize(repeated.join(later, "doc_id", "left_anti"), "repeated-ids")
    left_out = later.unionByName(repeated).withColumnRenamed("doc_id", "_id")
    kept = docs.join(left_out, docs[id_column] == F.col("_id"), "left_anti")
    if repeated.isEmpty():
        return kept
    again = docs.join(repeated.withColumnRenamed("doc_id", "_id"), docs[id_column] == F.col("_id"), "left_semi")
    smallest = F.min_by(F.struct("*"), F.coalesce(F.col(text_column), F.lit("")))
    again = again.groupBy(F.col(id_column).alias("_id")).agg(smallest.alias("_row"))
    return kept.unionByName(again.select("_row.*"))
