"""Removal of repeated lines by an exact set-similarity join.

A line is the set of its words, where the second "the" of a line is another token than the
first. Two lines match if their Jaccard similarity reaches a threshold. With the tokens of all
lines in one order, rare words first, two matching lines share a token among the first few of
each (the prefix), so only such lines are compared, after filters on the number of tokens, on the
token's position and on parity bits of the tokens. What passes is compared token by token.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import BLANKS, LOWER, mix, ranges, span_hashes, text_groups
from tessera.llm.blocking import CHUNK, join_roots, meeting_groups
from tessera.operators.components import connected_components
from tessera.session import materialize

SIMILARITY = 0.8

#: Cells of the table of word frequencies, one byte each. Words that share a cell count together,
#: which can make the order less apt but never wrong.
CELLS = 1 << 24

_SLICE = 1 << 16

#: Pairs of lines whose tokens are compared at once.
_PAIRS = 64

#: Lines that one task compares token by token, about.
_LINES_PER_TASK = 4_000

#: Tasks that compare lines, for each task that reads texts.
_TASKS_PER_SPLIT = 4
_SECOND = np.uint64(0xD6E8FEB86659FD93)


def _cell_table(rows: DataFrame, cells_of: Callable[[pa.RecordBatch], Iterable[np.ndarray]]) -> Broadcast:
    """Counts the cells that ``cells_of`` finds in ``rows``, as one byte each: 0, 1, and then rising with log(n).

    A task sends its counts by slices of the table. They are added up in two steps, so that no task holds
    the slices of more than about twice the square root of all tasks.
    """

    def packed(counts: np.ndarray) -> tuple[bytes, bytes]:
        used = np.flatnonzero(counts)
        return used.astype(np.uint16).tobytes(), counts[used].astype(np.int64).tobytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for cells in cells_of(batch):
                np.add.at(counts, cells, np.uint32(1))
        part = math.isqrt(TaskContext.get().partitionId())
        for i in range(0, CELLS, _SLICE):
            used, n = packed(counts[i : i + _SLICE])
            if used:
                yield pa.RecordBatch.from_pylist([{"slice": i // _SLICE, "part": part, "used": used, "n": n}])

    def total(table: pa.Table) -> np.ndarray:
        counts = np.zeros(_SLICE, np.int64)
        for used, n in zip(table["used"].to_pylist(), table["n"].to_pylist()):
            counts[np.frombuffer(used, np.uint16)] += np.frombuffer(n, np.int64)
        return counts

    def add(table: pa.Table) -> pa.Table:
        used, n = packed(total(table))
        return pa.table({"slice": table["slice"][:1], "used": [used], "n": [n]})

    def level(table: pa.Table) -> pa.Table:
        counts = total(table)
        levels = np.where(counts > 0, np.minimum(1 + np.floor(6 * np.log2(np.maximum(counts, 1))), 255), 0)
        return pa.table({"slice": table["slice"][:1], "levels": [levels.astype(np.uint8).tobytes()]})

    counted = rows.mapInArrow(count, "slice long, part long, used binary, n binary")
    sums = counted.groupBy("slice", "part").applyInArrow(add, "slice long, used binary, n binary")
    table = np.zeros(CELLS, np.uint8)
    for row in sums.groupBy("slice").applyInArrow(level, "slice long, levels binary").collect():  # CELLS bytes in all
        table[row.slice * _SLICE : (row.slice + 1) * _SLICE] = np.frombuffer(row.levels, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(table)


def _line_words(texts: pa.Array, min_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each group of texts: hashes of the words in lines of ``min_words`` words or more, the line of each word, and
    for each line its text and its number in the text."""
    for group in text_groups(texts):
        starts, ends, _ = group.words(BLANKS)
        breaks = np.flatnonzero(group.data == 0x0A)  # every text ends with one
        line = np.searchsorted(breaks, starts)
        sizes = np.bincount(line, minlength=len(breaks))
        chosen = sizes >= min_words
        kept = chosen[line]
        hashes = span_hashes(LOWER[group.data], starts, ends)[kept]
        lines = np.flatnonzero(chosen)
        text = np.searchsorted(group.starts, breaks[lines], side="right") - 1
        first = np.searchsorted(breaks, group.starts[text])
        yield hashes, np.repeat(np.arange(len(lines)), sizes[lines]), text + group.rows.start, lines - first


#: Parity bits of a line's tokens. Long lines have 256, in four columns; folded in half, they compare with the 128 of others.
_PARITY = ("b1", "b2", "b3", "b4")

#: Tokens from which a line is long: with 128 bits, many unrelated lines of this size would pass.
_LONG = 128

_LINE = "doc_id long, line int, k1 long, k2 long, size int, " + ", ".join(f"{b} long" for b in _PARITY)

#: Bits of a posting that hold the token's position in its line; larger positions count as the largest.
_PLACE_BITS = 12


def _scan(
    docs: DataFrame, levels: Broadcast, min_words: int, similarity: float, only: Broadcast | None = None
) -> DataFrame:
    """One row per line: its place, a 128-bit key of its token set, its size, parity bits of its
    tokens, and tokens as packed 64-bit integers.

    These are the prefix, as postings (token and position in one number), or null for a line
    that equals an earlier one of the same batch. With ``only``, a table of document ids and first keys to
    look at, they are all tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if only is not None:
                batch = batch.filter(pa.array(only.value[_cells(batch.column(0).to_numpy())] > 0))
            parts = [
                _token_sets(words, line, levels.value, similarity, batch.column(0).to_numpy()[text], number, only)
                for words, line, text, number in _line_words(batch.column(1), min_words)
                if len(words)
            ]
            if parts:
                rows = pa.concat_tables(parts).combine_chunks()
                if only is None:
                    _, again = _first_of_class(rows)
                    tokens = pc.if_else(pa.array(again), None, rows["tokens"].chunk(0))
                    rows = rows.set_column(rows.num_columns - 1, "tokens", tokens)
                yield from rows.to_batches()

    return docs.mapInArrow(run, _LINE + ", tokens binary")


def _cells(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.int64).view(np.uint64)) % np.uint64(CELLS)).astype(np.int64)


def _pack(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose rows hold the 64-bit ``values`` in turn, each row as many as ``counts`` says."""
    ends = 8 * np.r_[0, np.cumsum(counts)].astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _unpack(tokens: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The numbers in all rows of a column of packed 64-bit integers."""
    return np.frombuffer(b"".join(tokens.to_pylist()), np.uint64)


def _parity(tokens: np.ndarray, begins: np.ndarray, columns: int) -> list[np.ndarray]:
    """Parity bits of the tokens of each line, 64 in each of up to eight columns."""
    word, flag = (tokens >> np.uint64(61)) % np.uint64(columns), np.uint64(1) << ((tokens >> np.uint64(55)) & np.uint64(63))
    return [np.bitwise_xor.reduceat(np.where(word == i, flag, np.uint64(0)), begins) for i in range(columns)]


def _token_order(line: np.ndarray, level: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The order of the words by line, level and hash."""
    # One number with the first 36 bits of the hash sorts much faster, and almost always suffices.
    key = (line.astype(np.uint64) << np.uint64(44)) | (level.astype(np.uint64) << np.uint64(36)) | (words >> np.uint64(28))
    order = np.argsort(key)
    tie = np.flatnonzero(np.diff(key[order]) == 0)
    if line[-1] >> 20 or (words[order[tie]] != words[order[tie + 1]]).any():
        order = np.lexsort((words, line * 256 + level))
    return order


def _token_sets(
    words: np.ndarray, line: np.ndarray, levels: np.ndarray, similarity: float, doc_ids: np.ndarray, number: np.ndarray,
    only: Broadcast | None,
) -> pa.Table:
    """The rows of :func:`_scan` for the lines of one group of texts."""
    level = levels[words % np.uint64(CELLS)]
    order = _token_order(line, level, words)
    words, line, level = words[order], line[order], level[order]
    # The second, third ... of equal words in a line are tokens of their own.
    place = np.arange(len(words))
    new = np.r_[True, (words[1:] != words[:-1]) | (line[1:] != line[:-1])]
    repeat = (place - np.maximum.accumulate(np.where(new, place, 0))).astype(np.uint64)
    tokens = np.where(repeat > 0, mix(words + repeat * _SECOND), words)
    begins = np.flatnonzero(np.r_[True, line[1:] != line[:-1]])
    sizes = np.diff(np.r_[begins, len(words)])
    keys = np.add.reduceat(tokens, begins).view(np.int64)
    columns = {
        "doc_id": doc_ids.astype(np.int64),
        "line": number.astype(np.int32),
        "k1": keys,
        "k2": np.add.reduceat(mix(tokens ^ _SECOND), begins).view(np.int64),
        "size": sizes.astype(np.int32),
    }
    if only is None:
        position = place - np.repeat(begins, sizes)
        longest = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64)
        # A word that no other line holds cannot be shared.
        shared = (position <= np.repeat(longest, sizes)) & (level > 1)
        # Very short lines can match only equal ones, which need no comparison.
        shared &= np.repeat((1 - similarity) * sizes >= similarity - 1e-9, sizes)
        counts = np.add.reduceat(shared.astype(np.int64), begins)
        low = (1 << _PLACE_BITS) - 1
        values = (tokens[shared] & ~np.uint64(low)) | np.minimum(position[shared], low).astype(np.uint64)
    else:
        counts, values = sizes, tokens
    b1, b2, b3, b4 = _parity(tokens, begins, 4)
    compared, long = counts > 0, sizes >= _LONG
    for name, bits, used in zip(_PARITY, (b1 ^ b3, b2 ^ b4, b3, b4), (compared, compared, compared & long, compared & long)):
        columns[name] = np.where(used, bits, 0).astype(np.uint64).view(np.int64)
    columns["tokens"] = _pack(values, counts)
    table = pa.table(columns)
    return table if only is None else table.filter(pa.array(only.value[_cells(keys)] > 0))


def _first_of_class(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Lines that come first among those with their token set, and lines that do not."""
    k1, k2, doc, line = (rows[c].to_numpy() for c in ("k1", "k2", "doc_id", "line"))
    order = np.lexsort((line, doc, k2, k1))
    new = np.r_[True, (np.diff(k1[order]) != 0) | (np.diff(k2[order]) != 0)][: len(order)]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    again = np.zeros(len(order), bool)
    # Rows that repeat a document have their lines at one and the same place.
    again[order] = (doc[order] != doc[first]) | (line[order] != line[first])
    return order[new], again


_POSTING = ("k1", "size", *_PARITY, "position", "meeting")


def _postings(classes: DataFrame, crowds: Broadcast, tasks: int) -> DataFrame:
    """A posting for each prefix token that another line may share; lines meet on such tokens.

    Lines of a very common token are dealt into chunks, and every two chunks meet. A row holds the
    postings of many lines for one ``task``, each column as packed 64-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            row = np.repeat(np.arange(len(batch)), pc.binary_length(lines["tokens"]).to_numpy() // 8)
            posting = _unpack(lines["tokens"])
            token = posting >> np.uint64(_PLACE_BITS)
            crowd = crowds.value[_cells(token)]
            row, posting, token, crowd = (x[crowd > 1] for x in (row, posting, token, crowd))
            chunks = np.ceil(2 ** (crowd / 6) / CHUNK).astype(np.int64)
            other = ranges(np.zeros(len(chunks), np.int64), chunks)
            row, posting, token, chunks = (np.repeat(x, chunks) for x in (row, posting, token, chunks))
            mine = (mix(lines["k1"].to_numpy()[row].view(np.uint64)) % chunks.astype(np.uint64)).astype(np.int64)
            pair = np.minimum(mine, other) * (1 << 20) + np.maximum(mine, other)
            meeting = mix(token ^ mix(pair.astype(np.uint64)))
            task = (meeting % np.uint64(tasks)).astype(np.int64)
            order = np.argsort(task, kind="stable")
            used, counts = np.unique(task, return_counts=True)
            own = {"position": posting & np.uint64((1 << _PLACE_BITS) - 1), "meeting": meeting}
            columns = [own[c][order] if c in own else lines[c].to_numpy().astype(np.int64)[row[order]] for c in _POSTING]
            yield pa.RecordBatch.from_arrays([pa.array(used), *(_pack(c, counts) for c in columns)], names=["task", *_POSTING])

    schema = ", ".join(["task long", *(f"{c} binary" for c in _POSTING)])
    return classes.select("k1", "size", *_PARITY, "tokens").mapInArrow(run, schema)


def _may_match(t: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the pairs of rows ``a`` and ``b`` can be similar lines, by sizes, positions and parity bits."""
    x, y = t["size"][a], t["size"][b]
    need = np.ceil(similarity / (1 + similarity) * (x + y) - 1e-9).astype(np.int64)  # common tokens
    i, j = t["position"][a], t["position"][b]
    fits = (np.minimum(x - i, y - j) + np.minimum(i, j) >= need) | (np.maximum(i, j) == (1 << _PLACE_BITS) - 1)
    fits &= np.minimum(x, y) >= np.ceil(similarity * np.maximum(x, y) - 1e-9)
    pairs = np.flatnonzero(fits)
    a, b, x, y, need = a[pairs], b[pairs], x[pairs], y[pairs], need[pairs]
    folded = np.minimum(x, y) < _LONG
    apart = np.zeros(len(pairs), np.int64)
    for near, far in (("b1", "b3"), ("b2", "b4")):
        half = np.where(folded, 0, t[far][a] ^ t[far][b]).view(np.uint64)
        apart += np.bitwise_count(half)
        apart += np.bitwise_count((t[near][a] ^ t[near][b]).view(np.uint64) ^ half)
    return pairs[x + y - apart >= 2 * need]


def _last_by_size(meeting: np.ndarray, size: np.ndarray, similarity: float) -> np.ndarray:
    """For rows in order of meeting and size, the last row of each one's meeting that is not too long to match."""
    order = np.cumsum(np.r_[0, np.diff(meeting) != 0][: len(size)]) * (1 << 32)
    limit = np.floor(size / similarity + 1e-9).astype(np.int64)
    return np.searchsorted(order + size, order + limit, side="right") - 1


def _later_matches(table: pa.Table, similarity: float) -> np.ndarray:
    """Whether each line matches an earlier one of its meeting, token by token.

    ``table`` is in order of meeting and size.
    """
    doc, line, size = (table[c].to_numpy().astype(np.int64) for c in ("doc_id", "line", "size"))
    last = _last_by_size(table["meeting"].to_numpy(), size, similarity)
    order = np.lexsort((line, doc))
    place = np.zeros(len(table), np.int64)  # repeated rows share a place
    place[order] = np.cumsum(np.r_[0, (np.diff(doc[order]) != 0) | (np.diff(line[order]) != 0)][: len(table)])

    values = _unpack(table["tokens"])
    begins = np.cumsum(size) - size
    parity = _parity(values, begins, 8)
    names, tokens = np.unique(values, return_inverse=True)
    held, gone = np.zeros(len(names), bool), np.zeros(len(table), bool)
    room = size * ((1 - similarity) / (1 + similarity)) + 1e-6  # tokens that only one of two lines may hold

    def matches(row: int, others: np.ndarray) -> np.ndarray:
        shared = held[tokens[ranges(begins[others], size[others])]].astype(np.int64)
        common = np.add.reduceat(shared, np.cumsum(size[others]) - size[others])
        return common >= similarity * (size[row] + size[others] - common) - 1e-9

    for row in np.flatnonzero(last > np.arange(len(table))):
        others = slice(row + 1, last[row] + 1)
        apart = np.bitwise_count(parity[0][others] ^ parity[0][row]).astype(np.int16)
        for bits in parity[1:]:
            apart += np.bitwise_count(bits[others] ^ bits[row])
        near = np.flatnonzero(apart <= room[others] + room[row]) + row + 1
        later = near[(place[near] > place[row]) & ~gone[near]]
        earlier = near[place[near] < place[row]] if not gone[row] else near[:0]
        if not len(later) and not len(earlier):
            continue
        mine = tokens[begins[row] : begins[row] + size[row]]
        held[mine] = True
        for first in range(0, len(later), _PAIRS):
            part = later[first : first + _PAIRS]
            gone[part] = matches(row, part)
        for first in range(0, len(earlier), _PAIRS):
            if matches(row, earlier[first : first + _PAIRS]).any():
                gone[row] = True
                break
        held[mine] = False
    return gone


def repeated_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 1,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Every line that matches an earlier one: ``doc_id``, ``line`` (from 0).

    Lines follow each other by document id and line number. Words are runs without blanks, with
    A-Z in lower case. Lines of ``min_words`` words or more take part, by default all but blank ones. Rows without an id do not;
    rows that share one have their lines at the same places, which do not repeat each other.
    """
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    chosen = chosen.where("doc_id is not null")

    def word_cells(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for hashes, *_ in _line_words(batch.column(0), min_words):
            yield (hashes % np.uint64(CELLS)).astype(np.int64)

    levels = _cell_table(chosen.select("text"), word_cells)
    lines = _scan(chosen, levels, min_words, similarity)

    # Lines with equal token sets form a class, of which all but the first line go.
    def mark(table: pa.Table) -> pa.Table:
        settled = table.filter(table["tokens"].is_null())
        table = table.filter(table["tokens"].is_valid())
        first, again = _first_of_class(table)
        gone = pa.concat_tables([settled, table.filter(pa.array(again))])
        gone = gone.set_column(gone.num_columns - 1, "tokens", pa.nulls(len(gone), table["tokens"].type))
        return pa.concat_tables([table.take(pa.array(first)), gone])

    spread = F.when(F.col("tokens").isNull(), F.xxhash64("doc_id")).otherwise(F.col("k1"))
    tasks = _TASKS_PER_SPLIT * chosen.rdd.getNumPartitions()
    classes = materialize(lines.groupBy(F.pmod(spread, F.lit(tasks))).applyInArrow(mark, lines.schema), "line-classes")
    equal = classes.where("tokens is null").select("doc_id", "line")
    firsts = classes.where("length(tokens) > 0")

    crowds = _cell_table(firsts.select("tokens"), lambda batch: [_cells(_unpack(batch.column(0)) >> np.uint64(_PLACE_BITS))])
    postings = _postings(firsts, crowds, tasks)

    def find_links(table: pa.Table) -> pa.Table:
        """Links that connect all lines which pass the filters, not all pairs of them."""
        t = {c: _unpack(table[c]).view(np.int64) for c in _POSTING}
        order = np.lexsort((t["size"], t["meeting"]))
        t = {c: values[order] for c, values in t.items()}
        last = _last_by_size(t["meeting"], t["size"], similarity)
        root, rows = np.arange(len(order)), np.arange(len(order))
        for shift in range(1, len(order)):
            rows = rows[rows + shift <= last[rows]]
            if not len(rows):
                break
            close = rows[_may_match(t, rows, rows + shift, similarity)]
            root = join_roots(root, close, close + shift)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"src": t["k1"][linked], "dst": t["k1"][root[linked]]})

    links = postings.groupBy("task").applyInArrow(find_links, "src long, dst long")
    clusters = connected_components(links).withColumnRenamed("node", "k1")
    members = materialize(firsts.select("doc_id", "line", "k1").join(clusters, "k1"), "line-clusters")

    # Only now are whole token sets needed, and only those of the clusters.
    only = _cell_table(members.select("doc_id", "k1"), lambda batch: [_cells(c.to_numpy()) for c in batch.columns])
    whole = _scan(chosen, levels, min_words, similarity, only).select("doc_id", "line", "k1", "size", "tokens")
    groups = meeting_groups(members, "component", "k1", task_rows=_LINES_PER_TASK)
    sets = whole.join(groups, ["doc_id", "line", "k1"])

    def find_matches(table: pa.Table) -> pa.Table:
        table = table.sort_by([("meeting", "ascending"), ("size", "ascending")])
        return table.select(["doc_id", "line"]).filter(pa.array(_later_matches(table, similarity)))

    similar = sets.groupBy("task").applyInArrow(find_matches, "doc_id long, line int")
    return equal.unionByName(similar).distinct()


def drop_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", most: float = 1.0, **options: float
) -> DataFrame:
    """The documents without their :func:`repeated_lines`, in the same columns.

    A document that loses its last word with them is dropped, and so is one that loses more than the share
    ``most`` of its characters: what is left of an edited copy are scraps. Documents that had no words before,
    null texts and rows without an id stay as they are. Rows that share an id are treated alike:
    a line number found for one of them is removed from all.
    """
    gone = repeated_lines(docs, id_column, text_column, **options).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    whole = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), F.struct("*").alias("row"))
    joined = whole.join(gone, "doc_id", "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    changed = joined.select("row", "lines", text.alias("text"), ((1 - most) * F.length("text")).alias("least"))
    changed = changed.where(F.col("lines").isNull() | F.col("text").rlike("[^ \\t-\\r]") & (F.length("text") >= F.col("least")))
    return changed.select(*[F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns])
