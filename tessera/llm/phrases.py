"""Phrases that occur more often than their parts suggest, counted by dynamic itemset counting.

The collection is dealt into shards that are scanned in turn, again and again. Words are counted from
the first shard on. A longer phrase is counted from the first shard that is scanned after both phrases
one word shorter have reached the threshold, and is complete when every shard had its turn. So phrases
of all lengths are counted in the same scans, and only those that can be frequent are counted at all.

These scans count phrases by a part of their hash, so that counts take few bytes and no list of active
phrases is kept. Two bitmaps of fixed size say which phrases had reached the threshold now and at the last
scan of the same shard: an occurrence counts if its phrase is active now and was not then. Phrases that
share a place with others may be taken for frequent. A last scan therefore counts all phrases that are
left, by their texts, and so also those of the greatest length.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.batches import LOWER, Group, byte_class, mix, ranges, span_hashes, spans, text_groups
from tessera.llm.packed import bundles, unpack
from tessera.session import fresh_dir, materialize

#: Bits of the two bitmaps. More bits save work once billions of phrases are frequent.
SLOTS = 1 << 26

#: Bits whose counts are added up together.
_BLOCK = 1 << 18

#: Shards of the collection.
SHARDS = 2

#: Occurrences by hash, and phrases by text, that a task gathers before it passes their counts on.
_HELD_COUNTS = 6_000_000
_HELD_PHRASES = 1_000_000

#: Phrases that can be frequent for each part in which their counts are added up.
_PART_PHRASES = 10_000

_PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("n", pa.int64())])

#: Parts into which the phrases of a language are dealt to find its best ones.
_RANK_PARTS = 64

_STEP = np.uint64(0x9FB21C651E98DF25)
_PIECE_ENDS = byte_class((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
_WORD_ENDS = _PIECE_ENDS | byte_class((0x20, 0x20), (0x09, 0x09))
_PACKED = "block int, data binary"


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    slot = hashes & np.uint64(SLOTS - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


class _Found:
    """Phrases counted by one task: texts, languages and lengths by hash."""

    def __init__(self) -> None:
        self.parts: list[tuple] = []
        self.rows = 0

    def add(self, hashes: np.ndarray, counts: np.ndarray, words: np.ndarray, langs: np.ndarray, texts: pa.Array) -> None:
        self.parts.append((hashes, counts, words, langs, texts))
        self.rows += len(hashes)

    def merge(self) -> None:
        """Join equal phrases of different groups of texts."""
        if self.parts:
            hashes, counts, words, langs = (np.concatenate([p[i] for p in self.parts]) for i in range(4))
            hashes, first, same = np.unique(hashes, return_index=True, return_inverse=True)
            texts = pa.concat_arrays([p[4] for p in self.parts]).take(pa.array(first))
            sums = np.bincount(same, counts, len(first)).astype(np.int64)
            self.parts = [(hashes, sums, words[first], langs[first], texts)]
            self.rows = len(hashes)

    def drain(self, lang_names: list[str], parts: int) -> Iterator[pa.RecordBatch]:
        """The phrases so far, as a bundle for each part, which are then forgotten."""
        self.merge()
        for hashes, counts, words, langs, texts in self.parts:
            names = pa.array(lang_names, pa.string()).take(pa.array(langs))
            yield _bundled(hashes % np.uint64(parts), pa.table([names, texts, pa.array(words), pa.array(counts)], schema=_PHRASES))
        self.parts, self.rows = [], 0


def _bundled(part: np.ndarray, phrases: pa.Table) -> pa.RecordBatch:
    """One row for each part, with its phrases in their order, of which neighbours share their beginnings and so take few bytes."""
    phrases = phrases.append_column("part", pa.array(part.astype(np.int32)))
    phrases = phrases.sort_by([("part", "ascending"), ("phrase", "ascending")])
    names, starts = np.unique(phrases["part"].to_numpy(), return_index=True)
    data = []
    for start, stop in zip(starts, [*starts[1:], len(phrases)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _PHRASES, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_table(phrases.slice(start, stop - start).drop_columns("part").combine_chunks())
        data.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(data, pa.binary())], names=["part", "data"])


def _added(phrases: list[pa.Table]) -> pa.Table:
    """Equal phrases as one, with the sum of their counts."""
    sums = pa.concat_tables(phrases).group_by(["lang", "phrase", "words"]).aggregate([("n", "sum")])
    return sums.rename_columns({"n_sum": "n"}).select(_PHRASES.names)


class _Words:
    """The words of a group of texts, in order: hashes that tell languages apart, and their pieces."""

    def __init__(self, group: Group, salts: np.ndarray):
        self.data = LOWER[group.data]
        self.starts, self.ends = spans(self.data, _WORD_ENDS)
        self.text = np.searchsorted(group.starts, self.starts, side="right") - 1
        self.hashes = mix(span_hashes(self.data, self.starts, self.ends) ^ salts[self.text])
        self.piece = np.cumsum(_PIECE_ENDS[self.data], dtype=np.int32)[self.starts]

    def active(self, now: np.ndarray, before: np.ndarray | None, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Length, places and hashes of the phrases that are active ``now`` and were not ``before``.

        Words count if there was no scan before.
        """
        at, hashes = np.arange(len(self.hashes)), self.hashes
        old = np.full(len(at), before is not None)
        for size in range(1, max_words + 1):
            if size > 1:
                hit = _marked(now, hashes)
                go = hit[:-1] & hit[1:] & (at[1:] == at[:-1] + 1)
                go[go] = self.piece[at[:-1][go]] == self.piece[at[:-1][go] + size - 1]
                if before is not None:
                    old = old & _marked(before, hashes)
                old = (old[:-1] & old[1:])[go]
                at, hashes = at[:-1][go], hashes[:-1][go]
                hashes = mix(hashes * _STEP + self.hashes[at + size - 1])
            if not len(at):
                return
            if before is None:
                yield size, at, hashes
            elif not old.all():
                yield size, at[~old], hashes[~old]


def _each_group(batches: Iterator[pa.RecordBatch], names: dict[str, int]) -> Iterator[tuple[_Words, np.ndarray]]:
    """The words of all texts, with the number of each text's language; ``names`` takes up the languages."""
    salts: list[int] = []
    for batch in batches:
        codes = []
        for lang in batch.column(0).to_pylist():
            if lang not in names:
                names[lang] = len(names)
                salts.append(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little"))
            codes.append(names[lang])
        langs, known = np.array(codes, np.int32), np.array(salts, np.uint64)
        for group in text_groups(batch.column(1)):
            mine = langs[group.rows.start : group.rows.stop]
            yield _Words(group, known[mine]), mine


def _sent(bitmap: np.ndarray | None) -> bytes | None:
    return None if bitmap is None else zstandard.ZstdCompressor(level=1).compress(bitmap.tobytes())


def _received(data: bytes | None) -> np.ndarray | None:
    return None if data is None else np.frombuffer(zstandard.decompress(data), np.uint8)


def _scan(shard: DataFrame, now: np.ndarray, before: np.ndarray | None, max_words: int, folder: str) -> None:
    """Write counts by hash of the phrases of a shard that became active since its last scan."""
    maps = shard.sparkSession.sparkContext.broadcast((_sent(now), _sent(before)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = map(_received, maps.value)
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            slots, n = np.unique(np.concatenate(held), return_counts=True)
            block, inside = np.divmod(slots.astype(np.int64), _BLOCK)
            steps = np.diff(inside, prepend=0)
            first = np.flatnonzero(np.diff(block, prepend=-1))
            steps[first] = inside[first]
            sent = list(bundles(block, steps, n))
            return pa.RecordBatch.from_arrays([pa.array([s[0] for s in sent], pa.int32()), pa.array([s[1] for s in sent], pa.binary())], names=["block", "data"])

        for words, _ in _each_group(batches, {}):
            for _, _, hashes in words.active(now, before, max_words):
                held.append((hashes & np.uint64(SLOTS - 1)).astype(np.uint32))
                size += len(hashes)
            if size > _HELD_COUNTS:
                yield rows()
                held, size = [], 0
        if size:
            yield rows()

    shard.mapInArrow(run, _PACKED).write.parquet(folder)
    maps.destroy()


def _reached(counts: DataFrame, min_count: int) -> np.ndarray:
    """The bitmap of all phrases whose counts, with those that share their bit, reach the threshold."""

    def full(table: pa.Table) -> pa.Table:
        sums = np.zeros(_BLOCK, np.int64)
        for data in table["data"].to_pylist():
            steps, n = unpack(data, 2)
            sums[np.cumsum(steps).astype(np.int64)] += n.astype(np.int64)
        return pa.table({"block": table["block"][:1], "bits": pa.array([np.packbits(sums >= min_count, bitorder="little").tobytes()], pa.binary())})

    bitmap = np.zeros((SLOTS // _BLOCK, _BLOCK // 8), np.uint8)
    for row in counts.groupBy("block").applyInArrow(full, "block int, bits binary").collect():  # SLOTS bits at most
        bitmap[row.block] = np.frombuffer(bytes(row.bits), np.uint8)
    return bitmap.ravel()


def _count_texts(texts: DataFrame, bitmap: np.ndarray, max_words: int, min_count: int) -> DataFrame:
    """Frequent phrases by text, and all words of a language as phrase of length 0: ``lang``, ``phrase``, ``words``, ``a``.

    Tasks send their counts in bundles, by a part of the phrases' hashes. There are more parts the more phrases can be frequent.
    """
    parts = 1 + int(np.bitwise_count(bitmap).sum(dtype=np.int64)) // _PART_PHRASES
    sent = texts.sparkSession.sparkContext.broadcast(_sent(bitmap))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = _received(sent.value)
        names: dict[str, int] = {}
        found, totals = _Found(), Counter()
        for words, langs in _each_group(batches, names):
            totals.update(dict(enumerate(np.bincount(langs[words.text], minlength=len(names)).tolist())))
            lengths = words.ends - words.starts
            stops = np.cumsum(lengths + 1)
            begins = stops - lengths - 1
            line = np.full(int(stops[-1]) if len(stops) else 0, 0x20, dtype=np.uint8)  # each word with one space
            line[ranges(begins, lengths)] = words.data[ranges(words.starts, lengths)]
            for size, at, hashes in words.active(marks, None, max_words):
                if size < max_words:
                    keep = _marked(marks, hashes)
                    at, hashes = at[keep], hashes[keep]
                hashes, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                place = at[first]
                a, b = begins[place], stops[place + size - 1] - 1
                offsets = np.zeros(len(a) + 1, np.int32)
                np.cumsum(b - a, out=offsets[1:])
                text = pa.Array.from_buffers(pa.string(), len(a), [None, pa.py_buffer(offsets), pa.py_buffer(line[ranges(a, b - a)])])
                found.add(hashes, counts, np.full(len(a), size, np.int32), langs[words.text[place]], text)
            if found.rows > _HELD_PHRASES:
                found.merge()
                if found.rows > _HELD_PHRASES // 2:
                    yield from found.drain(list(names), parts)
        yield from found.drain(list(names), parts)
        if names:
            columns = [list(names), [""] * len(names), [0] * len(names), [totals[i] for i in range(len(names))]]
            yield _bundled(np.zeros(len(names)), pa.table(columns, schema=_PHRASES))

    def add_up(bundles: pa.Table) -> pa.Table:
        held, rows = [], 0
        for data in bundles["data"]:
            held.append(pa.ipc.open_stream(data.as_buffer()).read_all())
            rows += len(held[-1])
            if rows > _HELD_PHRASES:
                held, rows = [_added(held)], 0
        sums = _added(held)
        frequent = pc.or_(pc.greater_equal(sums["n"], min_count), pc.equal(sums["words"], 0))
        return sums.filter(frequent).rename_columns(["lang", "phrase", "words", "a"])

    bundles = texts.mapInArrow(run, "part int, data binary")
    return bundles.groupBy("part").applyInArrow(add_up, "lang string, phrase string, words int, a long")


def count_phrases(
    docs: DataFrame, lang_column: str = "lang", text_column: str = "text",
    min_count: int = 100, max_words: int = 5, shards: int = SHARDS,
) -> DataFrame:
    """Words and phrases that occur ``min_count`` times in their language: ``lang``, ``phrase``, ``words``, ``a``.

    A further row per language, with an empty phrase of 0 words, has the number of all its words.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "phrases")
    shard = F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int")
    lang, text = F.coalesce(F.col(lang_column).cast("string"), F.lit("und")), F.coalesce(F.col(text_column), F.lit(""))
    docs.select(lang.alias("lang"), text.alias("text"), shard.alias("shard")).write.partitionBy("shard").parquet(f"{folder}/shards")
    dealt = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/shards")

    written: list[str] = []
    bitmap = np.zeros(SLOTS // 8, np.uint8)
    seen: list[np.ndarray | None] = [None] * shards
    turn = waited = 0
    while waited < shards:
        at = turn % shards
        if seen[at] is not None and np.array_equal(seen[at], bitmap):
            waited += 1  # no phrase became active since the last scan of this shard
        else:
            waited = 0
            written.append(f"{folder}/scan={turn}")
            _scan(dealt.where(F.col("shard") == at).select("lang", "text"), bitmap, seen[at], max_words - 1, written[-1])
            seen[at] = bitmap
            # What a phrase counts lies in as many scans in a row as there are shards.
            bitmap = bitmap | _reached(spark.read.schema(_PACKED).parquet(*written[-shards:]), min_count)
        turn += 1
    return materialize(_count_texts(dealt.select("lang", "text"), bitmap, max_words, min_count), "frequent-phrases")


def _words(phrase: str, first: F.Column | int, size: F.Column | int) -> F.Column:
    """``size`` words of a phrase, from word number ``first`` on (1 is the first)."""
    return F.array_join(F.slice(F.split(phrase, " "), first, size), " ")


def mine_phrases(
    docs: DataFrame, lang_column: str = "lang", text_column: str = "text",
    min_count: int = 100, max_words: int = 5, top: int = 2000, shards: int = SHARDS,
) -> DataFrame:
    """The ``top`` phrases of every language that hold together best.

    Texts are cut at line ends and at ``. , ; : ! ?`` into pieces, and these at spaces and tabs into words,
    with A-Z in lower case. A phrase has 2 to ``max_words`` words of one piece and occurs ``min_count`` times
    or more, overlapping occurrences included. With ``a`` occurrences of the phrase, ``l`` and ``r`` of its
    parts before and after a cut, and ``n`` words in the language, the score is ``floor(1000 a n / (l r))`` at
    the cut where it is lowest (the first of several such). A phrase is left out if a longer one holds all
    its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``; ties go to the more frequent
    phrase, then to the smaller in byte order. A null language counts as ``und``, a null text as empty.
    Repeated rows count each time; other columns play no part. No documents give no rows.
    """
    counts = count_phrases(docs, lang_column, text_column, min_count, max_words, shards)
    totals = counts.where("words = 0").select("lang", F.col("a").alias("n"))
    frequent = counts.where("words > 0")
    part = frequent.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"))

    phrases = frequent.where("words > 1")
    ends = F.explode(F.array(_words("phrase", 1, F.col("words") - 1), _words("phrase", 2, F.col("words") - 1)))
    inner = phrases.where("words > 2").select("lang", ends.alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    whole = phrases.join(inner, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = whole.withColumn("cut", cut)
    cuts = cuts.withColumn("left", _words("phrase", 1, F.col("cut"))).withColumn("right", _words("phrase", F.col("cut") + 1, F.col("words")))
    cuts = cuts.join(part.withColumnsRenamed({"part": "left", "times": "l"}), ["lang", "left"])
    cuts = cuts.join(part.withColumnsRenamed({"part": "right", "times": "r"}), ["lang", "right"]).join(totals, "lang")
    exact = "(1000 * cast(a as decimal(15,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"
    best = F.min(F.struct(F.expr(exact).alias("score"), "cut", "l", "r")).alias("best")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(best).select("lang", "phrase", "a", "n", "best.l", "best.r", "best.score")

    order = (F.desc("score"), F.desc("a"), F.asc("phrase"))
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(_RANK_PARTS))).orderBy(*order)
    scored = scored.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
