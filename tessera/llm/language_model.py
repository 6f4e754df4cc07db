"""A word-pair language model with Katz backoff, trained on and applied to collections of any size.

A token that followed its predecessor in training gets its Good-Turing discounted share of what followed
there. What the discounts leave goes to all other tokens in proportion to their own frequency, with a weight
for each predecessor that makes the probabilities add up to exactly one. Unseen tokens have a share too.

The pair counts lie in shards: one row of packed numbers each, written to the checkpoint folder. Shards are
dealt by a hash of the pair. A rare second word goes to one shard with all its pairs, which thus also knows
how often it occurs. Texts are scored by sending their pairs to the shards; tables of fixed size with the
most frequent words and pairs answer most of them on the spot, so that no shard is asked for a hot pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import BLANKS, LOWER, Group, mix, span_hashes, text_groups
from tessera.llm.packed import bundles, pack, unpack
from tessera.session import materialize

#: Most frequent words and pairs that every task knows.
COMMON_WORDS = 1 << 19
COMMON_PAIRS = 1 << 19

#: Training tokens for each shard of the pair counts.
SHARD_TOKENS = 1_000_000

#: Counts up to this are discounted.
DISCOUNTED = 5

#: Entries that a task gathers before it passes them on: counts, and pairs of the texts it scores.
_HELD = 1_000_000
_ASKED = 400_000

_END = np.uint64(1)  # the hash of the token that ends each text
_START = 0  # the code of what precedes the first token; common words have 1 and up
_RARE = np.uint64(1 << 63)  # set in the codes of other words, which are hashes
_STEP = np.uint64(0x9FB21C651E98DF25)


@dataclass
class _Common:
    """Counts of the most frequent words, by code, and their codes by hash."""

    hashes: np.ndarray  # sorted
    codes: np.ndarray
    counts: np.ndarray  # from code 0 on

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return hashes | _RARE
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.codes[at], hashes | _RARE)


@dataclass
class KatzModel:
    """A trained model: totals, discount factors, and tables of pairs and of what precedes."""

    tokens: int
    types: int
    discounts: np.ndarray  # by count, 1 from DISCOUNTED + 1 on
    shards: int
    pairs: DataFrame
    contexts: DataFrame
    common: Broadcast


def _tokens(group: Group) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens of a group of texts, the text of each, and where texts end."""
    data = LOWER[group.data]
    starts, ends, first = group.words(BLANKS)
    lengths = np.diff(first) + 1
    last = np.cumsum(lengths) - 1
    hashes = np.full(len(starts) + len(lengths), _END, np.uint64)
    inside = np.ones(len(hashes), bool)
    inside[last] = False
    hashes[inside] = span_hashes(data, starts, ends)
    return hashes, np.repeat(np.arange(len(lengths)), lengths), last


def _coded_pairs(group: Group, common: _Common) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token of a group with the one before it, as codes, and its text."""
    hashes, text, last = _tokens(group)
    words, back = np.unique(hashes, return_inverse=True)
    second = common.encode(words)[back]
    first = np.roll(second, 1)
    first[0] = _START
    first[last[:-1] + 1] = _START
    return first, second, text


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * _STEP + second)


def _shard(first: np.ndarray, second: np.ndarray, keys: np.ndarray, shards: int) -> np.ndarray:
    return np.where(second < _RARE, keys, mix(second)) % np.uint64(shards)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, a place where each stands, and the sums of their counts."""
    order = np.argsort(keys)
    keys, new = keys[order], np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    starts = np.flatnonzero(new)
    return keys[starts], order[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _count_words(texts: DataFrame) -> DataFrame:
    """Occurrences of every token by hash: ``word``, ``n``."""

    def rows(parts: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
        keys, _, counts = _summed(*(np.concatenate(c) for c in zip(*parts)))
        return keys, counts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for group in text_groups(batch.column(0)):
                parts.append(np.unique(_tokens(group)[0], return_counts=True))
                held += len(parts[-1][0])
                if held > _HELD:
                    parts = [rows(parts)]
                    held = len(parts[0][0])
                    if held > _HELD // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(parts[0][0].view(np.int64)), pa.array(parts[0][1])], names=["word", "n"])
                        parts, held = [], 0
        if parts:
            keys, counts = rows(parts)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _least_count(levels: DataFrame, most: int) -> int:
    """The least count (a power of two in eighths) with at most ``most`` rows at or above it."""
    total, least = 0, 0
    for level, rows in sorted(map(tuple, levels.collect()), reverse=True):  # a few hundred
        total += rows
        if total > most:
            return level + 1
        least = level
    return least


def _level(n: str) -> F.Column:
    return F.floor(8 * F.log2(n)).cast("int")


def _count_pairs(texts: DataFrame, common: Broadcast, shards: int) -> DataFrame:
    """Counts of all pairs: one row ``shard``, ``data`` for each shard, in order of the pairs' keys."""

    def merged(parts: list[tuple]) -> tuple[np.ndarray, ...]:
        first, second, counts = (np.concatenate(c) for c in zip(*parts))
        parts.clear()  # sorting needs the room
        keys, at, counts = _summed(_pair_keys(first, second), counts)
        return first[at], second[at], counts, keys

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def counted() -> pa.RecordBatch:
            first, second, counts, keys = merged(parts)
            order = np.argsort(first)  # packs better than the order of keys
            shard = _shard(first, second, keys, shards)
            rows = list(bundles(shard[order], first[order], second[order], counts[order]))
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], names=["shard", "data"])

        for batch in batches:
            for group in text_groups(batch.column(0)):
                first, second, _ = _coded_pairs(group, common.value)
                parts.append((first, second, np.ones(len(first), np.int64)))
                held += len(first)
                if held > _HELD:
                    yield counted()
                    parts, held = [], 0
        if parts:
            yield counted()

    def merge(table: pa.Table) -> pa.Table:
        first, second, counts, _ = merged([tuple(unpack(d, 3)) for d in table["data"].to_pylist()])
        return pa.table({"shard": table["shard"][:1], "data": pa.array([pack(first, second, counts)], pa.binary())})

    return texts.mapInArrow(run, "shard long, data binary").groupBy("shard").applyInArrow(merge, "shard long, data binary")


def _pair_rows(pairs: DataFrame, schema: str, rows) -> DataFrame:
    """``rows(first, second, counts)`` of every shard, as columns of ``schema``."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("data").to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in rows(*unpack(data, 3))], names=names)

    return pairs.mapInArrow(run, schema)


def _good_turing(times: dict[int, int]) -> np.ndarray:
    """Discount factors by count, from the number of pairs that occur once, twice and so on.

    Where the numbers are too small for a factor between 0 and 1, half an occurrence is taken off.
    """
    out = np.ones(DISCOUNTED + 2)
    rest = (DISCOUNTED + 1) * times.get(DISCOUNTED + 1, 0) / max(1, times.get(1, 0))
    for r in range(1, DISCOUNTED + 1):
        share = (r + 1) * times.get(r + 1, 0) / (r * times[r]) if times.get(r) else 0
        factor = (share - rest) / (1 - rest) if rest < 1 else 0
        out[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return out


def train_katz_model(docs: DataFrame, text_column: str = "text", common_words: int = COMMON_WORDS, shard_tokens: int = SHARD_TOKENS) -> KatzModel:
    """Learn from every text of ``docs``.

    Tokens are runs without blanks, with A-Z in lower case, and one that ends each text. Null texts and
    texts without words consist of that token. ``common_words`` and ``shard_tokens`` bound the memory of
    a task and do not change the model.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_column).alias("text"))
    words = materialize(_count_words(texts), "word-counts")
    tokens, types = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    least = _least_count(words.groupBy(_level("n")).count(), common_words)
    table = words.where(_level("n") >= least).toArrow()
    hashes, counts = table["word"].to_numpy().view(np.uint64), table["n"].to_numpy()
    ranks = np.argsort(-counts, kind="stable")  # small codes for frequent words pack better
    codes = np.empty(len(ranks), np.uint64)
    codes[ranks] = np.arange(1, len(ranks) + 1, dtype=np.uint64)
    order = np.argsort(hashes)
    common = spark.sparkContext.broadcast(_Common(hashes[order], codes[order], np.r_[0, counts[ranks]]))

    shards = 1 + tokens // shard_tokens
    pairs = materialize(_count_pairs(texts, common, shards), "pair-counts")

    def how_often(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        times, pairs = np.unique(np.minimum(counts, DISCOUNTED + 2), return_counts=True)
        return times.astype(np.int64), pairs

    times = _pair_rows(pairs, "times long, pairs long", how_often).groupBy("times").agg(F.sum("pairs"))
    discounts = _good_turing(dict(map(tuple, times.collect())))

    def contexts(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """What each first token adds up to: followers, discounted followers, and their own counts."""
        names, back = np.unique(first, return_inverse=True)
        small = counts <= DISCOUNTED
        mass = counts * discounts[np.minimum(counts, DISCOUNTED + 1)]
        own = _own_counts(second, counts, common.value)[0] + 0.5
        return names.view(np.int64), *(np.bincount(back, c, len(names)) for c in (counts, mass, own, small))

    found = _pair_rows(pairs, "word long, followers double, mass double, own double, small double", contexts)
    found = found.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("followers", "mass", "own", "small")])
    # Without small counts nothing is discounted: half an occurrence is then left for other tokens.
    whole = F.col("followers") + F.when(F.col("small") > 0, 0.0).otherwise(0.5)
    total = tokens + 0.5 * (types + 1)
    weight = (1 - F.col("mass") / F.col("whole")) / (1 - F.col("own") / F.lit(total))
    found = found.withColumn("whole", whole).select("word", F.log10("whole").alias("whole"), F.log10(weight).alias("backoff"))
    return KatzModel(tokens, types, discounts, shards, pairs, materialize(found, "backoff-weights"), common)


def _own_counts(second: np.ndarray, counts: np.ndarray, common: _Common) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often the second token of each pair of a shard occurs, and a table of this for rare ones."""
    rare = second >= _RARE
    out = common.counts[np.where(rare, 0, second).astype(np.int64)].astype(np.float64)
    names, back = np.unique(second[rare], return_inverse=True)
    sums = np.bincount(back, counts[rare], len(names))
    out[rare] = sums[back]
    return out, names, sums


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


_PARTS = "row long, doc_id long, word long, met long, unmet long, n_tokens long, n_known long, base_score double, score double"
_NAMES = [field.split()[0] for field in _PARTS.split(", ")]


def _parts(**columns: np.ndarray | pa.Array) -> list[pa.Array]:
    """Columns of ``_PARTS``; those left out are null."""
    rows = len(columns["row"])
    kinds = [pa.int64()] * 7 + [pa.float64()] * 2
    return [pa.array(columns[n], k) if n in columns else pa.nulls(rows, k) for n, k in zip(_NAMES, kinds)]


def score_texts(docs: DataFrame, model: KatzModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in training), ``base_score`` (each token by its own
    smoothed frequency) and ``score`` (by the model). Null texts and texts without words consist of the
    token that ends a text. Repeated rows and rows without an id are scored row by row. Other columns
    play no part.
    """
    spark = docs.sparkSession
    common, shards, discounts = model.common, model.shards, model.discounts
    total = model.tokens + 0.5 * (model.types + 1)
    held = model.contexts.where("word >= 0").toArrow()  # not more than there are common words
    whole, backoff = np.zeros((2, len(common.value.counts)))
    whole[held["word"].to_numpy()], backoff[held["word"].to_numpy()] = held["whole"].to_numpy(), held["backoff"].to_numpy()

    def frequent(least: int):
        def rows(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
            take = (first < _RARE) & (second < _RARE) & (counts >= least)
            return first[take].view(np.int64), second[take].view(np.int64), counts[take].view(np.int64)

        return _pair_rows(model.pairs, "first long, second long, n long", rows)

    level = _least_count(frequent(1).groupBy(_level("n")).count(), COMMON_PAIRS)
    table = frequent(max(1, math.floor(2 ** (level / 8)))).where(_level("n") >= level).toArrow()
    first, second, n = (table[c].to_numpy() for c in ("first", "second", "n"))
    keys = _pair_keys(first.view(np.uint64), second.view(np.uint64))
    order = np.argsort(keys)
    values = np.log10(n * discounts[np.minimum(n, DISCOUNTED + 1)]) - whole[first]
    shared = spark.sparkContext.broadcast((keys[order], values[order], whole, backoff))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each text with what is known here, and the other pairs by shard."""
        pair_keys, pair_values, _, _ = shared.value
        known = common.value
        shares = np.log10((known.counts + 0.5) / total)
        row = TaskContext.get().partitionId() << 40
        asked, size = [], 0

        def questions() -> pa.RecordBatch:
            rows, first, second, keys = (np.concatenate(c) for c in zip(*asked))
            sent = list(bundles(_shard(first, second, keys, shards), rows, first, second))
            columns = [pa.array([s[0] for s in sent], pa.int64()), pa.array([1] * len(sent), pa.int32()), pa.array([s[1] for s in sent], pa.binary())]
            return pa.RecordBatch.from_arrays(columns + _parts(row=np.zeros(len(sent), np.int64)), names=["shard", "kind", "data", *_NAMES])

        for batch in batches:
            for group in text_groups(batch.column(1)):
                texts = len(group.rows)
                first, second, text = _coded_pairs(group, known)
                keys = _pair_keys(first, second)
                at, here = _find(pair_keys, keys)
                plain = second < _RARE
                own = shares[second[plain].astype(np.int64)]
                rows = row + np.arange(texts)
                columns = _parts(
                    row=rows, doc_id=batch.column(0).slice(group.rows.start, texts), word=rows,
                    n_tokens=np.bincount(text, minlength=texts), n_known=np.bincount(text[plain], minlength=texts),
                    base_score=np.bincount(text[plain], own, texts),
                    score=np.bincount(text[here], pair_values[at[here]], texts) if here.any() else np.zeros(texts),
                )
                place = [pa.array(rows % shards, pa.int64()), pa.array(np.full(texts, 2), pa.int32()), pa.nulls(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(place + columns, names=["shard", "kind", "data", *_NAMES])
                asked.append((rows[text[~here]].astype(np.uint64), first[~here], second[~here], keys[~here]))
                size += len(asked[-1][0])
                row += texts
                if size > _ASKED:
                    yield questions()
                    asked, size = [], 0
        if size:
            yield questions()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the pairs of each text in a shard. The shard's counts come first."""
        _, _, whole, backoff = shared.value
        shard, nothing = None, np.zeros(0, np.uint64)
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            own = batch.filter(pa.array(kinds == 2))
            if len(own):
                yield own.select(_NAMES)
            asked = batch.filter(pa.array(kinds < 2))
            for name, kind, data in zip(*(asked.column(c).to_pylist() for c in ("shard", "kind", "data"))):
                if kind == 0 or name != shard:
                    first, second, counts = unpack(data, 3) if kind == 0 else (nothing, nothing, nothing)
                    keys = _pair_keys(first, second)  # in order
                    del first
                    uncommon = second >= _RARE
                    rare, _, sums = _summed(second[uncommon], counts[uncommon])
                    counts, shard = counts.copy(), name
                    del second, uncommon
                if kind == 0:
                    continue
                rows, before, word = unpack(data, 3)
                at, met = _find(keys, _pair_keys(before, word))
                n = np.where(met, counts[at], 0).astype(np.int64) if len(counts) else np.zeros(len(rows), np.int64)
                unusual = word >= _RARE
                times = common.value.counts[np.where(unusual, 0, word).astype(np.int64)]
                place, seen = _find(rare, word[unusual])
                times[unusual] = np.where(seen, sums[place], 0) if len(sums) else 0
                own = np.log10((times + 0.5) / total)
                score = np.where(met, np.log10(np.maximum(n, 1) * discounts[np.minimum(n, DISCOUNTED + 1)]), own)
                plain = before < _RARE
                code = np.where(plain, before, 0).astype(np.int64)
                score += np.where(plain, np.where(met, -whole[code], backoff[code]), 0)
                texts, back = np.unique(rows, return_inverse=True)
                add = [np.bincount(back, c, len(texts)) for c in (unusual & (times > 0), np.where(unusual, own, 0), score)]
                texts = texts.astype(np.int64)
                yield pa.RecordBatch.from_arrays(_parts(row=texts, word=texts, n_known=add[0].astype(np.int64), base_score=add[1], score=add[2]), names=_NAMES)
                if not plain.all():  # the weight of a rare predecessor is joined later
                    columns = {"row": rows[~plain].astype(np.int64), "word": before[~plain].view(np.int64)}
                    met = met[~plain].astype(np.int64)
                    yield pa.RecordBatch.from_arrays(_parts(**columns, met=met, unmet=1 - met), names=_NAMES)

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    questions = chosen.mapInArrow(ask, "shard long, kind int, data binary, " + _PARTS)
    tables = model.pairs.withColumn("kind", F.lit(0))
    meeting = questions.unionByName(tables, allowMissingColumns=True).repartition("shard").sortWithinPartitions("shard", "kind")
    parts = meeting.mapInArrow(answer, _PARTS)
    weights = model.contexts.where("word < 0")
    late = F.coalesce(F.col("unmet") * F.col("backoff") - F.col("met") * F.col("whole"), F.lit(0.0))
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score")]
    scored = parts.join(weights, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *sums, F.sum(F.coalesce("score", F.lit(0.0)) + late).alias("score")
    )
    return scored.drop("row")
