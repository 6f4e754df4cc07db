"""Cleaning reports: blank counts, split columns, name clusters and typing errors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cleaning import fingerprint
from tessera.session import materialize

#: Names with more characters are looked up by their thirds instead of by shortened spellings,
#: whose number grows with the square of the length.
LONG_NAME = 64

#: Shortened spellings that a task makes, or compares, at once.
PART_SPELLINGS = 2_000_000

#: Random factors for the places of a spelling.
_PLACES = np.random.default_rng(1).integers(0, 2**64, LONG_NAME + 2, np.uint64) | np.uint64(1)


def blank_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Null cells per column, and for text columns also empty strings, in one pass.

    Output ``column_name, blank_count`` in the order of ``cols``.
    """
    types = dict(df.dtypes)
    aggs = []
    for c in cols:
        blank = F.col(c).isNull()
        if types[c] == "string":
            blank = blank | (F.col(c) == "")
        aggs.append(F.count_if(blank).alias(c))
    wide = df.agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("blank_count")) for c in cols])
    return wide.select(F.inline(cells))


def split_column(df: DataFrame, col: str, sep_pattern: str, keep: Sequence[str], prefix: str | None = None) -> DataFrame:
    """Split ``col`` at ``sep_pattern`` into as many trimmed columns as the longest value needs.

    The width is found by one aggregate. Null and empty values give all nulls; positions
    past a value's depth are null.
    """
    prefix = prefix or col
    pieces = F.when(F.col(col).isNull() | (F.col(col) == ""), F.lit(None)).otherwise(
        F.transform(F.split(F.col(col), sep_pattern), lambda p: F.trim(p))
    )
    width = df.agg(F.max(F.size(pieces))).first()[0] or 0
    width = max(width, 0)
    with_p = df.select(*keep, pieces.alias("_p"))
    return with_p.select(*keep, *[F.get(F.col("_p"), i).alias(f"{prefix}_{i + 1}") for i in range(width)])


def cluster_names(df: DataFrame, col: str, count_name: str = "listing_count") -> DataFrame:
    """Fingerprint keys with at least two distinct original spellings.

    Values are first counted per ``(key, spelling)`` (partially aggregated), so the second
    grouping sees one row per distinct spelling, never the raw rows of a common name.
    Output ``fingerprint, spellings (sorted), {count_name}``.
    """
    vals = df.select(F.col(col).alias("_v")).filter(F.col("_v").isNotNull() & (F.trim("_v") != ""))
    per = vals.groupBy(fingerprint(F.col("_v")).alias("fingerprint"), F.col("_v")).agg(F.count(F.lit(1)).alias("_n"))
    grouped = per.groupBy("fingerprint").agg(
        F.array_sort(F.collect_list("_v")).alias("spellings"),
        F.sum("_n").alias(count_name),
        F.count(F.lit(1)).alias("_k"),
    )
    return grouped.filter(F.col("_k") >= 2).select("fingerprint", "spellings", count_name)


def _shortened_keys(names: list[str]) -> np.ndarray:
    """Hashes of all spellings of names of one length with none, one or two characters left out: a row for each name.

    A spelling's hash is the sum of its characters, each times the factor of its place. So it consists of
    three parts of running sums: before the first gap, between the gaps, and behind them.
    """
    size = len(names[0])
    letters = np.frombuffer("".join(names).encode("utf-32-le"), np.uint32).reshape(-1, size).astype(np.uint64)
    letters = (letters + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    letters ^= letters >> np.uint64(29)
    sums = np.zeros((3, len(names), size + 1), np.uint64)
    for gone in range(min(3, size)):
        np.cumsum(letters[:, gone:] * _PLACES[: size - gone], axis=1, out=sums[gone, :, gone + 1 :])
    whole, one, two = sums
    i, j = np.triu_indices(size, 1)
    return np.column_stack((
        whole[:, -1],
        whole[:, :-1] + one[:, -1:] - one[:, 1:],
        whole[:, i] + one[:, j] - one[:, i + 1] + two[:, -1:] - two[:, j + 1],
    ))


def _shortened(names: DataFrame) -> DataFrame:
    """Spellings with none, one or two characters left out that several names have in common, as ``key, _id``.

    Names at most two edits apart have such a spelling in common. Most spellings belong to one name only. They
    are sorted out in shards, each with all spellings whose hashes fall into it, which cross the shuffle as packed numbers.
    """
    total = names.agg(F.sum(F.expr("_length * (_length + 1) div 2 + 1"))).first()[0] or 0
    shards = max(names.sparkSession.sparkContext.defaultParallelism, -(-total // PART_SPELLINGS))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist(), object)
            sizes = np.array([len(t) for t in texts])
            for size in np.unique(sizes):
                same, step = np.flatnonzero(sizes == size), PART_SPELLINGS // (size * (size + 1) // 2 + 1)
                for at in range(0, len(same), step):
                    some = same[at : at + step]
                    keys = _shortened_keys(list(texts[some]))
                    of, keys = np.repeat(ids[some], keys.shape[1]), keys.ravel()
                    shard = (keys >> np.uint64(32)) % np.uint64(shards)
                    order = np.argsort(shard, kind="stable")
                    found, starts = np.unique(shard[order], return_index=True)
                    parts = [np.split(x[order], starts[1:]) for x in (keys, of)]
                    columns = [pa.array([p.tobytes() for p in part], pa.binary()) for part in parts]
                    yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *columns], names=["shard", "keys", "ids"])

    def shared(parts: pa.Table) -> pa.Table:
        keys, ids = (np.frombuffer(b"".join(parts[c].to_pylist()), np.int64) for c in ("keys", "ids"))
        order = np.argsort(keys)
        keys, ids = keys[order], ids[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        several = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
        kept = np.repeat(several, np.diff(np.r_[starts, len(keys)]))
        return pa.table({"key": keys[kept], "_id": ids[kept]})

    packed = names.select("_id", "_name").mapInArrow(spell, "shard int, keys binary, ids binary")
    met = packed.groupBy("shard").applyInArrow(shared, "key long, _id long")
    return materialize(met.distinct(), "spellings")


def _equal_thirds(names: DataFrame) -> DataFrame:
    """Pairs of which one name holds a third of the other one, at most two places away from its own.

    Two edits leave one third of the shorter name whole, so names at most two edits apart are found.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(2))).alias("_part")
    size = F.expr("if(_part = 2, _n - 2 * (_n div 3), _n div 3)").cast("int")
    first = F.expr("_part * (_n div 3) + 1").cast("int")
    own = names.select("_id", "_name", F.col("_length").alias("_n"), part)
    own = own.select("_id", F.xxhash64("_n", "_part", F.substring("_name", first, size)).alias("key"))
    other = names.select("_id", "_name", F.explode(F.sequence(F.col("_length") - 2, "_length")).alias("_n"))
    other = other.select("*", part).select("*", F.explode(F.sequence(F.lit(-2), F.lit(2))).alias("_move"))
    text = F.substring("_name", first + F.col("_move"), size)
    other = other.where(first + F.col("_move") > 0).select(F.col("_id").alias("_id2"), F.xxhash64("_n", "_part", text).alias("key"))
    met = own.join(other, "key").where("_id <> _id2")
    return met.select(F.least("_id", "_id2").alias("_id1"), F.greatest("_id", "_id2").alias("_id2"))


def near_names(df: DataFrame, col: str, count_name: str = "listing_count") -> DataFrame:
    """All pairs of distinct names that one or two edits turn into each other.

    An edit inserts, deletes or replaces one character. Names are compared as they are; null and
    empty ones are skipped. Instead of comparing all names, those are compared that become equal
    when up to two characters are left out, or, if they are long, that have a third in common.
    Output: ``{col}1, {col}2`` (in binary order), ``edits``, and the rows with each name,
    ``{count_name}1`` and ``{count_name}2``.
    """
    names = df.where(F.col(col) != "").groupBy(F.col(col).alias("_name")).agg(F.count("*").alias("_rows"))
    # A small table of names becomes a large one of spellings, so all tasks get a part of it. Ids are
    # given by the tasks that write the table: a task that is run again cannot give an id twice.
    names = names.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_name")
    names = names.withColumns({"_id": F.monotonically_increasing_id(), "_length": F.length("_name")})
    names = materialize(names, "names")
    keys = _shortened(names.where(F.col("_length") <= LONG_NAME))
    short = keys.alias("a").join(keys.alias("b"), F.expr("a.key = b.key and a._id < b._id"))
    short = short.select(F.col("a._id").alias("_id1"), F.col("b._id").alias("_id2"))
    long = _equal_thirds(names.where(F.col("_length") > LONG_NAME - 2))
    pairs = short.unionByName(long).distinct()
    for i in "12":
        pairs = pairs.join(names.select(*[F.col(c).alias(c + i) for c in ("_id", "_name", "_rows")]), f"_id{i}")
    edits = F.levenshtein("_name1", "_name2", 2)
    found = pairs.withColumn("edits", edits).where("edits > 0")
    swap = F.col("_name1") > F.col("_name2")

    def ordered(c: str, out: str) -> list:
        a, b = F.col(f"{c}1"), F.col(f"{c}2")
        return [F.when(swap, b).otherwise(a).alias(f"{out}1"), F.when(swap, a).otherwise(b).alias(f"{out}2")]

    return found.select(*ordered("_name", col), "edits", *ordered("_rows", count_name))
