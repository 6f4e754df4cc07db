"""Random forests for a grid search, all trained in the same passes over the data.

A forest depends on its seed alone: tree ``t`` draws its rows and the features tried at each node from generators
that know only the seed, ``t`` and the node. So a forest of fewer or shallower trees is the first part of a larger one, and
the largest forest of each fold holds those of all settings. A pass adds up, for every tree of every fold, the labels by node, feature and
bin; the sums of a tree are merged in one task, which picks the splits of the next level.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bins of a feature; splits lie between them.
BINS = 32

#: Counters that a task holds in one pass; deep levels of many trees take several passes.
PASS_COUNTERS = 32_000_000

#: Chance that a row is drawn at most 0, 1, 2, ... times, as in a bootstrap sample of a large table.
_DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


@dataclass
class ForestScore:
    """Mean accuracies of a setting over the folds, and the mean time of a fit."""

    num_trees: int
    max_depth: int
    train_accuracy: float
    test_accuracy: float
    fit_seconds: float


def _draws(keys: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each row is drawn for a tree."""
    x = keys + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 + seed * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(_DRAWN, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53, side="right")


def _tried(tree: int, seed: int, nodes: int, features: int) -> np.ndarray:
    """The features tried at each node of a tree: about the square root of their number."""
    order = np.random.default_rng([seed, tree]).random((nodes, features)).argsort(axis=1)
    return order[:, : math.ceil(math.sqrt(features))]


def _binned(rows: DataFrame, features: int) -> DataFrame:
    """Readings with the number of the bin of each feature in place of its value."""
    steps = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    cuts = rows.agg(*[F.percentile_approx(F.col("features")[i], steps) for i in range(features)]).first()
    cuts = [np.unique(c) for c in cuts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(3).flatten().to_numpy().reshape(len(batch), -1)
            bins = np.column_stack([np.searchsorted(c, v) for c, v in zip(cuts, values.T)]).astype(np.uint8)
            columns = [*batch.columns[:3], pa.array([b.tobytes() for b in bins], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["fold", "label", "key", "bins"])

    return rows.mapInArrow(run, "fold int, label int, key long, bins binary")


def _parts(batches: Iterator[pa.RecordBatch]):
    """Fold, label, key and bins (one row of the matrix for each feature) of every batch."""
    for batch in batches:
        if len(batch):
            bins = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(len(batch), -1)
            yield batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64), bins.T.astype(np.int64).ravel()


def _descend(bins: np.ndarray, rows: np.ndarray, size: int, feature: np.ndarray, cut: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """The node of each row at the levels 0 to ``depth``, counted from the root in order of levels."""
    node = np.zeros(len(rows), np.int64)
    yield node
    for _ in range(depth):
        node = 2 * node + 1 + (bins[feature[node] * size + rows] > cut[node])
        yield node


def _best_splits(sums: np.ndarray, tried: np.ndarray, open_: np.ndarray) -> tuple[np.ndarray, ...]:
    """Feature and last bin on the left of the best split by Gini impurity, and the shares of label 1 on both sides.

    ``sums`` has the axes node, tried feature, bin and label. A node that no split improves sends all rows left.
    """
    left = sums.cumsum(axis=2)[:, :, :-1].astype(float)
    whole = sums.sum(axis=2)[:, :, None].astype(float)
    right = whole - left
    n_left, n_right, n = left.sum(axis=3), right.sum(axis=3), whole.sum(axis=3)
    with np.errstate(invalid="ignore", divide="ignore"):
        gain = (left**2).sum(axis=3) / n_left + (right**2).sum(axis=3) / n_right - (whole**2).sum(axis=3) / n
        gain = np.where((n_left > 0) & (n_right > 0), gain, -1).reshape(len(sums), -1)
        best = gain.argmax(axis=1)
        place, last = np.divmod(best, BINS - 1)
        each = np.arange(len(sums))
        splits = open_ & (gain[each, best] > 1e-9 * n[:, 0, 0])
        share = np.where(n[:, 0, 0] > 0, whole[:, 0, 0, 1] / n[:, 0, 0], 0)
        low = np.where(splits, left[each, place, last, 1] / n_left[each, place, last], share)
        high = np.where(splits, right[each, place, last, 1] / n_right[each, place, last], share)
    return np.where(splits, tried[each, place], 0), np.where(splits, last, BINS), low, high


def score_forests(rows: DataFrame, settings: list[tuple[int, int]], seed: int = 0) -> list[ForestScore]:
    """Cross-validated accuracy of forests with the given numbers of trees and depths.

    ``rows`` has the columns ``fold``, ``label`` (0 or 1), ``key`` (a random number that tells rows apart) and
    ``features`` (an array). Each forest grows on the rows outside one fold: by Gini impurity, on bootstrap samples, with about the square root of all
    features tried at each split. Its trees vote with the label shares of their leaves. A setting's time is its share of the passes.
    """
    spark = rows.sparkSession
    tasks = spark.sparkContext.defaultParallelism
    rows = rows.coalesce(tasks)  # one task merges what all partitions know of the features' spread, so few make it quick
    first = rows.select("features").first()
    if first is None:
        return []
    features = len(first[0])
    data = _binned(rows.select("fold", F.col("label").cast("int").alias("label"), "key", "features"), features).repartition(tasks).persist()
    sizes = dict(data.groupBy("fold").count().collect())
    folds, total = sorted(sizes), sum(sizes.values())
    trees, depth = max(t for t, _ in settings), max(d for _, d in settings)
    tries = math.ceil(math.sqrt(features))
    inner = 2**depth - 1
    feature = np.zeros((trees, len(folds), inner), np.int64)
    cut = np.full((trees, len(folds), inner), BINS, np.int64)
    share = np.zeros((trees, len(folds), 2 * inner + 1))
    seconds = []

    def grow(level: int, some: range) -> None:
        """Split the nodes of a level in some of the trees."""
        start, width = 2**level - 1, 2**level
        known = feature[some.start : some.stop, :, :start], cut[some.start : some.stop, :, :start]

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(some), len(folds), width * tries * BINS * 2), np.uint32)
            tried = [_tried(t, seed, start + width, features)[start:] for t in some]
            for fold, label, keys, bins in _parts(batches):
                for i, t in enumerate(some):
                    drawn = _draws(keys, t, seed)
                    at = np.flatnonzero(drawn)
                    times, of, side = drawn[at].astype(float), fold[at], label[at]
                    for k, left_out in enumerate(folds):
                        *_, node = _descend(bins, at, len(keys), known[0][i, k], known[1][i, k], level)
                        node = node - start
                        used = np.where(of == left_out, 0, times)
                        for j in range(tries):
                            cell = ((node * tries + j) * BINS + bins[tried[i][:, j][node] * len(keys) + at]) * 2 + side
                            sums[i, k] += np.bincount(cell, used, sums.shape[2]).astype(np.uint32)
            columns = [pa.array(some, pa.int32()), pa.array([s.tobytes() for s in sums], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["tree", "sums"])

        def split(parts: pa.Table) -> pa.Table:
            tree = parts["tree"][0].as_py()
            sums = sum(np.frombuffer(s.as_buffer(), np.uint32).astype(np.int64) for s in parts["sums"])
            tried = _tried(tree, seed, start + width, features)[start:]
            found = []
            for k, part in enumerate(sums.reshape(len(folds), width, tries, BINS, 2)):
                open_ = np.ones(width, bool)
                if level:  # below a node without a split there is none either
                    above = (np.arange(start, start + width) - 1) // 2
                    open_ = known[1][tree - some.start, k][above] < BINS
                found.append(np.array(_best_splits(part, tried, open_), float))
            return pa.table({"tree": pa.array([tree], pa.int32()), "splits": pa.array([np.array(found).tobytes()], pa.binary())})

        summed = data.mapInArrow(count, "tree int, sums binary").groupBy("tree").applyInArrow(split, "tree int, splits binary")
        for tree, splits in summed.collect():  # a few numbers for each node
            found = np.frombuffer(bytes(splits)).reshape(len(folds), 4, width)
            feature[tree, :, start : start + width] = found[:, 0]
            cut[tree, :, start : start + width] = found[:, 1]
            share[tree, :, 2 * start + 1 : 2 * (start + width) + 1 : 2] = found[:, 2]
            share[tree, :, 2 * start + 2 : 2 * (start + width) + 1 : 2] = found[:, 3]

    for level in range(depth):
        began = time.perf_counter()
        step = max(1, PASS_COUNTERS // (len(folds) * 2**level * tries * BINS * 2))
        for at in range(0, trees, step):
            grow(level, range(at, min(trees, at + step)))
        seconds.append(time.perf_counter() - began)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros((len(settings), len(folds), 2), np.int64)
        for fold, label, keys, bins in _parts(batches):
            every = np.arange(len(keys))
            for k, left_out in enumerate(folds):
                votes = np.zeros((depth + 1, len(keys)))
                for t in range(trees):
                    for level, node in enumerate(_descend(bins, every, len(keys), feature[t, k], cut[t, k], depth)):
                        votes[level] += share[t, k][node]
                    for s, (size, deep) in enumerate(settings):
                        if size == t + 1:
                            right = (votes[deep] > size / 2) == (label == 1)
                            hits[s, k] += [(right & (fold != left_out)).sum(), (right & (fold == left_out)).sum()]
        yield pa.RecordBatch.from_arrays([pa.array([hits.tobytes()], pa.binary())], names=["hits"])

    hits = np.zeros((len(settings), len(folds), 2))
    for (part,) in data.mapInArrow(vote, "hits binary").collect():  # a few numbers for each task
        hits += np.frombuffer(bytes(part), np.int64).reshape(hits.shape)
    data.unpersist()
    held = np.array([sizes[k] for k in folds])
    with np.errstate(invalid="ignore", divide="ignore"):
        means = (hits / np.column_stack((total - held, held))).mean(axis=1)
    return [
        ForestScore(t, d, float(train), float(test), sum(seconds[:d]) * t / trees / len(folds))
        for (t, d), (train, test) in zip(settings, means)
    ]
