"""Linear support-vector machines, many trained in the same passes over the data.

A grid search fits one model for each setting and fold. Their data are the same rows but for the fold left out,
so each pass computes loss and gradient of all models at once: one matrix product for each batch of rows. Every model
follows its own optimiser (L-BFGS), which asks for the loss at one point after the other. The number of passes is that of
the slowest model, not the sum over all. Features that rise and fall together would make it large, so a first pass
multiplies them with each other, and the optimisers search along directions in which the rows are spread evenly.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Width of the rounded corner of the hinge loss, which makes the loss smooth.
CORNER = 0.05

#: Rows whose features are expanded at once.
PART_ROWS = 1000


@dataclass
class LinearModel:
    """One model to train: its penalty, and the fold it leaves out (None: none)."""

    c: float
    fold: int | None = None
    weights: np.ndarray | None = None  # the last one is the intercept
    train_accuracy: float | None = None
    test_accuracy: float | None = None
    seconds: float = 0.0


def lbfgs(size: int, max_iterations: int, tolerance: float = 1e-5, memory: int = 8) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """Minimise a smooth convex function: yields points, is sent loss and gradient there, returns the best point."""
    x = np.zeros(size)
    loss, gradient = yield x
    steps: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=memory)
    for _ in range(max_iterations):
        norm = float(np.linalg.norm(gradient))
        if norm < 1e-10:
            break
        direction, scales = -gradient, []
        for s, y, r in reversed(steps):
            scales.append(r * (s @ direction))
            direction = direction - scales[-1] * y
        if steps:
            s, y, _ = steps[-1]
            direction = direction * (s @ y) / (y @ y)
        for (s, y, r), a in zip(steps, reversed(scales)):
            direction = direction + s * (a - r * (y @ direction))
        slope, length = float(gradient @ direction), 1.0 if steps else 1.0 / max(1.0, norm)
        while True:
            new_loss, new_gradient = yield x + length * direction
            if new_loss <= loss + 1e-4 * length * slope or length < 1e-10:
                break
            length /= 2
        if new_loss > loss:
            break
        s, y = length * direction, new_gradient - gradient
        if s @ y > 1e-12:
            steps.append((s, y, 1 / float(s @ y)))
        done = loss - new_loss <= tolerance * max(abs(loss), 1e-12)
        x, loss, gradient = x + s, new_loss, new_gradient
        if done:
            break
    return x


def _packed(rows: DataFrame) -> DataFrame:
    """Readings as few large rows, which pass to Python quickly, in one partition for each core."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                parts = (batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).flatten().to_numpy())
                columns = [pa.array([np.ascontiguousarray(p, t).tobytes()], pa.binary()) for p, t in zip(parts, (np.int32, np.int8, float))]
                yield pa.RecordBatch.from_arrays(columns, names=["fold", "label", "features"])

    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, "fold binary, label binary, features binary")


def _batches(batches: Iterator[pa.RecordBatch], expand: Callable[[np.ndarray], np.ndarray] | None):
    """Fold, label (-1 or 1) and features, in parts that fit in a core's cache."""
    for batch in batches:
        for fold, label, features in zip(*(c.to_pylist() for c in batch.columns)):
            fold, label = np.frombuffer(fold, np.int32), 2 * np.frombuffer(label, np.int8) - 1
            features = np.frombuffer(features).reshape(len(fold), -1)
            for at in range(0, len(fold), PART_ROWS):
                part = slice(at, at + PART_ROWS)
                yield fold[part], label[part], expand(features[part]) if expand else features[part]


def _decide(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What each model says about each row; the last weight is the intercept."""
    return (x @ weights[:, :-1].T.astype(x.dtype)).astype(float) + weights[:, -1]


def _sum_rows(rows: DataFrame, models: int, width: int) -> np.ndarray:
    """Sums of the partial matrices that tasks return, one row for each model."""
    out = np.zeros((models, width))
    for data in rows.toArrow()["sums"].to_pylist():  # one small matrix for each partition
        out += np.frombuffer(data).reshape(models, width)
    return out


def _even_directions(spread: np.ndarray, penalties: list[float]) -> list[np.ndarray]:
    """For each penalty the matrix whose columns are directions in which the loss is curved about alike.

    ``spread`` has the mean products of the features, of which the lower half counts. Equal penalties share a matrix.
    """
    curved, directions = np.linalg.eigh(spread)
    made = {p: directions / np.sqrt(np.maximum(curved, 0) + p) for p in set(penalties)}
    return [made[p] for p in penalties]


def train_linear_svms(
    rows: DataFrame, models: list[LinearModel], expand: Callable[[np.ndarray], np.ndarray] | None = None, max_iterations: int = 100
) -> list[LinearModel]:
    """Train and score ``models`` on the columns ``fold``, ``label`` (0 or 1) and ``features`` (an array), in this order.

    Each minimises ``0.5 |w|^2 + c * sum(hinge)`` over the rows outside its fold, with an unpenalised intercept.
    ``expand`` maps a matrix of features to the one that the models see, inside the tasks. A model's ``seconds`` are its
    shares of the passes it took part in; all models of a pass have equal shares. Persist ``rows`` before. The driver gets
    one small matrix for each core and pass, however many rows there are.
    """
    counts = {r[0]: r[1] for r in rows.groupBy("fold").count().collect()}
    total = sum(counts.values())
    sizes = np.array([max(1, total - counts.get(m.fold, 0)) for m in models])
    first = rows.select("features").first()
    if first is None:
        return models
    inputs = np.array([first[0]], float)
    width = (expand(inputs) if expand else inputs).shape[1] + 1
    data = _packed(rows.select("fold", "label", "features")).persist()

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((width, width))
        for _, _, x in _batches(batches, expand):
            out[:-1, :-1] += x.T @ x
            out[-1, :-1] += x.sum(axis=0)
            out[-1, -1] += len(x)
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], names=["sums"])

    spread = _sum_rows(data.mapInArrow(products, "sums binary"), width, width) / total
    bases = _even_directions(spread, [1 / (m.c * n) for m, n in zip(models, sizes)])
    searches = [lbfgs(width, max_iterations) for _ in models]
    points = [base @ next(s) for base, s in zip(bases, searches)]
    active = list(range(len(models)))

    def losses(folds: np.ndarray, at: np.ndarray) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros((len(at), width + 1))
            for fold, label, x in _batches(batches, expand):
                gap = 1 - label[:, None] * _decide(x, at)
                used = (fold[:, None] != folds) & (gap > 0)
                slope = np.where(used, np.minimum(gap / CORNER, 1), 0)
                out[:, 0] += np.where(used, np.where(gap < CORNER, gap * gap / (2 * CORNER), gap - CORNER / 2), 0).sum(axis=0)
                slope *= label[:, None]
                out[:, 1:-1] -= slope.T.astype(x.dtype) @ x
                out[:, -1] -= slope.sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], names=["sums"])

        return data.mapInArrow(run, "sums binary")

    while active:
        started = time.perf_counter()
        at = np.array([points[i] for i in active])
        folds = np.array([-1 if models[i].fold is None else models[i].fold for i in active])
        sums = _sum_rows(losses(folds, at), len(active), width + 1) / sizes[active, None]
        weight = at.copy()
        weight[:, -1] = 0
        weight /= np.array([models[i].c * sizes[i] for i in active])[:, None]
        going = []
        for row, i in enumerate(active):
            loss = sums[row, 0] + 0.5 * float(weight[row] @ at[row])
            models[i].seconds += (time.perf_counter() - started) / len(active)
            try:
                points[i] = bases[i] @ searches[i].send((loss, bases[i].T @ (sums[row, 1:] + weight[row])))
                going.append(i)
            except StopIteration as end:
                models[i].weights = bases[i] @ end.value
        active = going

    weights = np.array([m.weights for m in models])
    folds = np.array([-1 if m.fold is None else m.fold for m in models])

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros((len(folds), 2))
        for fold, label, x in _batches(batches, expand):
            right = (_decide(x, weights) > 0) == (label[:, None] > 0)
            held = fold[:, None] == folds
            out += np.column_stack(((right & ~held).sum(axis=0), (right & held).sum(axis=0)))
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], names=["sums"])

    for model, size, (train, test) in zip(models, sizes, _sum_rows(data.mapInArrow(hits, "sums binary"), len(models), 2)):
        held = counts.get(model.fold, 0)
        model.train_accuracy = float(train / size) if total > held else None
        model.test_accuracy = float(test / held) if held else None
    data.unpersist()
    return models
