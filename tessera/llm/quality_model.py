"""A text quality classifier: logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates on a bounded sample of labelled
texts, in one task. Every text is then scored by a sparse dot product with the broadcast weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import BLANKS, LOWER, Group, byte_class, rolling_hashes, span_hashes, text_groups

#: Weights of the model; n-grams are hashed to them.
WEIGHTS = 1 << 18

#: Bounds of the training sample: texts, and bytes in a text.
SAMPLE_TEXTS = 10_000
SAMPLE_BYTES = 100_000

EPOCHS = 4

_SIGNS = byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
_REPEAT = np.uint64(0x5851F42D4C957F2D)


def _features(group: Group) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text its n-grams: where they begin, their weight numbers and their values.

    Tokens are words in lower case and runs of signs. A token that equals the one before is
    written as a repeat mark. The values of a text form a vector of length 1.
    """
    kind = np.where(BLANKS[group.data], 0, np.where(_SIGNS[group.data], 1, 2)).astype(np.int8)
    change = np.flatnonzero(np.diff(np.r_[np.int8(0), kind]))
    starts = change[kind[change] > 0]
    ends = np.r_[change, len(kind)][np.searchsorted(change, starts) + 1]
    words = span_hashes(LOWER[group.data], starts, ends)
    first = np.searchsorted(starts, group.starts)
    text = np.repeat(np.arange(len(group.rows)), np.diff(first))
    words[1:][(words[1:] == words[:-1]) & (text[1:] == text[:-1])] = _REPEAT
    pairs = rolling_hashes(words, 2)[text[1:] == text[:-1]] if len(words) > 1 else words[:0]
    grams = np.concatenate((words, pairs)) % np.uint64(WEIGHTS)
    owner = np.concatenate((text, text[1:][text[1:] == text[:-1]]))
    keys, counts = np.unique(owner * WEIGHTS + grams.astype(np.int64), return_counts=True)
    owner, values = keys // WEIGHTS, np.log1p(counts)
    norms = np.sqrt(np.bincount(owner, values**2, len(group.rows)))
    return np.searchsorted(owner, np.arange(len(group.rows) + 1)), keys % WEIGHTS, values / norms[owner]


def follow_leader(
    rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int, rate: float = 1.0, l1: float = 0.01, l2: float = 0.0001
) -> np.ndarray:
    """Weights fitted to ``(weight numbers, values, label)`` rows; the last weight is the bias."""
    sums, squares = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = sums[at]
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((1 + np.sqrt(squares[at])) / rate + l2))

    for epoch in range(epochs):
        for row in np.random.default_rng(epoch).permutation(len(rows)):
            at, values, label = rows[row]
            at, values = np.append(at, WEIGHTS), np.append(values, 1.0)
            now = weights(at)
            gradient = (1 / (1 + np.exp(-(now @ values))) - label) * values
            grown = squares[at] + gradient**2
            sums[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * now
            squares[at] = grown
    return weights(slice(None))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_texts: int = SAMPLE_TEXTS,
    sample_bytes: int = SAMPLE_BYTES,
    epochs: int = EPOCHS,
) -> np.ndarray:
    """Fit the classifier to labels 0 and 1; returns its weights.

    The sample holds up to ``sample_texts`` labelled texts of up to ``sample_bytes`` bytes, chosen by
    a hash of the id. A text with several labels counts as 0 if one of them is 0. Null labels and null
    texts are left out. Without any labelled text all weights are 0, and every score is 0.5.
    """
    size = F.octet_length(text_column)
    marked = labels.groupBy(F.col(id_column).alias("id")).agg(F.min(label_column).cast("int").alias("label"))
    usable = docs.where(size <= sample_bytes).select(F.col(id_column).alias("id")).distinct()
    sample = marked.where("label is not null").join(usable, "id").orderBy(F.xxhash64("id"), "id").limit(sample_texts)
    texts = docs.where(size <= sample_bytes).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    chosen = texts.join(F.broadcast(sample), "id").select("id", "label", "text")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            marks = batch.column(1).to_pylist()
            for group in text_groups(batch.column(2)):
                begins, at, values = _features(group)
                rows += [(at[a:b], values[a:b], marks[i]) for i, a, b in zip(group.rows, begins, begins[1:])]
        fitted = follow_leader(rows, epochs).astype("<f4").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([fitted], pa.binary())], names=["weights"])

    found = chosen.repartition(1).sortWithinPartitions("id").mapInArrow(train, "weights binary").collect()
    return np.frombuffer(found[0].weights, "<f4") if found else np.zeros(WEIGHTS + 1, "<f4")


def score_quality(docs: DataFrame, weights: np.ndarray, text_column: str = "text") -> DataFrame:
    """Score every text: ``row`` (the whole input row) and ``score``.

    The score is the estimated probability of label 1. Null and empty texts get that of a text
    without words.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for group in text_groups(batch.column(0).field(text_column)):
                begins, at, values = _features(group)
                owner = np.repeat(np.arange(len(group.rows)), np.diff(begins))
                sums = np.bincount(owner, values * model.value[at], len(group.rows)) + model.value[-1]
                scores.append(1 / (1 + np.exp(-sums)))
            column = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(column)], names=["row", "score"])

    schema = T.StructType([T.StructField("row", docs.schema), T.StructField("score", T.DoubleType())])
    return docs.select(F.struct("*").alias("row")).mapInArrow(run, schema)
