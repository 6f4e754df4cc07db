"""Quality rules on how a public vocabulary splits a text.

Text that a vocabulary was not made for, such as noise, markup or repeated filler, shows in the
characters per token, in the share of tokens that stand for single bytes, and in the entropy of
the tokens. What is usual differs by language and length, so each language has its own band of accepted
values. The bands are fixed: a text gets the same verdict whatever else the collection holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import BLANKS, Group, byte_class, mix, rolling_hashes, span_hashes, spans, text_groups

#: Characters that are rare in prose.
_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

_NOT_BREAK = byte_class((0x0A, 0x0A))

#: First bytes of characters of scripts other than Latin, without signs and emoji.
_FAR = byte_class((0xCD, 0xE1), (0xE3, 0xED))


class Band(NamedTuple):
    """Accepted values. ``least_entropy`` is in bits, for texts of 16, 32, 64 ... 8192 tokens; between them it is interpolated."""

    least_rate: float  # characters per token
    most_bytes: float  # share of tokens that stand for single bytes
    least_entropy: tuple[float, ...]


#: Bands by language, set a little below what nearly all clean texts reach with a vocabulary of 32,000 pieces.
BANDS = {
    "en": Band(1.6, 0.02, (3.6, 4.5, 5.05, 5.5, 5.9, 6.2, 6.45, 6.65, 6.75, 6.75)),
    "de": Band(1.6, 0.02, (3.6, 4.5, 5.05, 5.5, 5.85, 6.1, 6.35, 6.45, 6.55, 6.55)),
    "es": Band(1.6, 0.02, (3.6, 4.5, 5.05, 5.4, 5.75, 6.05, 6.35, 6.45, 6.6, 6.6)),
    "fr": Band(1.6, 0.02, (3.6, 4.5, 5.05, 5.35, 5.8, 6.05, 6.25, 6.4, 6.5, 6.5)),
}

#: For other languages in Latin script, and for texts without letters.
LATIN = Band(1.0, 0.1, (3.6, 4.5, 5.0, 5.3, 5.7, 6.0, 6.2, 6.4, 6.5, 6.5))

#: For all other scripts, which a vocabulary may split into letters or bytes.
OTHER_SCRIPT = Band(0.25, 1.0, tuple(0.6 * bits for bits in LATIN.least_entropy))

#: Above these, a text is no prose in any language: one word without end, or tokens drawn at random.
MOST_RATE = 8.0
MOST_ENTROPY = (4.0, 5.0, 6.0, 7.0, 7.8, 8.5, 9.1, 9.7, 10.2, 10.6)

#: Words remembered by one Python worker.
_MEMO_WORDS = 700_000


class _Vocabulary(dict):
    """The token ids of words, each encoded alone."""

    def __init__(self, model: bytes):
        super().__init__()
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self._model.vocab_size()
        self.is_byte = np.array([self._model.is_byte(i) for i in range(self.size)])

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > _MEMO_WORDS:
            self.clear()
        ids = np.array(self._model.encode(word.decode()), "<u4").tobytes()
        self[word] = ids
        return ids


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of the values between successive starts."""
    total = np.concatenate((np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)))
    return total[starts[1:]] - total[starts[:-1]]


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys equal an earlier one, and which equal any other."""
    _, first, group, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return np.stack((later, counts[group] > 1))


def _text_measures(group: Group, window: int = 8) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines, words in repeated windows and characters of other scripts."""
    starts, ends, first = group.words(BLANKS)
    characters = ((group.data & 0xC0) != 0x80) & ~BLANKS[group.data]
    symbols = _SYMBOLS[group.data]
    texts = np.arange(len(group.rows), dtype=np.uint64)
    words = span_hashes(group.data, starts, ends)
    owner = np.repeat(texts, np.diff(first))

    a, b = spans(group.data, _NOT_BREAK)
    filled = np.searchsorted(starts, b) > np.searchsorted(starts, a)  # lines with a word
    a, b = a[filled], b[filled]
    line_first = np.searchsorted(a, group.starts)
    keys = mix(span_hashes(group.data, a, b) + np.repeat(texts, np.diff(line_first)))
    lines = _sums(_repeats(keys)[0], line_first)

    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= window:
        keys = rolling_hashes(words, window)
        inside = np.flatnonzero(owner[window - 1 :] == owner[: len(keys)])
        again = inside[_repeats(mix(keys[inside] + owner[inside]))[1]]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + window, -1)
    repeated = _sums(np.cumsum(covered[:-1]) > 0, first)
    far = _sums(_FAR[group.data], group.starts)
    return [np.diff(first), _sums(characters, group.starts), _sums(symbols, group.starts), lines, repeated, far]


_MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_far_chars long, n_tokens long, byte_share double, entropy double"
)


def text_measures(docs: DataFrame, model_path: str, columns: dict[str, str], text_column: str = "text") -> DataFrame:
    """Measures of every text, beside the chosen columns (new name: old name)."""
    with open(model_path, "rb") as f:  # below 1 MB
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _Vocabulary(model.value)
        for batch in batches:
            rows: list[list[np.ndarray]] = []
            for group in text_groups(batch.column(0)):
                tokens, shares, entropies = [], [], []
                line = group.data.tobytes()
                for a, b in zip(group.starts.tolist(), group.starts[1:].tolist()):
                    ids = np.frombuffer(b"".join(map(vocabulary.__getitem__, line[a:b].split())), "<u4")
                    counts = np.bincount(ids, minlength=vocabulary.size)
                    share = counts[counts > 0] / max(1, len(ids))
                    tokens.append(len(ids))
                    shares.append(counts[vocabulary.is_byte].sum() / max(1, len(ids)))
                    entropies.append(abs(float((share * np.log2(share)).sum())))
                rows.append([*_text_measures(group), np.array(tokens), np.array(shares), np.array(entropies)])
            found = [pa.array(np.concatenate(c)) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *found], names=names)

    chosen = docs.select(F.col(text_column).alias("_text"), *[F.col(old).alias(new) for new, old in columns.items()])
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in chosen.schema.fields[1:])
    names = [*columns, *(m.split()[0] for m in _MEASURES.split(", "))]
    return chosen.mapInArrow(run, f"{kept}, {_MEASURES}")


def _at_length(bits: Sequence[float]) -> F.Column:
    """The value for the text's number of tokens, from values for 16, 32, 64 ... tokens."""
    place = F.least(F.greatest(F.log2(F.greatest("n_tokens", F.lit(1))) - 4, F.lit(0.0)), F.lit(len(bits) - 1.0))
    low = F.least(F.floor(place), F.lit(len(bits) - 2)).cast("int")
    values = F.array(*[F.lit(float(b)) for b in bits])
    return values[low] + (place - low) * (values[low + 1] - values[low])


def _inside(band: Band) -> F.Column:
    rate = F.col("chars_per_token").between(band.least_rate, MOST_RATE)
    entropy = F.col("entropy").between(_at_length(band.least_entropy), _at_length(MOST_ENTROPY) + 1e-6)
    return rate & (F.col("byte_share") <= band.most_bytes) & entropy


def judge_fertility(
    docs: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_column: str = "lang",
    bands: dict[str, Band] = BANDS,
) -> DataFrame:
    """Measures and verdict for every text, one row per input row.

    ``base_failed``: fewer than 20 words, or over 30% of the words lie in 8-word windows that
    occur twice. ``kept`` is false for those and for texts outside the band of their language
    (``group_column``, a code such as ``en`` or ``en-GB``). A language without a band, or null, has that of
    the text's script. Null texts have no words.
    """
    measures = text_measures(docs, model_path, {"doc_id": id_column, "lang": group_column}, text_column)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rate = F.col("word_chars") / F.greatest("n_tokens", F.lit(1))
    length_class = F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int")
    rows = measures.withColumns({"base_failed": failed, "chars_per_token": rate, "length_class": length_class})
    language = F.lower(F.regexp_extract(F.col("lang").cast("string"), "^[A-Za-z]+", 0))
    inside = F.when(2 * F.col("n_far_chars") > F.col("word_chars"), _inside(OTHER_SCRIPT)).otherwise(_inside(LATIN))
    for name, band in bands.items():
        inside = F.when(language == name, _inside(band)).otherwise(inside)
    return rows.withColumn("kept", ~F.col("base_failed") & inside).drop("n_far_chars")
