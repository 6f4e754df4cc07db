"""Token counts of whole texts without token ids.

Every distinct word of the collection is tokenised once. Documents are reduced to word
frequencies, and a document's count is the sum of frequency times pieces of the word. The most
frequent words, whose number is fixed, are looked up where the documents are read, so that
only rare words are joined.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.tokens import broadcast_file
from tessera.session import materialize

#: Frequent words looked up without a join, and the longest of them in characters.
COMMON_WORDS = 1 << 18
COMMON_LENGTH = 100

#: Distinct words that a task gathers before it passes their counts on.
_HELD_WORDS = 400_000

#: An apostrophe goes with the letters after it, as in 's, unless other signs precede it.
_WORD = re.compile(r"'?[^\W_]+|(?:[^\w\s]|_)+|[\x1c-\x1f]+")


class WordCutter:
    """Cuts texts into words that a lower-casing tokenizer treats one by one.

    The tokenizer must normalise to NFC and lower case and drop white space. A cut lies only
    where its own split pattern cuts too, so the pieces of the words add up to those of the text.
    """

    def __init__(self, spec: str):
        content = json.loads(spec)
        steps = [n["type"] for n in (content.get("normalizer") or {}).get("normalizers", [])]
        if "NFC" not in steps or "Lowercase" not in steps:
            raise ValueError("the tokenizer must normalise texts to NFC and lower case")
        self._special = [t["content"] for t in content.get("added_tokens", [])]
        self._split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None

    def __call__(self, text: str) -> list[str]:
        if any(s in text for s in self._special):
            parts = self._split.split(text)
            return [w for p in parts for w in ([p] if p in self._special else self._plain(p))]
        return self._plain(text)

    @staticmethod
    def _plain(text: str) -> list[str]:
        if not text.isascii():
            # str.lower() turns a final capital sigma into another letter than one inside a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return _WORD.findall(text.lower())


def _word_totals(texts: DataFrame, make_cutter: Callable[[], WordCutter]) -> DataFrame:
    """Occurrences of every distinct word: ``word``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, seen = make_cutter(), Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if text:
                    seen.update(cut(text))
                if len(seen) > _HELD_WORDS:
                    yield from _word_rows(seen)
                    seen = Counter()
        yield from _word_rows(seen)

    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _word_rows(seen: Counter) -> Iterator[pa.RecordBatch]:
    words, counts = list(seen), list(seen.values())
    for i in range(0, len(words), 50_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(words[i : i + 50_000], pa.string()), pa.array(counts[i : i + 50_000], pa.int64())],
            names=["word", "n"],
        )


def token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Tokens of every text: ``doc_id``, ``n_bytes`` and ``n_tokens``.

    Counts equal those of the tokenizers library without added special tokens; special strings
    inside a text count as one token. Null and empty texts have 0 bytes and 0 tokens. Repeated
    rows and rows without an id are counted row by row. Other columns of ``docs`` play no part.
    """
    spark = docs.sparkSession
    spec = broadcast_file(spark, tokenizer_path)
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(spec.value)
        model = tokenizer.model
        for batch in batches:
            pieces = [
                len(model.tokenize(w)) if w.isascii() and w.isalpha()
                else len(tokenizer.encode(w, add_special_tokens=False).ids)
                for w in batch.column(0).to_pylist()
            ]
            columns = [batch.column(0), batch.column(1), pa.array(pieces, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "n", "pieces"])

    totals = _word_totals(chosen.select("text"), lambda: WordCutter(spec.value))
    words = materialize(totals.mapInArrow(count_pieces, "word string, n long, pieces int"), "word-pieces")
    known = spark.sparkContext.broadcast(_most_frequent(words, common_words).toArrow())

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = WordCutter(spec.value)
        find = dict(zip(known.value["word"].to_pylist(), known.value["pieces"].to_pylist())).get
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows, ids, sizes, words, times = [], [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                cuts = cut(text) if text else []
                found = list(map(find, cuts))
                # The document's own row, under a word that no text holds.
                rare = {f"\0{row}": sum(filter(None, found))}
                if None in found:
                    rare |= Counter(w for w, p in zip(cuts, found) if p is None)
                rows += [row] * len(rare)
                ids += [doc_id] + [None] * (len(rare) - 1)
                sizes += [len(text.encode()) if text else 0] + [None] * (len(rare) - 1)
                words += rare.keys()
                times += rare.values()
                row += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int64()), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(words, pa.string()), pa.array(times, pa.int64())],
                names=["row", "doc_id", "n_bytes", "word", "times"],
            )

    parts = chosen.mapInArrow(look_up, "row long, doc_id long, n_bytes long, word string, times long")
    tokens = F.col("times") * F.coalesce("pieces", F.lit(1))
    return (
        parts.join(words.select("word", "pieces"), "word", "left")
        .groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum(tokens).alias("n_tokens"))
        .drop("row")
    )


def _most_frequent(words: DataFrame, most: int) -> DataFrame:
    """At most ``most`` words, each at least as frequent as (about) all others of its length limit."""
    short = words.where(F.length("word") <= COMMON_LENGTH).withColumn("level", F.floor(8 * F.log2("n")))
    least, total = 0, 0
    for row in sorted(short.groupBy("level").count().collect(), reverse=True):  # a few hundred levels
        total += row["count"]
        if total > most:
            least = row["level"] + 1
            break
    return short.where(F.col("level") >= least).select("word", "pieces")
