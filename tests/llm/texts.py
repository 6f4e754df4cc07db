"""Small made-up texts for the tests of the text operators."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, score double, row string"

#: Null, empty and blank texts, unusual characters, and white space in many places.
ODD_TEXTS = [
    None,
    "",
    "  \n \t\r\n ",
    "one",
    "Ünïcode café naïve ΑΣ ας İstanbul 中文 文字 x² ½ é   end",
    "a  double   triple    space\n\n\nand breaks \n after",
    "it's we'll they're 'quoted' !!'s ''x 12'30 <|endoftext|> <|startoftext|>tail",
    "control\x1cchars\x1f!\x1c! and_under_scores __ -- ...",
    " line separators\u0085here",
    "😀 emoji 👩‍👩‍👧 family",
]


def lower(text: str) -> str:
    """A-Z in lower case, everything else as it is."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    """Runs without space, tab, line feed, vertical tab, form feed or carriage return."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, count: int, vocabulary: int = 400) -> str:
    """Invented words in sentences and lines."""
    rng = random.Random(seed)
    out = []
    for i in range(count):
        number = int(vocabulary * rng.random() ** 2)
        word = "".join("bcdfglmnprst"[(number // 12**k) % 12] + "aeiou"[(number + k) % 5] for k in range(3))
        out.append(word.capitalize() if i % 9 == 0 else word + "." if i % 9 == 8 else word)
    return re.sub(r"((?:\S+ ){24}\S+) ", r"\1\n", " ".join(out))


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    """Documents with ids from ``first_id`` and extra columns whose names operators also use."""
    rows = [(first_id + i, text, 0.5, "other") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
