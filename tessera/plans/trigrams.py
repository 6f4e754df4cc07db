"""N-gram frequency jobs over ``trigram_counts`` (trigram, year, occurrences, books)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import filter_thresholds, top_ratio_of_sums
from tessera.session import fresh_dir
from tessera.sources.delimited import delimited_sink, tsv_scan
from tessera.sources.tables import read_table

TRIGRAM_SCHEMA = "trigram string, year int, occurrences bigint, books bigint"


def _trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trigram_counts")


def trigram_threshold_filter(
    spark: SparkSession, data_dir: str, min_occurrences: int = 400, min_books: int = 15
) -> DataFrame:
    """Rows with ``occurrences >= 400`` and ``books >= 15``; both tests reach the scan."""
    df = _trigrams(spark, data_dir).select("trigram", "year", "occurrences", "books")
    return filter_thresholds(df, [F.col("occurrences") >= min_occurrences, F.col("books") >= min_books])


TRIGRAM_THRESHOLD_FILTER_SQL = """
SELECT trigram, year, occurrences, books FROM trigram_counts WHERE occurrences >= 400 AND books >= 15
"""


def top_trigram_ratios(df: DataFrame, min_occurrences: int = 400, min_books: int = 15, k: int = 20) -> DataFrame:
    """The ``k`` trigrams with the largest ``sum(occurrences) / sum(books)`` over frequent rows."""
    return top_ratio_of_sums(df, "trigram", "occurrences", "books", min_occurrences, min_books, k)


def trigram_top_ratio(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 20) -> DataFrame:
    """Twenty trigrams with the most occurrences per book, stored as headerless TSV.

    Returns the rows read back from the stored text.
    """
    out_dir = out_dir or fresh_dir(spark, "trigram_top_ratio")
    best = top_trigram_ratios(_trigrams(spark, data_dir).select("trigram", "occurrences", "books"), k=k)
    delimited_sink(best, out_dir, sep="\t", single_file=True, quote=False)
    return tsv_scan(spark, out_dir, "trigram string, ratio double")


TRIGRAM_TOP_RATIO_SQL = """
SELECT trigram, sum(occurrences)::DOUBLE / sum(books)::DOUBLE AS ratio
FROM trigram_counts WHERE occurrences >= 400 AND books >= 15
GROUP BY trigram ORDER BY ratio DESC, trigram ASC LIMIT 20
"""


def trigram_ingest_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of tab-separated n-gram files (no header, no quoting, blank lines)."""
    return tsv_scan(spark, path, TRIGRAM_SCHEMA)
