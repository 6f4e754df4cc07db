"""Incremental trigram ratio ranking over arriving n-gram files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import top_k
from tessera.streaming.incremental import incremental

TRIGRAM_SCHEMA = "trigram string, year int, occurrences bigint, books bigint"


def trigram_stream_top_ratio(
    spark: SparkSession, source: str, state_dir: str, min_occurrences: int = 400, min_books: int = 15,
    k: int = 20, files_per_batch: int | None = None,
) -> DataFrame:
    """The ``k`` trigrams with the most occurrences per book, kept current as files arrive.

    Running sums of occurrences and books per trigram (over rows meeting both thresholds)
    live in the state store; the ranking is taken over their latest values.
    """

    def build(s: DataFrame) -> DataFrame:
        kept = s.filter((F.col("occurrences") >= min_occurrences) & (F.col("books") >= min_books))
        return kept.groupBy("trigram").agg(F.sum("occurrences").alias("occ"), F.sum("books").alias("bks"))

    sums = incremental(
        spark, source, TRIGRAM_SCHEMA, state_dir, "trigram_stream_top_ratio", build,
        ["trigram"], ["occ", "bks"], "trigram string, occ bigint, bks bigint", files_per_batch,
    )
    ratio = F.try_divide(F.col("occ").cast("double"), F.col("bks").cast("double")).alias("ratio")
    return top_k(sums.select("trigram", ratio), [F.desc_nulls_last("ratio"), F.asc("trigram")], k)
