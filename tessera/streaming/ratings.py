"""Incremental rating-graph totals over arriving files of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.streaming.incremental import incremental

RATING_SCHEMA = "src bigint, dst bigint, weight int, rated_at timestamp"


def inbound_weight_stream(spark: SparkSession, source: str, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Incoming weight per user, kept current as rating files arrive.

    No time window applies: every row counts whenever it arrives, late or not. After all
    files have arrived the result equals the batch total per ``dst``.
    """
    return incremental(
        spark, source, RATING_SCHEMA, state_dir, "inbound_weight_stream",
        lambda s: G.inbound_weight(s.select("dst", "weight")),
        ["node"], ["weight"], "node bigint, weight bigint", files_per_batch,
    )


def weighted_degree_stream(
    spark: SparkSession, source: str, state_dir: str, min_weight: int = 5, files_per_batch: int | None = None
) -> DataFrame:
    """Weighted degrees over distinct strong ratings, kept current as rating files arrive.

    Seen ``(src, dst, weight)`` triples are remembered in the state store for the whole
    stream, so a triple counts once however far apart its repeats arrive.
    """

    def build(s: DataFrame) -> DataFrame:
        triples = s.select("src", "dst", "weight").filter(F.col("weight") >= min_weight)
        fresh = triples.dropDuplicates(["src", "dst", "weight"])
        w = F.col("weight").cast("bigint")
        ends = G.endpoints(fresh, "src", "dst", o=(w, F.lit(0).cast("bigint")), i=(F.lit(0).cast("bigint"), w))
        per = ends.groupBy("node").agg(
            F.sum("o").alias("weighted_out_degree"), F.sum("i").alias("weighted_in_degree")
        )
        return per.withColumn("weighted_total_degree", F.col("weighted_out_degree") + F.col("weighted_in_degree"))

    return incremental(
        spark, source, RATING_SCHEMA, state_dir, "weighted_degree_stream", build,
        ["node"], ["weighted_out_degree", "weighted_in_degree", "weighted_total_degree"],
        "node bigint, weighted_out_degree bigint, weighted_in_degree bigint, weighted_total_degree bigint",
        files_per_batch,
    )
