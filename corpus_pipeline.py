"""From raw documents to packed training sequences, one written table per stage.

Each stage takes ``(spark, docs, data_dir)`` and works on everything the stage before kept. All but
the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, line_dedup, packing, quality_model, queries, simhash
from tessera.session import materialize


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the character counts of its present texts, if it has such a column."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
    return docs.withColumn("n_chars", length)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the classifier, trained on the table ``labels``, calls good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~queries.held_out())
    model = quality_model.train_quality_model(docs, labels)
    scored = quality_model.score_quality(docs, model)
    return scored.where(F.col("score") >= queries.GOOD_SCORE).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier line, and drop documents that mostly consist of such lines."""
    return _measured(line_dedup.drop_repeated_lines(docs, most=0.5))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.keep_first_of_each(docs, shingle_words=3, radius=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the table ``benchmark``, and drop documents that mostly consist of them."""
    return _measured(decontaminate.remove_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; every stage's result is written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
