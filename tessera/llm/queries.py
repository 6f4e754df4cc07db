"""Queries that apply the text operators to whole tables of a data folder.

Each takes ``(spark, data_dir)``. Tokenizer files come from the folder in the environment variable
``TOKENIZER_DIR``. Files are written below the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, fertility, language_model, packing, quality_model, secrets, simhash, token_counts, token_files, warc
from tessera.llm.line_dedup import repeated_lines
from tessera.llm.phrases import mine_phrases
from tessera.llm.source_audit import source_divergence
from tessera.session import fresh_dir

#: Score from which a text counts as good.
GOOD_SCORE = 0.3

#: Tokens that fit the context of a model.
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of up to 1024 tokens."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_size", "step_id"
    )


def held_out(id_column: str = "doc_id", fold: int = 0) -> F.Column:
    """Whether a document is kept from training: one of five folds, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == fold


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier's score of every document, trained on labels outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model.train_quality_model(docs, _table(spark, data_dir, "labels").where(~held_out()))
    scored = quality_model.score_quality(docs, model).select("row.doc_id", "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of every document and whether the tokeniser rules keep it."""
    return fertility.judge_fertility(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that are copied from benchmark items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate.passage_report(decontaminate.find_passages(docs, _table(spark, data_dir, "benchmark")))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to files in order of document id, and report what the files hold."""
    folder = fresh_dir(spark, "token-ids")
    files = token_files.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    stored = token_files.read_token_files(spark, folder, files)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """A metadata and a plain-text record for every stored page."""
    return warc.derivative_records(warc.page_responses(_table(spark, data_dir, "pages")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of the common kinds."""
    found = secrets.scan_secrets(_table(spark, data_dir, "documents"), fresh_dir(spark, "secret-ledger"))
    common = ("assign", "access", "hex")

    def line(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def only(*kinds: str) -> F.Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(only(kind)).cast("long").alias(f"n_{kind}") for kind in common]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(line(only(*common)).cast("binary"), 256).alias("base_sha256"), line(F.col("spans")).alias("spans")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    counts = token_counts.token_counts(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of documents that repeat, exactly or nearly, a line of an earlier place."""
    return repeated_lines(_table(spark, data_dir, "documents"))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_phrases(_table(spark, data_dir, "documents"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is by a language model trained on the others' folds."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    apart = held_out(fold=1)
    model = language_model.train_katz_model(docs.where(~apart))
    scored = language_model.score_texts(docs, model).withColumn("held_out", apart).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the typical terms of each source."""
    return source_divergence(_table(spark, data_dir, "documents"))
