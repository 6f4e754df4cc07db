"""Running aggregates kept current while input files arrive.

A job reads a folder of Parquet files as a stream, keeps its running aggregate in Spark's
state store and, per micro-batch, writes the rows whose aggregate changed (output mode
``update``) to ``updates/batch=<id>``. The current result is the latest update per key. Every
few batches it is written as a whole, so that a reader needs only that table and the updates
after it. The stream's checkpoint, the updates and these tables live in one state folder: a
rerun after a stop resumes from the last committed batch, and a batch that is replayed after a
failure writes the same values again, so no row counts twice or is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import attempt_dir, glob_paths, path_exists


def read_stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``source``, all waiting files or ``files_per_batch`` per batch."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_updates(
    stream: DataFrame, state_dir: str, name: str, keys: Sequence[str], values: Sequence[str], compact_every: int = 20
) -> None:
    """Run an aggregating stream over all available input and stop.

    Each micro-batch's changed rows are written to ``{state_dir}/updates``, and after every
    ``compact_every`` batches the whole result to ``{state_dir}/totals``.
    """
    root = state_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{root}/updates/batch={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            whole = latest(batch.sparkSession, root, keys, values)
            whole.write.parquet(attempt_dir(f"{root}/totals/batch-{batch_id:012d}"))

    q = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/checkpoint")
        .queryName(name)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def latest(spark: SparkSession, state_dir: str, keys: Sequence[str], values: Sequence[str], schema: str = "") -> DataFrame:
    """The current result: for every key, the values of its most recent update.

    Reads the last whole result and the updates of later batches. Without any batch, the result is
    an empty table of ``schema``.
    """
    root = state_dir.rstrip("/")
    if not path_exists(spark, f"{root}/updates"):
        return spark.createDataFrame([], schema)
    updates = spark.read.parquet(f"{root}/updates")
    whole = glob_paths(spark, f"{root}/totals/batch-*/*/_SUCCESS")
    if whole:
        folder = whole[-1].rsplit("/", 1)[0]
        last = int(folder.rsplit("/", 2)[1].removeprefix("batch-"))
        totals = spark.read.parquet(folder).withColumn("batch", F.lit(last))
        updates = updates.where(F.col("batch") > last).unionByName(totals)
    newest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def incremental(
    spark: SparkSession,
    source: str,
    schema: str,
    state_dir: str,
    name: str,
    build: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    values: Sequence[str],
    out_schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Bring the running aggregate ``build(stream)`` up to date with ``source`` and return it."""
    run_updates(build(read_stream(spark, source, schema, files_per_batch)), state_dir, name, keys, values)
    return latest(spark, state_dir, keys, values, out_schema)
