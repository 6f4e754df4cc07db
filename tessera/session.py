"""Session helpers: where jobs keep their intermediate and published files.

Jobs that write files (checkpoints of iterative loops, published tables, report files,
streaming state) place them under the shared folder that the cluster names in
``spark.checkpoint.dir``. That folder must be visible to every executor, so no job
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(checkpoint_root(spark))


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{checkpoint_root(spark)}/tessera/{job}/run-{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A folder that is the same for every run of ``job`` over the same inputs.

    Used where a rerun must find the state of an earlier, interrupted run
    (streaming checkpoints, resumable iterations).
    """
    digest = hashlib.sha1("\x00".join(keys).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tessera/{job}/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern, sorted."""
    p, fs = _fs(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(str(s.getPath().toString()) for s in found)


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of all files at or below ``path``."""
    p, fs = _fs(spark, path)
    found, files = fs.listFiles(p, True), []
    while found.hasNext():
        file = found.next()
        files.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(files)).encode("utf-8")).hexdigest()


def complete_output(spark: SparkSession, folder: str) -> str | None:
    """A finished attempt below ``folder``: a child folder holding ``_SUCCESS``, if any."""
    done = glob_paths(spark, f"{folder.rstrip('/')}/*/_SUCCESS")
    return done[0].rsplit("/", 1)[0] if done else None


def attempt_dir(folder: str) -> str:
    """A new attempt folder below ``folder``; finished attempts are found with
    :func:`complete_output`, so an interrupted attempt is simply ignored."""
    return f"{folder.rstrip('/')}/attempt-{uuid.uuid4().hex}"


def materialize(df, job: str = "stage"):
    """Write ``df`` to a new Parquet folder under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` and survives executor loss, and the re-read
    table's size statistics come from its files. (A checkpointed plan keeps the estimate of
    the plan it replaced, and join estimates multiply, so in a loop that estimate grows
    round after round.)
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_by(df, keys: list[str], job: str = "stage", parts: int | None = None, folder: str | None = None):
    """Like :func:`materialize`, but in buckets by ``keys``: joins and groupings on them read the rows without a shuffle.

    There are ``parts`` buckets, by default as many as a shuffle has partitions, in the new folder ``folder``, if given.
    """
    spark, name = df.sparkSession, f"tessera_{uuid.uuid4().hex}"
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartition(parts, *keys)  # one file for each bucket; no second shuffle if the rows are dealt like this already
    df.write.bucketBy(parts, *keys).format("parquet").option("path", folder or fresh_dir(spark, job)).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its name: the files lie in a folder of their own
    return table


def join_files(spark: SparkSession, parts: list[str], target: str) -> None:
    """Copy the contents of ``parts``, in this order, into the new file ``target``, as a stream."""
    out_path, fs = _fs(spark, target)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    out = fs.create(out_path, False)
    try:
        for part in parts:
            source = fs.open(jvm.org.apache.hadoop.fs.Path(part))
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, conf, False)
            finally:
                source.close()
    finally:
        out.close()


def remove_made_here(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling function has made under a new name in the same run."""
    p, fs = _fs(spark, folder)
    fs.delete(p, True)
