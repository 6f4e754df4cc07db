"""Plain edge lists: one ``src dst`` pair per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def edge_list_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read text edge lists: fields separated by runs of blanks or tabs, ``#`` comment lines
    and blank lines skipped. A line that is not exactly two integers fails the job."""
    lines = spark.read.text(path)
    body = F.trim(F.col("value"), F.lit(" \t\r"))
    kept = lines.select(body.alias("line")).filter((F.col("line") != "") & ~F.col("line").startswith("#"))
    parts = F.split(F.col("line"), r"[ \t]+")
    checked = F.when(
        (F.size(parts) == 2)
        & F.get(parts, 0).rlike(r"^[+-]?[0-9]+$")
        & F.get(parts, 1).rlike(r"^[+-]?[0-9]+$"),
        parts,
    ).otherwise(F.raise_error(F.concat(F.lit("malformed edge line: "), F.col("line"))))
    return kept.select(checked.alias("p")).select(
        F.get("p", 0).cast("bigint").alias("src"), F.get("p", 1).cast("bigint").alias("dst")
    )
