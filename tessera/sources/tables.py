"""Parquet tables of a data folder, and publishing of named tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def register_relation(df: DataFrame, name: str, as_view: bool = True, root: str | None = None) -> DataFrame:
    """Create or replace a named relation that later queries can use by name.

    With ``as_view`` the relation is a session view of the (lazy) plan. Otherwise the rows
    are written to a new folder below ``root`` and the catalog entry is switched to it only
    after the write has finished, so an interrupted run never replaces the last complete one.
    """
    spark = df.sparkSession
    if as_view:
        df.createOrReplaceTempView(name)
        return spark.table(name)
    if root is None:
        raise ValueError("root is required when publishing a table")
    location = f"{root.rstrip('/')}/{name}/version-{uuid.uuid4().hex}"
    df.write.parquet(location)
    if spark.catalog.tableExists(name) and spark.table(name).schema == spark.read.parquet(location).schema:
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:  # a table with other columns cannot be pointed at the new rows
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.sql(f"CREATE TABLE `{name}` USING parquet LOCATION '{location}'")
    return spark.table(name)
