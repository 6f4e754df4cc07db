"""Heatmap data over the wide yearly matrix ``incident_counts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.chartdata import equal_width_bins, unpivot_matrix
from tessera.sources.tables import read_table

# District value columns, in display order.
DISTRICTS = ["north", "south", "east", "west", "central"]


def _incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_counts")


def incident_matrix_cells(spark: SparkSession, data_dir: str, year: int = 2011) -> DataFrame:
    """The cells of one year: ``incident_type, district, value``."""
    return unpivot_matrix(_incidents(spark, data_dir), ["incident_type"], DISTRICTS, F.col("year") == year)


INCIDENT_MATRIX_CELLS_SQL = "\nUNION ALL\n".join(
    f"SELECT incident_type, '{d}' AS district, {d} AS value FROM incident_counts WHERE year = 2011" for d in DISTRICTS
)


def incident_equal_width_bins(spark: SparkSession, data_dir: str, n: int = 9) -> DataFrame:
    """Every cell of every year with its equal-width bin of ``n`` over that year's range."""
    cells = unpivot_matrix(_incidents(spark, data_dir), ["incident_type", "year"], DISTRICTS)
    return equal_width_bins(cells, "value", ["year"], n)


INCIDENT_EQUAL_WIDTH_BINS_SQL = f"""
WITH c AS ({" UNION ALL ".join(
    f"SELECT incident_type, year, '{d}' AS district, {d} AS value FROM incident_counts" for d in DISTRICTS)}),
e AS (SELECT year, min(value) AS lo, max(value) AS hi FROM c GROUP BY year),
b AS (
  SELECT c.*, e.lo, e.hi,
         CASE WHEN value IS NULL THEN NULL WHEN hi = lo THEN 0
              ELSE least((9 * (value - lo)) // (hi - lo), 8) END::INTEGER AS bin
  FROM c JOIN e USING (year))
SELECT incident_type, year, district, value, bin,
       lo + bin * (hi - lo) / 9.0 AS bin_low, lo + (bin + 1) * (hi - lo) / 9.0 AS bin_high
FROM b
"""
