"""Choropleth and population-growth data over ``county_poverty`` and ``county_detail``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scaling import threshold_bins
from tessera.operators.chartdata import growth_series
from tessera.operators.relational import lookup_enrich
from tessera.sources.tables import read_table

# Poverty cut points, in percent.
POVERTY_CUTS = [2, 3, 4, 5, 6, 7, 8, 9, 10]
GROWTH_YEARS = [2013, 2014, 2015, 2016, 2017]


def _poverty(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "county_poverty")


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "county_detail")


def population_growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly growth over the running population level and the final total, per county.

    A census id on several detail rows is ambiguous and gives no rows.
    """
    d = _detail(spark, data_dir)
    one = d.groupBy("census_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.any_value("total_pop").alias("total_pop"),
        F.any_value("pop_change").alias("pop_change"),
    ).filter(F.col("_n") == 1)
    flat = one.select(
        "census_id", "total_pop", *[F.col(f"pop_change.y{y}").alias(f"y{y}") for y in GROWTH_YEARS]
    )
    return growth_series(flat, "census_id", "total_pop", [(y, f"y{y}") for y in GROWTH_YEARS])


POPULATION_GROWTH_SERIES_SQL = f"""
WITH one AS (SELECT census_id, any_value(total_pop) AS base, any_value(pop_change) AS pc
             FROM county_detail GROUP BY census_id HAVING count(*) = 1),
cells AS ({" UNION ALL ".join(
    f"SELECT census_id, base, {y} AS year, pc.y{y}::BIGINT AS delta FROM one" for y in GROWTH_YEARS)}),
lv AS (
  SELECT *, base + coalesce(sum(delta) OVER (PARTITION BY census_id ORDER BY year
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS level,
         base + coalesce(sum(delta) OVER (PARTITION BY census_id), 0) AS total
  FROM cells)
SELECT census_id, year, delta,
       CASE WHEN delta IS NULL OR level = 0 THEN NULL ELSE 100.0 * delta / level END AS growth_pct,
       total::BIGINT AS total
FROM lv
"""


def county_lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each poverty row with the population and income of its single detail row."""
    facts = _poverty(spark, data_dir).select("census_id", "state", "county", "poverty")
    return lookup_enrich(facts, _detail(spark, data_dir), "census_id", ["total_pop", "income_per_cap"])


COUNTY_LOOKUP_ENRICH_SQL = """
WITH one AS (SELECT census_id, CASE WHEN count(*) = 1 THEN any_value(total_pop) END AS total_pop,
                    CASE WHEN count(*) = 1 THEN any_value(income_per_cap) END AS income_per_cap
             FROM county_detail GROUP BY census_id)
SELECT p.census_id, p.state, p.county, p.poverty, one.total_pop, one.income_per_cap
FROM county_poverty p LEFT JOIN one ON p.census_id = one.census_id
"""


def poverty_threshold_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cut points at or below each county's poverty rate."""
    p = _poverty(spark, data_dir)
    return p.select("census_id", threshold_bins(F.col("poverty"), POVERTY_CUTS).alias("poverty_class"))


_CLASS_SQL = "CASE WHEN poverty IS NULL THEN NULL ELSE (" + " + ".join(
    f"(poverty >= {c})::INTEGER" for c in POVERTY_CUTS
) + ") END::INTEGER"

POVERTY_THRESHOLD_CLASSES_SQL = f"""
SELECT census_id, {_CLASS_SQL} AS poverty_class FROM county_poverty
"""


def county_poverty_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every county with its poverty class and the detail attributes for the tooltip."""
    enriched = county_lookup_enrich(spark, data_dir)
    return enriched.select(
        "census_id", "state", "county", "poverty",
        threshold_bins(F.col("poverty"), POVERTY_CUTS).alias("poverty_class"),
        "total_pop", "income_per_cap",
    )


COUNTY_POVERTY_MAP_SQL = f"""
SELECT census_id, state, county, poverty, {_CLASS_SQL} AS poverty_class, total_pop, income_per_cap
FROM ({COUNTY_LOOKUP_ENRICH_SQL}) e
"""
