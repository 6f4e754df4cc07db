"""Graduate-outcome chart data over ``majors``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import filter_exclude_ranges, grouped_measures
from tessera.sources.tables import read_table

# Category ranges left out of the chart, inclusive, in binary string order.
EXCLUDED_CATEGORY_RANGES = [
    ("Agriculture & Natural Resources", "Communications & Journalism"),
    ("Education", "Health"),
    ("Industrial Arts & Consumer Services", "Social Science"),
]
# Chart measures, in display order.
CHART_MEASURES = ["grad_unemployed", "grad_employed", "grad_total"]


def _majors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "majors")


def major_category_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majors whose category lies in none of the excluded ranges."""
    df = _majors(spark, data_dir).select(
        "major_code", "major", "major_category", "grad_total", "grad_employed", "grad_unemployed"
    )
    return filter_exclude_ranges(df, "major_category", EXCLUDED_CATEGORY_RANGES)


_EXCLUSION_WHERE = " AND ".join(
    f"NOT (major_category BETWEEN '{lo}' AND '{hi}')" for lo, hi in EXCLUDED_CATEGORY_RANGES
)

MAJOR_CATEGORY_EXCLUSION_SQL = f"""
SELECT major_code, major, major_category, grad_total, grad_employed, grad_unemployed
FROM majors WHERE {_EXCLUSION_WHERE}
"""


def major_grouped_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per major, the sums of the three chart measures as long rows in display order."""
    return grouped_measures(_majors(spark, data_dir), "major", CHART_MEASURES)


MAJOR_GROUPED_MEASURES_SQL = """
SELECT major, 'grad_unemployed' AS measure, 1 AS measure_order, sum(grad_unemployed) AS value FROM majors GROUP BY major
UNION ALL SELECT major, 'grad_employed', 2, sum(grad_employed) FROM majors GROUP BY major
UNION ALL SELECT major, 'grad_total', 3, sum(grad_total) FROM majors GROUP BY major
"""


def major_unemployment_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows for majors outside the excluded categories, with each major's category."""
    kept = filter_exclude_ranges(_majors(spark, data_dir), "major_category", EXCLUDED_CATEGORY_RANGES)
    long = grouped_measures(kept, "major", CHART_MEASURES, {"major_category": F.min("major_category")})
    return long.select("major_category", "major", "measure", "measure_order", "value")


MAJOR_UNEMPLOYMENT_CHART_SQL = f"""
WITH k AS (SELECT * FROM majors WHERE {_EXCLUSION_WHERE})
SELECT min(major_category) AS major_category, major, 'grad_unemployed' AS measure, 1 AS measure_order,
       sum(grad_unemployed) AS value FROM k GROUP BY major
UNION ALL SELECT min(major_category), major, 'grad_employed', 2, sum(grad_employed) FROM k GROUP BY major
UNION ALL SELECT min(major_category), major, 'grad_total', 3, sum(grad_total) FROM k GROUP BY major
"""
