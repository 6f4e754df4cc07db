"""Product-listing clean-up over ``listings``
(listing_id, category, name, brand, price, description)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.cleaning import fill_null, fingerprint, keyword_flag, threshold_flag
from tessera.operators.cleaning import blank_counts, cluster_names, near_names, split_column
from tessera.session import fresh_dir
from tessera.sources.delimited import csv_scan_typed, delimited_sink
from tessera.sources.tables import read_table

LISTING_COLUMNS = ["listing_id", "category", "name", "brand", "price", "description"]
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("description", T.StringType()),
    ]
)
BLANK_COLUMNS = ["category", "name", "brand", "price", "description"]
DEFAULT_BRAND = "Unbranded"
PRICE_LIMIT = 100
# Promotional keywords, matched as case-sensitive substrings.
PROMO_WORDS = ["discount", "offer", "sale"]


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings").select(*LISTING_COLUMNS)


def listing_blank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null or empty cells per column (price: nulls only)."""
    return blank_counts(_listings(spark, data_dir), BLANK_COLUMNS)


LISTING_BLANK_COUNTS_SQL = """
SELECT 'category' AS column_name, count(*) FILTER (WHERE category IS NULL OR category = '') AS blank_count FROM listings
UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL OR name = '') FROM listings
UNION ALL SELECT 'brand', count(*) FILTER (WHERE brand IS NULL OR brand = '') FROM listings
UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL) FROM listings
UNION ALL SELECT 'description', count(*) FILTER (WHERE description IS NULL OR description = '') FROM listings
"""


def listing_category_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category path split at '>' into one trimmed column per level."""
    return split_column(_listings(spark, data_dir), "category", ">", ["listing_id"])


LISTING_CATEGORY_SPLIT_SQL = """
WITH p AS (SELECT listing_id, CASE WHEN category IS NULL OR category = '' THEN NULL
                  ELSE list_transform(string_split(category, '>'), lambda x: trim(x, ' ')) END AS p FROM listings)
SELECT listing_id, p[1] AS category_1, p[2] AS category_2, p[3] AS category_3, p[4] AS category_4,
       p[5] AS category_5
FROM p
"""


def brand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint keys of brand names with at least two distinct spellings."""
    return cluster_names(_listings(spark, data_dir).select("brand"), "brand")


def listing_name_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names that are probably typing errors of each other: all pairs one or two edits apart."""
    return near_names(_listings(spark, data_dir).select("name"), "name")


def brand_fill_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing brands replaced by 'Unbranded'."""
    return _listings(spark, data_dir).select("listing_id", fill_null(F.col("brand"), DEFAULT_BRAND).alias("brand"))


BRAND_FILL_DEFAULT_SQL = """
SELECT listing_id, coalesce(brand, 'Unbranded') AS brand FROM listings
"""


def price_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for listings priced above 100, else 0."""
    return _listings(spark, data_dir).select(
        "listing_id", threshold_flag(F.col("price"), PRICE_LIMIT).alias("price_flag")
    )


PRICE_FLAG_SQL = """
SELECT listing_id, CASE WHEN price > 100 THEN 1 ELSE 0 END::INTEGER AS price_flag FROM listings
"""


def promo_keyword_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for listings whose description holds a promotional keyword, else 0."""
    return _listings(spark, data_dir).select(
        "listing_id", keyword_flag(F.col("description"), PROMO_WORDS).alias("promo_flag")
    )


PROMO_KEYWORD_FLAG_SQL = """
SELECT listing_id,
       CASE WHEN coalesce(contains(description, 'discount') OR contains(description, 'offer')
                          OR contains(description, 'sale'), false) THEN 1 ELSE 0 END::INTEGER AS promo_flag
FROM listings
"""


def clean_listings(df: DataFrame) -> DataFrame:
    """Listings with the brand default filled and the price and promotion flags added."""
    return df.select(
        "listing_id", "category", "name",
        fill_null(F.col("brand"), DEFAULT_BRAND).alias("brand"),
        "price", "description",
        threshold_flag(F.col("price"), PRICE_LIMIT).alias("price_flag"),
        keyword_flag(F.col("description"), PROMO_WORDS).alias("promo_flag"),
    )


def listing_cleanup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean-up job: write the cleaned table and the blank-count and brand-cluster
    reports (both over the original values) below ``out_dir``; return the cleaned table."""
    out_dir = out_dir or fresh_dir(spark, "listing_cleanup")
    raw = _listings(spark, data_dir)
    clean_listings(raw).write.parquet(f"{out_dir}/listings_clean")
    blank_counts(raw, BLANK_COLUMNS).write.parquet(f"{out_dir}/blank_counts")
    cluster_names(raw.select("brand"), "brand").write.parquet(f"{out_dir}/brand_clusters")
    return spark.read.parquet(f"{out_dir}/listings_clean")


def listing_cleanup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two reports that :func:`listing_cleanup` writes, read back as one table.

    Output: ``report, item, spellings, listing_count``.
    """
    out_dir = fresh_dir(spark, "listing_cleanup")
    listing_cleanup(spark, data_dir, out_dir)
    blanks = spark.read.parquet(f"{out_dir}/blank_counts").select(
        F.lit("blank_counts").alias("report"), F.col("column_name").alias("item"),
        F.lit(None).cast("array<string>").alias("spellings"), F.col("blank_count").alias("listing_count"),
    )
    clusters = spark.read.parquet(f"{out_dir}/brand_clusters").select(
        F.lit("brand_clusters").alias("report"), F.col("fingerprint").alias("item"), "spellings", "listing_count"
    )
    return blanks.unionByName(clusters)


def listing_brand_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing with its brand's most common spelling, ties to the smallest.

    Brands with the same fingerprint are one brand. Null brands, and brands without letters or
    digits, stay as they are. Output: ``listing_id, brand, merged_brand``.
    """
    listings = _listings(spark, data_dir).select("listing_id", "brand")
    counts = listings.where("brand is not null").groupBy("brand").agg(F.count("*").alias("n"))
    keyed = counts.withColumn("key", fingerprint(F.col("brand"))).where("key <> ''")
    best = keyed.groupBy("key").agg(F.min_by("brand", F.struct(-F.col("n"), "brand")).alias("merged"))
    merged = keyed.join(best, "key").select(F.col("brand").alias("spelling"), "merged")
    joined = listings.join(merged, F.col("brand") == F.col("spelling"), "left")
    return joined.select("listing_id", "brand", F.coalesce("merged", "brand").alias("merged_brand"))


LISTING_CLEANUP_SQL = """
SELECT listing_id, category, name, coalesce(brand, 'Unbranded') AS brand, price, description,
       CASE WHEN price > 100 THEN 1 ELSE 0 END::INTEGER AS price_flag,
       CASE WHEN coalesce(contains(description, 'discount') OR contains(description, 'offer')
                          OR contains(description, 'sale'), false) THEN 1 ELSE 0 END::INTEGER AS promo_flag
FROM listings
"""


def listing_csv_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, single_file: bool = False
) -> DataFrame:
    """Write listings as CSV with a header and read them back under the declared schema.

    Quoting keeps separators, quotes, line breaks and edge blanks; a null is an empty
    field and an empty string is ``""``, so the two stay distinct.
    """
    out_dir = out_dir or fresh_dir(spark, "listing_csv")
    delimited_sink(_listings(spark, data_dir), out_dir, header=True, single_file=single_file)
    return csv_scan_typed(spark, out_dir, LISTING_SCHEMA, header=True, multiline=True)


LISTING_CSV_ROUNDTRIP_SQL = """
SELECT listing_id, category, name, brand, price, description FROM listings
"""


BRAND_CLUSTERS_SQL = """
WITH v AS (
  SELECT brand,
         array_to_string(list_sort(list_distinct(list_filter(
           regexp_split_to_array(regexp_replace(lower(trim(brand)), '[^\\p{L}\\p{Nd}\\s]', '', 'g'), '\\s+'),
           lambda t: t <> ''))), ' ') AS fingerprint
  FROM listings WHERE brand IS NOT NULL AND trim(brand) <> '')
SELECT fingerprint, list_sort(list_distinct(list(brand))) AS spellings, count(*)::BIGINT AS listing_count
FROM v GROUP BY fingerprint HAVING count(DISTINCT brand) >= 2
"""
