from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.chartdata import equal_width_bins, growth_series
from tessera.plans import counties as C
from tessera.plans import incidents as I
from tessera.plans import listings as L
from tessera.plans import majors as MJ
from tessera.plans import trigrams as TG
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (MJ.major_category_exclusion, MJ.MAJOR_CATEGORY_EXCLUSION_SQL),
    (MJ.major_grouped_measures, MJ.MAJOR_GROUPED_MEASURES_SQL),
    (MJ.major_unemployment_chart, MJ.MAJOR_UNEMPLOYMENT_CHART_SQL),
    (I.incident_matrix_cells, I.INCIDENT_MATRIX_CELLS_SQL),
    (I.incident_equal_width_bins, I.INCIDENT_EQUAL_WIDTH_BINS_SQL),
    (C.population_growth_series, C.POPULATION_GROWTH_SERIES_SQL),
    (C.county_lookup_enrich, C.COUNTY_LOOKUP_ENRICH_SQL),
    (C.poverty_threshold_classes, C.POVERTY_THRESHOLD_CLASSES_SQL),
    (C.county_poverty_map, C.COUNTY_POVERTY_MAP_SQL),
    (L.listing_blank_counts, L.LISTING_BLANK_COUNTS_SQL),
    (L.listing_category_split, L.LISTING_CATEGORY_SPLIT_SQL),
    (L.brand_clusters, L.BRAND_CLUSTERS_SQL),
    (L.brand_fill_default, L.BRAND_FILL_DEFAULT_SQL),
    (L.price_flag, L.PRICE_FLAG_SQL),
    (L.promo_keyword_flag, L.PROMO_KEYWORD_FLAG_SQL),
    (L.listing_cleanup, L.LISTING_CLEANUP_SQL),
    (L.listing_csv_roundtrip, L.LISTING_CSV_ROUNDTRIP_SQL),
    (TG.trigram_threshold_filter, TG.TRIGRAM_THRESHOLD_FILTER_SQL),
    (TG.trigram_top_ratio, TG.TRIGRAM_TOP_RATIO_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    d = data_dir(folder)
    assert_same_rows(query(spark, d).collect(), duck(sql, d))


def test_equal_width_edges(spark):
    # Cells of one year spanning 1 to 74.
    vals = [1, 9, 12, 54, 74, None]
    df = spark.createDataFrame([(2011, v) for v in vals], "year int, value bigint")
    got = {r.value: r.bin for r in equal_width_bins(df, "value", ["year"], 9).collect()}
    assert got == {1: 0, 9: 0, 12: 1, 54: 6, 74: 8, None: None}
    flat = spark.createDataFrame([(1, 5), (1, 5)], "year int, value bigint")
    assert {r.bin for r in equal_width_bins(flat, "value", ["year"], 9).collect()} == {0}
    edge = spark.createDataFrame([(1, 0), (1, 1), (1, 9)], "year int, value bigint")
    assert [r.bin for r in equal_width_bins(edge, "value", ["year"], 9).orderBy("value").collect()] == [0, 1, 8]


def test_growth_series(spark):
    rows = [("a", 1000, 100, None, 220, -132, 0), ("b", 50, -10, -40, 5, 5, 5), ("z", 0, None, 5, None, None, None)]
    df = spark.createDataFrame(rows, "k string, base bigint, d1 bigint, d2 bigint, d3 bigint, d4 bigint, d5 bigint")
    out = growth_series(df, "k", "base", [(2013, "d1"), (2014, "d2"), (2015, "d3"), (2016, "d4"), (2017, "d5")])
    got = {(r.k, r.year): (r.growth_pct, r.total) for r in out.collect()}
    # a: 100 of 1000, none, 220 of 1100, -132 of 1320, 0 of 1188. b reaches a level of 0 in 2015.
    assert [got["a", y] for y in range(2013, 2018)] == [(10.0, 1188), (None, 1188), (20.0, 1188), (-10.0, 1188), (0.0, 1188)]
    assert [got["b", y] for y in range(2013, 2018)] == [(-20.0, 15), (-100.0, 15), (None, 15), (100.0, 15), (50.0, 15)]
    assert got["z", 2013] == (None, 5) and got["z", 2014] == (None, 5)


def test_bins_are_exact_over_wide_ranges(spark):
    values = [0, 9_999_999, 10_000_000, 89_999_999, 90_000_000]
    df = spark.createDataFrame([(1, v) for v in values], "year int, value bigint")
    assert [r.bin for r in equal_width_bins(df, "value", ["year"], 9).orderBy("value").collect()] == [0, 0, 1, 8, 8]


def test_brands_get_their_most_common_spelling(spark, tmp_path):
    brands = ["Acme Works", "acme works", "acme works", "Works, ACME", "B", "b", None, "", "--", "--"]
    rows = spark.createDataFrame([(i, None, None, b, None, None) for i, b in enumerate(brands)], L.LISTING_SCHEMA)
    rows.write.parquet(f"{tmp_path}/listings.parquet")
    merged = {r.listing_id: r.merged_brand for r in L.listing_brand_merge(spark, str(tmp_path)).collect()}
    assert [merged[i] for i in range(10)] == ["acme works"] * 4 + ["B", "B", None, "", "--", "--"]
    reports = L.listing_cleanup_reports(spark, str(tmp_path)).collect()
    blanks = {r["item"]: r.listing_count for r in reports if r.report == "blank_counts"}
    assert len(blanks) == 5 and blanks["brand"] == 2
    found = {r["item"]: (r.spellings, r.listing_count) for r in reports if r.report == "brand_clusters"}
    assert found["acme works"] == (["Acme Works", "Works, ACME", "acme works"], 4) and found["b"] == (["B", "b"], 2)


def test_fingerprint_and_flags(spark):
    from tessera.functions.cleaning import fingerprint, keyword_flag

    df = spark.createDataFrame([("ACME WORKS",), (" acme  works ",), ("Works Acme",), ("Acme-Works.",)], "b string")
    keys = [r[0] for r in df.select(fingerprint(F.col("b"))).collect()]
    assert keys == ["acme works", "acme works", "acme works", "acmeworks"]
    d = spark.createDataFrame([("wholesale",), ("salesman",), ("Sale",), ("OFFER",), (None,)], "d string")
    assert [r[0] for r in d.select(keyword_flag(F.col("d"), ["discount", "offer", "sale"])).collect()] == [1, 1, 0, 0, 0]


def test_listing_csv_keeps_odd_text(spark, tmp_path):
    from tessera.sources.delimited import csv_scan_typed, delimited_sink

    rows = [(1, "a, b", ' quoted "x" ', "", 1.5, "line\nbreak"), (2, None, "é ü", None, None, "  "),
            (3, "\\back", "", "tab\there", 100.0, 'ends with "')]
    df = spark.createDataFrame(rows, L.LISTING_SCHEMA)
    delimited_sink(df, str(tmp_path / "o"), header=True)
    back = csv_scan_typed(spark, str(tmp_path / "o"), L.LISTING_SCHEMA, header=True, multiline=True)
    assert sorted(back.collect()) == sorted(df.collect())
