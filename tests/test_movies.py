from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from tessera.operators import relational as R
from tessera.plans import movies as M
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (M.movie_score_share, M.MOVIE_SCORE_SHARE_SQL),
    (M.top_movies_by_score, M.TOP_MOVIES_BY_SCORE_SQL),
    (M.top_cast_by_movie_count, M.TOP_CAST_BY_MOVIE_COUNT_SQL),
    (M.top_cast_by_average_score, M.TOP_CAST_BY_AVERAGE_SCORE_SQL),
    (M.cast_movie_join, M.CAST_MOVIE_JOIN_SQL),
    (M.cast_pairs, M.CAST_PAIRS_SQL),
    (M.good_collaboration, M.GOOD_COLLABORATION_SQL),
    (M.good_collaboration_mean, M.GOOD_COLLABORATION_MEAN_SQL),
    (M.collaboration_endpoints, M.COLLABORATION_ENDPOINTS_SQL),
    (M.best_collaborators, M.BEST_COLLABORATORS_SQL),
    (M.movie_column_summary, M.MOVIE_COLUMN_SUMMARY_SQL),
    (M.below_mean_flag, M.BELOW_MEAN_FLAG_SQL),
    (M.first_minimum, M.FIRST_MINIMUM_SQL),
    (M.movie_cast_cleanup, M.MOVIE_CAST_CLEANUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    d = data_dir(folder)
    assert_same_rows(query(spark, d).collect(), duck(sql, d))


@pytest.fixture()
def small_catalog(spark, tmp_path):
    """Three movies, credits with a repeated row, a namesake, an unknown movie and a null name."""
    movies = [(1, "One", 80), (2, "Two", 60), (3, "Three", 40), (4, "Four", None)]
    cast = [(m, c, n) for m in (1, 2, 3) for c, n in ((10, "Ann"), (11, "Bo"))]
    cast += [(1, 10, "Ann"), (1, 12, "Ann"), (4, 10, " Ann "), (9, 11, "BO"), (2, 13, None)]
    overviews = [(i, "x", 2000, text, 1.0) for i, text in enumerate(["Love, a story", "love story", "no match", None])]
    spark.createDataFrame(movies, M.MOVIES_SCHEMA).write.parquet(f"{tmp_path}/movies.parquet")
    spark.createDataFrame(cast, M.CAST_SCHEMA).write.parquet(f"{tmp_path}/movie_cast.parquet")
    schema = "id long, name string, year int, overview string, popularity double"
    spark.createDataFrame(overviews, schema).write.parquet(f"{tmp_path}/movie_overviews.parquet")
    return str(tmp_path)


def test_collaborations_by_hand(spark, small_catalog):
    # Ann and Bo share movies 1 (twice, for the repeated credit), 2 and 3: (2 * 80 + 60 + 40) / 4.
    assert [tuple(r) for r in M.good_collaboration(spark, small_catalog).collect()] == [(10, 11, 4, 65.0)]
    best = M.best_collaborators(spark, small_catalog).collect()
    assert [(r.cast_id, r.cast_name) for r in best] == [(10, " Ann "), (10, "Ann"), (11, "BO"), (11, "Bo")]


def test_loaded_catalog_counts_its_rows(spark, small_catalog):
    for _ in range(2):  # the second load replaces the first
        assert sorted(map(tuple, M.load_movie_catalog(spark, small_catalog).collect())) == [("movie_cast", 11, 11, 0), ("movies", 4, 4, 0)]
        assert spark.table("movie_cast").count() == 11


def test_report_lists_every_section(spark, small_catalog):
    lines = sorted(M.movie_sql_report(spark, small_catalog).collect())
    assert [r.line for r in lines if r.section == "near_ids"] == [M.SEPARATOR, "0", "1", M.SEPARATOR]
    assert [r.line for r in lines if r.section == "score_share"] == [M.SEPARATOR, "0.50", M.SEPARATOR]
    assert sorted({r.section_no for r in lines}) == list(range(1, 10))


def test_cleaned_credits_keep_unknown_movies_aside(spark, small_catalog, scratch_dir):
    rows = sorted(map(tuple, M.movie_cast_cleanup(spark, small_catalog, scratch_dir).collect()))
    assert rows == [(1, 10, "Ann"), (1, 11, "Bo"), (1, 12, "Ann"), (2, 10, "Ann"), (2, 11, "Bo"), (2, 13, None), (3, 10, "Ann"), (3, 11, "Bo"), (4, 10, "Ann")]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/unknown_movies").collect()] == [(9, 11, "BO")]


def test_a_huge_cast_of_people_with_few_credits_makes_no_pairs(spark):
    # Made-up credits: one movie with 500 people, of whom three also share others; one credit is repeated.
    credits = [(1, i, f"p{i:03d}") for i in range(500)] + [(m, i, f"p{i:03d}") for m in (2, 3) for i in (7, 8)]
    credits += [(4, 9, "p009"), (4, 9, "p009"), (4, 10, "p010"), (4, 10, "p010"), (5, None, "q"), (5, 11, None)]
    members = spark.createDataFrame(credits, "movie_id long, cast_id long, cast_name string")
    movies = spark.createDataFrame([(m, 50 + m) for m in range(1, 6)], "id long, score long")
    got = sorted(tuple(r) for r in R.good_collaboration(members, movies).collect())
    assert got == [(7, 8, 3, 52.0), (9, 10, 5, (51 + 4 * 54) / 5)]
    counted = members.groupBy("movie_id", "cast_id", "cast_name").agg(F.count("*").alias("_w"))
    left = {r.cast_id for r in R.possible_partners(counted, 3).collect()}
    assert left == {7, 8, 9, 10}
