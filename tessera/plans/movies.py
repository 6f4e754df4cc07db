"""Movie reports: catalogue load, rankings, cast co-occurrence and collaboration scores.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet
tables ``movies`` (id, name, score), ``movie_cast`` (movie_id, cast_id, cast_name) and
``movie_overviews``; it returns a lazy DataFrame unless the job's purpose is to write.
The ``*_SQL`` constants state the same results as SQL over tables of the same names and
serve as independent checks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import relational as R
from tessera.operators.indexing import dense_index
from tessera.session import fresh_dir, materialize
from tessera.sources.tables import read_table, register_relation

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("score", T.LongType()),
    ]
)
CAST_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("cast_id", T.LongType()),
        T.StructField("cast_name", T.StringType()),
    ]
)


def _movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies").select("id", "name", "score")


def _cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_cast").select("movie_id", "cast_id", "cast_name")


# --------------------------------------------------------------------------- loading


def publish_checked(
    df: DataFrame, name: str, schema: T.StructType, keys: list[str], root: str
) -> tuple[DataFrame, DataFrame]:
    """Cast ``df`` to ``schema``, set aside rows with a null key, publish the rest as ``name``.

    Rejected rows are written with a ``reject_reason`` beside the published table. The
    catalog entry is switched only after both writes have finished, so a rerun after an
    interrupted run leaves exactly one published copy, equal to the last complete run.
    Returns ``(published, rejected)``.
    """
    typed = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    reason = None
    for k in keys:
        c = F.when(F.col(k).isNull(), F.lit(f"null {k}"))
        reason = c if reason is None else F.coalesce(reason, c)
    marked = typed.withColumn("reject_reason", reason)
    run = f"{root.rstrip('/')}/{name}_rejected/version-{uuid.uuid4().hex}"
    marked.filter(F.col("reject_reason").isNotNull()).write.parquet(run)
    published = register_relation(
        marked.filter(F.col("reject_reason").isNull()).drop("reject_reason"), name, as_view=False, root=root
    )
    rejected = df.sparkSession.read.parquet(run)
    return published, rejected


def load_movie_catalog(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load movies and credits under declared schemas and publish them as tables.

    Rows with a null id, movie_id or cast_id are set aside with the reason; all other
    rows, including repeats, null scores and credits of unknown movies, are published.
    Output: one row per table with ``rows_read = rows_written + rows_rejected``.
    """
    root = root or fresh_dir(spark, "catalog")
    out = []
    for name, schema, keys in (
        ("movies", MOVIES_SCHEMA, ["id"]),
        ("movie_cast", CAST_SCHEMA, ["movie_id", "cast_id"]),
    ):
        table = read_table(spark, data_dir, name)
        published, rejected = publish_checked(table, name, schema, keys, root)
        read, written, set_aside = table.count(), published.count(), rejected.count()
        if read != written + set_aside:
            raise RuntimeError(f"{name}: {read} rows read, but {written} written and {set_aside} rejected")
        out.append((name, read, written, set_aside))
    return spark.createDataFrame(
        out, "table_name string, rows_read bigint, rows_written bigint, rows_rejected bigint"
    )


def movie_cast_cleanup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One credit per movie and cast member, with one name per member; written and read back.

    A member's name is the spelling on most credit rows after blanks at its ends are removed, ties to
    the smallest. Credits of unknown movies go to ``{out_dir}/unknown_movies``, the others to
    ``{out_dir}/credits``.
    """
    out_dir = out_dir or fresh_dir(spark, "movie_cast_cleanup")
    cast, known = _cast(spark, data_dir), _movies(spark, data_dir).select(F.col("id").alias("movie_id"))
    cast.join(known, "movie_id", "left_anti").write.parquet(f"{out_dir}/unknown_movies")
    spelled = cast.select("cast_id", F.trim("cast_name").alias("name")).where("name <> ''")
    counts = spelled.groupBy("cast_id", "name").agg(F.count("*").alias("n"))
    names = counts.groupBy("cast_id").agg(F.min_by("name", F.struct(-F.col("n"), "name")).alias("cast_name"))
    credits = cast.join(known, "movie_id", "left_semi").select("movie_id", "cast_id").distinct()
    credits.join(names, "cast_id", "left").select("movie_id", "cast_id", "cast_name").write.parquet(f"{out_dir}/credits")
    return spark.read.parquet(f"{out_dir}/credits")


MOVIE_CAST_CLEANUP_SQL = """
WITH n AS (SELECT cast_id, trim(cast_name, ' ') AS name, count(*) AS n FROM movie_cast
           WHERE trim(cast_name, ' ') <> '' GROUP BY ALL),
best AS (SELECT cast_id, name FROM n QUALIFY row_number() OVER (PARTITION BY cast_id ORDER BY n DESC, name) = 1)
SELECT DISTINCT c.movie_id, c.cast_id, b.name AS cast_name
FROM movie_cast c JOIN movies m ON m.id = c.movie_id LEFT JOIN best b ON b.cast_id = c.cast_id
"""


# --------------------------------------------------------------------------- simple reports


def movie_score_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of movie rows with a score strictly above 50 (null scores count as not above)."""
    return R.proportion(_movies(spark, data_dir), F.col("score") > 50, "prop")


MOVIE_SCORE_SHARE_SQL = """
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE score > 50) * 1.0 / count(*) END::DOUBLE AS prop
FROM movies
"""


def top_movies_by_score(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """The ``k`` highest-scoring movies; null scores last, ties by name then id."""
    return R.top_k(
        _movies(spark, data_dir), [F.desc_nulls_last("score"), F.asc("name"), F.asc("id")], k
    )


TOP_MOVIES_BY_SCORE_SQL = """
SELECT id, name, score FROM movies
ORDER BY score DESC NULLS LAST, name ASC, id ASC
LIMIT 7
"""


def top_cast_by_movie_count(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` cast ids with the most credit rows (repeats and unknown movies count)."""
    return R.top_members_by_count(_cast(spark, data_dir), k)


TOP_CAST_BY_MOVIE_COUNT_SQL = """
SELECT cast_id, min(cast_name) AS cast_name, count(*) AS movie_count
FROM movie_cast GROUP BY cast_id
ORDER BY movie_count DESC, cast_name ASC NULLS FIRST, cast_id ASC
LIMIT 5
"""


def top_cast_by_average_score(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Best mean score over movies scoring 50 or more, for cast with at least three such credits."""
    return R.top_members_by_average(_cast(spark, data_dir), _movies(spark, data_dir), 50, 3, k)


TOP_CAST_BY_AVERAGE_SCORE_SQL = """
SELECT c.cast_id, min(c.cast_name) AS cast_name, avg(m.score) AS average_score
FROM movie_cast c JOIN movies m ON c.movie_id = m.id
WHERE m.score >= 50
GROUP BY c.cast_id
HAVING count(*) >= 3
ORDER BY average_score DESC, cast_name ASC NULLS FIRST, c.cast_id ASC
LIMIT 10
"""


def cast_movie_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credit with its movie's name and score; credits of unknown movies drop out."""
    joined = R.join_members_items(_cast(spark, data_dir), _movies(spark, data_dir))
    return joined.select("movie_id", "cast_id", "cast_name", "name", "score")


CAST_MOVIE_JOIN_SQL = """
SELECT c.movie_id, c.cast_id, c.cast_name, m.name, m.score
FROM movie_cast c JOIN movies m ON c.movie_id = m.id
"""


def cast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of credits of one movie with the first name below the second."""
    pairs = R.cooccurrence_pairs(_cast(spark, data_dir))
    return pairs.select(
        "movie_id",
        F.col("id1").alias("cast_member_id1"),
        F.col("name1").alias("cast_name1"),
        F.col("id2").alias("cast_member_id2"),
        F.col("name2").alias("cast_name2"),
    )


CAST_PAIRS_SQL = """
SELECT a.movie_id, a.cast_id AS cast_member_id1, a.cast_name AS cast_name1,
       b.cast_id AS cast_member_id2, b.cast_name AS cast_name2
FROM movie_cast a JOIN movie_cast b
  ON a.movie_id = b.movie_id AND a.cast_name < b.cast_name
"""


# --------------------------------------------------------------------------- collaborations


def good_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs sharing at least three movies with mean score at least 40, registered as a view.

    The view ``good_collaboration`` is created or replaced, so later queries of the same
    session can refer to it by name.
    """
    pairs = R.good_collaboration(_cast(spark, data_dir), _movies(spark, data_dir), 3, 40.0)
    return register_relation(pairs, "good_collaboration", as_view=True)


GOOD_COLLABORATION_SQL = """
SELECT a.cast_id AS cast_member_id1, b.cast_id AS cast_member_id2,
       count(*) AS movie_count, avg(m.score) AS average_movie_score
FROM movie_cast a
JOIN movie_cast b
  ON a.movie_id = b.movie_id AND a.cast_name < b.cast_name
JOIN movies m ON a.movie_id = m.id
GROUP BY a.cast_id, b.cast_id
HAVING count(*) >= 3 AND avg(m.score) >= 40
"""


def good_collaboration_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean of the pair mean scores over all good collaborations."""
    pairs = R.good_collaboration(_cast(spark, data_dir), _movies(spark, data_dir), 3, 40.0)
    return pairs.agg(F.avg("average_movie_score").alias("avg_collaboration_score"))


GOOD_COLLABORATION_MEAN_SQL = f"""
SELECT avg(average_movie_score) AS avg_collaboration_score FROM ({GOOD_COLLABORATION_SQL}) g
"""


def collaboration_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both members of every good collaboration, one row each, with the pair's mean score."""
    pairs = R.good_collaboration(_cast(spark, data_dir), _movies(spark, data_dir), 3, 40.0)
    return R.stack_endpoints(pairs, "cast_member_id1", "cast_member_id2", "average_movie_score")


COLLABORATION_ENDPOINTS_SQL = f"""
SELECT cast_member_id1 AS cast_id, average_movie_score FROM ({GOOD_COLLABORATION_SQL}) g
UNION ALL
SELECT cast_member_id2 AS cast_id, average_movie_score FROM ({GOOD_COLLABORATION_SQL}) g
"""


def best_collaborators(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cast with the highest mean collaboration score, under each of their names."""
    cast = _cast(spark, data_dir)
    pairs = R.good_collaboration(cast, _movies(spark, data_dir), 3, 40.0)
    ends = R.stack_endpoints(pairs, "cast_member_id1", "cast_member_id2", "average_movie_score")
    return R.best_collaborators(ends, cast, k)


BEST_COLLABORATORS_SQL = f"""
WITH ends AS ({COLLABORATION_ENDPOINTS_SQL}),
scores AS (SELECT cast_id, avg(average_movie_score) AS collaboration_score FROM ends GROUP BY cast_id),
names AS (SELECT DISTINCT cast_id, cast_name FROM movie_cast)
SELECT s.cast_id, n.cast_name, s.collaboration_score
FROM scores s JOIN names n ON s.cast_id = n.cast_id
ORDER BY s.collaboration_score DESC, n.cast_name ASC NULLS FIRST, s.cast_id ASC
LIMIT 5
"""


# --------------------------------------------------------------------------- chart data


def _overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_overviews")


def movie_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, non-null count, mean, minimum and maximum of the numeric movie columns."""
    a = R.column_summary(_movies(spark, data_dir), ["score"], "movies")
    b = R.column_summary(_overviews(spark, data_dir), ["year", "popularity"], "movie_overviews")
    return a.unionByName(b)


MOVIE_COLUMN_SUMMARY_SQL = """
SELECT 'movies.score' AS column_name, count(*) AS row_count, count(score) AS value_count,
       avg(score)::DOUBLE AS mean_value, min(score)::DOUBLE AS min_value, max(score)::DOUBLE AS max_value
FROM movies
UNION ALL
SELECT 'movie_overviews.year', count(*), count(year), avg(year)::DOUBLE, min(year)::DOUBLE, max(year)::DOUBLE
FROM movie_overviews
UNION ALL
SELECT 'movie_overviews.popularity', count(*), count(popularity), avg(popularity), min(popularity), max(popularity)
FROM movie_overviews
"""


def below_mean_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for movies scoring strictly below the mean of all non-null scores, else 0."""
    return R.below_mean_flag(_movies(spark, data_dir), "score", ["id", "score"])


BELOW_MEAN_FLAG_SQL = """
SELECT id, score,
       CASE WHEN score IS NULL THEN NULL
            WHEN score < (SELECT avg(score) FROM movies) THEN 1 ELSE 0 END::INTEGER AS below_mean
FROM movies
"""


def first_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The movie with the lowest score; among equals the lowest id."""
    return R.first_minimum(_movies(spark, data_dir), "score", ["id"], ["id", "name", "score"])


FIRST_MINIMUM_SQL = """
SELECT id, name, score FROM movies WHERE score IS NOT NULL ORDER BY score, id LIMIT 1
"""


# --------------------------------------------------------------------------- full report

SEPARATOR = "=" * 20


def movie_sql_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The whole movie report: load and publish the tables, then six result sets and two
    text searches, each printed as comma-separated lines between separator lines.

    Output ``section_no, section, line_no, line``. Counts and top-k lists are formatted on the driver;
    the ids of the last search, which can be many, are numbered where they are.
    """
    from tessera.plans import overviews

    sections: list[tuple[str, DataFrame]] = [
        ("load", load_movie_catalog(spark, data_dir, root)),
        ("score_share", movie_score_share(spark, data_dir)),
        ("top_movies", top_movies_by_score(spark, data_dir)),
        ("top_cast_by_movie_count", top_cast_by_movie_count(spark, data_dir)),
        ("top_cast_by_average_score", top_cast_by_average_score(spark, data_dir)),
        ("good_collaboration_mean", good_collaboration_mean(spark, data_dir)),
        ("best_collaborators", best_collaborators(spark, data_dir)),
        ("term_count", overviews.overview_term_count(spark, data_dir)),
    ]
    out = []
    for no, (name, df) in enumerate(sections, start=1):
        lines = [SEPARATOR] + [
            ",".join("" if v is None else (f"{v:.2f}" if isinstance(v, float) else str(v)) for v in r)
            for r in df.collect()
        ] + [SEPARATOR]
        out += [(no, name, i + 1, line) for i, line in enumerate(lines)]
    found = materialize(dense_index(overviews.overview_near_ids(spark, data_dir), "id"), "near_ids")
    no, name = len(sections) + 1, "near_ids"
    out += [(no, name, 1, SEPARATOR), (no, name, found.count() + 2, SEPARATOR)]
    lines = spark.createDataFrame(out, "section_no int, section string, line_no int, line string")
    ids = found.select(
        F.lit(no).alias("section_no"), F.lit(name).alias("section"), (F.col("row_idx") + 2).cast("int").alias("line_no"),
        F.col("id").cast("string").alias("line"),
    )
    return lines.unionByName(ids)
