"""Movie overview reports: full-text search and scatter-plot coordinates.

``movie_overviews`` holds ``id, name, year, overview, popularity``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scaling import clamped_log_scale, linear_scale, sqrt_scale
from tessera.functions.text import fold_term, tokens
from tessera.operators.text import text_match_count, text_near
from tessera.session import fresh_dir
from tessera.sources.tables import read_table


def _overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_overviews")


def overview_term_count(spark: SparkSession, data_dir: str, term: str = "fight") -> DataFrame:
    """Number of overviews holding ``term`` as a whole token."""
    return text_match_count(_overviews(spark, data_dir).select("overview"), "overview", term)


def overview_near_ids(
    spark: SparkSession, data_dir: str, a: str = "love", b: str = "story", gap: int = 5
) -> DataFrame:
    """Ids of overviews with ``a`` and ``b`` at most ``gap`` tokens apart, in either order."""
    return text_near(_overviews(spark, data_dir).select("id", "overview"), "overview", a, b, gap, ("id",))


#: Bytes of a row group of the search index. A search reads whole row groups.
_INDEX_GROUP = 1 << 20


def write_search_index(rows: DataFrame, path: str, text: str = "overview", keep: tuple[str, ...] = ("id", "name")) -> None:
    """Write the postings of a text column: ``term``, ``row`` (a number of the table row), ``length``, ``positions``.

    Each posting also has the row's columns ``keep`` and the number of tokens in its text. Postings are sorted by term over
    all files, so that a search for a few words skips all row groups but theirs.
    """
    cut = rows.select(F.monotonically_increasing_id().alias("row"), *keep, tokens(F.col(text)).alias("t"))
    places = cut.select("row", *keep, F.size("t").alias("length"), F.posexplode("t").alias("place", "term"))
    postings = places.groupBy("term", "row", *keep, "length").agg(F.array_sort(F.collect_list("place")).alias("positions"))
    ordered = postings.repartitionByRange("term", "row").sortWithinPartitions("term", "row")
    ordered.write.option("parquet.block.size", _INDEX_GROUP).parquet(path)


def overview_search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the full-text index of the overviews and return its vocabulary.

    The index lies in ``{out_dir}/index`` (see :func:`write_search_index`). Term counts, proximity and ranked searches can be
    answered from it, see :func:`index_term_count`, :func:`index_near_ids` and :func:`ranked_search`.
    Output: ``term, row_count, occurrence_count``.
    """
    index = f"{out_dir or fresh_dir(spark, 'overview_index')}/index"
    write_search_index(_overviews(spark, data_dir), index)
    counts = spark.read.parquet(index).groupBy("term")
    return counts.agg(F.count("*").alias("row_count"), F.sum(F.size("positions")).alias("occurrence_count"))


def index_term_count(index: DataFrame, term: str) -> DataFrame:
    """Number of overview rows holding ``term``, from the written index."""
    return index.where(F.col("term") == fold_term(term)).agg(F.count("*").alias("count_overview"))


def index_near_ids(index: DataFrame, a: str, b: str, gap: int = 5) -> DataFrame:
    """Ids of overview rows with ``a`` and ``b`` at most ``gap`` tokens apart, from the written index.

    The places of both words are put in one order; the closest two of different words are neighbours there.
    """

    def places(word: str, name: str, mark: int) -> DataFrame:
        marked = F.transform("positions", lambda at: F.struct(at.alias("at"), F.lit(mark).alias("word")))
        return index.where(F.col("term") == fold_term(word)).select("row", "id", marked.alias(name))

    both = places(a, "a", 0).join(places(b, "b", 1).drop("id"), "row").select("row", "id", F.array_sort(F.concat("a", "b")).alias("all"))
    steps = F.zip_with(
        F.slice("all", 1, F.size("all") - 1), F.slice("all", 2, F.size("all") - 1),
        lambda x, y: (x["word"] != y["word"]) & (y["at"] - x["at"]).between(1, gap + 1),
    )
    return both.where(F.exists(steps, lambda hit: hit)).select("id")


def ranked_search(index: DataFrame, words: tuple[str, ...], rows: int, mean_length: float, k: int = 10) -> DataFrame:
    """The ``k`` rows of a written index that match the words best: ``rank, id, name, score`` (BM25).

    ``rows`` and ``mean_length`` describe all texts. A word counts more the fewer rows hold it, and the more often it occurs
    in a short text. Equal matches are listed once; ties go to the smaller id, then to the smaller name.
    """
    found = index.where(F.col("term").isin([fold_term(w) for w in words]))
    held = found.groupBy("term").agg(F.count("*").alias("n"))
    f, length = F.size("positions"), F.col("length") / F.lit(mean_length)
    weight = F.log(1 + (F.lit(rows) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    scored = found.join(F.broadcast(held), "term").withColumn("part", weight * 2.2 * f / (f + 0.3 + 0.9 * length))  # one row per word
    scored = scored.groupBy("row", "id", "name").agg(F.round(F.sum("part"), 6).alias("score")).select("id", "name", "score").distinct()
    best = scored.orderBy(F.desc("score"), "id", "name").limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.desc("score"), "id", "name")).alias("rank"), "id", "name", "score")


def overview_ranked_search(
    spark: SparkSession, data_dir: str, words: tuple[str, ...] = ("fight", "love", "story"), k: int = 10
) -> DataFrame:
    """The ten overviews that match several words best, with their titles."""
    texts = _overviews(spark, data_dir)
    rows, mean_length = texts.where("overview is not null").agg(F.count("*"), F.avg(F.size(tokens(F.col("overview"))))).first()
    index = f"{fresh_dir(spark, 'overview_index')}/index"
    write_search_index(texts, index)
    return ranked_search(spark.read.parquet(index), words, rows, mean_length or 1.0, k)


def _extent(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    row = df.agg(F.min(col).cast("double"), F.max(col).cast("double")).first()
    return row[0], row[1]


def popularity_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity on linear, square-root and clamped-log scales onto [0, 1].

    The linear and square-root domains are the data's extent; the log domain starts at
    ``exp(-1)`` and ends at the maximum.
    """
    df = _overviews(spark, data_dir).select("id", "popularity")
    lo, hi = _extent(df, "popularity")
    p = F.col("popularity")
    if lo is None:
        nul = F.lit(None).cast("double")
        return df.select("id", "popularity", nul.alias("pop_linear"), nul.alias("pop_sqrt"), nul.alias("pop_log"))
    log_lo = math.exp(-1)
    if hi > log_lo:
        log_expr = F.when(
            p.isNotNull(),
            F.least(
                F.greatest(
                    (F.log(F.greatest(p, F.lit(log_lo))) + F.lit(1.0)) / F.lit(math.log(hi) + 1.0), F.lit(0.0)
                ),
                F.lit(1.0),
            ),
        )
    else:
        log_expr = clamped_log_scale(p, log_lo, log_lo)
    return df.select(
        "id",
        "popularity",
        linear_scale(p, lo, hi).alias("pop_linear"),
        sqrt_scale(p, lo, hi).alias("pop_sqrt"),
        log_expr.alias("pop_log"),
    )


POPULARITY_RESCALE_SQL = """
WITH e AS (SELECT min(popularity) AS a, max(popularity) AS b FROM movie_overviews)
SELECT id, popularity,
  CASE WHEN popularity IS NULL THEN NULL WHEN b = a THEN 0.0 ELSE (popularity - a) / (b - a) END AS pop_linear,
  CASE WHEN popularity IS NULL THEN NULL WHEN b = a THEN 0.0
       ELSE (sqrt(popularity) - sqrt(a)) / (sqrt(b) - sqrt(a)) END AS pop_sqrt,
  CASE WHEN popularity IS NULL THEN NULL
       ELSE least(greatest((ln(greatest(popularity, exp(-1))) + 1) / (ln(b) + 1), 0.0), 1.0) END AS pop_log
FROM movie_overviews, e
"""


def scaled_magnitude(spark: SparkSession, data_dir: str, out_lo: float = 1.0, out_hi: float = 5.0) -> DataFrame:
    """Year and popularity each scaled linearly onto ``[out_lo, out_hi]``, and the point's
    distance from the origin."""
    df = _overviews(spark, data_dir).select("id", "year", "popularity")
    row = df.agg(
        F.min("year").cast("double"), F.max("year").cast("double"), F.min("popularity"), F.max("popularity")
    ).first()

    def scaled(col: str, lo, hi):
        if lo is None:
            return F.lit(None).cast("double")
        return linear_scale(F.col(col), lo, hi, out_lo, out_hi)

    sx, sy = scaled("year", row[0], row[1]), scaled("popularity", row[2], row[3])
    return df.select(
        "id", sx.alias("x_scaled"), sy.alias("y_scaled"), F.sqrt(sx * sx + sy * sy).alias("magnitude")
    )


SCALED_MAGNITUDE_SQL = """
WITH e AS (SELECT min(year) AS x0, max(year) AS x1, min(popularity) AS y0, max(popularity) AS y1
           FROM movie_overviews),
s AS (
  SELECT id,
    CASE WHEN year IS NULL THEN NULL WHEN x1 = x0 THEN 1.0 ELSE 1 + 4 * (year - x0) / (x1 - x0) END AS x_scaled,
    CASE WHEN popularity IS NULL THEN NULL WHEN y1 = y0 THEN 1.0
         ELSE 1 + 4 * (popularity - y0) / (y1 - y0) END AS y_scaled
  FROM movie_overviews, e)
SELECT id, x_scaled::DOUBLE AS x_scaled, y_scaled::DOUBLE AS y_scaled,
       sqrt(x_scaled * x_scaled + y_scaled * y_scaled) AS magnitude
FROM s
"""


# Tokens under the simple full-text rules, as DuckDB SQL over the folded text.
_DUCK_TOKENS = (
    "regexp_extract_all(translate({col}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),"
    " '[a-z0-9\\x{{80}}-\\x{{10FFFF}}]+')"
)

OVERVIEW_TERM_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE list_contains({_DUCK_TOKENS.format(col='overview')}, 'fight')) AS count_overview
FROM movie_overviews
"""

OVERVIEW_NEAR_IDS_SQL = f"""
WITH t AS (SELECT id, {_DUCK_TOKENS.format(col='overview')} AS tok FROM movie_overviews),
p AS (
  SELECT id,
         list_filter(range(len(tok)), lambda i: tok[i + 1] = 'love') AS pa,
         list_filter(range(len(tok)), lambda i: tok[i + 1] = 'story') AS pb
  FROM t)
SELECT id FROM p
WHERE len(list_filter(pa, lambda x: len(list_filter(pb, lambda y: abs(x - y) BETWEEN 1 AND 6)) > 0)) > 0
"""
