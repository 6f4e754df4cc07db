from __future__ import annotations

import glob
import math
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.functions.text import contains_token, near, tokens
from tessera.plans import overviews as O
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (O.overview_term_count, O.OVERVIEW_TERM_COUNT_SQL),
    (O.overview_near_ids, O.OVERVIEW_NEAR_IDS_SQL),
    (O.popularity_rescale, O.POPULARITY_RESCALE_SQL),
    (O.scaled_magnitude, O.SCALED_MAGNITUDE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    d = data_dir(folder)
    assert_same_rows(query(spark, d).collect(), duck(sql, d))


def test_token_rules(spark):
    rows = [("FIGHT!",), ("fight_club",), ("Fight-night",), ("fights",), ("fighté",), (None,), ("été",), ("ÉTÉ",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(contains_token(F.col("t"), "fight")).collect()]
    assert got == [True, True, True, False, False, False, False, False]
    got = [r[0] for r in df.select(contains_token(F.col("t"), "été")).collect()]
    assert got == [False, False, False, False, False, False, True, False]
    assert df.select(tokens(F.lit("Fight-night, x_Y"))).first()[0] == ["fight", "night", "x", "y"]


def test_near_rules(spark):
    rows = [
        ("love a b c d e story", True),
        ("story a b c d e love", True),
        ("Love-Story", True),
        ("love a b c d e f story", False),
        ("love", False),
        ("", False),
        ("story story love", True),
    ]
    df = spark.createDataFrame(rows, "t string, want boolean")
    got = df.select(near(tokens(F.col("t")), "love", "story", 5).alias("g"), "want").collect()
    assert [r.g for r in got] == [r.want for r in got]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_index_answers_the_searches(spark, tmp_path, folder):
    d = data_dir(folder)
    terms = {r.term: r for r in O.overview_search_index(spark, d, str(tmp_path)).collect()}
    index = spark.read.parquet(f"{tmp_path}/index")
    count = O.overview_term_count(spark, d).first()[0]
    assert O.index_term_count(index, "FIGHT").first()[0] == count == (terms["fight"].row_count if "fight" in terms else 0)
    ids = sorted(r.id for r in O.overview_near_ids(spark, d).collect())
    assert sorted(r.id for r in O.index_near_ids(index, "love", "story").collect()) == ids


def test_terms_are_whole_tokens(spark):
    texts = ["a fight", "fight\u0085", "fight\u2028", "fight", "a Fight-club", "fights", "new york", "fight\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(contains_token(F.col("t"), "fight")).collect()] == [True, False, False, True, True, False, False, True, False]
    assert not any(r[0] for r in df.select(contains_token(F.col("t"), "new york")).collect())


def test_near_counts_tokens_between(spark):
    cases = [("a x x b", True), ("b x x a", True), ("a x x x b", False), ("a a", False), ("b a x x x b", True), ("a", False), ("", False)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    assert [r[0] for r in df.select(near(tokens(F.col("t")), "a", "b", 2)).collect()] == [e for _, e in cases]
    assert [r[0] for r in df.select(near(tokens(F.col("t")), "a", "a", 2)).collect()] == [False, False, False, True, False, False, False]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranked_search_equals_plain_scores(spark, folder):
    d = data_dir(folder)
    rows = spark.read.parquet(f"{d}/movie_overviews.parquet").where("overview is not null").select("id", "name", "overview").collect()
    cut = [re.findall(r"[a-z0-9\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.overview)) for r in rows]
    mean = sum(map(len, cut)) / len(cut)
    scores = set()
    for r, got in zip(rows, cut):
        total = 0.0
        for word in ("fight", "love", "story"):
            n = sum(word in c for c in cut) if word in got else 0
            f = got.count(word)
            total += math.log(1 + (len(rows) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(got) / mean)
        if total:
            scores.add((-round(total, 6), r.id, r.name.encode()))
    found = O.overview_ranked_search(spark, d).collect()
    assert [(r.rank, r.id, r.name.encode(), -r.score) for r in found] == [(i, b, c, a) for i, (a, b, c) in enumerate(sorted(scores)[:10], 1)]


def test_a_search_reads_few_row_groups_of_the_index(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(O, "_INDEX_GROUP", 1 << 14)
    path = f"{scratch_dir}/index"
    O.write_search_index(spark.read.parquet(f"{data_dir('sf0.1')}/movie_overviews.parquet"), path)
    holding = total = 0
    for part in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(part).metadata
        for i in range(meta.num_row_groups):
            stats = meta.row_group(i).column(0).statistics
            total += 1
            holding += stats.min <= "fight" <= stats.max
    assert 1 <= holding <= total / 4
