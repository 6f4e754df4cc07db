"""Shared test helpers: data folders and comparison of Spark results with DuckDB SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "movies", "movie_cast", "movie_overviews", "api_pages", "rating_edges", "trigram_counts",
    "listings", "majors", "incident_counts", "county_poverty", "county_detail", "eeg_readings",
]


def data_dir(name: str) -> str:
    """Folder of one copy of the tables: 'sf0.001', 'sf0.01', 'sf0.1' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(sql: str, folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, digits: int = 9):
    a = normalize([tuple(r) for r in spark_rows], digits)
    b = normalize(duck_rows, digits)
    if a != b:
        only_a = list((a - b).items())[:10]
        only_b = list((b - a).items())[:10]
        raise AssertionError(f"rows differ\nonly in spark: {only_a}\nonly in sql: {only_b}")
