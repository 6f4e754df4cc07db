from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.plans import trigrams as TG
from tessera.session import glob_paths
from tessera.streaming.incremental import latest, read_stream, run_updates
from tessera.streaming.ratings import inbound_weight_stream, weighted_degree_stream
from tessera.streaming.trigrams import trigram_stream_top_ratio
from tests.helpers import data_dir


def _chunks(df, n):
    """Split rows into ``n`` parts by a hash of all columns (order does not matter)."""
    k = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.filter(k == i) for i in range(n)]


def test_inbound_weight_stream_resumes(spark, tmp_path):
    edges = spark.read.parquet(f"{data_dir('sf0.001')}/rating_edges.parquet")
    parts = _chunks(edges, 4)
    src, state = str(tmp_path / "in"), str(tmp_path / "state")
    for p in parts[:2]:
        p.write.mode("append").parquet(src)
    first = inbound_weight_stream(spark, src, state)
    partial = G.inbound_weight(parts[0].unionByName(parts[1]))
    assert sorted(first.collect()) == sorted(partial.collect())
    for p in parts[2:]:
        p.write.mode("append").parquet(src)
    final = inbound_weight_stream(spark, src, state)
    assert sorted(final.collect()) == sorted(G.inbound_weight(edges).collect())
    # A rerun with nothing new changes nothing.
    assert sorted(inbound_weight_stream(spark, src, state).collect()) == sorted(final.collect())


def test_weighted_degree_stream_counts_triples_once(spark, tmp_path):
    edges = spark.read.parquet(f"{data_dir('odd')}/rating_edges.parquet")
    src, state = str(tmp_path / "in"), str(tmp_path / "state")
    parts = _chunks(edges.select("src", "dst", "weight", "rated_at"), 3)
    for p in parts:
        p.write.mode("append").parquet(src)
    # Repeat one file's rows later: every triple in it was already seen.
    parts[0].write.mode("append").parquet(src)
    got = weighted_degree_stream(spark, src, state)
    assert sorted(got.collect()) == sorted(G.weighted_degrees(edges).collect())


def test_trigram_stream_matches_batch(spark, tmp_path):
    d = data_dir("sf0.01")
    tri = spark.read.parquet(f"{d}/trigram_counts.parquet")
    src, state = str(tmp_path / "in"), str(tmp_path / "state")
    for p in _chunks(tri, 3):
        p.write.mode("append").parquet(src)
    got = trigram_stream_top_ratio(spark, src, state).collect()
    want = TG.top_trigram_ratios(tri).collect()
    assert [(r.trigram, r.ratio) for r in got] == [(r.trigram, r.ratio) for r in want]


def test_whole_results_replace_old_updates(spark, tmp_path):
    src, state = str(tmp_path / "in"), str(tmp_path / "state")
    want: dict[int, int] = {}
    for i in range(5):
        rows = [(1, 1, 1), (2, 10 + i, i)]
        for _, dst, weight in rows:
            want[dst] = want.get(dst, 0) + weight
        spark.createDataFrame(rows, "src long, dst long, weight int").coalesce(1).write.mode("append").parquet(src)
        stream = G.inbound_weight(read_stream(spark, src, "src long, dst long, weight int"))
        run_updates(stream, state, "compacted", ["node"], ["weight"], compact_every=2)
        assert {r.node: r.weight for r in latest(spark, state, ["node"], ["weight"]).collect()} == want
    assert len(glob_paths(spark, f"{state}/totals/*/*/_SUCCESS")) >= 2
    # Updates before the last whole result are not read any more.
    files = latest(spark, state, ["node"], ["weight"]).inputFiles()
    assert any("/totals/" in f for f in files)
