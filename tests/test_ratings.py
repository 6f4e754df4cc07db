from __future__ import annotations

import os
from collections import deque

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators.components import connected_components, with_totals
from tessera.plans import ratings as RT
from tessera.session import checkpoint_root, materialize_by
from tessera.sources.edges import edge_list_scan
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (RT.inbound_weight, RT.INBOUND_WEIGHT_SQL),
    (RT.degree_difference, RT.DEGREE_DIFFERENCE_SQL),
    (RT.degree_difference_histogram, RT.DEGREE_DIFFERENCE_HISTOGRAM_SQL),
    (RT.weighted_degrees, RT.WEIGHTED_DEGREES_SQL),
    (RT.weighted_degree_leaders, RT.WEIGHTED_DEGREE_LEADERS_SQL),
    (RT.in_out_weight_merge, RT.IN_OUT_WEIGHT_MERGE_SQL),
    (RT.distinct_edges, RT.DISTINCT_EDGES_SQL),
    (RT.node_degrees, RT.NODE_DEGREES_SQL),
    (RT.out_degree_index, RT.OUT_DEGREE_INDEX_SQL),
    (RT.rating_graph_summary, RT.RATING_GRAPH_SUMMARY_SQL),
    (RT.pagerank_scores, RT.PAGERANK_SCORES_SQL),
    (RT.rating_graph_triangles, RT.RATING_GRAPH_TRIANGLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    d = data_dir(folder)
    assert_same_rows(query(spark, d).collect(), duck(sql, d))


# A small weighted graph with a repeated edge.
F1 = [(1, 2, 5), (1, 3, 4), (1, 4, 10), (2, 1, 5), (2, 3, 5), (2, 5, 10), (3, 4, 5), (4, 2, 1),
      (4, 5, 5), (4, 6, 10), (5, 2, 5), (1, 2, 5), (3, 1, 3)]


def test_weighted_small_graph(spark):
    e = spark.createDataFrame(F1, "src bigint, dst bigint, weight int")
    inw = dict(G.inbound_weight(e).collect())
    assert inw == {1: 8, 2: 16, 3: 9, 4: 15, 5: 15, 6: 10}
    wd = {r.node: (r.weighted_out_degree, r.weighted_in_degree) for r in G.weighted_degrees(e).collect()}
    assert wd == {1: (15, 5), 2: (20, 10), 3: (5, 5), 4: (15, 15), 5: (5, 15), 6: (0, 10)}
    leaders = {(r.v, r.d, r.c) for r in G.degree_leaders(G.weighted_degrees(e)).collect()}
    assert leaders == {(4, 15, "i"), (2, 20, "o"), (2, 30, "t")}
    diff = dict(G.degree_difference(e).collect())
    assert diff == {1: 2, 2: -1, 3: 0, 4: 1, 5: -1, 6: -1}
    hist = dict(G.degree_difference_histogram(e).collect())
    assert hist == {-1: 3, 0: 1, 1: 1, 2: 1}
    assert sum(d * c for d, c in hist.items()) == 0


def _ranks(edges, rounds, damping=0.85):
    """PageRank by plain loops over every id from 0 to the largest."""
    n = 1 + max(max(e) for e in edges)
    out = [sum(s == u for s, _ in edges) for u in range(n)]
    ranks = [1 / n] * n
    for _ in range(rounds):
        ranks = [(1 - damping) / n + damping * sum(ranks[s] / out[s] for s, t in edges if t == v) for v in range(n)]
    return ranks


def test_pagerank_small_graphs(spark):
    edges = [(0, 2), (2, 0), (2, 3), (2, 3), (3, 5), (5, 3), (6, 2), (6, 5), (6, 6)]
    frame = spark.createDataFrame(edges, "src bigint, dst bigint")
    for rounds in (1, 10):
        ranks, default, n = G.pagerank(frame, 0.85, rounds)
        got = {r.node_id: r.score for r in G.expand_ranks(spark, ranks, default, n).collect()}
        assert [got[i] for i in range(7)] == pytest.approx(_ranks(edges, rounds), abs=1e-12)
    # Node 0 points at 1 and 3, which point nowhere: their rank is lost, and id 2 has no edges.
    dangling = spark.createDataFrame([(0, 1), (0, 3)], "src bigint, dst bigint")
    ranks, default, n = G.pagerank(dangling, 0.85, 10)
    got = {r.node_id: r.score for r in G.expand_ranks(spark, ranks, default, n).collect()}
    assert [got[i] for i in range(4)] == pytest.approx([0.0375, 0.0534375, 0.0375, 0.0534375], abs=1e-12)


def _write_edges(spark, folder, edges):
    frame = spark.createDataFrame([(*e, 1, None) for e in edges], "src long, dst long, weight int, rated_at timestamp")
    frame.write.mode("overwrite").parquet(f"{folder}/rating_edges.parquet")


def test_pagerank_top_nodes_follow_the_input(spark, tmp_path):
    edges = [(0, 1), (1, 2), (2, 1), (3, 1), (4, 3), (5, 4)]
    work, folder = str(tmp_path / "work"), str(tmp_path)
    for changed in (edges, [(0, 2), (1, 2), (2, 3), (3, 2), (4, 3), (5, 4)]):
        _write_edges(spark, folder, changed)
        for k in (2, 5):
            rows = RT.pagerank_top_nodes(spark, folder, checkpoints=(2, 4), k=k, work_dir=work).collect()
            for rounds in (2, 4):
                ranks = _ranks(changed, rounds)
                best = sorted(range(6), key=lambda i: (-ranks[i], i))[:k]
                assert [r.node_id for r in sorted(rows, key=lambda r: r["rank"]) if r.iterations == rounds] == best


def test_interrupted_pagerank_goes_on(spark, tmp_path, monkeypatch):
    work, folder = str(tmp_path / "work"), str(tmp_path)
    edges = [(0, 1), (1, 2), (2, 0), (2, 1), (3, 1)]
    _write_edges(spark, folder, edges)
    RT.pagerank_round_times(spark, folder, iterations=2, work_dir=work)
    started = []
    run = G.pagerank
    monkeypatch.setattr(G, "pagerank", lambda *a, **k: started.append(k["start"][0]) or run(*a, **k))
    times = RT.pagerank_round_times(spark, folder, iterations=5, work_dir=work).collect()
    assert started == [2] and sorted(r.round for r in times) == [1, 2, 3, 4, 5] and min(r.seconds for r in times) > 0
    top = RT.pagerank_top_nodes(spark, folder, checkpoints=(5,), k=4, work_dir=work).collect()
    assert started == [2] and {r.node_id: r.score for r in top} == pytest.approx(dict(enumerate(_ranks(edges, 5))))


def test_components_of_long_chains(spark, tmp_path):
    chain = [(i + 1, i) if i % 3 else (i, i + 1) for i in range(100, 160)]
    _write_edges(spark, str(tmp_path), [*chain, chain[0], (7, 7), (5, 900), (900, 6), (7, 7)])
    rows = {r.node: (r.component, r.component_size) for r in RT.rating_graph_components(spark, str(tmp_path)).collect()}
    assert rows == {i: (100, 61) for i in range(100, 161)} | {7: (7, 1)} | {i: (5, 3) for i in (5, 6, 900)}


def test_sampled_paths_follow_breadth_first_search(spark, tmp_path):
    edges = [(i, (i * 7 + 3) % 31) for i in range(31)] + [(i, i + 1) for i in range(0, 30, 4)]
    _write_edges(spark, str(tmp_path), edges)
    got = RT.rating_path_metrics_sampled(spark, str(tmp_path), num_sources=31).first()
    pairs, longest, mean = _bfs_metrics(edges)
    assert (got.sources, got.reachable_pairs, got.diameter_lower_bound) == (31, pairs, longest)
    assert got.mean_path_length_estimate == pytest.approx(mean)


def _bfs_metrics(edges):
    adj = {}
    nodes = set()
    for s, t in edges:
        nodes |= {s, t}
        if s != t:
            adj.setdefault(s, set()).add(t)
    pairs, total, diam = 0, 0, 0
    for s in nodes:
        dist = {s: 0}
        q = deque([s])
        while q:
            u = q.popleft()
            for v in adj.get(u, ()):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    q.append(v)
        for v, dv in dist.items():
            if v != s:
                pairs += 1
                total += dv
                diam = max(diam, dv)
    return pairs, diam, (total / pairs if pairs else None)


def test_path_metrics_brute_force(spark):
    import random

    rnd = random.Random(3)
    edges = [(rnd.randrange(40), rnd.randrange(40)) for _ in range(70)] + [(5, 5), (1, 2), (1, 2)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = G.path_metrics(df).first()
    pairs, diam, mean = _bfs_metrics(edges)
    assert (got.reachable_pairs, got.diameter) == (pairs, diam)
    assert got.mean_path_length == pytest.approx(mean)


def test_path_metrics_packs_sources_and_keeps_one_round(spark):
    edges = [(i, (2 * i + k) % 1300) for i in range(1300) for k in (0, 1)]
    searches = f"{checkpoint_root(spark).removeprefix('file:')}/tessera/bfs"
    before = set(os.listdir(searches)) if os.path.exists(searches) else set()
    got = G.path_metrics(spark.createDataFrame(edges, "src bigint, dst bigint")).first()
    pairs, diam, mean = _bfs_metrics(edges)
    assert (got.reachable_pairs, got.diameter) == (pairs, diam)
    assert got.mean_path_length == pytest.approx(mean)
    (left,) = set(os.listdir(searches)) - before
    assert spark.read.parquet(f"{searches}/{left}").count() == 2 * 1300


def test_edge_list_scan(spark, tmp_path):
    p = tmp_path / "edges"
    p.mkdir()
    (p / "a.txt").write_text("# comment\n1 2\n\n3\t\t4\n  # indented comment\n5   6  \n")
    (p / "b.txt").write_text("7 8\n")
    rows = sorted(tuple(r) for r in edge_list_scan(spark, str(p)).collect())
    assert rows == [(1, 2), (3, 4), (5, 6), (7, 8)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "a.txt").write_text("1 2 3\n")
    with pytest.raises(Exception):
        edge_list_scan(spark, str(bad)).collect()
    (bad / "a.txt").write_text("1 x\n")
    with pytest.raises(Exception):
        edge_list_scan(spark, str(bad)).collect()
    assert os.path.exists(str(p))


def _distances(edges) -> list[int]:
    """Lengths of the shortest paths between all pairs of different nodes, by plain search."""
    after = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
    out = []
    for start in {n for e in edges for n in e}:
        seen, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for other in after.get(node, ()):
                if other not in seen:
                    seen[other] = seen[node] + 1
                    queue.append(other)
        out += [d for d in seen.values() if d]
    return out


def test_path_estimates_of_small_graphs_are_exact(spark):
    chain = [(i, i + 1) for i in range(12)] + [(12, 3), (5, 5), (1, 2), (1, 2), (40, 41)]
    d = _distances(chain)
    row = G.path_estimates(spark.createDataFrame(chain, "src bigint, dst bigint")).first()
    assert tuple(row) == (len(d), pytest.approx(sum(d) / len(d)), max(d))
    assert tuple(G.path_estimates(spark.createDataFrame([(1, 1)], "src bigint, dst bigint")).first()) == (0, None, None)


def test_path_estimates_of_the_rating_graph(spark):
    folder = data_dir("sf0.01")
    edges = [tuple(r) for r in spark.read.parquet(f"{folder}/rating_edges.parquet").select("src", "dst").distinct().collect()]
    d = sorted(_distances(edges))
    row = RT.rating_graph_paths(spark, folder).first()
    assert row.reachable_pairs == pytest.approx(len(d), rel=0.1)
    assert row.mean_path_length == pytest.approx(sum(d) / len(d), rel=0.1)
    assert d[int(0.99 * len(d))] <= row.diameter_lower_bound <= d[-1]


def test_inbound_weight_is_one_sorted_file(spark, scratch_dir):
    path = f"{scratch_dir}/weights"
    found = RT.inbound_weight(spark, data_dir("sf0.01"), path).collect()
    files = [f for f in os.listdir(path) if not f.startswith((".", "_"))]
    assert len(files) == 1 and os.path.exists(f"{path}/_SUCCESS") and not [f for f in os.listdir(path) if "parts" in f]
    with open(f"{path}/{files[0]}") as lines:
        rows = [tuple(map(int, line.split("\t"))) for line in lines]
    assert rows == sorted(map(tuple, found)) and len(rows) > 100


def test_pagerank_of_a_large_source_in_blocks(spark):
    edges = [(0, i) for i in range(1, 60)] + [(i, i // 2) for i in range(1, 60)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    for block_links in (10, 1000):
        ranks, default, n = G.pagerank(df, iterations=4, block_links=block_links)
        found = {r.node_id: r.score for r in G.expand_ranks(spark, ranks, default, n).collect()}
        assert [found[i] for i in range(n)] == pytest.approx(_ranks(edges, 4))


def test_edge_list_becomes_a_packed_graph(spark, tmp_path):
    # A made-up list: numbers sort as numbers, repeated lines and self-links stay.
    lines = tmp_path / "edges.txt"
    lines.write_text("# src dst\n10 1\n9 2\n\n9 10\n9 2\n3 3\n")
    graph = str(tmp_path / "graph")
    edges = RT.convert_edge_list(spark, str(lines), graph)
    want = [(3, 3), (9, 2), (9, 2), (9, 10), (10, 1)]
    assert sorted(tuple(r) for r in edges.collect()) == [(i, *e) for i, e in enumerate(want)]
    parts = RT.packed_graph(spark, graph)
    degrees = {r.node_id: r.out_degree for r in parts["degrees"].collect()}
    assert degrees == {i: {3: 1, 9: 3, 10: 1}.get(i, 0) for i in range(11)}
    manifest = parts["manifest"].first()
    assert (manifest.edge_count, manifest.node_count, manifest.max_node) == (5, 5, 10)

    lines.write_text("1 2\n")  # converting again replaces the graph
    RT.convert_edge_list(spark, str(lines), graph)
    assert [tuple(r) for r in RT.packed_graph(spark, graph)["edges"].collect()] == [(0, 1, 2)]
    lines.write_text("1 2 3\n")  # and a failed conversion leaves it as it was
    with pytest.raises(Exception, match="malformed edge line"):
        RT.convert_edge_list(spark, str(lines), graph)
    assert RT.packed_graph(spark, graph)["edges"].count() == 1


def test_pagerank_of_a_packed_graph(spark, tmp_path):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/rating_edges.parquet").select("src", "dst")
    table.select(F.concat_ws(" ", "src", "dst")).write.text(str(tmp_path / "list"))
    edges = RT.convert_edge_list(spark, str(tmp_path / "list"), str(tmp_path / "graph"))
    got = {r[0]: r[1] for r in G.pagerank(edges, iterations=3)[0].collect()}
    want = {r[0]: r[1] for r in G.pagerank(table, iterations=3)[0].collect()}
    assert got == pytest.approx(want)


def test_links_of_a_hub_are_dealt_into_blocks(spark):
    links = spark.createDataFrame([(0, v) for v in range(1, 101)] + [(200, 201)], "u bigint, v bigint")
    totals = spark.createDataFrame([(0, -1, 100), (200, -2, 1)], "u bigint, m bigint, n bigint")
    dealt = with_totals(links, totals, block_links=10)
    assert sorted((r.u, r.v, r.m) for r in dealt.collect()) == [(0, v, -1) for v in range(1, 101)] + [(200, 201, -2)]
    assert dealt.where("u = 0").select("block").distinct().count() == 10
    found = connected_components(links, "v", "u", block_links=10).collect()
    assert sorted(map(tuple, found)) == [(v, 0) for v in range(101)] + [(200, 200), (201, 200)]


def test_rows_in_buckets_are_joined_without_a_shuffle(spark):
    rows = materialize_by(spark.range(100).selectExpr("id % 10 AS node", "id"), ["node"])
    others = materialize_by(spark.range(10).selectExpr("id AS node", "id AS other"), ["node"])
    joined = rows.join(others.hint("merge"), "node")
    assert joined.count() == 100 and joined.where("node <> other").count() == 0
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
