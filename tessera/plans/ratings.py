"""Rating-graph jobs: weights, degrees, degree histograms, PageRank and path metrics.

``rating_edges`` holds directed ratings ``src, dst, weight, rated_at``. Node ids are
64-bit and have gaps; one user can receive a large share of all ratings, which the
partial aggregation of every per-node total absorbs before the shuffle.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators.components import connected_components, with_totals
from tessera.operators.indexing import dense_index
from tessera.operators.relational import distinct_rows, outer_merge
from tessera.session import (
    attempt_dir, ensure_checkpoint_dir, files_fingerprint, fresh_dir, glob_paths, materialize, stable_dir,
)
from tessera.sources.delimited import delimited_sink, tsv_scan
from tessera.sources.edges import edge_list_scan
from tessera.sources.tables import read_table


_TIMES = "round int, seconds double"


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_edges")


# --------------------------------------------------------------------------- weights and degrees


def inbound_weight(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total incoming weight per rated user, written as one headerless tab-separated file.

    Returns the rows read back from the written file.
    """
    out_dir = out_dir or fresh_dir(spark, "inbound_weight")
    result = G.inbound_weight(_edges(spark, data_dir).select("dst", "weight"))
    delimited_sink(result, out_dir, sep="\t", single_file=True, sort_by=["node"], quote=False)
    return tsv_scan(spark, out_dir, "node bigint, weight bigint")


INBOUND_WEIGHT_SQL = """
SELECT dst AS node, sum(weight)::BIGINT AS weight FROM rating_edges GROUP BY dst
"""


def degree_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree minus in-degree of every user with an edge end."""
    return G.degree_difference(_edges(spark, data_dir).select("src", "dst"))


DEGREE_DIFFERENCE_SQL = """
SELECT node, sum(d)::BIGINT AS diff FROM (
  SELECT src AS node, 1 AS d FROM rating_edges UNION ALL SELECT dst, -1 FROM rating_edges) e
GROUP BY node
"""


def degree_difference_histogram(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number of users per out-minus-in difference, written as tab-separated text.

    Both aggregation stages run in one plan with two shuffles and no intermediate files.
    Returns the rows read back from the written text.
    """
    out_dir = out_dir or fresh_dir(spark, "degree_difference_histogram")
    result = G.degree_difference_histogram(_edges(spark, data_dir).select("src", "dst"))
    delimited_sink(result, out_dir, sep="\t", sort_by=["diff"], quote=False)
    return tsv_scan(spark, out_dir, "diff bigint, count bigint")


DEGREE_DIFFERENCE_HISTOGRAM_SQL = f"""
SELECT diff, count(*)::BIGINT AS count FROM ({DEGREE_DIFFERENCE_SQL}) d GROUP BY diff
"""


def weighted_degrees(spark: SparkSession, data_dir: str, min_weight: int = 5) -> DataFrame:
    """Weighted out-, in- and total degree per user over distinct ratings of weight >= 5."""
    return G.weighted_degrees(_edges(spark, data_dir), min_weight)


WEIGHTED_DEGREES_SQL = """
WITH t AS (SELECT DISTINCT src, dst, weight FROM rating_edges WHERE weight >= 5)
SELECT node, sum(o)::BIGINT AS weighted_out_degree, sum(i)::BIGINT AS weighted_in_degree,
       (sum(o) + sum(i))::BIGINT AS weighted_total_degree
FROM (SELECT src AS node, weight AS o, 0 AS i FROM t UNION ALL SELECT dst, 0, weight FROM t) e
GROUP BY node
"""


def weighted_degree_leaders(spark: SparkSession, data_dir: str, min_weight: int = 5) -> DataFrame:
    """The users with the largest weighted in-, out- and total degree; ties to the lowest id."""
    return G.degree_leaders(G.weighted_degrees(_edges(spark, data_dir), min_weight))


WEIGHTED_DEGREE_LEADERS_SQL = f"""
WITH d AS ({WEIGHTED_DEGREES_SQL}),
c AS (
  SELECT node AS v, weighted_in_degree AS d, 'i' AS c FROM d
  UNION ALL SELECT node, weighted_out_degree, 'o' FROM d
  UNION ALL SELECT node, weighted_total_degree, 't' FROM d)
SELECT v, d, c FROM (
  SELECT v, d, c, row_number() OVER (PARTITION BY c ORDER BY d DESC, v ASC) AS rn FROM c) x
WHERE rn = 1
"""


def in_out_weight_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user outgoing and incoming weight totals merged by a full outer join, gaps as 0.

    Both totals are aggregations by the user id, so the two sides arrive hash-partitioned
    on the join key and the merge adds no further shuffle.
    """
    edges = _edges(spark, data_dir).select("src", "dst", "weight")
    out_w = G.outbound_weight(edges).withColumnRenamed("weight", "out_weight")
    in_w = G.inbound_weight(edges).withColumnRenamed("weight", "in_weight")
    merged = outer_merge(out_w, in_w, "node", 0)
    return merged.select(
        "node", "out_weight", "in_weight", (F.col("out_weight") + F.col("in_weight")).alias("total_weight")
    )


IN_OUT_WEIGHT_MERGE_SQL = """
WITH o AS (SELECT src AS node, sum(weight) AS w FROM rating_edges GROUP BY src),
i AS (SELECT dst AS node, sum(weight) AS w FROM rating_edges GROUP BY dst)
SELECT coalesce(o.node, i.node) AS node, coalesce(o.w, 0)::BIGINT AS out_weight,
       coalesce(i.w, 0)::BIGINT AS in_weight, (coalesce(o.w, 0) + coalesce(i.w, 0))::BIGINT AS total_weight
FROM o FULL OUTER JOIN i ON o.node = i.node
"""


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct rating row once, comparing all four columns."""
    return distinct_rows(_edges(spark, data_dir).select("src", "dst", "weight", "rated_at"))


DISTINCT_EDGES_SQL = """
SELECT DISTINCT src, dst, weight, rated_at::TIMESTAMP AS rated_at FROM rating_edges
"""


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of edge ends at every user, direction and weight ignored."""
    return G.node_degrees(_edges(spark, data_dir).select("src", "dst"))


NODE_DEGREES_SQL = """
SELECT node, count(*)::BIGINT AS degree FROM (
  SELECT src AS node FROM rating_edges UNION ALL SELECT dst FROM rating_edges) e
GROUP BY node
"""


def out_degree_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree of every id from 0 to the largest id, for a packed graph layout."""
    return G.out_degree_index(_edges(spark, data_dir).select("src", "dst"))


OUT_DEGREE_INDEX_SQL = """
WITH m AS (SELECT greatest(max(src), max(dst)) AS top FROM rating_edges),
c AS (SELECT src, count(*) AS n FROM rating_edges GROUP BY src)
SELECT r.range::BIGINT AS node_id, coalesce(c.n, 0)::BIGINT AS out_degree
FROM m, range(0, m.top + 1) r LEFT JOIN c ON c.src = r.range
"""


def rating_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge count, node count, largest node id and mean degree of the rating graph."""
    return G.graph_summary(_edges(spark, data_dir).select("src", "dst"))


RATING_GRAPH_SUMMARY_SQL = """
WITH n AS (SELECT src AS node FROM rating_edges UNION SELECT dst FROM rating_edges)
SELECT (SELECT count(*) FROM rating_edges)::BIGINT AS edge_count, count(*)::BIGINT AS node_count,
       max(node) AS max_node, (SELECT count(*) FROM rating_edges) / count(*) AS mean_degree
FROM n
"""


# --------------------------------------------------------------------------- PageRank


def pagerank_scores(
    spark: SparkSession, data_dir: str, damping: float = 0.85, iterations: int = 10
) -> DataFrame:
    """Ten rounds of PageRank; one score per id from 0 to the largest id."""
    ensure_checkpoint_dir(spark)
    edges = _edges(spark, data_dir).select("src", "dst")
    ranks, default, n = G.pagerank(edges, damping, iterations)
    return G.expand_ranks(spark, ranks, default, n)


def _run_pagerank(
    spark: SparkSession, data_dir: str, damping: float, rounds: int, work_dir: str | None
) -> tuple[list[str], int]:
    """Run PageRank, or go on with an earlier run over the same files.

    Returns a folder for each round and the number of ids. A folder holds the round's ``ranks``
    and, written last, its ``seconds``; a round that was stopped in between is done again.
    """
    ensure_checkpoint_dir(spark)
    edges = _edges(spark, data_dir).select("src", "dst")
    files = files_fingerprint(spark, f"{data_dir.rstrip('/')}/rating_edges.parquet")
    work = f"{work_dir.rstrip('/')}/{files}-{damping!r}" if work_dir else stable_dir(spark, "pagerank", files, repr(damping))
    top = G.max_node_id(edges)
    n = 0 if top is None else top + 1

    def finished(r: int) -> str | None:
        done = glob_paths(spark, f"{work}/round={r}/*/seconds/_SUCCESS")
        return done[0].rsplit("/", 2)[0] if done else None

    def store(r: int, ranks: DataFrame) -> DataFrame:
        began, target = time.time(), attempt_dir(f"{work}/round={r}")
        ranks.write.parquet(f"{target}/ranks")
        spark.createDataFrame([(r, time.time() - began)], _TIMES).write.json(f"{target}/seconds")
        return spark.read.parquet(f"{target}/ranks")

    last = next((r for r in range(rounds, 0, -1) if finished(r)), 0)
    if last < rounds:
        start = (last, spark.read.parquet(f"{finished(last)}/ranks")) if last else None
        G.pagerank(edges, damping, rounds, num_nodes=n, store=store, start=start)
    return [finished(r) for r in range(1, rounds + 1)], n


def pagerank_top_nodes(
    spark: SparkSession,
    data_dir: str,
    damping: float = 0.85,
    checkpoints: tuple[int, ...] = (10, 25, 50),
    k: int = 10,
    work_dir: str | None = None,
) -> DataFrame:
    """Run PageRank once to the largest round count and report the ``k`` best users after
    each of ``checkpoints`` rounds.

    Every round's ranks are written below ``work_dir`` (by default the checkpoint folder), in a
    folder that belongs to the present input files and the damping. A rerun after a stop goes on
    from the last completed round and ends with the same scores; changed files start a new run.
    One headerless tab-separated file of ``node_id, score`` is written per reported round count.
    Output: ``iterations, rank, node_id, score``.
    """
    rounds, n = _run_pagerank(spark, data_dir, damping, max(checkpoints), work_dir)
    base = (1.0 - damping) / max(n, 1)
    out = None
    for r in checkpoints:
        report = attempt_dir(f"{rounds[r - 1]}/top={k}")
        ranks = spark.read.parquet(f"{rounds[r - 1]}/ranks")
        delimited_sink(G.top_ranks(ranks, base, n, k), report, sep="\t", single_file=True, quote=False)
        rows = tsv_scan(spark, report, "node_id bigint, score double")
        # The report holds k rows, so numbering them in one window is bounded work.
        ranked = rows.select(
            F.lit(r).cast("int").alias("iterations"),
            F.row_number().over(Window.orderBy(F.desc("score"), F.asc("node_id"))).cast("int").alias("rank"),
            "node_id",
            "score",
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def pagerank_round_times(
    spark: SparkSession, data_dir: str, damping: float = 0.85, iterations: int = 50, work_dir: str | None = None
) -> DataFrame:
    """The recorded time of every round of a PageRank run: ``round``, ``seconds``.

    The run is that of :func:`pagerank_top_nodes`, and is completed first if it has to be. A round
    that was interrupted counts with the attempt that completed it.
    """
    rounds, _ = _run_pagerank(spark, data_dir, damping, iterations, work_dir)
    return spark.read.schema(_TIMES).json([f"{folder}/seconds" for folder in rounds])


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Islands of users that ratings link in either direction, however long the chain.

    Output: ``node``, ``component`` (the smallest id in it) and ``component_size``.
    """
    found = materialize(connected_components(_edges(spark, data_dir)), "components")
    members = found.select(F.col("component").alias("u"), F.col("node").alias("v"))
    sizes = members.groupBy("u").agg(F.count("*").alias("n"))
    sized = with_totals(members, sizes.withColumn("m", F.col("n")))
    return sized.select(F.col("v").alias("node"), F.col("u").alias("component"), F.col("m").alias("component_size"))


RATING_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM rating_edges UNION SELECT dst, src FROM rating_edges),
reach(node, other) AS (SELECT a, a FROM e UNION SELECT r.node, e.b FROM reach r JOIN e ON r.other = e.a),
c AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node, component, count(*) OVER (PARTITION BY component) AS component_size FROM c
"""


# --------------------------------------------------------------------------- paths


def rating_path_metrics_sampled(
    spark: SparkSession, data_dir: str, num_sources: int = 16, seed: int = 7
) -> DataFrame:
    """Estimated diameter and mean shortest-path length of the rating graph.

    Breadth-first searches run from ``num_sources`` raters chosen by a seeded hash of the
    id (the same sample on every run and partitioning). The diameter is a lower bound and
    the mean an estimate over the sampled sources' reachable pairs.
    Output: ``sources, reachable_pairs, diameter_lower_bound, mean_path_length_estimate``.
    """
    ensure_checkpoint_dir(spark)
    edges = _edges(spark, data_dir).select("src", "dst")
    raters = edges.select(F.col("src").alias("source")).distinct()
    sample = raters.orderBy(F.xxhash64(F.lit(seed), "source"), "source").limit(num_sources)
    sample = materialize(sample, "path_sources")
    k = sample.count()
    m = G.path_metrics(edges, sources=sample)
    return m.select(
        F.lit(k).cast("bigint").alias("sources"),
        "reachable_pairs",
        F.col("diameter").alias("diameter_lower_bound"),
        F.col("mean_path_length").alias("mean_path_length_estimate"),
    )


def _pagerank_sql(rounds: int, damping: float = 0.85) -> str:
    """PageRank with its rounds unrolled into SQL common table expressions."""
    parts = [
        "n AS (SELECT greatest(max(src), max(dst)) + 1 AS n FROM rating_edges)",
        "od AS (SELECT src, count(*) AS outdeg FROM rating_edges GROUP BY src)",
        "e AS (SELECT r.src, r.dst, 1.0 / od.outdeg AS share FROM rating_edges r JOIN od ON r.src = od.src)",
        "ids AS (SELECT range AS node FROM n, range(0, n.n))",
        "r0 AS (SELECT node, 1.0 / (SELECT n FROM n) AS score FROM ids)",
    ]
    for k in range(1, rounds + 1):
        parts.append(
            f"r{k} AS (SELECT ids.node, {1 - damping!r} / (SELECT n FROM n) + {damping!r} * coalesce(c.s, 0) AS score "
            f"FROM ids LEFT JOIN (SELECT e.dst, sum(r{k - 1}.score * e.share) AS s FROM e "
            f"JOIN r{k - 1} ON e.src = r{k - 1}.node GROUP BY e.dst) c ON c.dst = ids.node)"
        )
    return "WITH " + ",\n".join(parts) + f"\nSELECT node::BIGINT AS node_id, score::DOUBLE AS score FROM r{rounds}\n"


PAGERANK_SCORES_SQL = _pagerank_sql(10)


def rating_graph_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path lengths of the whole rating graph, every user being a source, from mergeable sketches."""
    return G.path_estimates(_edges(spark, data_dir).select("src", "dst"))


def rating_graph_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tightly knit the graph is around each user: neighbours, triangles and clustering coefficient."""
    return G.local_clustering(_edges(spark, data_dir).select("src", "dst"))


RATING_GRAPH_TRIANGLES_SQL = """
WITH p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM rating_edges WHERE src <> dst),
t AS (SELECT x.a AS a, x.b AS b, y.b AS c FROM p x JOIN p y ON y.a = x.b JOIN p z ON z.a = x.a AND z.b = y.b),
c AS (SELECT node, count(*) AS n FROM (SELECT a AS node FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) e GROUP BY node),
d AS (SELECT node, count(*) AS k FROM (SELECT a AS node FROM p UNION ALL SELECT b FROM p) e GROUP BY node)
SELECT node, coalesce(k, 0) AS neighbours, coalesce(n, 0) AS triangles,
       CASE WHEN k > 1 THEN coalesce(n, 0) / (k * (k - 1) / 2.0) END AS clustering
FROM (SELECT src AS node FROM rating_edges UNION SELECT dst FROM rating_edges) v
LEFT JOIN d USING (node) LEFT JOIN c USING (node)
"""


# --------------------------------------------------------------------------- packed graphs


def convert_edge_list(spark: SparkSession, edge_list: str, graph_dir: str) -> DataFrame:
    """Turn text files of ``src dst`` lines into the packed graph ``graph_dir``; returns its edges.

    The graph has three parts: ``edges`` (``position, src, dst``, sorted by source and target, every
    line once), ``degrees`` (the out-degree of every id from 0 to the largest one) and ``manifest``
    (edge and node counts, largest id, mean degree). Each conversion writes a new version, which
    counts once its manifest is there, so a stopped one leaves the earlier graph in place.
    """
    version = f"{graph_dir.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex}"
    lines = edge_list_scan(spark, edge_list).withColumn("edge", F.struct("src", "dst"))
    numbered = dense_index(lines, "edge", "position").select("position", "src", "dst")
    numbered.repartitionByRange("position").sortWithinPartitions("position").write.parquet(f"{version}/edges")
    edges = spark.read.parquet(f"{version}/edges")
    G.out_degree_index(edges).write.parquet(f"{version}/degrees")
    G.graph_summary(edges).write.parquet(f"{version}/manifest")
    return edges


def packed_graph(spark: SparkSession, graph_dir: str) -> dict[str, DataFrame]:
    """The parts ``edges``, ``degrees`` and ``manifest`` of the last graph converted into ``graph_dir``."""
    done = glob_paths(spark, f"{graph_dir.rstrip('/')}/version-*/manifest/_SUCCESS")
    if not done:
        raise FileNotFoundError(f"no packed graph in {graph_dir}")
    version = done[-1].rsplit("/", 2)[0]
    return {part: spark.read.parquet(f"{version}/{part}") for part in ("edges", "degrees", "manifest")}
