"""Graph operators over edge tables ``(src, dst[, weight])``.

Vertices are never stored; they are derived from the edge ends. Per-node totals expand
each edge into its two endpoint rows in one scan and aggregate once; Spark's partial
(map-side) aggregation collapses hot nodes before the shuffle, so a node that receives a
large share of all edges still sends one row per map task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add, or_

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.indexing import dense_index
from tessera.session import fresh_dir, materialize, materialize_by, remove_made_here


def endpoints(edges: DataFrame, src: str = "src", dst: str = "dst", **measures) -> DataFrame:
    """Both ends of every edge as rows ``(node, *measures)``.

    ``measures`` maps an output name to a pair ``(value at the source, value at the target)``
    of columns or literals.
    """

    def end(node: str, side: int) -> F.Column:
        fields = [F.col(node).alias("node")]
        for name, pair in measures.items():
            v = pair[side]
            fields.append((v if isinstance(v, F.Column) else F.lit(v)).alias(name))
        return F.struct(*fields)

    return edges.select(F.inline(F.array(end(src, 0), end(dst, 1))))


def node_degrees(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Number of edge ends at every node (a self-loop adds 2)."""
    return endpoints(edges, src, dst).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))


def inbound_weight(edges: DataFrame, dst: str = "dst", weight: str = "weight") -> DataFrame:
    """Total incoming weight per target, as a 64-bit sum."""
    return edges.groupBy(F.col(dst).alias("node")).agg(F.sum(F.col(weight).cast("bigint")).alias("weight"))


def outbound_weight(edges: DataFrame, src: str = "src", weight: str = "weight") -> DataFrame:
    """Total outgoing weight per source, as a 64-bit sum."""
    return edges.groupBy(F.col(src).alias("node")).agg(F.sum(F.col(weight).cast("bigint")).alias("weight"))


def degree_difference(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Out-degree minus in-degree of every node that has an edge end."""
    ends = endpoints(edges, src, dst, d=(F.lit(1), F.lit(-1)))
    return ends.groupBy("node").agg(F.sum("d").cast("bigint").alias("diff"))


def degree_difference_histogram(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Number of nodes with each out-minus-in difference."""
    return degree_difference(edges, src, dst).groupBy("diff").agg(F.count(F.lit(1)).alias("count"))


def weighted_degrees(
    edges: DataFrame, min_weight: int = 5, src: str = "src", dst: str = "dst", weight: str = "weight"
) -> DataFrame:
    """Weighted out-, in- and total degree over distinct ``(src, dst, weight)`` triples with
    ``weight >= min_weight``.

    The filter runs below the de-duplication (it only reads a key column, so the result
    is the same) and reaches the Parquet scan.
    """
    triples = edges.select(src, dst, weight).filter(F.col(weight) >= min_weight).distinct()
    w = F.col(weight).cast("bigint")
    ends = endpoints(triples, src, dst, o=(w, F.lit(0).cast("bigint")), i=(F.lit(0).cast("bigint"), w))
    per = ends.groupBy("node").agg(F.sum("o").alias("weighted_out_degree"), F.sum("i").alias("weighted_in_degree"))
    return per.withColumn("weighted_total_degree", F.col("weighted_out_degree") + F.col("weighted_in_degree"))


def degree_leaders(degrees: DataFrame, node: str = "node", columns: dict[str, str] | None = None) -> DataFrame:
    """The node with the largest value of each degree column, ties to the lowest node.

    ``columns`` maps a label to a column name. Output ``(v, d, c)``, one row per label.
    """
    columns = columns or {
        "i": "weighted_in_degree",
        "o": "weighted_out_degree",
        "t": "weighted_total_degree",
    }
    cells = F.array(
        *[F.struct(F.lit(lbl).alias("c"), F.col(col).alias("d"), F.col(node).alias("v")) for lbl, col in columns.items()]
    )
    long = degrees.select(F.inline(cells))
    best = long.groupBy("c").agg(F.min(F.struct((-F.col("d")).alias("nd"), F.col("v").alias("v"))).alias("b"))
    return best.select(F.col("b.v").alias("v"), (-F.col("b.nd")).alias("d"), "c")


def graph_summary(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Edge count, distinct node count, largest node id and mean degree ``E / N`` in one job."""
    ends = endpoints(edges, src, dst, s=(F.lit(1), F.lit(0)))
    per = ends.groupBy("node").agg(F.sum("s").alias("out_rows"))
    return per.agg(
        F.coalesce(F.sum("out_rows"), F.lit(0)).cast("bigint").alias("edge_count"),
        F.count(F.lit(1)).alias("node_count"),
        F.max("node").alias("max_node"),
    ).withColumn(
        "mean_degree", F.try_divide(F.col("edge_count").cast("double"), F.col("node_count").cast("double"))
    )


def max_node_id(edges: DataFrame, src: str = "src", dst: str = "dst") -> int | None:
    """Largest id among the edge ends (one small aggregate)."""
    return edges.agg(F.greatest(F.max(src), F.max(dst))).first()[0]


def out_degree_index(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Out-degree of every id from 0 to the largest id, zero where a node has no out-edge."""
    spark = edges.sparkSession
    top = max_node_id(edges, src, dst)
    if top is None:
        return spark.createDataFrame([], "node_id bigint, out_degree bigint")
    counts = edges.groupBy(F.col(src).alias("node_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    ids = spark.range(0, top + 1).withColumnRenamed("id", "node_id")
    return ids.join(counts, "node_id", "left").select(
        "node_id", F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree")
    )


def dedupe_undirected(edges: DataFrame, order: list[str], src: str = "src", dst: str = "dst") -> DataFrame:
    """One edge per unordered pair, in the direction of its first row in ``order``."""
    key = F.struct(*[F.col(c) for c in order])
    firsts = edges.groupBy(F.least(src, dst).alias("_a"), F.greatest(src, dst).alias("_b")).agg(
        F.min_by(F.struct(F.col(src).alias(src), F.col(dst).alias(dst)), key).alias("_e")
    )
    return firsts.select(F.col(f"_e.{src}").alias(src), F.col(f"_e.{dst}").alias(dst))


# --------------------------------------------------------------------------- PageRank


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    iterations: int = 10,
    src: str = "src",
    dst: str = "dst",
    num_nodes: int | None = None,
    store: Callable[[int, DataFrame], DataFrame] | None = None,
    start: tuple[int, DataFrame] | None = None,
    partitions: int | None = None,
    block_links: int = 500_000,
) -> tuple[DataFrame, float, int]:
    """Fixed-count power iteration ``r'(v) = (1 - d)/N + d * sum r(u)/outdeg(u)`` over ``u -> v``.

    ``N`` defaults to ``max_id + 1``; every id from 0 to ``max_id`` holds rank, ids without
    in-edges hold the base value. Rank at nodes without out-edges is not redistributed.

    Only nodes with in-edges are kept explicitly; every other node's score is the base
    value ``(1 - d)/N`` (or ``1/N`` before the first round), so a round touches the edges
    and the targets, never the full id range. Parallel edges are folded into a
    multiplicity once, and the folded edges are hash-partitioned by source and persisted,
    so each round shuffles only the per-target contributions (partially aggregated). A source
    with more than ``block_links`` targets has them dealt into blocks, each with a copy of its rank.

    ``store(round, ranks)`` must write a round's ranks to reliable storage and return them
    read back; it cuts the lineage every round and lets an interrupted run resume from
    ``start = (round, ranks)``. Without it ranks are checkpointed into the session's
    checkpoint folder. Returns ``(ranks, default_score, N)``; ``ranks`` has ``node, score``.
    """
    spark = edges.sparkSession
    if num_nodes is None:
        top = max_node_id(edges, src, dst)
        num_nodes = 0 if top is None else top + 1
    n = max(num_nodes, 1)
    base = (1.0 - damping) / n
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    folded = edges.groupBy(F.col(src).alias("u"), F.col(dst).alias("v")).agg(F.count(F.lit(1)).alias("m"))
    blocks = F.ceil(F.count("*") / block_links).cast("int").alias("blocks")
    sources = folded.groupBy("u").agg(F.sum("m").alias("outdeg"), blocks)
    links = (
        folded.join(sources, "u")
        .select("u", F.pmod(F.hash("v"), F.col("blocks")).alias("block"), "v", (F.col("m") / F.col("outdeg")).alias("share"))
        .repartition(parts, "u", "block")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    large = materialize(sources.where("blocks > 1").select("u", "blocks"), "large-sources")
    any_large = not large.isEmpty()

    if start is None:
        done, ranks, default = 0, spark.createDataFrame([], "node bigint, score double"), 1.0 / n
    else:
        done, ranks = start
        default = base if done > 0 else 1.0 / n

    for k in range(done + 1, iterations + 1):
        r = ranks.select(F.col("node").alias("u"), F.col("score").alias("r"))
        if any_large:
            each = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("block")
            r = r.join(large, "u", "left").select("u", "r", each)
        else:
            r = r.withColumn("block", F.lit(0))
        contrib = links.join(r, ["u", "block"], "left").select(
            "v", (F.coalesce(F.col("r"), F.lit(default)) * F.col("share")).alias("c")
        )
        new = contrib.groupBy(F.col("v").alias("node")).agg(
            (F.lit(base) + F.lit(damping) * F.sum("c")).alias("score")
        )
        if store is not None:
            ranks = store(k, new)
        else:
            ranks = materialize(new, "pagerank_round")
        default = base
    links.unpersist()
    return ranks, default, num_nodes


def expand_ranks(spark, ranks: DataFrame, default: float, num_nodes: int) -> DataFrame:
    """Scores of every id ``0 .. num_nodes - 1``: stored ranks, else ``default``."""
    ids = spark.range(0, num_nodes).withColumnRenamed("id", "node_id")
    r = ranks.select(F.col("node").alias("node_id"), "score")
    return ids.join(r, "node_id", "left").select("node_id", F.coalesce("score", F.lit(default)).alias("score"))


def top_ranks(ranks: DataFrame, default: float, num_nodes: int, k: int = 10) -> DataFrame:
    """The ``k`` highest scores over every id ``0 .. num_nodes - 1``, ties to the lowest id.

    Stored ranks always exceed the default (every in-edge adds a positive share), so ids
    without a stored rank matter only when fewer than ``k`` ranks are stored; then the
    lowest ``2k`` ids hold enough of them. The full id range is never expanded.
    """
    spark = ranks.sparkSession
    stored = ranks.select(F.col("node").alias("node_id"), "score")
    low = spark.range(0, min(num_nodes, 2 * k)).withColumnRenamed("id", "node_id")
    fill = low.join(stored, "node_id", "left_anti").select("node_id", F.lit(default).alias("score"))
    return stored.unionByName(fill).orderBy(F.desc("score"), F.asc("node_id")).limit(k)


# --------------------------------------------------------------------------- shortest paths

#: Numbers of 64 sources in one row of a breadth-first search.
BLOCK_WORDS = 16
#: Size of a bucket of a search's rows, below which fewer buckets are made.
BUCKET_BYTES = 32 << 20


def path_metrics(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    sources: DataFrame | None = None,
) -> DataFrame:
    """Reachable pairs, diameter and mean shortest-path length of a directed graph.

    Multi-source breadth-first search with source bitsets: sources are numbered densely and dealt into
    blocks of up to ``64 * BLOCK_WORDS``. A row ``(node, block, seen_0, fresh_0, seen_1, ...)`` says which sources of
    ``block`` have reached ``node``, and which of them in the last round, 64 in each number. A round sends the fresh
    bits along the out-edges and merges them where they arrive. Links and rows are kept in buckets by node, so that
    only fresh bits are shuffled, whatever was seen before. Every round is written, which cuts the lineage, and takes the place of the one before.
    ``sources`` (one column ``source``) restricts the searches; by default every node is a
    source and the result is exact.
    Output: ``reachable_pairs, diameter, mean_path_length`` over pairs of different nodes.
    """
    spark = edges.sparkSession
    links = edges.select(F.col(src).alias("node"), F.col(dst).alias("next")).where("node <> next").distinct()
    links = materialize(links, "bfs-links")
    if sources is None:
        sources = links.select(F.col("node").alias("source"))  # a node without links reaches no other
    numbered = materialize(dense_index(sources.select("source").distinct(), "source", "_sidx"), "bfs-sources")
    count = numbered.count()
    words = range(max(1, min(BLOCK_WORDS, -(-count // 64))))
    # Two bits for each source at each node, and the keys: many small buckets would take longer than the search itself.
    buckets = links.count() * (count // 4 + 32) // BUCKET_BYTES
    buckets = min(max(buckets, spark.sparkContext.defaultParallelism), int(spark.conf.get("spark.sql.shuffle.partitions")))
    links = materialize_by(links, ["node"], "bfs-links", buckets)
    zero, bit = F.lit(0).cast("bigint"), F.expr("shiftleft(cast(1 AS BIGINT), cast(_sidx % 64 AS INT))")
    word = F.expr(f"_sidx div 64 % {len(words)}")
    start = numbered.select(
        F.col("source").alias("node"),
        F.expr(f"_sidx div {64 * len(words)}").alias("block"),
        *[F.when(word == w, bit).otherwise(zero).alias(f"bits_{w}") for w in words],
    )
    start = start.select("node", "block", *[F.col(f"bits_{w}").alias(f"{c}_{w}") for w in words for c in ("seen", "fresh")])
    folder = fresh_dir(spark, "bfs")
    state = materialize_by(start, ["node", "block"], parts=buckets, folder=folder)
    any_fresh = reduce(or_, [F.col(f"fresh_{w}") != 0 for w in words])
    level, pairs, dist_sum = 0, 0, 0
    while True:
        sent = state.where(any_fresh).select("node", "block", *[f"fresh_{w}" for w in words])
        sent = sent.repartition(buckets, "node").join(links, "node").groupBy(F.col("next").alias("node"), "block")
        sent = sent.agg(*[F.bit_or(f"fresh_{w}").alias(f"sent_{w}") for w in words]).repartition(buckets, "node", "block")
        merged = state.select("node", "block", *[f"seen_{w}" for w in words]).join(sent, ["node", "block"], "full")
        columns = []
        for w in words:
            seen, got = F.coalesce(f"seen_{w}", zero), F.coalesce(f"sent_{w}", zero)
            columns += [seen.bitwiseOR(got).alias(f"seen_{w}"), got.bitwiseAND(F.bitwise_not(seen)).alias(f"fresh_{w}")]
        last, folder = folder, fresh_dir(spark, "bfs")
        state = materialize_by(merged.select("node", "block", *columns), ["node", "block"], parts=buckets, folder=folder)
        remove_made_here(spark, last)
        cnt = state.agg(F.sum(reduce(add, [F.bit_count(f"fresh_{w}") for w in words]).cast("bigint"))).first()[0] or 0
        if cnt == 0:
            break
        level += 1
        pairs += cnt
        dist_sum += level * cnt
    schema = "reachable_pairs bigint, diameter int, mean_path_length double"
    if pairs == 0:
        return spark.createDataFrame([(0, None, None)], schema)
    return spark.createDataFrame([(pairs, level, dist_sum / pairs)], schema)


def path_estimates(edges: DataFrame, src: str = "src", dst: str = "dst", precision: int = 12) -> DataFrame:
    """Reachable pairs, mean shortest-path length and a diameter bound, with every node as a source.

    Each node keeps a sketch that counts the nodes it reaches, instead of their list. In every round the nodes
    whose sketch has grown send it against the edges, and each node merges what its successors send. After round
    ``k`` a sketch counts all nodes within ``k`` edges, so the growth of the counts gives the number of pairs at each
    distance (Boldi, Rosa and Vigna, 2011). The work of a round is one sketch per edge at most, whatever the number
    of pairs. Counts are exact up to a few hundred nodes; beyond, their standard error is about
    ``1 / sqrt(2 ** precision)``.

    Output: ``reachable_pairs, mean_path_length, diameter_lower_bound``; repeated edges and loops change nothing.
    """
    spark = edges.sparkSession
    links = edges.select(F.col(src).alias("node"), F.col(dst).alias("next")).where("node <> next").distinct()
    links = materialize(links, "path-links")
    own = endpoints(links, "node", "next").distinct().groupBy("node").agg(F.hll_sketch_agg("node", precision).alias("sketch"))
    state = materialize(own.select("node", "sketch", F.lit(1).cast("long").alias("size"), F.lit(True).alias("grown")), "path-sketches")
    pairs, total, level, farthest = 0, 0, 0, None
    while True:
        level += 1
        news = state.where("grown").select(F.col("node").alias("next"), "sketch")
        sent = links.join(news, "next").select("node", "sketch", F.lit(0).cast("long").alias("size"))
        merged = state.select("node", "sketch", "size").unionByName(sent).groupBy("node")
        merged = merged.agg(F.hll_union_agg("sketch").alias("sketch"), F.max("size").alias("before"))
        size = F.greatest(F.hll_sketch_estimate("sketch"), "before")
        grown = merged.select("node", "sketch", size.alias("size"), (size > F.col("before")).alias("grown"), (size - F.col("before")).alias("more"))
        state = materialize(grown, "path-sketches")
        more = state.agg(F.sum("more")).first()[0] or 0
        if not more:
            break
        pairs, total, farthest = pairs + more, total + level * more, level
    row = (float(pairs), total / pairs if pairs else None, farthest)
    return spark.createDataFrame([row], "reachable_pairs double, mean_path_length double, diameter_lower_bound int")


def local_clustering(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Neighbours, triangles and clustering coefficient of every node, with directions ignored.

    Every link points from the end with fewer neighbours to the other, so that even a node with very many has few
    links of its own: at most about the square root of twice the number of links. Each triangle is then found once, at
    the node whose two links begin it.
    Output: ``node, neighbours, triangles, clustering``; the last is null for fewer than two neighbours.
    """
    pairs = edges.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).where("a <> b").distinct()
    pairs = materialize(pairs, "neighbour-pairs")
    degrees = endpoints(pairs, "a", "b").groupBy("node").agg(F.count("*").alias("neighbours"))
    ranked = [degrees.select(F.col("node").alias(c), F.struct("neighbours", "node").alias(f"rank_{c}")) for c in "ab"]
    both = pairs.join(ranked[0], "a").join(ranked[1], "b")
    low, high = F.least("rank_a", "rank_b"), F.greatest("rank_a", "rank_b")
    links = materialize(both.select(low["node"].alias("low"), high["node"].alias("high"), high.alias("rank")), "neighbour-links")
    first = links.select("low", F.col("high").alias("x"), F.col("rank").alias("rank_x"))
    second = links.select("low", F.col("high").alias("y"), F.col("rank").alias("rank_y"))
    open_ = first.join(second, "low").where("rank_x < rank_y").select("low", "x", "y")
    closed = open_.join(links.select(F.col("low").alias("x"), F.col("high").alias("y")), ["x", "y"])
    counts = closed.select(F.explode(F.array("low", "x", "y")).alias("node")).groupBy("node").agg(F.count("*").alias("triangles"))
    nodes = endpoints(edges, src, dst).distinct().join(degrees, "node", "left").join(counts, "node", "left").na.fill(0)
    k = F.col("neighbours")
    return nodes.select("node", "neighbours", "triangles", F.when(k > 1, F.col("triangles") / (k * (k - 1) / 2)).alias("clustering"))
