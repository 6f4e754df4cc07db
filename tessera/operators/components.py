"""Connected components of graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


#: Links of one node that a task gets in a join.
BLOCK_LINKS = 500_000


def with_totals(links: DataFrame, totals: DataFrame, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Links ``u, v`` with the ``m`` that ``totals`` has for their ``u``; its column ``n`` is the number of these links.

    The smallest id of a component soon has links to all others. A node with more than ``block_links`` links has them
    dealt into blocks, each with a copy of its row, so that no task gets them all.
    """
    totals = materialize(totals, "totals")
    large = materialize(totals.where(F.col("n") > block_links).select("u", F.ceil(F.col("n") / block_links).cast("int").alias("blocks")), "hubs")
    if large.isEmpty():
        return links.join(totals.select("u", "m"), "u")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = links.join(F.broadcast(large), "u", "left").select("u", "v", F.pmod(F.hash("v"), blocks).alias("block"))
    copies = totals.join(F.broadcast(large), "u", "left").select("u", "m", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    return dealt.join(copies, ["u", "block"])


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst", block_links: int = BLOCK_LINKS) -> DataFrame:
    """The smallest id in the component of every id: ``node``, ``component``.

    Alternates two steps that keep components as they are ("large star" and "small star"):
    every node links its larger neighbours, then its smaller ones, to the smallest neighbour.
    Components become stars after a number of rounds that grows with the logarithm of their
    size. Direction and repeats do not matter; an id that is only linked to itself forms a
    component. Edges with a null end are ignored. Each round is written to the checkpoint
    folder.
    """
    pairs = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    pairs = materialize(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    alone = pairs.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    links, before = pairs.where("u > v"), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"), F.count("*").alias("n"))
        large = with_totals(both.where("v > u"), least, block_links).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = materialize(large.distinct(), "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        small = with_totals(large, least, block_links).where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "small-star")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    found = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return found.unionByName(roots).unionByName(alone.join(found.unionByName(roots), "node", "left_anti"))
