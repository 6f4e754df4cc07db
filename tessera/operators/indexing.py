"""Dense row numbering without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def running_sums(df: DataFrame, groups: list[str], order: str, sums: dict[str, str]) -> DataFrame:
    """Running sums within groups, in ``order``, for groups of any size.

    ``sums`` maps new columns to the columns they add up, the present row included. Rows are
    range-partitioned by group and order. Each partition adds up its own rows, and what the
    partitions before it hold of the same group is added as a whole. ``order`` must be unique in
    its group.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *groups, order).withColumn("_pid", F.spark_partition_id())
    ranged = materialize(ranged, "ranged")
    own = Window.partitionBy("_pid", *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_pid", *groups).agg(*[F.sum(c).alias(f"_t_{c}") for c in sums.values()])
    before = totals.select("_pid", *groups, *[F.sum(f"_t_{c}").over(earlier).alias(f"_b_{c}") for c in sums.values()])
    local = ranged.withColumns({out: F.sum(c).over(own) for out, c in sums.items()})
    joined = local.join(before, ["_pid", *groups])
    whole = {out: F.col(out) + F.coalesce(F.col(f"_b_{c}"), F.lit(0)) for out, c in sums.items()}
    return joined.withColumns(whole).drop("_pid", *[f"_b_{c}" for c in sums.values()])


def dense_index(df: DataFrame, order: str, out: str = "row_idx") -> DataFrame:
    """Number the rows ``0 .. n-1`` in ``order`` without a single-task window.

    Rows are range-partitioned on ``order``; each partition numbers its rows locally and adds
    the row counts of the partitions before it (one small aggregate of one row per
    partition, so the broadcast offsets are bounded by the partition count). Rows with
    equal ``order`` values get consecutive numbers in any order.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The tie-breaker spreads many rows with one ``order`` value over several range
    # partitions, so a hot value never lands in a single task.
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = tagged.repartitionByRange(parts, order, "_tie").withColumn("_pid", F.spark_partition_id())
    ranged = materialize(ranged, "ranged")
    counts = sorted((r[0], r[1]) for r in ranged.groupBy("_pid").count().collect())
    offsets, acc = [], 0
    for pid, c in counts:
        offsets.append((pid, acc))
        acc += c
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off bigint")
    local = Window.partitionBy("_pid").orderBy(order, "_tie")
    return (
        ranged.join(F.broadcast(off), "_pid")
        .withColumn(out, F.col("_off") + F.row_number().over(local) - 1)
        .drop("_pid", "_off", "_tie")
    )
