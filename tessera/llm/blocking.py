"""Meeting places for rows that share a key, however many share it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

#: Rows of one key that stay together.
CHUNK = 4096

#: Rows that one comparing task holds, about. Groups of one key are never cut for it.
TASK_ROWS = 50_000


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the clusters of items ``a`` and ``b``, pair by pair.

    ``root`` names each item's cluster by its first item, before and after.
    """
    a, b = root[a], root[b]
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((up := root[root]) != root).any():
            root = up
        a, b = root[a], root[b]
    return root


def meeting_groups(rows: DataFrame, key: str, member: str, chunk: int = CHUNK, *, task_rows: int = TASK_ROWS) -> DataFrame:
    """Deal rows into groups so that every two rows with one ``key`` meet in some group.

    Adds the columns ``meeting`` (the group) and ``task`` (groups that one task should take
    together). Rows whose key occurs once meet nobody and are left out. A key with many rows is
    dealt into chunks by the column ``member``, and any two chunks form a group, so that no
    group exceeds about two chunks; its rows are repeated once for each chunk.
    """
    crowded = rows.groupBy(key).count().where(F.col("count") > 1)
    crowded = crowded.select(key, F.ceil(F.col("count") / chunk).cast("int").alias("_chunks"))
    mine = F.pmod(F.xxhash64(member), F.col("_chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    dealt = rows.join(crowded, key).withColumn("_mine", mine).withColumn("_other", other)
    meeting = F.xxhash64(key, F.least("_mine", "_other"), F.greatest("_mine", "_other"))
    dealt = materialize(dealt.withColumn("meeting", meeting).drop("_chunks", "_mine", "_other"), "meetings")
    tasks = max(1, dealt.count() // task_rows)
    return dealt.withColumn("task", F.pmod("meeting", F.lit(tasks)))
