"""Repeatable pseudo-random numbers derived from row ids.

A draw is the first eight hex digits of ``md5("{seed}:{id}")`` read as an unsigned number
and divided by 2^32. It depends only on the seed and the id, never on partitioning or row
order, and any SQL engine with ``md5`` can recompute it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_uniform(seed: int, id_col: Column) -> Column:
    """A number in [0, 1) determined by ``seed`` and the id."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def hash_fold(seed: int, id_col: Column, folds: int) -> Column:
    """Fold number ``1 .. folds`` from :func:`hash_uniform`."""
    return (F.floor(hash_uniform(seed, id_col) * folds) + 1).cast("int")
