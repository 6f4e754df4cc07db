"""Chart-data operators: unpivoting, equal-width bins and running growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_matrix(
    df: DataFrame, ids: Sequence[str], value_cols: Sequence[str], where: Column | None = None,
    name: str = "district", value: str = "value",
) -> DataFrame:
    """Turn wide value columns into ``(*ids, name, value)`` cells, in column order.

    A filter given as ``where`` runs before the reshaping and reaches the scan. Null cells
    stay null.
    """
    src = df if where is None else df.filter(where)
    cells = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in value_cols])
    return src.select(*ids, F.inline(cells))


def equal_width_bins(
    df: DataFrame, col: str, by: Sequence[str], n: int = 9, out: str = "bin"
) -> DataFrame:
    """Bin number ``0 .. n-1`` of ``col`` over equal-width bins of its group's range, with the
    bin's edges as ``{out}_low`` and ``{out}_high``.

    The group extents come from one partially aggregated ``groupBy`` joined back on the
    group key (never a window over a whole group). For integer values the bin is computed
    exactly as ``floor(n * (v - lo) / (hi - lo))`` in integer arithmetic, so a value on an
    inner edge lands in the upper bin; the maximum goes to the last bin and a flat group to
    bin 0. Null values get null bins.
    """
    ext = df.groupBy(*by).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    j = df.join(ext, list(by), "left")
    v, lo, hi = F.col(col), F.col("_lo"), F.col("_hi")
    integral = dict(df.dtypes)[col] in ("bigint", "int", "smallint", "tinyint")
    if integral:
        # Without its remainder the dividend is a multiple of the range, so no rounding can occur.
        part, whole = F.lit(n) * (v - lo).cast("decimal(38,0)"), (hi - lo).cast("decimal(38,0)")
        raw = (part - part % whole) / whole
    else:
        raw = F.floor(F.lit(float(n)) * (v - lo) / (hi - lo))
    b = F.when(v.isNull(), F.lit(None)).when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(n - 1))).cast("int")
    width = (hi - lo).cast("double") / F.lit(float(n))
    j = j.withColumn(out, b)
    return j.select(
        *df.columns,
        F.col(out),
        (lo.cast("double") + F.col(out) * width).alias(f"{out}_low"),
        (lo.cast("double") + (F.col(out) + 1) * width).alias(f"{out}_high"),
    )


def growth_series(
    df: DataFrame, key: str, base: str, deltas: Sequence[tuple[int, str]], keep_total: bool = True
) -> DataFrame:
    """Yearly growth over the running level, per key.

    ``deltas`` lists ``(period, column)`` in period order. For period ``t``:
    ``level = base + sum of earlier non-null deltas``, ``growth_pct = 100 * delta / level``
    (null when the delta is null or the level is 0) and ``total = base + sum of all non-null
    deltas``. The running sums are array folds inside each row, so no window or shuffle is
    needed. Output ``key, year, delta, growth_pct, total``.
    """
    arr = F.array(*[F.col(c).cast("bigint") for _, c in deltas])
    years = F.array(*[F.lit(p) for p, _ in deltas])
    zero = F.lit(0).cast("bigint")
    with_arr = df.select(key, F.col(base).cast("bigint").alias("_base"), arr.alias("_d"), years.alias("_y"))
    total = F.col("_base") + F.aggregate("_d", zero, lambda acc, x: acc + F.coalesce(x, zero))
    exploded = with_arr.select(key, "_base", "_d", total.alias("total"), F.posexplode("_y").alias("_i", "year"))
    delta = F.get(F.col("_d"), F.col("_i"))
    earlier = F.aggregate(F.slice("_d", F.lit(1), F.col("_i")), zero, lambda acc, x: acc + F.coalesce(x, zero))
    level = F.col("_base") + earlier
    pct = F.when(delta.isNull() | (level == 0), F.lit(None)).otherwise(
        F.lit(100.0) * delta.cast("double") / level.cast("double")
    )
    return exploded.select(key, F.col("year").cast("int").alias("year"), delta.alias("delta"), pct.alias("growth_pct"), "total")
