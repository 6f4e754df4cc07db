"""Scales and bins for chart coordinates and map classes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def linear_scale(x: Column, lo: float, hi: float, out_lo: float = 0.0, out_hi: float = 1.0) -> Column:
    """Map ``[lo, hi]`` linearly onto ``[out_lo, out_hi]``; a flat domain maps to ``out_lo``."""
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(float(out_lo)))
    return F.lit(float(out_lo)) + F.lit(float(out_hi - out_lo)) * (x.cast("double") - F.lit(float(lo))) / F.lit(
        float(hi - lo)
    )


def sqrt_scale(x: Column, lo: float, hi: float, out_lo: float = 0.0, out_hi: float = 1.0) -> Column:
    """Square-root scale from ``[lo, hi]`` onto ``[out_lo, out_hi]``."""
    a, b = math.sqrt(lo), math.sqrt(hi)
    if a == b:
        return F.when(x.isNotNull(), F.lit(float(out_lo)))
    return F.lit(float(out_lo)) + F.lit(float(out_hi - out_lo)) * (F.sqrt(x) - F.lit(a)) / F.lit(b - a)


def clamped_log_scale(x: Column, lo: float, hi: float, out_lo: float = 0.0, out_hi: float = 1.0) -> Column:
    """Natural-log scale of the domain ``[lo, hi]``; values are clamped into the domain
    before the log and the result into the output range."""
    la, lb = math.log(lo), math.log(hi)
    if la == lb:
        return F.when(x.isNotNull(), F.lit(float(out_lo)))
    y = F.lit(float(out_lo)) + F.lit(float(out_hi - out_lo)) * (
        F.log(F.least(F.greatest(x.cast("double"), F.lit(float(lo))), F.lit(float(hi)))) - F.lit(la)
    ) / F.lit(lb - la)
    low, high = min(out_lo, out_hi), max(out_lo, out_hi)
    return F.when(x.isNotNull(), F.least(F.greatest(y, F.lit(float(low))), F.lit(float(high))))


def threshold_bins(x: Column, cuts: Sequence[float]) -> Column:
    """Number of cut points at or below the value; null stays null."""
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    return F.when(x.isNotNull(), F.size(F.filter(arr, lambda c: c <= x.cast("double")))).cast("int")
