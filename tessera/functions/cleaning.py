"""Cleaning expressions: defaults, flags and fingerprint keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_null(col: Column, default) -> Column:
    """Replace null only; empty strings and other values stay as they are."""
    return F.coalesce(col, F.lit(default))


def threshold_flag(col: Column, limit: float) -> Column:
    """1 when strictly above ``limit``, else 0 (null gives 0)."""
    return F.when(col > F.lit(limit), F.lit(1)).otherwise(F.lit(0)).cast("int")


def keyword_flag(col: Column, words: Sequence[str]) -> Column:
    """1 when any keyword occurs as a case-sensitive substring, else 0 (null gives 0)."""
    hit = None
    for w in words:
        c = col.contains(F.lit(w))
        hit = c if hit is None else hit | c
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def fingerprint(col: Column) -> Column:
    """Key shared by spelling variants: trim, lower-case, delete every character that is not
    a letter, digit or white space, split at white space, keep distinct tokens, sort them in
    binary order and join with one space."""
    cleaned = F.regexp_replace(F.lower(F.trim(col)), r"[^\p{L}\p{Nd}\s]", "")
    toks = F.filter(F.split(cleaned, r"\s+"), lambda t: t != "")
    return F.array_join(F.array_sort(F.array_distinct(toks)), " ")
