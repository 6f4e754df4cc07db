"""Tokenizing under the simple full-text rules.

A token is a maximal run of ASCII letters, ASCII digits and non-ASCII characters; every
other character (blank, punctuation, '_' and '-') separates tokens. Only A-Z are folded
to a-z; non-ASCII letters keep their case, and nothing is stemmed.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that belong to tokens once A-Z have been folded (a Java regex class).
TOKEN_CLASS = r"[a-z0-9\x{80}-\x{10FFFF}]"
TOKEN_PATTERN = TOKEN_CLASS + "+"
NON_TOKEN_CLASS = r"[^a-z0-9\x{80}-\x{10FFFF}]"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(col: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(col, _UPPER, _LOWER)


def fold_term(term: str) -> str:
    """The folded form of a search term, as Python text."""
    return term.translate(str.maketrans(_UPPER, _LOWER))


def tokens(col: Column) -> Column:
    """The folded tokens of a text column, in order, as ``array<string>``."""
    return F.regexp_extract_all(fold_ascii(col), F.lit(TOKEN_PATTERN), 0)


def contains_token(col: Column, term: str) -> Column:
    """True when the folded text holds ``term`` as a whole token (null text gives false).

    Evaluated as one regular-expression search, without building the token array. A term that is
    no single token, such as two words, equals none.
    """
    if not term or any(c.isascii() and not c.isalnum() for c in term):
        return F.lit(False)
    pattern = f"(?:^|{NON_TOKEN_CLASS}){_java_quote(fold_term(term))}(?:\\z|{NON_TOKEN_CLASS})"
    return F.coalesce(fold_ascii(col).rlike(pattern), F.lit(False))


def _java_quote(s: str) -> str:
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def near(tok: Column, a: str, b: str, gap: int) -> Column:
    """True when some token ``a`` and some token ``b`` are 1 to ``gap + 1`` positions apart.

    One pass over the tokens carries the last position of each term, so the work grows with the
    length of the text and not with the number of hits.
    """
    fa, fb = fold_term(a), fold_term(b)
    reach = gap + 1
    never = F.lit(-reach - 1)
    start = F.struct(F.lit(0).alias("at"), never.alias("a"), never.alias("b"), F.lit(False).alias("hit"))

    def step(last: Column, token: Column) -> Column:
        at, is_a, is_b = last["at"], token == F.lit(fa), token == F.lit(fb)
        hit = last["hit"] | (is_a & (at - last["b"] <= reach)) | (is_b & (at - last["a"] <= reach))
        return F.struct(
            (at + 1).alias("at"), F.when(is_a, at).otherwise(last["a"]).alias("a"),
            F.when(is_b, at).otherwise(last["b"]).alias("b"), hit.alias("hit"),
        )

    return F.aggregate(tok, start, step, lambda last: last["hit"])
