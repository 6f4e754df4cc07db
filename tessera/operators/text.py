"""Term and proximity search over a text column, evaluated during the scan.

There is no index: each document is tokenized where it is read, and the predicates run
inside whole-stage generated code, so the work is one pass with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import contains_token, fold_ascii, fold_term, near, tokens


def text_match_count(docs: DataFrame, col: str, term: str, out: str = "count_overview") -> DataFrame:
    """Number of rows whose text holds ``term`` as a whole token (repeated rows count)."""
    return docs.agg(F.count_if(contains_token(F.col(col), term)).alias(out))


def text_near(docs: DataFrame, col: str, a: str, b: str, gap: int = 5, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Rows where tokens ``a`` and ``b`` occur with at most ``gap`` tokens between them.

    A cheap substring test on the folded text skips documents that cannot match before
    any token array is built.
    """
    folded = fold_ascii(F.col(col))
    candidates = docs.filter(folded.contains(fold_term(a)) & folded.contains(fold_term(b)))
    with_tokens = candidates.select(*keep, tokens(F.col(col)).alias("_tok"))
    return with_tokens.filter(near(F.col("_tok"), a, b, gap)).select(*keep)
