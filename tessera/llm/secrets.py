"""Secret scans with a ledger of contents that were scanned before.

Every version of every file is addressed by the hash of its content. The ledger remembers which
contents were scanned under which version of the rules, so a scan reads only contents that
are new, each once, however many files and versions hold it. Findings are then joined back to all
of them. All work is done by built-in column functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import path_exists


class Rule(NamedTuple):
    """A finding is a match whose regular-expression group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosted_git", r"gh[opsur]_[A-Za-z0-9]{36,}"),
)

#: Change this with the rules: contents are then scanned again.
RULES_VERSION = "1"

_SPANS = "array<struct<start: long, rank: int, end: long, kind: string>>"


def _findings(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``blob``, ``spans`` for every content with a finding; spans in order of start, then rule.

    The parts between the matches and the matches themselves give the positions: a match
    starts after all parts and matches before it.
    """
    found = [
        F.when(
            F.col("text").rlike(rule.pattern),
            F.struct(
                F.lit(rank).alias("rank"),
                F.arrays_zip(
                    F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
                    F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)), F.length).alias("size"),
                    F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("value"),
                ).alias("parts"),
            ),
        )
        for rank, rule in enumerate(rules)
    ]
    matches = blobs.select("blob", F.explode(F.array_compact(F.array(*found))).alias("m"))
    matches = matches.select("blob", "m.rank", F.posexplode("m.parts").alias("place", "part")).where("part.size is not null")
    before = Window.partitionBy("blob", "rank").orderBy("place")
    end = F.sum(F.col("part.gap").cast("long") + F.col("part.size")).over(before)
    names, least = (F.array(*[F.lit(r[i]) for r in rules]) for i in (0, 3))
    spans = matches.select("blob", "rank", "part", end.alias("end")).where(F.col("part.value") >= least[F.col("rank")])
    span = F.struct((F.col("end") - F.col("part.size")).alias("start"), "rank", "end", names[F.col("rank")].alias("kind"))
    return spans.groupBy("blob").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def scan_secrets(
    versions: DataFrame,
    ledger: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    rules: tuple[Rule, ...] = RULES,
    rules_version: str = RULES_VERSION,
) -> DataFrame:
    """Secrets in every version of every text: ``id``, ``blob`` and ``spans``, one row per input row.

    ``blob`` is the SHA-256 of the text. ``spans`` lists what the rules found, as start and end (exclusive)
    in characters, by start and then in the order of the rules; it is empty if nothing was found. A null
    text counts as empty. Rows without an id take part like all others.

    ``ledger`` is a folder that grows with every scan. It may be shared by scans of other tables; a new
    folder makes this scan read everything.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = versions.select(F.col(id_column).alias("id"), F.sha2(text.cast("binary"), 256).alias("blob"))
    holders = rows.groupBy("blob").agg(F.min("id").alias("id"))
    book = f"{ledger.rstrip('/')}/rules={rules_version}"
    if path_exists(spark, book):
        holders = holders.join(spark.read.parquet(book), "blob", "left_anti")
    # Each new content is read from one row that holds it; content and id together spread evenly.
    # Rows that share both are one: the join has brought them together, so this moves no text again.
    texts = versions.select(F.concat_ws(" ", F.sha2(text.cast("binary"), 256), F.col(id_column).cast("string")).alias("place"), text.alias("text"))
    new = texts.join(holders.select(F.concat_ws(" ", "blob", F.col("id").cast("string")).alias("place"), "blob"), "place")
    new = new.dropDuplicates(["place"])
    found = _findings(new.select("blob", "text"), rules)
    holders.select("blob").join(found, "blob", "left").write.mode("append").parquet(book)
    known = spark.read.parquet(book).where("spans is not null").dropDuplicates(["blob"])
    spans = F.coalesce("spans", F.array().cast(_SPANS)).alias("spans")
    return rows.join(known, "blob", "left").select("id", "blob", spans)
