"""How far the sources of a collection differ in their words, and which words set each source apart.

Term frequencies are built as a search index is: a task gathers the postings of its texts in memory, and
once the memory is full they leave as one run in order of terms. Each hash shard of the terms then gets
its runs merged in order (Spark's sorter does that, on disk where needed), and adds up neighbours in one
pass. The differences of all pairs of sources start from the value for two sources that hold no term at
all, and every posting is streamed past them once to correct it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.indexing import dense_index
from tessera.session import materialize

#: Postings that a task holds before it passes them on as a run.
BLOCK_POSTINGS = 400_000

#: Sources compared in one pass; a task holds a table of all their pairs.
PASS_SOURCES = 1500

#: Bytes of a text that are cut into terms at once.
_SLICE = 1 << 22

#: Letters, with A-Z in lower case, and all bytes of other scripts; anything else separates terms.
_TERMS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))

_RUN = "lang string, term string, source string, n long, docs long"


def _term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, slice by slice."""
    text, at = text.translate(_TERMS), 0
    while at < len(text):
        end = text.find(b" ", at + _SLICE)
        end = end if end >= 0 else len(text)
        yield text[at:end].split()
        at = end


def _sorted_run(block: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    parts = []
    for (lang, source), (counts, docs) in block.items():
        terms = list(counts)
        parts.append(pa.table({
            "lang": pa.repeat(lang, len(terms)), "term": pa.array(terms, pa.binary()).cast(pa.string()),
            "source": pa.repeat(source, len(terms)), "n": pa.array(counts.values(), pa.int64()),
            "docs": pa.array([docs[t] for t in terms], pa.int64()),
        }))
    if parts:
        run = pa.concat_tables(parts)
        yield from run.sort_by([("lang", "ascending"), ("term", "ascending")]).combine_chunks().to_batches(100_000)


def _build_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings of (lang, source, text), in runs that fit in memory."""
    block: dict = defaultdict(lambda: (Counter(), Counter()))
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            counts, docs = block[lang, source]
            before, seen = len(counts), set()
            for terms in _term_lists(text):
                counts.update(terms)
                seen.update(terms)
            docs.update(seen)
            held += len(counts) - before
            if held >= BLOCK_POSTINGS:
                yield from _sorted_run(block)
                block.clear()
                held = 0
    yield from _sorted_run(block)


def _merge_runs(min_docs: int):
    """Adds up neighbours in order of terms, and keeps the terms of enough documents."""

    def frequencies(rows: pa.Table) -> pa.RecordBatch:
        """One row per term, with its sources and their counts."""
        keys = rows.group_by(["lang", "term"], use_threads=False)
        terms = keys.aggregate([("docs", "sum"), ("source", "list"), ("n", "list")])
        terms = terms.filter(pc.greater_equal(terms["docs_sum"], min_docs)).combine_chunks()
        columns = {"lang": terms["lang"], "term": terms["term"], "sources": terms["source_list"], "counts": terms["n_list"]}
        return pa.table(columns).combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            final = rows.slice(len(rows) - 1).to_pylist()[0]
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            # The sums do not keep the order of the rows.
            sums = rows.group_by(["lang", "term", "source"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
            rows = sums.rename_columns({"n_sum": "n", "docs_sum": "docs"}).select(["lang", "term", "source", "n", "docs"])
            # The last term may go on in the next batch.
            last = pc.and_(pc.equal(rows["lang"], final["lang"]), pc.equal(rows["term"], final["term"]))
            rest = rows.filter(last)
            yield from frequencies(rows.filter(pc.invert(last))).to_batches()
        if rest is not None:
            yield from frequencies(rest).to_batches()

    return run


def term_frequencies(texts: DataFrame, min_docs: int = 10) -> DataFrame:
    """Occurrences by source of every term in ``min_docs`` documents of its language or more.

    ``texts`` has the columns ``lang``, ``source`` and ``text`` without nulls. Returns ``lang``, ``term``
    and the arrays ``sources`` and ``counts``.
    """
    runs = texts.select("lang", "source", F.col("text").cast("binary")).mapInArrow(_build_runs, _RUN)
    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term")
    return shards.mapInArrow(_merge_runs(min_docs), "lang string, term string, sources array<string>, counts array<long>")


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 counts / totals)``, exactly, for counts up to the totals and these up to 9 * 10^15."""
    whole, rest = np.divmod(counts, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + digits
    return whole + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _corrections(frequencies: DataFrame, roster: list[tuple]) -> DataFrame:
    """What the postings add to the distances of the sources in ``roster``: ``a``, ``b``, ``value``.

    ``roster`` has rows of number, language, source and total. A pair may have several rows in both orders.
    """
    groups: dict[str, list[tuple]] = defaultdict(list)
    for number, lang, source, total in roster:
        groups[lang].append((source, number, total))
    known = frequencies.sparkSession.sparkContext.broadcast(dict(groups))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = {lang: {g[0]: i for i, g in enumerate(members)} for lang, members in known.value.items()}
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                if lang not in places:
                    continue
                mine = batch.filter(pc.equal(batch.column("lang"), lang))
                totals = np.array([g[2] for g in known.value[lang]], np.int64)
                absent = _shares(np.full(len(totals), 2), totals)
                empty = _distance(absent[:, None], absent)
                table = sums.setdefault(lang, np.zeros(empty.shape, np.int64))
                lists, counts = mine.column("sources"), mine.column("counts").flatten().to_numpy()
                term = np.repeat(np.arange(len(mine)), pc.list_value_length(lists).to_numpy())
                found = pc.index_in(lists.flatten(), pa.array(list(places[lang]))).fill_null(-1).to_numpy()
                step = max(1, 500_000 // len(totals))
                for first in range(0, len(mine), step):
                    part = (term >= first) & (term < first + step) & (found >= 0)
                    held = np.zeros((min(step, len(mine) - first), len(totals)), np.int64)
                    held[term[part] - first, found[part]] = counts[part]
                    shares = _shares(held + 2, totals)
                    for i in range(len(totals)):
                        has = held[:, i] > 0
                        change = _distance(shares[has, i, None], shares[has]) - empty[i]
                        change[:, :i][held[has, :i] > 0] = 0  # terms of both count in the turn of the first
                        table[i] += change.sum(axis=0)
        for lang, table in sums.items():
            numbers = np.array([g[1] for g in known.value[lang]], np.int64)
            a, b = np.nonzero(table)
            columns = [pa.array(numbers[a]), pa.array(numbers[b]), pa.array(table[a, b])]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "value"])

    return frequencies.mapInArrow(run, "a long, b long, value long")


def _all_corrections(frequencies: DataFrame, groups: DataFrame, pass_sources: int) -> DataFrame:
    """Corrections of every pair of sources, a bounded number of sources at a time."""
    half = max(1, pass_sources // 2)
    blocks = groups.groupBy(F.floor(F.col("number") / half).alias("block")).agg(F.min("lang"), F.max("lang")).orderBy("block").collect()
    whole = len(blocks) <= 2  # all pairs in one pass
    found = []
    for i, (a, _, last) in enumerate(blocks):
        for b, first, _ in blocks[i : i + 1] if whole else blocks[i:]:
            if whole and i or first > last:  # numbers go by language: no pair lies in both blocks
                continue
            inside = F.floor(F.col("number") / half).isin([block for block, *_ in blocks]) if whole else F.floor(F.col("number") / half).isin(a, b)
            roster = groups.where(inside).select("number", "lang", "source", "total").collect()
            part = _corrections(frequencies, [tuple(r) for r in roster])
            if not whole and a != b:
                part = part.where(F.floor(F.col("a") / half) != F.floor(F.col("b") / half))
            found.append(materialize(part.groupBy("a", "b").agg(F.sum("value").alias("value")), "source-pairs"))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def source_divergence(
    docs: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text",
    min_docs: int = 10, top_terms: int = 10, pass_sources: int = PASS_SOURCES,
) -> DataFrame:
    """Distances between the sources of each language, and the terms that are typical of each source.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower case. A language keeps the V
    terms that stand in ``min_docs`` of its documents or more. A term with ``c`` of a source's ``N``
    occurrences has the share ``p = 1 + floor(10^9 (c + 2) / (N + 2 V))``, and two shares differ by
    ``floor((p - q)^2 / (p + q))``. All arithmetic is exact.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Rows of part ``pair`` name every
    other source of the language with the sum over all kept terms (0 without any). Rows of part ``term`` name the
    ``top_terms`` terms of the source that exceed their share in the whole language most. Ties go to the
    smaller item in byte order.

    Null texts, languages and sources count as empty strings. Repeated rows are documents of their own.
    An empty table gives no rows; other columns play no part.
    """
    blank = {"lang": lang_column, "source": source_column, "text": text_column}
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in blank.items()])
    frequencies = materialize(term_frequencies(texts, min_docs), "term-frequencies")
    postings = frequencies.select("lang", "term", F.inline(F.arrays_zip("sources", "counts"))).withColumnsRenamed({"sources": "source", "counts": "n"})

    terms = frequencies.groupBy("lang").agg(F.count("*").alias("terms"))
    held = postings.groupBy("lang", "source").agg(F.sum("n").alias("held"))
    groups = texts.select("lang", "source").distinct().join(terms, "lang", "left").join(held, ["lang", "source"], "left")
    groups = groups.na.fill(0, ["terms", "held"]).withColumn("total", F.col("held") + 2 * F.col("terms"))
    groups = materialize(dense_index(groups.withColumn("_order", F.struct("lang", "source")), "_order", "number").drop("_order"), "sources")
    if groups.isEmpty():
        return docs.sparkSession.createDataFrame([], "lang string, source string, part string, item string, value long, rank int")

    def share(count: F.Column | str, total: str) -> F.Column:
        count = F.col(count) if isinstance(count, str) else count
        billion = F.lit(1_000_000_000).cast("decimal(10,0)")
        return F.call_function("div", (count + 2).cast("decimal(20,0)") * billion, F.col(total).cast("decimal(20,0)")) + 1

    def distance(p: str, q: str) -> F.Column:
        return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")

    corrections = _all_corrections(frequencies, groups.where("terms > 0"), pass_sources) if not frequencies.isEmpty() else None
    one = groups.select("lang", "source", "terms", F.col("number").alias("a"), F.when(F.col("terms") > 0, share(F.lit(0), "total")).alias("p"))
    other = one.select("lang", F.col("source").alias("item"), F.col("a").alias("b"), F.col("p").alias("q"))
    pairs = one.join(other, "lang").where("a <> b").withColumn("value", F.coalesce(F.col("terms") * distance("p", "q"), F.lit(0)))
    if corrections is not None:
        both = corrections.unionByName(corrections.select(F.col("b").alias("a"), F.col("a").alias("b"), "value"))
        both = both.groupBy("a", "b").agg(F.sum("value").alias("more"))
        pairs = pairs.join(both, ["a", "b"], "left").withColumn("value", F.col("value") + F.coalesce("more", F.lit(0)))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    everywhere = groups.groupBy("lang").agg((F.sum("held") + 2 * F.first("terms")).alias("lang_total"))
    summed = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    typical = frequencies.select("lang", "term", summed.alias("all"), F.inline(F.arrays_zip("sources", "counts")))
    typical = typical.withColumnsRenamed({"sources": "source", "counts": "n"}).join(groups.select("lang", "source", "total"), ["lang", "source"])
    typical = typical.join(everywhere, "lang").withColumn("p", share("n", "total")).withColumn("q", share("all", "lang_total")).where("p > q")
    typical = typical.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value"))

    ranking = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    typical = typical.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(ranking)).unionByName(typical)
