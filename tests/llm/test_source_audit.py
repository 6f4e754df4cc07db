"""Distances between sources against exact sums over all terms, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm import source_audit
from tessera.llm.source_audit import source_divergence
from tests.llm.texts import ODD_TEXTS, lower

SCHEMA = "text string, lang string, source string, term string, n long, value double"


def made_up(seed: int, count: int) -> list[tuple]:
    """Sources with words of their own, null and empty keys, and columns with clashing names."""
    rng = random.Random(seed)
    rows = []
    for _ in range(count):
        source = rng.choice(["a", "a", "a", "b", "c", "é", "", None])
        words = [f"{source or 'x'}{chr(97 + int(6 * rng.random()))}" if rng.random() < 0.2 else "vw"[rng.random() < 0.3] * rng.randint(1, 9) for _ in range(rng.randint(0, 40))]
        text = "".join(w.title() + rng.choice([" ", "1", "-", "\n"]) for w in words)
        rows.append((text, rng.choice(["en", "en", "fr", None]), source, "x", 1, 0.5))
    rows += [(text, "odd", "s", None, None, None) for text in ODD_TEXTS]
    return rows + [("rare words", "none kept", s, None, None, None) for s in "pqr"] + [rows[0]] * 12


def divergence_by_hand(rows: list[tuple], min_docs: int, top: int) -> list[tuple]:
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        groups[lang, source].update(terms)
        docs[lang].update(set(terms))
    kept = {lang: [t for t, d in docs[lang].items() if d >= min_docs] for lang, _ in groups}
    out = []

    def shares(lang: str, counts: Counter) -> dict[str, int]:
        total = sum(counts[t] for t in kept[lang]) + 2 * len(kept[lang])
        return {t: 1 + 10**9 * (counts[t] + 2) // total for t in kept[lang]}

    def distance(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    for lang, source in groups:
        p = shares(lang, groups[lang, source])
        q = shares(lang, sum((c for (other, _), c in groups.items() if other == lang), Counter()))
        pairs = []
        for other_lang, other in groups:
            if other_lang == lang and other != source:
                r = shares(lang, groups[lang, other])
                pairs.append((-sum(distance(p[t], r[t]) for t in p), other.encode()))
        terms = [(-distance(p[t], q[t]), t.encode()) for t in p if groups[lang, source][t] and p[t] > q[t]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


@pytest.mark.parametrize("pass_sources", [1500, 4])
def test_equals_brute_force(spark, monkeypatch, pass_sources):
    rows = made_up(3, 250)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = source_divergence(docs, min_docs=4, top_terms=3, pass_sources=pass_sources).collect()
    assert sorted(map(tuple, found)) == divergence_by_hand(rows, 4, 3)


def test_languages_without_kept_terms_lie_between_others(spark):
    """Made-up texts: the sources of the middle language fill a block of their own."""
    rows = [(text, lang, s, None, None, None) for lang, text in (("a", "x y y"), ("b", ""), ("c", "z w w")) for s in "pq" for _ in range(3)]
    rows += [("x", "a", "p", None, None, None), ("z", "c", "q", None, None, None)]
    found = source_divergence(spark.createDataFrame(rows, SCHEMA), min_docs=2, pass_sources=4).collect()
    assert sorted(map(tuple, found)) == divergence_by_hand(rows, 2, 10)


def test_runs_of_a_full_memory_are_merged(spark, monkeypatch):
    runs = []
    monkeypatch.setattr(source_audit, "BLOCK_POSTINGS", 10)
    monkeypatch.setattr(source_audit, "_SLICE", 5)
    rows = made_up(5, 60)
    import pyarrow as pa

    columns = [[lang or "" for _, lang, *_ in rows], [s or "" for _, _, s, *_ in rows], [(t or "").encode() for t, *_ in rows]]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "source", "text"])
    runs = list(source_audit._build_runs(iter([batch])))
    assert len(runs) > 5
    merged = pa.Table.from_batches(runs).sort_by([("lang", "ascending"), ("term", "ascending")])
    terms = [b for part in source_audit._merge_runs(2)(iter(merged.to_batches(7))) for b in part.to_pylist()]
    wanted = defaultdict(Counter)
    docs = Counter()
    for text, lang, source, *_ in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))
        docs.update((lang or "", t) for t in set(found))
        for t in found:
            wanted[lang or "", t][source or ""] += 1
    assert {(t["lang"], t["term"]): dict(zip(t["sources"], t["counts"])) for t in terms} == {k: dict(v) for k, v in wanted.items() if docs[k] >= 2}


def test_terms_that_go_on_in_the_next_batch_are_added_up():
    import pyarrow as pa

    names = sorted(f"term{i}" for i in range(3000))
    rows = [{"lang": "en", "term": t, "source": s, "n": 2, "docs": 1} for t in names for s in ("a", "b", "a")]
    batches = pa.Table.from_pylist(rows).to_batches(1000)
    found = [t for part in source_audit._merge_runs(3)(iter(batches)) for t in part.to_pylist()]
    assert sorted(t["term"] for t in found) == names
    assert all(dict(zip(t["sources"], t["counts"])) == {"a": 4, "b": 2} for t in found)


def test_shares_are_exact():
    import numpy as np

    for count, total in ((2, 7), (10**15, 3 * 10**15), (9 * 10**15 - 1, 9 * 10**15), (5, 5)):
        assert source_audit._shares(np.array([count]), np.array([total]))[0] == 1 + 10**9 * count // total


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
