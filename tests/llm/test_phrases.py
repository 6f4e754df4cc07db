"""Phrase mining against a brute-force count on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tessera.llm.phrases import _Found, count_phrases, mine_phrases
from tests.llm.texts import ODD_TEXTS, lower

SCHEMA = "doc_id long, text string, lang string, phrase string, n long, slot int"


def made_up(seed: int, count: int) -> list[tuple]:
    """Rows with few different words, set phrases among them, signs, and columns with clashing names."""
    rng = random.Random(seed)
    fixed = ["New York City", "a a a", "in spite of all that", "été chaud", "x\ty"]
    rows = []
    for i in range(count):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else f"w{int(30 * rng.random() ** 3)}" for _ in range(rng.randint(0, 80))]
        text = "".join(p + rng.choice([" "] * 8 + ["  ", ". ", ",", "\n", "; "]) for p in parts)
        rows.append((i, text, rng.choice(["en", "en", "fr", None, ""]), "other", 5, 7))
    rows += [(None, text, "en", None, None, None) for text in ODD_TEXTS]
    return rows + [rows[0]] * 40 + [rows[1]] * 3


def phrases_by_hand(rows: list[tuple], min_count: int, max_words: int, top: int) -> list[tuple]:
    counts, totals = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    out = []
    for lang, seen in counts.items():
        frequent = {p: a for p, a in seen.items() if a >= min_count and len(p) > 1}
        held = set()
        for longer, a in frequent.items():
            for size in range(2, len(longer)):
                held |= {p for i in range(len(longer) - size + 1) if frequent[p := longer[i : i + size]] <= a}
        found = []
        for p, a in frequent.items():
            if p not in held:
                n = totals[lang]
                score, k = min((1000 * a * n // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]], n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def test_equals_brute_force(spark):
    rows = made_up(1, 300)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for min_count, max_words, top, shards in ((20, 5, 2000, 4), (7, 4, 15, 3), (3, 5, 2000, 1)):
        found = mine_phrases(docs, min_count=min_count, max_words=max_words, top=top, shards=shards).collect()
        assert sorted(map(tuple, found)) == phrases_by_hand(rows, min_count, max_words, top)
        assert len(found) > 20


def test_longer_phrases_start_late_and_are_complete(spark):
    """Phrases whose words become frequent only in the last shard still get all their occurrences."""
    text = "one two three four five. " * 5
    docs = spark.createDataFrame([(text, "en")] * 4, "text string, lang string").coalesce(1)
    counts = {r.phrase: r.a for r in count_phrases(docs, min_count=20, shards=4).collect()}
    assert counts["one two three four five"] == 20 and counts[""] == 100


def test_empty_table(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counts_leave_a_task_in_bundles():
    """However many phrases a task has counted, it sends one row for each part."""
    found, names = _Found(), [f"phrase {i}" for i in range(5000)]
    for _ in range(2):
        found.add(np.arange(5000, dtype=np.uint64), np.full(5000, 3), np.full(5000, 2, np.int32), np.zeros(5000, np.int32), pa.array(names))
    (sent,) = found.drain(["en"], 4)
    assert sent["part"].to_pylist() == [0, 1, 2, 3]
    for part, data in zip(range(4), sent["data"]):
        rows = pa.ipc.open_stream(data.as_buffer()).read_all().to_pylist()
        assert sorted(r["phrase"] for r in rows) == sorted(names[part::4])
        assert {(r["lang"], r["words"], r["n"]) for r in rows} == {("en", 2, 6)}
