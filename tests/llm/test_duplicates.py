"""Near-duplicate documents and lines against comparisons of all pairs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import xxhash

from tessera.llm import blocking
from tessera.llm.line_dedup import drop_repeated_lines, repeated_lines
from tessera.llm.simhash import close_links, keep_first_of_each, near_duplicates
from tests.llm.texts import ODD_TEXTS, SCHEMA, documents, lower, prose, words


def clusters(count: int, links: list[tuple[int, int]]) -> list[int]:
    """The smallest member of each item's cluster."""
    root = list(range(count))

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(i) for i in range(count)]


@pytest.mark.parametrize("radius", [0, 1, 3, 5])
@pytest.mark.parametrize("groups", [1, 60])
def test_bit_slices_link_what_all_pairs_link(radius, groups):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 2**63, 40, dtype=np.uint64)[rng.integers(0, 40, 900)]
    for _ in range(4):
        prints ^= np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64)
    group = rng.integers(0, groups, 900)
    expected = []
    for i in range(900):
        near = (np.bitwise_count(prints[i + 1 :] ^ prints[i]) <= radius) & (group[i + 1 :] == group[i])
        expected += [(i, i + 1 + int(j)) for j in np.flatnonzero(near)]
    rows, firsts = close_links(group, prints, radius)
    assert clusters(900, list(zip(rows.tolist(), firsts.tolist()))) == clusters(900, expected)


def fingerprint(text: str | None) -> int:
    found = words(lower(text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(len(found) - 2)] or [" ".join(found)] * bool(found)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_copies() -> list[str]:
    """One text, and copies with one changed word each."""
    base = prose(1, 400).split(" ")
    return [" ".join([*base[: 10 * i], f"changed{i}", *base[10 * i + 1 :]]) for i in range(30)]


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(blocking.meeting_groups, "__defaults__", (4,))  # deals even small groups into chunks
    texts = [*ODD_TEXTS, *near_copies(), *(prose(i, 300) for i in range(20)), *(prose(i, 300) for i in range(10))]
    prints = [fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    found = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == clusters(len(texts), links)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, [prose(1, 200), prose(2, 200), prose(1, 200), "", None])
    docs = docs.union(docs.where("doc_id = 1")).union(spark.createDataFrame([(None, prose(1, 200), 0.0, "")] * 2, SCHEMA))
    kept = keep_first_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 0), (False, 1), (False, 3), (True, 0), (True, 0)]
    assert keep_first_of_each(spark.createDataFrame([], SCHEMA)).collect() == []


def test_meeting_groups_bring_every_pair_together(spark):
    rows = spark.createDataFrame([(k, m) for k, n in ((1, 50), (2, 1), (3, 7)) for m in range(n)], "key int, member int")
    met = blocking.meeting_groups(rows, "key", "member", chunk=8).collect()
    groups: dict[int, list] = {}
    for row in met:
        groups.setdefault(row.meeting, []).append((row.key, row.member))
    pairs = {(a, b) for g in groups.values() for a in g for b in g if a < b}
    assert pairs == {((k, a), (k, b)) for k, n in ((1, 50), (3, 7)) for a in range(n) for b in range(a + 1, n)}
    assert max(map(len, groups.values())) < 40


def similar_lines(texts: list[str | None], least: int = 1) -> set[tuple[int, int]]:
    """Lines that match an earlier one, found by comparing all pairs."""
    lines, out = [], set()
    for doc, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            seen: Counter = Counter()
            tokens = set()
            for word in words(lower(line)):
                tokens.add((word, seen[word]))
                seen[word] += 1
            if len(tokens) >= least:
                if any(5 * len(tokens & other) >= 4 * len(tokens | other) for other in lines):
                    out.add((doc, number))
                lines.append(tokens)
    return out


def test_repeated_lines_equal_all_pairs(spark):
    filler = "very very " * 12
    texts = [
        *ODD_TEXTS, *(prose(i, 250, 60) for i in range(12)), *near_copies()[:12], prose(3, 250, 60).upper(), filler, filler + "very much",
        prose(4, 250, 60).replace("\n", "\n\n"), "MIT license.\none two three four\na b c", "c b a\none two three four five\nmit License.\none two three six",
    ]
    found = {tuple(r) for r in repeated_lines(documents(spark, texts)).collect()}
    assert found == similar_lines(texts) and {(len(texts) - 1, i) for i in range(3)} <= found
    assert {tuple(r) for r in repeated_lines(documents(spark, texts), min_words=10).collect()} == similar_lines(texts, 10)


def test_documents_without_their_repeated_lines(spark):
    line = [prose(i, 20) for i in range(4)]
    docs = documents(spark, [f"{line[0]}\nshort", f"{line[1]}\n{line[0]}\nshort", line[0], None, "", f"{line[2]}\n"])
    docs = docs.union(spark.createDataFrame([(None, line[0], 0.0, "")], SCHEMA))
    kept = drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    expected = {0: f"{line[0]}\nshort", 1: line[1], 3: None, 4: "", 5: f"{line[2]}\n", None: line[0]}
    assert {r.doc_id: r.text for r in kept.collect()} == expected
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
    copy = documents(spark, [f"{line[0]}\n{line[1]}", f"{line[0]}\n{line[1]}\nEdited.", f"{line[0]}\n{line[2]}\n{line[3]}"])
    assert {r.doc_id for r in drop_repeated_lines(copy, most=0.5).collect()} == {0, 2}
