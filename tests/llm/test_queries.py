"""The queries over whole tables, and the pipeline, on the smallest copy of the tables."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import queries
from tests.helpers import data_dir
from tests.llm.texts import lower, words


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def ids_of(name: str, text: str) -> list[int]:
    if name not in _LOADED:
        _LOADED[name] = Tokenizer.from_file(queries.tokenizer_file(name))
    return _LOADED[name].encode(text, add_special_tokens=False).ids


_LOADED: dict[str, Tokenizer] = {}


def checksum(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_fingerprints_and_components(spark, folder, texts):
    found = {r.doc_id: r for r in queries.near_duplicate_documents(spark, folder).collect()}
    prints = {}
    for doc_id, text in texts.items():
        got = words(lower(text))
        shingles = [" ".join(got[i : i + 3]) for i in range(max(1, len(got) - 2))] if got else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
        assert found[doc_id].fingerprint == f"{prints[doc_id]:016x}"
    component = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if component[b] < component[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    component[a], changed = component[b], True
    assert {d: r.component_id for d, r in found.items()} == component


def test_sequences_hold_every_id_once(spark, folder, texts):
    pieces = queries.packed_sequences(spark, folder).collect()
    ids = {d: ids_of("byte_bpe_50k.json", t) + [0] for d, t in texts.items()}
    used, sequences = Counter(), {}
    for p in pieces:
        assert p.doc_tokens == len(ids[p.doc_id]) and p.ids_crc32 == checksum(ids[p.doc_id][p.start : p.start + p.length])
        used[p.doc_id] += p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert used == Counter({d: len(i) for d, i in ids.items()})
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024


def test_stored_ids(spark, folder, texts):
    at = 0
    for row in sorted(queries.stored_token_ids(spark, folder).collect()):
        ids = ids_of("byte_bpe_50k.json", texts[row.doc_id]) + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), checksum(ids))
        at += len(ids)


def test_token_counts(spark, folder, texts):
    for row in queries.document_token_counts(spark, folder).collect():
        n = len(ids_of("word_bpe_49k.json", texts[row.doc_id]))
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), n, n > 2048)


def test_benchmark_overlap(spark, folder, texts):
    items = spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows: dict[tuple, set] = {}
    for name, text in items:
        wanted = split(lower(text or ""))
        for i in range(max(1, len(wanted) - 9)) if wanted else ():
            windows.setdefault(tuple(wanted[i : i + 10]), set()).add(str(name))
    widths = {len(w) for w in windows}
    for row in queries.benchmark_overlap(spark, folder).collect():
        got, hit, names = split(lower(texts[row.doc_id])), set(), set()
        for width in widths:
            for i in range(len(got) - width + 1):
                if found := windows.get(tuple(got[i : i + width])):
                    names |= found
                    hit |= set(range(i, i + width))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (len(got), len(hit), len(names), digest, bool(hit))


def test_secrets(spark, folder, texts):
    for row in queries.document_secrets(spark, folder).collect():
        spans = [s.split(":") for s in row.spans.split(",") if s]
        base = [s for s in spans if s[0] in ("assign", "access", "hex")]
        assert hashlib.sha256(",".join(":".join(s) for s in base).encode()).hexdigest() == row.base_sha256
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[0] == k for s in base) for k in ("assign", "access", "hex")]
        assert all(re.fullmatch("[0-9a-f]{24,}", texts[row.doc_id][int(a) : int(b)]) for kind, a, b in base if kind == "hex")


def test_scores_and_verdicts_of_every_document(spark, folder, texts):
    for row in queries.document_quality(spark, folder).collect():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
    judged = queries.document_fertility(spark, folder).collect()
    assert {r.doc_id for r in judged} == set(texts) and not any(r.kept and r.base_failed for r in judged)
    likely = queries.document_likelihood(spark, folder).collect()
    train = sum(r.n_tokens for r in likely if not r.held_out)
    assert {r.doc_id for r in likely} == set(texts) and all(r.train_tokens == train and r.score < 0 for r in likely)
    assert {r.part for r in queries.source_differences(spark, folder).collect()} == {"pair", "term"}
    assert {"lang", "rank", "phrase", "a", "l", "r", "n", "score"} <= set(queries.corpus_phrases(spark, folder).columns)


def test_lines_and_pages(spark, folder, texts):
    for row in queries.repeated_document_lines(spark, folder).limit(50).collect():
        assert words(texts[row.doc_id].split("\n")[row.line])
    records = queries.page_derivatives(spark, folder)
    assert records.count() == 2 * spark.read.parquet(f"{folder}/pages.parquet").count()


def test_pipeline_packs_what_its_stages_keep(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
        assert before / 2 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
