"""Token ids, counts, packing and token files against the tokenizers library itself."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import token_files, tokens
from tessera.llm.packing import balance, pack, pack_documents
from tessera.llm.token_counts import token_counts
from tessera.llm.tokens import PieceEncoder
from tessera.session import fresh_dir
from tests.llm.texts import ODD_TEXTS, SCHEMA, documents, prose

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

TEXTS = [*ODD_TEXTS, *(prose(i, 40 * i) for i in range(1, 12)), prose(3, 6000), prose(3, 120)]


@pytest.fixture(scope="module")
def encoder() -> PieceEncoder:
    with open(BYTE_BPE, encoding="utf-8") as f:
        return PieceEncoder(f.read())


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(BYTE_BPE)


ALPHABET = list(" \n\t'sdtm!_²½3aé́\x1c\x85 中ΣK…-.") + ["<|endoftext|>", "'ll", "  ", "word"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(ALPHABET), max_size=30).map("".join))
def test_pieces_give_the_ids_of_the_library(encoder, library, text):
    ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("common_words", [0, 50, 1 << 18])
def test_token_counts_equal_the_library(spark, common_words):
    tokenizer = Tokenizer.from_file(WORD_BPE)
    found = token_counts(documents(spark, TEXTS), WORD_BPE, common_words=common_words).collect()
    expected = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    assert sorted(map(tuple, found)) == [(i, len((t or "").encode()), n) for i, (t, n) in enumerate(zip(TEXTS, expected))]


def test_token_counts_of_repeated_rows_and_of_no_rows(spark):
    twice = documents(spark, ["same words here", None]).union(documents(spark, ["same words here", None]))
    assert token_counts(twice, WORD_BPE).count() == 4
    assert token_counts(spark.createDataFrame([], SCHEMA), WORD_BPE).collect() == []


@pytest.mark.parametrize(
    "lengths",
    [
        [], [0], [1], [1024], [1025, 3, 2048], [700] * 500, [random.Random(1).randint(1, 3000) for _ in range(2000)],
        [random.Random(2).randint(1, 40) for _ in range(300)],
    ],
)
def test_packing_places_every_token_once(lengths):
    placed, sizes = pack(lengths)
    pieces: dict[int, list] = {}
    windows: dict[int, list] = {}
    for p in placed:
        pieces.setdefault(p.item, []).append((p.start, p.length))
        windows.setdefault(p.window, []).append((p.offset, p.length))
    for item, length in enumerate(lengths):
        at = 0
        for start, part in sorted(pieces.get(item, [])):
            assert start == at and part > 0
            at += part
        assert at == length
    empty = 0
    for window, parts in windows.items():
        at = 0
        for offset, part in sorted(parts):
            assert offset == at
            at += part
        assert at <= sizes[window]
        empty += at < sizes[window]
    assert sorted(windows) == list(range(len(sizes))) and empty <= 1


def test_steps_hold_about_equal_numbers_of_tokens():
    sizes = [1024] * 50 + [512] * 31 + [128] * 90
    steps = balance(sizes, 8192)
    sums = np.bincount(steps, sizes)
    assert len(sums) == -(-sum(sizes) // 8192) and sums.max() - sums.min() <= 1024


def test_packed_documents_hold_all_ids(spark, library):
    docs = documents(spark, TEXTS).repartition(3)
    rows = pack_documents(docs, BYTE_BPE, end_id=0, buffer_tokens=5000).collect()
    found: dict[int, list] = {}
    for row in sorted(rows, key=lambda r: r.start):
        found.setdefault(row.doc_id, []).append(row)
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert b"".join(r.ids for r in found[i]) == np.array(ids, "<u4").tobytes()
        assert {r.doc_tokens for r in found[i]} == {len(ids)}
    used = {}
    for row in rows:
        used.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert all(o == sum(n for p, n in parts if p < o) for parts in used.values() for o, _ in parts)


def test_packing_of_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), BYTE_BPE).collect() == []


@pytest.mark.parametrize("bits", [False, True])
@pytest.mark.parametrize("count", [1, 7, 8, 1000])
def test_planes_round_trip(bits, count):
    ids = np.random.default_rng(count).integers(0, 2**32, count, dtype=np.uint32)
    planes = token_files.to_planes(ids, bits)
    assert len(planes) == (32 if bits else 4)
    assert (token_files.from_planes(planes, count) == ids).all()


@pytest.mark.parametrize("bits", [False, True])
def test_file_round_trip_over_block_borders(bits):
    rng = np.random.default_rng(5)
    docs = [(i * 7 - 20, rng.integers(0, 50_000, n, dtype=np.uint32).tobytes()) for i, n in enumerate([0, 3, 64, 1, 500, 0, 129])]
    docs.append((None, docs[1][1]))
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, bits, block_ids=64)
    for doc_id, ids in docs:
        writer.add(doc_id, ids)
    writer.close()
    assert list(token_files.read_documents(pa.PythonFile(io.BytesIO(out.getvalue()), mode="r"))) == docs


def test_stored_ids_follow_document_order(spark, library):
    docs = documents(spark, TEXTS).repartition(4)
    docs = docs.union(docs.where("doc_id = 12")).union(spark.createDataFrame([(None, "no id", 0.0, "")], SCHEMA))
    folder = fresh_dir(spark, "token-test")
    files = token_files.write_token_files(docs, folder, BYTE_BPE)
    rows = sorted(token_files.read_token_files(spark, folder, files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [*sorted([*range(len(TEXTS)), 12]), None]
    start = 0
    for row in rows:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id]
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_token_files_of_no_documents(spark):
    folder = fresh_dir(spark, "token-test")
    files = token_files.write_token_files(spark.createDataFrame([], SCHEMA), folder, BYTE_BPE)
    assert token_files.read_token_files(spark, folder, files).collect() == []


def test_encoder_equals_the_library_while_it_forgets(library, monkeypatch):
    # Made-up texts of odd characters; the small cache changes generations all the time.
    monkeypatch.setattr(tokens, "MEMO_PIECES", 50)
    with open(BYTE_BPE, encoding="utf-8") as f:
        encoder = tokens.PieceEncoder(f.read())
    rng = random.Random(3)
    bits = ["the", "don", "'", "s", "'ll", "_", ",", " ", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\xa0", "\u2003", "é", "e\u0301"]
    bits += ["中文", "12", "\u2177", "😀", "\u200d", "\x1c", "\x85", "\x00"]
    for _ in range(5000):
        text = "".join(rng.choices(bits, k=rng.randrange(12)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == np.array(ids, "<u4").tobytes(), repr(text)
