"""Secret scans with their ledger, and derived records of web archives."""

from __future__ import annotations

import gzip
import re
import time
import zlib

import pytest

from tessera.llm import warc
from tessera.llm.secrets import scan_secrets
from tessera.session import fresh_dir, path_exists
from tests.llm.texts import ODD_TEXTS, SCHEMA, documents, prose

# None of these strings is a real credential: all are made up for the tests.
HEX = "0123456789abcdef" * 2
SECRET_TEXTS = [
    f'é token = "{HEX}" and password:hunter2x, PASSWD=ab AKIA{"Z9" * 8} AKIASHORT',
    f"{HEX}\n{HEX[:23]} {HEX[:24]}g api_key:'{'k' * 6}'",
    "token=token: abcdefgh secret==123456 apikey : x",
    "-----BEGIN RSA PRIVATE KEY-----",
]


def spans(text: str | None) -> list[tuple[int, int, str]]:
    """Findings of the three common kinds, by Python's regular expressions."""
    keys = "|".join("".join(f"[{c.upper()}{c}]" for c in k) for k in ("password", "passwd", "secret", "token"))
    rules = {
        "assign": (rf"""({keys}|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    found = [
        (m.start(), rank, m.end(), kind)
        for rank, (kind, (pattern, group, least)) in enumerate(rules.items())
        for m in re.finditer(pattern, text or "")
        if len(m[group]) >= least
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_secrets_equal_a_plain_search(spark):
    texts = [*ODD_TEXTS, *SECRET_TEXTS, SECRET_TEXTS[0], "ſecret=abcdefgh"]
    rows = scan_secrets(documents(spark, texts), fresh_dir(spark, "ledger")).collect()
    found = {r.id: [(s.start, s.end, s.kind) for s in r.spans if s.kind in ("assign", "access", "hex")] for r in rows}
    assert found == {i: spans(t) for i, t in enumerate(texts)}
    assert [s.kind for r in rows if r.id == 13 for s in r.spans] == ["private_key"]


def test_ledger_is_read_instead_of_known_contents(spark):
    ledger = fresh_dir(spark, "ledger")
    first = scan_secrets(documents(spark, SECRET_TEXTS), ledger).collect()
    again = scan_secrets(documents(spark, [*SECRET_TEXTS, "token=abcdefgh"], 100), ledger).collect()
    assert {r.blob: r.spans for r in first}.items() <= {r.blob: r.spans for r in again}.items()
    book = spark.read.parquet(f"{ledger}/rules=1")
    assert book.count() == book.select("blob").distinct().count() == 5
    scan_secrets(documents(spark, SECRET_TEXTS), ledger, rules_version="2").collect()
    assert path_exists(spark, f"{ledger}/rules=2") and spark.read.parquet(f"{ledger}/rules=2").count() == 4


def test_secrets_of_repeated_rows_and_of_no_rows(spark):
    rows = spark.createDataFrame([(None, SECRET_TEXTS[0], 0.0, ""), (1, SECRET_TEXTS[0], 0.0, ""), (1, None, 0.0, "")], SCHEMA)
    assert sorted(len(r.spans) for r in scan_secrets(rows, fresh_dir(spark, "ledger")).collect()) == [0, 4, 4]
    assert scan_secrets(rows.limit(0), fresh_dir(spark, "ledger")).collect() == []


def test_secrets_of_rows_that_share_id_and_text(spark):
    rows = [(1, SECRET_TEXTS[0], 0.0, "")] * 3 + [(None, SECRET_TEXTS[1], 0.0, "")] * 3 + [(None, SECRET_TEXTS[2], 0.0, "")]
    ledger = fresh_dir(spark, "ledger")
    for _ in range(2):  # the second scan reads the ledger
        found = scan_secrets(spark.createDataFrame(rows, SCHEMA), ledger).collect()
        got = sorted([(s.start, s.end, s.kind) for s in r.spans] for r in found)
        assert got == sorted(spans(text) for _, text, *_ in rows)


PAGE = """<!DOCTYPE html><html><head><title>Tea &amp; cake</title><style>p{}</style></head><body>
<script>var t="</p>";</script><!-- note --><h1>Tea &amp; cake</h1><p>One <b>bold</b> word<br>next&nbsp;line
<a href="/menu?a=1&amp;b=2">menu</a> <a class=x href='http://[bad'>bad</a></body></html>"""


def test_derived_records_refer_to_their_response(spark):
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=iso-8859-1\r\nServer: small\r\n\r\n"
    blocks = [PAGE.encode(), (head + "<p>café").encode("latin-1"), b"", None, b"<a 'unclosed <p>text"]
    rows = [(f"<urn:test:{i}>", "http://example.com/a/", b, "extra") for i, b in enumerate(blocks)] + [(None, None, b"<p>x", "")]
    records = warc.derivative_records(spark.createDataFrame(rows, "record_id string, target_uri string, block binary, record_type string"))
    found = {(r.refers_to, r.record_type): r for r in records.collect()}
    assert len(found) == 12
    text, meta = found["<urn:test:0>", "conversion"], found["<urn:test:0>", "metadata"]
    assert text.block == "Tea & cake\nOne bold word\nnext line\nmenu bad"
    assert meta.block.split("\r\n")[:2] == ["title: Tea & cake", "outlink: http://example.com/menu?a=1&b=2"]
    assert (text.concurrent_to, meta.concurrent_to) == (meta.record_id, text.record_id)
    assert text.block_digest == warc.digest(text.block.encode()) and text.source_digest == warc.digest(PAGE.encode())
    assert found["<urn:test:1>", "conversion"].block == "café"
    assert "http-status: HTTP/1.1 200 OK\r\n" in found["<urn:test:1>", "metadata"].block
    assert "http-header-server: small\r\n" in found["<urn:test:1>", "metadata"].block
    assert found[None, "conversion"].block == "x"


def test_a_head_without_end_hides_only_itself():
    head = """<html><head><meta name=a content="x > y"><title>Tea</title><script>document.write("<div>")</script>\n"""
    for start in ("<body>", "</head><body>", "", "<div>", "</head>"):
        page = f'{head}{start}Green <a href="/menu">menu</a><p>black'
        assert warc.plain_text(page) == "Green menu\nblack"
        assert "outlink: http://example.com/menu\r\n" in warc.derive("1", "http://example.com/", page.encode())[0][-1]
    assert warc.plain_text("<head><title>Tea</head><body>Green") == "Green"
    assert warc.plain_text("<head><x-note></x-note><title>Tea</title></head><body>Green") == "Green"


@pytest.mark.parametrize("junk", ["<a ", "<title>", '<p "', "<", "<!-", "<script>x", "<head>", "<a href='", "<title><a "])
def test_broken_pages_take_no_longer_than_others(junk):
    started = time.perf_counter()
    warc.Page("<p>Tea" + junk * (1_000_000 // len(junk)))
    assert time.perf_counter() - started < 5


def test_encoded_bodies_are_decoded():
    page = '<meta charset="latin-1"><title>Té</title>Grün'.encode("latin-1")
    chunks = b"".join(b"%x;name=value\r\n%s\r\n" % (len(c), c) for c in (page[:7], page[7:])) + b"0\r\n\r\n"
    bodies = {
        "Content-Encoding: gzip": gzip.compress(page), "Content-Encoding: deflate": zlib.compress(page),
        "Transfer-Encoding: chunked": chunks, "Content-Encoding: identity": page,
        "Transfer-Encoding: Chunked ": page,  # stored without its chunks
    }
    for header, body in bodies.items():
        block = f"HTTP/1.1 200 OK\r\n{header}\r\n\r\n".encode() + body
        meta, text = warc.derive("1", "http://example.com/", block, "sha1:OWN")
        assert text[-1] == "Grün" and "title: Té\r\n" in meta[-1] and text[-2] == meta[-2] == "sha1:OWN"
        assert warc.derive("1", "", block)[0][-2] == warc.digest(body)
    assert warc.derive("1", "", b"HTTP/1.1 200 OK\r\nContent-Encoding: br\r\n\r\n" + page)[1][-1] == ""


def test_written_records_can_be_read(spark):
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", f"<p>{prose(i, 30)}") for i in range(7)] + [(8, None, None)], "page_id long, url string, html string")
    records = warc.derivative_records(warc.page_responses(pages))
    folder = fresh_dir(spark, "warc")
    files = warc.write_records(records.repartition(3), folder).collect()
    assert sum(f.records for f in files) == 16
    # Derived records are no responses; the same files with another type are.
    paths = [f"{folder}/{f.path}" for f in files]
    assert warc.read_responses(spark, paths).count() == 0
    responses = records.selectExpr("*").replace("conversion", "response", "record_type")
    written = warc.write_records(responses, folder).collect()
    back = warc.read_responses(spark, [f"{folder}/{f.path}" for f in written]).collect()
    expected = {r.record_id: r.block for r in responses.where("record_type = 'response'").collect()}
    assert {r.record_id: bytes(r.block).decode() for r in back} == expected


def test_derived_records_of_no_responses(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.derivative_records(warc.page_responses(empty)).collect() == []
