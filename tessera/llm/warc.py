"""Derived records for web archives: metadata and plain text for every captured response.

A ``metadata`` and a ``conversion`` record refer to the response they come from by its record id and
name each other, so that text, page facts and capture stay linked wherever they are stored.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.stores import open_store
from tessera.session import materialize

#: The rest of a tag after its name; its end may be quoted inside.
_TAG_REST = re.compile(r"""(?:[^>"']|"[^"]*"|'[^']*')*+>""")
_TAG_NAME = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)|<[!?/]")
_TAG = re.compile(r"<[a-zA-Z/!?][^<>]*>")
_HREF = re.compile(r"""(?is)<a\s[^>]*?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""")

#: Elements whose content is not shown.
_HIDDEN = frozenset(["script", "style", "noscript", "template"])
#: Elements that can stand in a head, with content and without. Anything else ends the head, whose end tag may be left out.
_HEAD_TEXT = _HIDDEN | {"title", "noframes"}
_HEAD_VOID = frozenset(["base", "basefont", "bgsound", "link", "meta"])
#: Elements that begin a new line.
_BLOCKS = frozenset(
    "address article aside blockquote br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav"
    " ol p pre section table tr ul".split()
)
_BLANKS = re.compile(r"[^\S\n]+")
_CHARSET = re.compile(r"(?i)charset\s*=\s*[\"']?([\w.:-]+)")

SCHEMA = (
    "record_type string, record_id string, refers_to string, concurrent_to string, target_uri string, "
    "content_type string, block_digest string, source_digest string, block string"
)
_NAMES = [f.split()[0] for f in SCHEMA.split(", ")]


def digest(data: bytes) -> str:
    """A SHA-1 digest as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


class Page:
    """Title, links and visible text of an HTML page, found in one pass from its start to its end.

    Every search goes on where the last one stopped, so broken pages take no longer than others.
    """

    def __init__(self, page: str):
        self.title: str | None = None
        self.links: list[str] = []
        self._page = page
        self._no_end: set[str] = set()  # elements without a further end tag
        parts: list[str] = []
        at, in_head = 0, False
        while (start := page.find("<", at)) >= 0:
            if start > at:
                parts.append(page[at:start])
                in_head = in_head and page[at:start].isspace()
            if page.startswith("<!--", start):
                at = self._after("-->", start + 4)
                parts.append(" ")
                continue
            tag = _TAG_NAME.match(page, start)
            stop = self._tag_end(tag.end()) if tag else start + 1
            if stop < 0:  # no tag is closed any more
                at = start
                break
            if not tag:
                parts.append("<")
                in_head, at = False, stop
                continue
            end, name = tag[1], (tag[2] or "").lower()
            if name == "head" and not end:
                in_head = True
            elif in_head and (end and name in ("head", "body", "html", "br") or not end and name not in _HEAD_TEXT | _HEAD_VOID):
                in_head = False
            at = stop
            if not end and (name in _HIDDEN or name == "title" or in_head and name in _HEAD_TEXT):
                at = self._content(name, stop, in_head)
                parts.append(" ")
            elif name in _BLOCKS:
                parts.append("\n")
            elif not end and name == "a" and (link := _HREF.match(page[start:stop])):
                self.links.append("".join(filter(None, link.groups())))
        parts.append(page[at:])
        lines = (_BLANKS.sub(" ", line).strip() for line in html.unescape("".join(parts)).split("\n"))
        self.text = "\n".join(line for line in lines if line)

    def _after(self, mark: str, at: int) -> int:
        found = self._page.find(mark, at)
        return found + len(mark) if found >= 0 else len(self._page)

    def _tag_end(self, at: int) -> int:
        """Where a tag ends whose name ends at ``at``, or -1. A quote that is never closed does not count."""
        rest = _TAG_REST.match(self._page, at)
        return rest.end() if rest else self._page.find(">", at) + 1 or -1

    def _content(self, name: str, at: int, in_head: bool) -> int:
        """Where the element ends whose content begins at ``at``. Without an end tag, a title is shown as text."""
        end = None if name in self._no_end else re.compile(rf"(?i)</{name}\s*>").search(self._page, at)
        if end:
            if name == "title" and self.title is None:
                self.title = self._page[at : end.start()]
            return end.end()
        self._no_end.add(name)
        if in_head:
            end = re.compile(r"(?i)</head\s*>|<body\b").search(self._page, at)
            return end.start() if end else len(self._page)
        return at if name == "title" else len(self._page)


def plain_text(page: str) -> str:
    """The visible text of an HTML page, one line per block of text."""
    return Page(page).text


def _plain_body(headers: list[tuple[str, str]], body: bytes) -> bytes | None:
    """The body without chunks and compression, as far as it is whole; None if its coding is unknown."""
    codings = [c.strip().lower() for name in ("transfer-encoding", "content-encoding") for n, v in headers if n.lower() == name for c in reversed(v.split(","))]
    for coding in codings:
        if coding == "chunked":
            parts, at = [], 0
            while (line := body.find(b"\r\n", at)) >= 0:
                size = body[at:line].split(b";")[0].strip()
                if not re.fullmatch(rb"[0-9a-fA-F]{1,15}", size):
                    break
                if not int(size, 16):
                    at = len(body)
                    break
                parts.append(body[line + 2 : line + 2 + int(size, 16)])
                at = line + 2 + int(size, 16) + 2
            body = b"".join(parts) if parts or at else body  # stored without its chunks
        elif coding in ("gzip", "x-gzip", "deflate"):
            for kind in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):  # with a header, or bare
                try:
                    body = zlib.decompressobj(kind).decompress(body)
                    break
                except zlib.error:  # also if stored uncompressed
                    continue
        elif coding not in ("", "identity"):
            return None
    return body


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response; a block without them is all body."""
    if not block.startswith(b"HTTP/"):
        return "", [], block
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    fields = (line.partition(":") for line in lines if ":" in line)
    return status, [(name.strip(), value.strip()) for name, _, value in fields], body


def _derived_id(kind: str, source: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>"


def _one_line(value: str) -> str:
    return " ".join(value.split())


def derive(record_id: str, uri: str, block: bytes, payload_digest: str | None = None) -> list[tuple[str | None, ...]]:
    """The metadata and the conversion record of one response, as rows of ``SCHEMA``."""
    status, headers, stored = split_response(block)
    body = _plain_body(headers, stored) or b""
    kind = next((v for n, v in headers if n.lower() == "content-type"), "")
    charset = _CHARSET.search(kind) or _CHARSET.search(body[:1024].decode("latin-1"))  # a page may name its own
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # a charset that does not exist
        page = body.decode("utf-8", "replace")
    parsed = Page(page)
    text = parsed.text if not kind or "html" in kind.lower() else page if kind.lower().startswith("text/") else ""
    links = [_one_line(html.unescape(link)) for link in parsed.links]
    facts = [("title", _one_line(html.unescape(_TAG.sub("", parsed.title))))] if parsed.title is not None else []
    facts += [("http-status", status)] if status else []
    facts += [(f"http-header-{name.lower()}", value) for name, value in headers]
    facts += [("outlink", _resolve(uri, link)) for link in dict.fromkeys(links)]
    meta = "".join(f"{name}: {value}\r\n" for name, value in facts)
    ids = _derived_id("metadata", record_id), _derived_id("conversion", record_id)
    source = payload_digest or digest(stored)
    return [
        ("metadata", ids[0], record_id, ids[1], uri, "application/warc-fields", digest(meta.encode()), source, meta),
        ("conversion", ids[1], record_id, ids[0], uri, "text/plain", digest(text.encode()), source, text),
    ]


def _resolve(base: str, link: str) -> str:
    try:
        return urljoin(base, link)
    except ValueError:  # for instance an unclosed bracket in a host
        return link


def derivative_records(
    responses: DataFrame, record_id: str = "record_id", uri: str = "target_uri", block: str = "block", payload_digest: str = "payload_digest"
) -> DataFrame:
    """A metadata and a conversion record for every response (columns of ``SCHEMA``).

    ``block`` holds the response as text or bytes, with or without its HTTP headers. Chunked, gzip and deflate
    bodies are decoded; a body in another coding has no text. The metadata record
    has the title, the source's status and headers, and its links; the conversion record has the visible text.
    ``refers_to`` is the response's record id, ``concurrent_to`` the other derived record, and ``source_digest`` the
    digest that the response has in the column ``payload_digest``, or else that of its body as stored. Derived ids depend only on the response's id. Null blocks and addresses count as
    empty, and repeated rows give repeated records. A response without an id gives records that refer to
    nothing, with ids derived from address and body.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for source, address, data, given in zip(*(c.to_pylist() for c in batch.columns)):
                address, data = address or "", data or b""
                records = derive(source or f"{address} {digest(data)}", address, data, given)
                rows += records if source else [(*r[:2], None, *r[3:]) for r in records]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows)], names=_NAMES)

    given = F.col(payload_digest) if payload_digest in responses.columns else F.lit(None)
    chosen = responses.select(F.col(record_id).cast("string"), F.col(uri).cast("string"), F.col(block).cast("binary"), given.cast("string"))
    return chosen.toDF("record_id", "target_uri", "block", "payload_digest").mapInArrow(run, SCHEMA)


def page_responses(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Stored pages as responses, with record ids made from page id and address."""
    name = F.md5(F.concat_ws(" ", F.col(id_column).cast("string"), F.col(url_column)).cast("binary"))
    parts = [F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    record = F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))
    return pages.select(
        F.col(id_column), record.alias("record_id"), F.col(url_column).alias("target_uri"), F.col(html_column).alias("block")
    )


def write_records(records: DataFrame, folder: str) -> DataFrame:
    """Write derived records as compressed WARC files; returns ``path`` and ``records`` of each.

    ``folder`` is a URI that every task can write to. Only the listed files count: a task that is
    run again writes another file.
    """
    created = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    headers = {
        "WARC-Refers-To": "refers_to", "WARC-Concurrent-To": "concurrent_to", "WARC-Target-URI": "target_uri",
        "Content-Type": "content_type", "WARC-Block-Digest": "block_digest", "WARC-Source-Payload-Digest": "source_digest",
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        name, out, count = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(root)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                block = row["block"].encode()
                lines = [f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {row['record_id']}", f"WARC-Date: {created}"]
                lines += [f"{header}: {row[c]}" for header, c in headers.items() if row[c]]
                head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
                out.write(gzip.compress(head.encode() + block + b"\r\n\r\n", 6))
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "records": [count]})

    return materialize(records.mapInArrow(run, "path string, records long"), "warc-files")


def read_responses(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The response records of WARC files, compressed or not: ``record_id``, ``target_uri``, ``payload_digest``, ``block``.

    ``paths`` are URIs. Each file is read by one task, record by record.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = open_store(path)
                with store.open_input_stream(name, compression=None) as raw:
                    source = gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw
                    for fields, block in read_records(source):
                        if fields.get("warc-type") == "response":
                            row = [fields.get(f"warc-{name}") for name in ("record-id", "target-uri", "payload-digest")]
                            columns = [*(pa.array([v], pa.string()) for v in row), pa.array([block], pa.binary())]
                            yield pa.RecordBatch.from_arrays(columns, names=["record_id", "target_uri", "payload_digest", "block"])

    files = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)))
    return files.mapInArrow(run, "record_id string, target_uri string, payload_digest string, block binary")


def read_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record in an open WARC file."""
    held = b""

    def fill(until: int) -> bool:
        nonlocal held
        while len(held) < until and (more := source.read(1 << 16)):
            held += more
        return len(held) >= until

    while True:
        held = held.lstrip(b"\r\n")
        while b"\r\n\r\n" not in held and fill(len(held) + 1):
            pass
        head, mark, rest = held.partition(b"\r\n\r\n")
        if not mark:
            return
        lines = head.decode("utf-8", "replace").split("\r\n")[1:]
        fields = {n.strip().lower(): v.strip() for n, _, v in (line.partition(":") for line in lines)}
        held, size = rest, int(fields.get("content-length", 0))
        fill(size)
        yield fields, held[:size]
        held = held[size:]
