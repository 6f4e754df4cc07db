"""A compact file format for token ids, written and read by Spark tasks.

Ids are cut into blocks of a fixed number of ids. A block is transposed into planes: either
its first bytes, second bytes and so on, or its lowest bits, next bits and so on. Every plane
is compressed on its own, so the high planes, which are nearly constant, take almost no room.

A file holds, in this order: the compressed planes of all blocks, one after the other; the
compressed index (plane sizes, document ids, which documents have one, document lengths); a fixed-size tail with the
counts needed to read the index. Blocks can therefore be found without reading others.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokens import broadcast_file, shared_encoder
from tessera.llm.stores import open_store
from tessera.session import materialize

MAGIC = b"TSRTOK2\n"

#: Documents, blocks, ids in a block, planes in a block, bytes of each of four index parts, magic.
_TAIL = struct.Struct("<QQIIQQQQ8s")

#: Types of the index parts.
_INDEX = ("<u4", "<i8", "u1", "<u8")

BLOCK_IDS = 1 << 16

#: Bytes of ids in one batch that goes back to Spark.
_BATCH_BYTES = 8 << 20


def to_planes(ids: np.ndarray, bits: bool) -> np.ndarray:
    """Unsigned 32-bit ids as 4 rows of bytes, or as 32 rows of packed bits."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        return np.packbits(np.unpackbits(octets, axis=1, bitorder="little").T, axis=1)
    return np.ascontiguousarray(octets.T)


def from_planes(planes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids that :func:`to_planes` was given."""
    if len(planes) == 32:
        rows = np.unpackbits(planes, axis=1, count=count).T
        planes = np.packbits(rows, axis=1, bitorder="little").T
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class TokenFileWriter:
    """Writes documents one by one; at most one block of ids is held."""

    def __init__(self, out: BinaryIO, bits: bool = False, block_ids: int = BLOCK_IDS):
        self._out, self._bits, self._block_ids = out, bits, block_ids
        self._zstd = zstandard.ZstdCompressor(level=1)
        self._held = bytearray()
        self._sizes: list[int] = []
        self._blocks = 0
        self._doc_ids: list[int | None] = []
        self._lengths: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document, whose ids are little-endian unsigned 32-bit integers."""
        self._doc_ids.append(doc_id)
        self._lengths.append(len(ids) // 4)
        self._held += ids
        size = 4 * self._block_ids
        while len(self._held) >= size:
            self._write_block(bytes(self._held[:size]))
            del self._held[:size]

    def _write_block(self, raw: bytes) -> None:
        for plane in to_planes(np.frombuffer(raw, "<u4"), self._bits):
            packed = self._zstd.compress(plane.tobytes())
            self._out.write(packed)
            self._sizes.append(len(packed))
        self._blocks += 1

    def close(self) -> None:
        if self._held:
            self._write_block(bytes(self._held))
        named = [i is not None for i in self._doc_ids]
        index = (self._sizes, [i or 0 for i in self._doc_ids], named, self._lengths)
        parts = [self._zstd.compress(np.array(values, kind).tobytes()) for values, kind in zip(index, _INDEX)]
        for part in parts:
            self._out.write(part)
        planes = 32 if self._bits else 4
        counts = (len(self._doc_ids), self._blocks, self._block_ids, planes, *map(len, parts), MAGIC)
        self._out.write(_TAIL.pack(*counts))


def read_documents(source: pa.NativeFile) -> Iterator[tuple[int | None, bytes]]:
    """Each document's id and token ids, in file order; one block is decoded at a time."""
    size = source.size()
    source.seek(size - _TAIL.size)
    docs, blocks, block_ids, planes, *index, magic = _TAIL.unpack(source.read(_TAIL.size))
    if magic != MAGIC:
        raise ValueError("not a token file")
    unpack = zstandard.ZstdDecompressor().decompress
    source.seek(size - _TAIL.size - sum(index))
    sizes, doc_ids, named, lengths = (np.frombuffer(unpack(source.read(n)), k) for n, k in zip(index, _INDEX))
    total = int(lengths.sum())
    source.seek(0)
    held, at, block = bytearray(), 0, 0
    for doc_id, known, length in zip(doc_ids.tolist(), named.tolist(), lengths.tolist()):
        while len(held) - at < 4 * length:
            count = min(block_ids, total - block * block_ids)
            rows = [
                np.frombuffer(unpack(source.read(int(n))), np.uint8)
                for n in sizes[block * planes : (block + 1) * planes]
            ]
            del held[:at]
            at = 0
            held += from_planes(np.stack(rows), count).tobytes()
            block += 1
        yield doc_id if known else None, bytes(held[at : at + 4 * length])
        at += 4 * length


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 2,
    bits: bool = False,
) -> DataFrame:
    """Tokenise documents into files of ascending ids; returns the list of files.

    The list has one row per file: ``part`` (files follow each other in this order), ``path``,
    ``documents``, ``ids``. A task that is run again writes a new file, and only the file of
    the run that counted is listed. ``folder`` is a URI that every task can write to.

    ``end_id`` closes every document; null and empty texts hold nothing else. Repeated rows
    are all written. Rows without an id come last and keep their null id.
    """
    spark = docs.sparkSession
    spec = broadcast_file(spark, tokenizer_path)
    end = end_id.to_bytes(4, "little")
    schema = "part int, path string, documents long, ids long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(spec)
        part = TaskContext.get().partitionId()
        store, root = open_store(folder)
        path, out, count, ids = f"part-{part:06d}-{uuid.uuid4().hex}.tokens", None, 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if out is None:
                    store.create_dir(root)
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                    writer = TokenFileWriter(out, bits)
                tokens = encoder.encode(text or "") + end
                writer.add(doc_id, tokens)
                count, ids = count + 1, ids + len(tokens) // 4
        if out is not None:
            writer.close()
            out.close()
            rows = {"part": pa.array([part], pa.int32()), "path": [path], "documents": [count], "ids": [ids]}
            yield pa.RecordBatch.from_pydict(rows)

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    # The second key deals many rows with one id over several files.
    order = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    ordered = chosen.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(ordered.mapInArrow(run, schema), "token-files")


def _columns(rows: list[tuple]) -> list[pa.Array]:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """The documents of the listed files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids of all documents before; ``ids`` is binary, as written.
    """
    listed, start = [], 0
    for row in sorted(files.collect()):  # one row per file
        listed.append((row.path, start))
        start += row.ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        names = ["doc_id", "start", "n_tokens", "ids"]
        for batch in batches:
            for path, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows, held = [], 0
                with store.open_input_file(f"{root}/{path}") as source:
                    for doc_id, ids in read_documents(source):
                        rows.append((doc_id, at, len(ids) // 4, ids))
                        at += len(ids) // 4
                        held += len(ids)
                        if held >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_arrays(_columns(rows), names=names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(_columns(rows), names=names)

    table = spark.createDataFrame(listed, "path string, start long").repartition(max(1, len(listed)))
    return table.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
