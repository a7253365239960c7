"""Token ids on disk: one zstandard frame per document and a seek table.

A file is a run of independent zstandard frames, each the ids of one document
as little-endian unsigned 32-bit integers; a skippable frame with the document
ids (signed 64-bit); and the seek table of the zstandard seekable format with
the sizes and a checksum (low 32 bits of XXH64) of every frame.  A reader
fetches the tables from the end and decompresses only the documents it wants;
any zstandard tool can decompress the whole file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_path
from .storage import open_path, staged
from .tokens import encoder

ID_FRAME, SEEK_FRAME, SEEK_FOOTER = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
NULL_ID = -(1 << 63)
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Appends documents to one file; ``close`` writes the tables."""

    def __init__(self, path: str):
        system, inner = open_path(path)
        system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        self._out = system.open_output_stream(inner, compression=None)
        self._zstd = zstandard.ZstdCompressor(level=1)
        self._ids: list[int] = []
        self._entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        frame = self._zstd.compress(tokens)
        self._out.write(frame)
        self._ids.append(NULL_ID if doc_id is None else doc_id)
        self._entries.append((len(frame), len(tokens), _checksum(tokens)))

    def close(self) -> None:
        ids = np.array(self._ids, "<i8").tobytes()
        entries = np.array(self._entries, ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self._ids), HAS_CHECKSUMS, SEEK_FOOTER)
        self._out.write(struct.pack("<II", ID_FRAME, len(ids)) + ids)
        self._out.write(struct.pack("<II", SEEK_FRAME, len(entries) + len(footer)) + entries + footer)
        self._out.close()


def read_token_file(path: str, wanted: Iterable[int | None] | None = None
                    ) -> Iterator[tuple[int | None, int, bytes]]:
    """(document id, ids before it in the file, its ids) for each document, or
    for the ``wanted`` ids alone, whose frames are the only ones read.

    Raises ``ValueError`` when a file or frame is damaged.
    """
    system, inner = open_path(path)
    zstd = zstandard.ZstdDecompressor()
    with system.open_input_file(inner) as source:
        size = source.size()
        count, _, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != SEEK_FOOTER:
            raise ValueError(f"{path} has no seek table")
        table = size - 9 - count * ENTRY.itemsize
        entries = np.frombuffer(source.read_at(count * ENTRY.itemsize, table), ENTRY)
        ids = np.frombuffer(source.read_at(count * 8, table - 8 - count * 8), "<i8")
        packed = entries["packed"].astype(np.int64)
        starts = np.cumsum(packed) - packed
        before = (np.cumsum(entries["size"].astype(np.int64)) - entries["size"]) // 4
        chosen = range(count)
        if wanted is not None:
            keys = [NULL_ID if w is None else w for w in wanted]
            chosen = np.flatnonzero(np.isin(ids, keys)).tolist()
        for i in chosen:
            tokens = zstd.decompress(source.read_at(int(packed[i]), int(starts[i])),
                                     max_output_size=int(entries["size"][i]))
            if _checksum(tokens) != int(entries["checksum"][i]):
                raise ValueError(f"document {ids[i]} in {path} fails its checksum")
            yield (None if ids[i] == NULL_ID else int(ids[i])), int(before[i]), tokens


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write files in id order.

    Returns the list of files: ``path``, ``documents``, ``tokens`` and
    ``start``, the ids in all files before it.  A null text counts as empty, a
    null id comes first, rows with equal ids stay in a fixed order, and an
    empty table gives no files.  A retried task writes a new file; files of
    failed attempts are never listed.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, documents, tokens = f"{folder}/{uuid.uuid4().hex}.zst", None, 0, 0
        for batch in batches:
            texts = batch.column("text")
            for at in range(0, len(texts), 256):
                ids = batch.column("id").slice(at, 256).to_pylist()
                for doc_id, packed in zip(ids, encoder(tokenizer).encode(texts.slice(at, 256).to_pylist())):
                    out = out or TokenFileWriter(path)
                    out.add(doc_id, packed + end)
                    documents, tokens = documents + 1, tokens + len(packed) // 4 + 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist([{
                "path": path, "place": TaskContext.get().partitionId(),
                "documents": documents, "tokens": tokens}],
                pa.schema([("path", pa.string()), ("place", pa.int32()),
                           ("documents", pa.int64()), ("tokens", pa.int64())]))

    rows = docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tie = F.xxhash64("text")
    files = staged(rows.repartitionByRange("id", tie).sortWithinPartitions("id", tie)
                   .mapInArrow(write, "path string, place int, documents long, tokens long"), "token-files")
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "documents", "tokens",
                        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))


def document_digests(files: DataFrame) -> DataFrame:
    """Read token files back: per document its id, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32``."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                rows = [{"doc_id": doc_id, "start": file["start"] + before,
                         "n_tokens": len(tokens) // 4, "ids_crc32": zlib.crc32(tokens)}
                        for doc_id, before, tokens in read_token_file(file["path"])]
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = staged(files, "token-file-list")
    return (files.repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def token_file_digests(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Write a corpus as token files in the work folder and read them back."""
    folder = new_work_path(docs.sparkSession, "tokens")
    return document_digests(write_token_files(docs, tokenizer, folder, end_id))
