"""WARC archives with an index merged from sorted capture runs.

Every writing task makes one archive of compressed records and one run: its
captures sorted by URL key, time and page id, in blocks.  Merging tasks own
ranges of keys.  Each opens the blocks of all runs that reach into its range
and merges them through a loser tree, which gives capture histories in global
order with only a block of every run in memory.  Records are read back
through that index.

A page whose payload another page already has is written as a revisit record
that names the page with the smallest id.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from urllib.parse import quote, urlsplit

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_path
from .storage import open_path, staged

BLOCK_CAPTURES = 1_000
CAPTURES_PER_TASK = 100_000
MAX_SAMPLED_KEYS = 100_000
NULL_ID = -(1 << 63)
PAGE_URN = "<urn:x-page:{}>"
MERGED = pa.schema([("url_key", pa.string()), ("captured", pa.string()), ("page_id", pa.int64()),
                    ("archive", pa.string()), ("at", pa.int64()), ("size", pa.int64())])


def url_key(url: str | None) -> str:
    """Sortable key of a URL: reversed host, then path and query.  What can't be
    parsed is its own key."""
    quoted = quote(url or "", safe=":/?#[]@!$&'()*+,;=%")
    try:
        parts = urlsplit(quoted)
    except ValueError:
        return quoted
    host = parts.netloc.rpartition("@")[2].partition(":")[0].lower().removeprefix("www.")
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}"


def warc_record(page_id: int | None, url: str | None, captured: datetime, payload: bytes, digest: str,
                response_id: int | None, revisit: bool) -> bytes:
    """One record; a revisit holds the HTTP headers without the payload."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
             .encode() + (b"" if revisit else payload))
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: {PAGE_URN.format(page_id)}", f"WARC-Date: {captured:%Y-%m-%dT%H:%M:%SZ}",
             f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%')}",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: {PAGE_URN.format(response_id)}"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Headers and payload facts of a record; checks lengths and the digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: None if (v := fields[name][12:-1]) == "None" else int(v)
    if fields["WARC-Type"] == "response" and (
            len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"],
            "refers_to": page("WARC-Refers-To") if fields["WARC-Type"] == "revisit" else None}


class LoserTree:
    """Merges sorted iterators; each step replays one leaf-to-root path."""

    def __init__(self, runs: Iterable[Iterator[tuple]]):
        self._runs = list(runs)
        self._heads = [next(r, None) for r in self._runs]
        self._size = len(self._runs)
        self._losers = [-1] * self._size
        for leaf in range(self._size):
            self._replay(leaf)

    def _beats(self, a: int, b: int) -> bool:
        return self._heads[b] is None or self._heads[a] is not None and self._heads[a] <= self._heads[b]

    def _replay(self, winner: int) -> None:
        node = (winner + self._size) // 2
        while node:
            other = self._losers[node]
            if other < 0:
                self._losers[node] = winner  # wait here for the other half
                return
            if self._beats(other, winner):
                self._losers[node], winner = winner, other
            node //= 2
        self._winner = winner

    def __iter__(self) -> Iterator[tuple]:
        while self._size and self._heads[self._winner] is not None:
            yield self._heads[self._winner]
            self._heads[self._winner] = next(self._runs[self._winner], None)
            self._replay(self._winner)


def write_archives(pages: DataFrame, folder: str, captured: Column, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write archives and runs; returns the runs' blocks with their key range.

    Null html is an empty payload.  Among pages with equal payloads the one
    with the smallest id is the response; a null id counts only if no other
    is there.  Rows that repeat that id are responses too.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        captured.cast("timestamp").alias("captured"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html")).withColumn("sha1", F.sha1("html"))
    first = staged(rows.groupBy("sha1").agg(F.min("id").alias("first")), "payload-owners")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, at, captures = f"{folder}/{uuid.uuid4().hex}", None, 0, []
        for batch in batches:
            for row in zip(*[batch.column(c) for c in ("id", "url", "captured", "html", "sha1", "first")]):
                page_id, url, when, html, sha1, owner = (v.as_py() for v in row)
                if out is None:
                    system, inner = open_path(f"{name}.warc.gz")
                    system.create_dir(inner.rsplit("/", 1)[0], recursive=True)
                    out = system.open_output_stream(inner, compression=None)
                record = gzip.compress(warc_record(
                    page_id, url, when, html.encode("utf-8", "replace"),
                    base64.b32encode(bytes.fromhex(sha1)).decode(), owner, page_id != owner), 4, mtime=0)
                out.write(record)
                captures.append((url_key(url), f"{when:%Y%m%d%H%M%S}", NULL_ID if page_id is None else page_id,
                                 at, len(record)))
                at += len(record)
        if out is None:
            return
        out.close()
        captures.sort()
        system, inner = open_path(f"{name}.run")
        with system.open_output_stream(inner, compression=None) as run:
            blocks, at = [], 0
            for i in range(0, len(captures), BLOCK_CAPTURES):
                part = captures[i:i + BLOCK_CAPTURES]
                packed = zlib.compress("\n".join("\t".join(map(str, c)) for c in part).encode())
                run.write(packed)
                blocks.append({"run": name, "first": _key(part[0]), "last": _key(part[-1]), "at": at,
                               "size": len(packed), "captures": len(part)})
                at += len(packed)
        yield pa.RecordBatch.from_pylist(blocks, pa.schema([
            ("run", pa.string()), ("first", pa.string()), ("last", pa.string()), ("at", pa.int64()),
            ("size", pa.int64()), ("captures", pa.int64())]))

    return staged(rows.join(first, "sha1").select("id", "url", "captured", "html", "sha1", "first").mapInArrow(
        write, "run string, first string, last string, at long, size long, captures long"), "capture-runs")


def _key(capture: tuple) -> str:
    """A capture's place in the global order, as one string."""
    return f"{capture[0]}\t{capture[1]}\t{capture[2] - NULL_ID:020d}"


def _read_run(run: str, blocks: list[tuple[int, int]], low: str, high: str | None) -> Iterator[tuple]:
    """Captures of one run with keys in [low, high), block after block."""
    system, inner = open_path(f"{run}.run")
    with system.open_input_file(inner) as source:
        for at, size in sorted(blocks):
            for line in zlib.decompress(source.read_at(size, at)).decode().split("\n"):
                key, when, page_id, offset, length = line.split("\t")
                capture = (key, when, int(page_id), run, int(offset), int(length))
                if low <= _key(capture) and (high is None or _key(capture) < high):
                    yield capture


def merge_runs(blocks: DataFrame) -> DataFrame:
    """The global index: captures in order within and across ``part``."""
    total = blocks.agg(F.sum("captures")).first()[0] or 0
    parts = max(1, -(-total // CAPTURES_PER_TASK))
    keys = sorted(r[0] for r in blocks.select("first").orderBy(F.xxhash64("first")).limit(MAX_SAMPLED_KEYS).collect())
    bounds = ["", *sorted({keys[len(keys) * i // parts] for i in range(1, parts)})]

    @F.pandas_udf("int")
    def part_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(np.array(bounds, object), key.to_numpy(object), "right") - 1)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(part: int, runs: dict[str, list[tuple[int, int]]]) -> Iterator[pa.RecordBatch]:
            high = bounds[part + 1] if part + 1 < len(bounds) else None
            rows = []
            for capture in LoserTree(_read_run(r, b, bounds[part], high) for r, b in runs.items()):
                rows.append(capture)
                if len(rows) == 5_000:
                    yield batch_of(part, rows)
                    rows = []
            if rows:
                yield batch_of(part, rows)

        def batch_of(part: int, rows: list[tuple]) -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), MERGED)], schema=MERGED)
            return batch.append_column("part", pa.array([part] * len(rows), pa.int32()))

        current, runs = None, {}
        for batch in batches:
            for part, run, at, size in zip(*[c.to_pylist() for c in batch.columns]):
                if part != current:
                    if runs:
                        yield from merged(current, runs)
                    current, runs = part, {}
                runs.setdefault(run, []).append((at, size))
        if runs:
            yield from merged(current, runs)

    reach = blocks.withColumn("part", F.explode(F.sequence(part_of("first"), part_of("last"))))
    return (reach.select("part", "run", "at", "size").repartition("part").sortWithinPartitions("part")
            .mapInArrow(merge, "url_key string, captured string, page_id long, archive string, at long, size long, "
                               "part int"))


def read_records(index: DataFrame) -> DataFrame:
    """Read every indexed record: payload size and digest, type, and the page
    that a revisit refers to, with the URL key and capture time."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url_key", pa.string()),
                        ("captured", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            rows = []
            for archive, at, size, key, when in zip(*[c.to_pylist() for c in batch.columns]):
                if archive != name:
                    system, inner = open_path(f"{archive}.warc.gz")
                    name, source = archive, system.open_input_file(inner)
                rows.append(parse_record(gzip.decompress(source.read_at(size, at))) | {"url_key": key, "captured": when})
            yield pa.RecordBatch.from_pylist(rows, schema)

    places = index.select("archive", "at", "size", "url_key", "captured")
    slot = F.floor(F.col("at") / 8_000_000)  # a large archive is read by several tasks
    return places.repartition("archive", slot).sortWithinPartitions("archive", "at").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "url_key string, captured string")


def archived_pages(pages: DataFrame, captured: Column | None = None) -> DataFrame:
    """Archive pages in the work folder and read them back through the index.

    ``captured`` is the capture time (default: now).  An empty table makes no
    archive and gives no rows.
    """
    folder = new_work_path(pages.sparkSession, "archives")
    captured = F.current_timestamp() if captured is None else captured
    return read_records(staged(merge_runs(write_archives(pages, folder, captured)), "capture-index"))
