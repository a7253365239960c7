"""Removal of repeated passages by distributed suffix sorting.

Every byte covered by a 50-byte string that also starts in a document with a
smaller id goes.  To spread the sorting, each 50-byte window belongs to the
smallest hash among the short strings inside it: equal windows have equal
hashes, and neighbouring windows mostly share one, so text moves in segments
of consecutive windows.  A short string that many different texts surround
would gather a segment of each in one place; the windows of such a string are
spread by a hash of all their 50 bytes instead.

1. Texts are staged as chunks.  Chunks send their segment hashes to the owners
   of hash ranges, which answer with those that more than one document has
   and with those whose segments are to be spread.
2. Chunks send the segments behind repeated hashes to the range owners, each
   distinct segment once with its smallest document id.
3. An owner sorts the suffixes of its segments (difference-cover algorithm),
   compares the first 50 bytes of neighbours in that order, and answers with
   the smallest document id of every window.
4. Chunks cut the windows that a smaller document has, and describe the rest.

Messages are packed arrays, one row per chunk and range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_path
from .storage import open_path, staged
from .suffixes import suffix_array

WINDOW = 50
GRAM = 20
CHUNK_ROWS = 2_000
BLOCK_BYTES = 100_000  # of text hashed at a time, so that its arrays fit a core's cache
SORT_BYTES = 250_000
RANGE_BYTES = 4_000_000  # of text per range owner
HASH_BYTES = 1_000_000  # of different segments behind one hash, before they are spread
NO_ID = -(1 << 63)

_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_FACTORS = np.random.default_rng(20).integers(1, 1 << 63, 2, np.uint64) | np.uint64(1)


def _words(text: bytes) -> np.ndarray:
    """The eight bytes from each position on, as a number."""
    return np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))


def window_hashes(text: bytes) -> np.ndarray:
    """For each 50-byte window, the smallest hash of the 20-byte strings in it,
    hashed once more because smallest values crowd near zero."""
    words, n = _words(text), len(text) - GRAM + 1
    gram = words[:n] * _FACTOR
    gram += words[8:8 + n] * _FACTORS[0]
    gram += words[GRAM - 8:] * _FACTORS[1]
    gram ^= gram >> np.uint64(31)
    gram *= _FACTOR
    gram ^= gram >> np.uint64(29)
    low, width = gram, 1
    while 2 * width <= WINDOW - GRAM + 1:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    rest = WINDOW - GRAM + 1 - width
    low = np.minimum(low[:len(low) - rest], low[rest:])
    low ^= low >> np.uint64(32)
    low *= _FACTOR
    low ^= low >> np.uint64(32)
    return low


def whole_hashes(text: bytes, first: np.ndarray) -> np.ndarray:
    """For the 50-byte windows at the given places, a hash of all their bytes."""
    words, whole = _words(text), np.zeros(len(first), np.uint64)
    for at in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        whole = (whole ^ words[first + at]) * _FACTOR
        whole ^= whole >> np.uint64(32)
    return whole


def read_blocks(path: str) -> Iterator[tuple[list[int], list[bytes]]]:
    """(ids, texts) of a chunk in blocks of about ``BLOCK_BYTES``, in file order."""
    system, inner = open_path(path)
    with system.open_input_file(inner) as source:
        ids, texts, size = [], [], 0
        for batch in pq.ParquetFile(source).iter_batches(batch_size=256):
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids.append(NO_ID if doc_id is None else doc_id)
                texts.append(text.encode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield ids, texts
                    ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def segments(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one hash: the joined text, and per run its hash,
    document number, first window and number of windows."""
    joined = b"".join(texts)
    sizes = np.array([len(t) for t in texts])
    if len(joined) < WINDOW:
        nothing = np.empty(0, np.int64)
        return joined, nothing.astype(np.uint64), nothing, nothing, nothing
    hashes = window_hashes(joined)
    starts = np.cumsum(sizes) - sizes
    new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=new[1:])
    new[starts[starts < len(hashes)]] = True
    first = np.flatnonzero(new)
    doc = np.searchsorted(starts, first, "right") - 1
    # A run ends before the next one, or with the last window of its document.
    end = np.minimum(np.append(first[1:], len(hashes)), (starts + sizes - WINDOW + 1)[doc])
    inside = end > first
    first, doc = first[inside], doc[inside]
    return joined, hashes[first], doc, first, end[inside] - first


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _chunk_hashes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct segment hashes of a chunk in order; whether several documents
    of the chunk have them; about how many bytes their different segments take."""
    hashes, docs, sizes, marks, before = [], [], [], [], 0
    for ids, texts in read_blocks(path):
        joined, h, d, first, count = segments(texts)
        if len(h):
            marks.append(whole_hashes(joined, first) * _FACTOR + whole_hashes(joined, first + count - 1))
            hashes.append(h)
            docs.append(d + before)
            sizes.append(count + WINDOW - 1)
        before += len(ids)
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, bool), np.empty(0, np.int64)
    h, d, size, mark = (np.concatenate(x) for x in (hashes, docs, sizes, marks))
    order = np.lexsort((mark, h))
    h, d, size, mark = h[order], d[order], size[order], mark[order]
    distinct, first = np.unique(h, return_index=True)
    size[1:][(h[1:] == h[:-1]) & (mark[1:] == mark[:-1])] = 0  # the same segment again
    return distinct, np.minimum.reduceat(d, first) != np.maximum.reduceat(d, first), np.add.reduceat(size, first)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known`` (sorted)."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _shared_segments(path: str, shared: np.ndarray, spread: np.ndarray):
    """Blocks of a chunk with the segments whose hash is in ``shared`` (sorted):
    ids, texts, and per segment its hash, document, first window, windows and
    text.  Those in ``spread`` (sorted) come as single windows, each with the
    hash of its own 50 bytes."""
    for ids, texts in read_blocks(path):
        joined, h, d, first, count = segments(texts)
        hit = _among(h, shared)
        h, d, first, count = h[hit], d[hit], first[hit], count[hit]
        wide = _among(h, spread)
        if wide.any():
            times = np.where(wide, count, 1)
            turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            h, d, first, count, wide = (np.repeat(x, times) for x in (h, d, first, count, wide))
            first = first + turn
            h[wide] = whole_hashes(joined, first[wide])
            count[wide] = 1
        parts = [joined[a:b] for a, b in zip(first.tolist(), (first + count + WINDOW - 1).tolist())]
        yield ids, texts, h, d, first, count, parts


def _distinct_segments(path: str, shared: np.ndarray,
                       spread: np.ndarray) -> tuple[dict[bytes, int], list[int], list[int]]:
    """Distinct segments of a chunk with their number, hashes and smallest ids."""
    numbers: dict[bytes, int] = {}
    hashes, lowest = [], []
    for ids, _, h, d, _, _, parts in _shared_segments(path, shared, spread):
        for value, doc, part in zip(h.tolist(), d.tolist(), parts):
            number = numbers.setdefault(part, len(numbers))
            if number == len(hashes):
                hashes.append(value)
                lowest.append(ids[doc])
            elif ids[doc] < lowest[number]:
                lowest[number] = ids[doc]
    return numbers, hashes, lowest


def _suffix_owners(parts: list[bytes], lowest: np.ndarray) -> list[np.ndarray]:
    """Smallest owner of every window, by sorting the suffixes of all parts."""
    sizes = np.array([len(p) for p in parts]) + 1
    text = b"\0".join(parts) + b"\0" * 8
    symbols = np.frombuffer(text, np.uint8)[:sizes.sum()].astype(np.int64) + 1
    starts = np.cumsum(sizes) - sizes
    symbols[starts + sizes - 1] = 0
    part = np.repeat(np.arange(len(parts)), sizes)
    place = np.arange(len(symbols)) - starts[part]
    order = suffix_array(symbols)
    order = order[place[order] + WINDOW < sizes[part[order]]]
    words = _words(text)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for at in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        word = words[order + at]
        new[1:] |= word[1:] != word[:-1]
    low = np.minimum.reduceat(lowest[part[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
    owner = np.empty(len(symbols), np.int64)
    owner[order] = low
    return [owner[a:a + size - WINDOW] for a, size in zip(starts.tolist(), sizes.tolist())]


def lowest_owners(parts: list[bytes], hashes: np.ndarray, lowest: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """For every segment, runs of windows (first, end) with the smallest id of
    a document that has them.  Segments are distinct.

    Segments with different hashes have no window in common, so they are
    sorted in batches of whole hashes, about ``SORT_BYTES`` each.
    """
    owners: list[list[tuple[int, int, int]]] = [[]] * len(parts)
    order = np.argsort(hashes, kind="stable")
    ranked, order = hashes[order].tolist(), order.tolist()
    batch, size, i = [], 0, 0
    while i < len(order):
        j = i + 1
        while j < len(order) and ranked[j] == ranked[i]:
            j += 1
        if j == i + 1:  # alone with its hash: it keeps its own id
            owners[order[i]] = [(0, len(parts[order[i]]) - WINDOW + 1, int(lowest[order[i]]))]
        else:
            batch += order[i:j]
            size += sum(len(parts[k]) for k in order[i:j])
        i = j
        if batch and (size >= SORT_BYTES or i == len(order)):
            for k, owner in zip(batch, _suffix_owners([parts[k] for k in batch], lowest[batch])):
                edges = [0, *(np.flatnonzero(owner[1:] != owner[:-1]) + 1).tolist(), len(owner)]
                owners[k] = [(a, b, int(owner[a])) for a, b in zip(edges, edges[1:])]
            batch, size = [], 0
    return owners


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find and cut repeated passages of whole UTF-8 texts.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal runs removed) and ``kept_sha256`` of the bytes left.
    A null text counts as empty; a null id is smaller than any other; rows
    with equal ids do not remove each other's text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    folder = new_work_path(spark, "passage-chunks")
    texts.write.option("maxRecordsPerFile", CHUNK_ROWS).option("compression", "zstd").parquet(folder)
    chunks = sorted(spark.read.schema(texts.schema).parquet(folder).inputFiles())
    total = docs.select(F.sum(F.octet_length(text_col))).first()[0] or 0
    ranges = -(-total // RANGE_BYTES) + 12
    most = HASH_BYTES
    per_chunk = spark.range(0, len(chunks), 1, max(1, len(chunks)))

    def send_hashes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in (c for f in frames for c in f["id"].tolist()):
            hashes, several, sizes = _chunk_hashes(chunks[chunk])
            owner = _range_of(hashes, ranges)
            for r in np.unique(owner).tolist():
                mine = slice(*np.searchsorted(owner, [r, r + 1]))
                yield pd.DataFrame({"range": [r], "chunk": [chunk], "hashes": [hashes[mine].tobytes()],
                                    "several": [np.packbits(several[mine]).tobytes()],
                                    "sizes": [zstandard.compress(sizes[mine].tobytes())]})

    def find_shared(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(h, np.uint64) for h in pdf["hashes"]]
        flags = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(p)).astype(bool)
                 for s, p in zip(pdf["several"], parts)]
        sizes = np.concatenate([np.frombuffer(zstandard.decompress(s), np.int64) for s in pdf["sizes"]])
        _, inverse, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        ends = np.cumsum([len(p) for p in parts])[:-1]
        several = (count[inverse] > 1) | (np.bincount(inverse, np.concatenate(flags)) > 0)[inverse]
        wide = several & (np.bincount(inverse, sizes) > most)[inverse]
        return pd.DataFrame({"chunk": pdf["chunk"], "range": pdf["range"],
                             "shared": [p[s].tobytes() for p, s in zip(parts, np.split(several, ends))],
                             "spread": [p[s].tobytes() for p, s in zip(parts, np.split(wide, ends))]})

    def all_shared(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Hashes that several documents have, and those of them to spread."""
        pdf = pdf.sort_values("range")
        return tuple(np.frombuffer(b"".join(pdf[c]), np.uint64) for c in ("shared", "spread"))

    def send_segments(pdf: pd.DataFrame) -> pd.DataFrame:
        chunk = int(pdf["chunk"].iloc[0])
        numbers, hashes, lowest = _distinct_segments(chunks[chunk], *all_shared(pdf))
        parts, hashes, lowest = list(numbers), np.array(hashes, np.uint64), np.array(lowest, np.int64)
        owner = _range_of(hashes, ranges)
        order = np.argsort(owner, kind="stable")
        rows = []
        for mine in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
            if len(mine):
                own = [parts[i] for i in mine.tolist()]
                rows.append((int(owner[mine[0]]), chunk, mine.astype("<u4").tobytes(), hashes[mine].tobytes(),
                             lowest[mine].tobytes(), np.array([len(p) for p in own], "<u4").tobytes(),
                             zstandard.compress(b"".join(own))))
        return pd.DataFrame(rows, columns=["range", "chunk", "numbers", "hashes", "lowest", "sizes", "text"])

    def find_owners(pdf: pd.DataFrame) -> pd.DataFrame:
        known: dict[bytes, int] = {}
        hashes, lowest, where = [], [], []
        for row in pdf.itertuples():
            ends = np.cumsum(np.frombuffer(row.sizes, "<u4").astype(np.int64)).tolist()
            mine, text = [], zstandard.decompress(row.text)
            for a, b, value, low in zip([0, *ends], ends, np.frombuffer(row.hashes, np.uint64).tolist(),
                                        np.frombuffer(row.lowest, np.int64).tolist()):
                at = known.setdefault(text[a:b], len(known))
                if at == len(hashes):
                    hashes.append(value)
                    lowest.append(low)
                elif low < lowest[at]:
                    lowest[at] = low
                mine.append(at)
            where.append(mine)
        owners = lowest_owners(list(known), np.array(hashes, np.uint64), np.array(lowest, np.int64))
        answers = []
        for row, mine in zip(pdf.itertuples(), where):
            runs = [(number, *run) for number, at in zip(np.frombuffer(row.numbers, "<u4").tolist(), mine)
                    for run in owners[at]]
            answers.append(np.array(runs, np.int64).tobytes())
        return pd.DataFrame({"chunk": pdf["chunk"], "range": pdf["range"], "runs": answers})

    def cut(key: tuple, shared: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        path = chunks[int(key[0])]
        mine = all_shared(shared)
        runs = np.concatenate([np.frombuffer(a, np.int64).reshape(-1, 4) for a in answers["runs"]]
                              or [np.empty((0, 4), np.int64)])
        runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
        # Segments are numbered by first appearance, as when they were sent.
        numbers: dict[bytes, int] = {}
        first_run = np.searchsorted(runs[:, 0], np.arange(runs[-1, 0] + 2 if len(runs) else 1))
        rows = []
        for ids, texts, _, d, first, _, parts in _shared_segments(path, *mine):
            cover = np.zeros(sum(map(len, texts)) + 1, np.int64)
            number = np.array([numbers.setdefault(p, len(numbers)) for p in parts], np.int64)
            count = (first_run[number + 1] - first_run[number]) if len(number) else number
            segment = np.repeat(np.arange(len(number)), count)
            run = runs[np.repeat(first_run[number] - np.cumsum(count) + count, count) + np.arange(len(segment))]
            gone = run[:, 3] < np.array(ids, np.int64)[d[segment]]
            np.add.at(cover, first[segment][gone] + run[gone, 1], 1)
            np.add.at(cover, first[segment][gone] + run[gone, 2] + WINDOW - 1, -1)
            covered, start = np.cumsum(cover)[:-1] > 0, 0
            for doc_id, text in zip(ids, texts):
                mask = covered[start:start + len(text)]
                start += len(text)
                left = np.frombuffer(text, np.uint8)[~mask].tobytes() if mask.any() else text
                spans = int((mask[1:] > mask[:-1]).sum()) + int(mask[:1].sum())
                rows.append((None if doc_id == NO_ID else doc_id, len(text), len(text) - len(left), spans,
                             hashlib.sha256(left).hexdigest()))
        return pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]).astype(
            {"id": "Int64"})

    shared = staged(per_chunk.mapInPandas(send_hashes, "range long, chunk long, hashes binary, several binary, sizes binary")
                    .groupBy("range").applyInPandas(find_shared, "chunk long, range long, shared binary, spread binary"),
                    "shared-hashes")
    answers = staged(shared.groupBy("chunk").applyInPandas(
        send_segments, "range long, chunk long, numbers binary, hashes binary, lowest binary, sizes binary, text binary")
        .groupBy("range").applyInPandas(find_owners, "chunk long, range long, runs binary"), "window-owners")
    every = shared.unionByName(per_chunk.select(F.col("id").alias("chunk"), F.lit(-1).cast("long").alias("range"),
                                                F.lit(b"").alias("shared"), F.lit(b"").alias("spread")))
    return every.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string").withColumnRenamed("id", id_col)
