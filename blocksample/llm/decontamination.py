"""Benchmark decontamination with an FM-index per shard of documents.

Tasks cut their documents into shards, index the words of each shard and look
up every benchmark phrase in it.  Only words that occur in a phrase matter, so
a shard keeps just the stretches of such words that are long enough for one.
Documents are not shuffled.  Benchmark items are staged in blocks that tasks
read one after another, so neither the driver nor a task holds them all.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_work_path
from .fm_index import FMIndex
from .storage import open_path

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BREAK = 1
ITEMS_PER_BLOCK = 5_000
SHARD_BYTES = 4_000_000
RESULT = ("struct<n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
          "spans:array<struct<first:bigint,last:bigint>>>")


def words(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words: runs of digits, letters and non-ASCII characters."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


class Phrases:
    """The windows of one block of benchmark items, as word numbers."""

    def __init__(self, items: list[tuple[str, str | None]], window: int, shortest: int):
        self.word_ids: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            ids = [self.word_ids.setdefault(w, len(self.word_ids) + BREAK + 1) for w in words(text)]
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if len(ids) >= shortest else 0):
                owners[tuple(ids[i:i + size])].add(item_id)
        self.by_length: dict[int, tuple[np.ndarray, list[set[str]]]] = {}
        for size in sorted({len(p) for p in owners}):
            same = [p for p in owners if len(p) == size]
            self.by_length[size] = np.array(same, np.int64), [owners[p] for p in same]


@lru_cache(maxsize=1)
def _phrases(path: str, window: int, shortest: int) -> Phrases:
    system, inner = open_path(path)
    table = pq.read_table(inner, filesystem=system)
    return Phrases(list(zip(table["item"].to_pylist(), table["text"].to_pylist())), window, shortest)


def _search(shard: list[bytes], phrases: Phrases) -> Iterator[tuple[int, int, set[str]]]:
    """(first word, length, items) of every phrase occurrence in the shard."""
    if not phrases.by_length:
        return
    ids = np.fromiter((phrases.word_ids.get(w, BREAK) for w in shard), np.int64, len(shard))
    edge = np.diff(np.concatenate([[False], ids > BREAK, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    long = ends - starts >= min(phrases.by_length)
    starts, sizes = starts[long], (ends - starts)[long] + 1  # with the break that ends a stretch
    if not len(starts):
        return
    kept = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    index = FMIndex(ids[kept])
    for size, (patterns, owners) in phrases.by_length.items():
        low, high = index.search(patterns)
        found = np.flatnonzero(high > low)
        count = (high - low)[found]
        rows = np.repeat(low[found] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        for at, phrase in zip(kept[index.locate(rows)].tolist(), np.repeat(found, count).tolist()):
            yield at, size, owners[phrase]


def search_shard(texts: list[str | None], blocks: list[str], window: int, shortest: int) -> list[dict]:
    """What ``contamination`` returns, for the texts of one shard."""
    shard, starts = [], []
    for text in texts:
        starts.append(len(shard))
        shard += words(text)
        shard.append(b"")  # no phrase crosses from one document to the next
    starts = np.array(starts)
    cover = np.zeros(len(shard) + 1, np.int64)
    items: dict[int, set[str]] = defaultdict(set)
    for block in blocks:
        for at, size, owners in _search(shard, _phrases(block, window, shortest)):
            cover[at] += 1
            cover[at + size] -= 1
            items[int(np.searchsorted(starts, at, "right")) - 1] |= owners
    edge = np.diff(np.concatenate([[0], np.cumsum(cover) > 0]).astype(np.int8))
    firsts, lasts = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
    spans = defaultdict(list)
    for doc, first, last in zip((np.searchsorted(starts, firsts, "right") - 1).tolist(),
                                firsts.tolist(), lasts.tolist()):
        spans[doc].append({"first": first - int(starts[doc]), "last": last - int(starts[doc])})
    sizes = np.diff(np.append(starts, len(shard))) - 1
    return [{"n_words": int(size), "n_hit": sum(s["last"] - s["first"] + 1 for s in spans[i]),
             "n_items": len(items[i]), "spans": spans[i],
             "items_sha256": hashlib.sha256(",".join(sorted(items[i])).encode()).hexdigest()}
            for i, size in enumerate(sizes.tolist())]


def contamination(items: DataFrame, window: int = 10, id_col: str = "item_id", text_col: str = "text",
                  shortest: int = 1):
    """Column function that looks for benchmark items in a text column.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one; items of fewer than ``shortest`` words, and those without any,
    match nothing.  The result is a struct:
    ``n_words`` of the text, ``n_hit`` words inside occurrences, ``n_items``,
    ``items_sha256`` of the sorted item ids joined by commas, and the merged
    ``spans`` of words to remove (first and last, from 0).  A null text has no
    words; a null item id counts as an empty one; repeated items count once.
    """
    spark = items.sparkSession
    path = new_work_path(spark, "benchmark")
    (items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"),
                  F.col(text_col).alias("text"))
     .write.option("maxRecordsPerFile", ITEMS_PER_BLOCK).parquet(path))
    blocks = sorted(spark.read.schema("item string, text string").parquet(path).inputFiles())
    schema = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()),
                        ("items_sha256", pa.string()),
                        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])

    @F.arrow_udf(RESULT)
    def look_up(texts: pa.Array) -> pa.Array:
        rows, shard, size = [], [], 0
        for text in texts:
            shard.append(text.as_py())
            size += len(shard[-1] or "")
            if size >= SHARD_BYTES:
                rows += search_shard(shard, blocks, window, shortest)
                shard, size = [], 0
        return pa.array(rows + (search_shard(shard, blocks, window, shortest) if shard else []), schema)

    return look_up


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = 10,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document what ``contamination`` finds, and ``contaminated``."""
    found = contamination(items, window)(F.col(text_col))
    return docs.select(F.col(id_col), found.alias("found")).select(
        id_col, "found.n_words", "found.n_hit", "found.n_items", "found.items_sha256",
        (F.col("found.n_hit") > 0).alias("contaminated"), "found.spans")
