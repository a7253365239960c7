"""Shard assignment by jump consistent hashing.

A row's shard follows from its stable key and the number of shards alone;
there is no ring table to store.  Growing from n to n + 1 shards moves one
row in n + 1, always into the new shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import staged

MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard in [0, shards) of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    live = np.arange(len(state))
    jump = np.zeros(len(state), np.int64)
    while len(live):
        shard[live] = jump[live]
        state[live] = state[live] * MULTIPLIER + np.uint64(1)
        scale = (state[live] >> np.uint64(33)).astype(np.float64) + 1.0
        jump[live] = ((shard[live] + 1) * (float(1 << 31) / scale)).astype(np.int64)
        live = live[jump[live] < shards]
    return shard


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Give every row a shard and a gapless place (``slot``) in it.

    Returns the id, ``size`` (UTF-8 bytes plus one; null text: 1),
    ``text_crc32``, ``law`` ("key"), ``shard``, ``slot`` and ``grown_shard``,
    the shard with one shard more.  Rows with equal ids share a shard; a null
    id is a key of its own.  An empty table gives an empty result.

    Slots need no sort: tasks number their own rows per shard, and a table of
    rows per task and shard supplies each task's offset.
    """
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8")
    narrow = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col)).alias("key"),
                         (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, filled = TaskContext.get().partitionId(), np.zeros(shards, np.int64)
        for batch in batches:
            key = batch.column("key").to_numpy(zero_copy_only=False)
            shard, grown = jump_hash(key, shards), jump_hash(key, shards + 1)
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            first = np.cumsum(counts) - counts
            place = np.empty(len(key), np.int64)
            place[order] = np.arange(len(key)) - first[shard[order]] + filled[shard[order]]
            filled += counts
            columns = {"shard": pa.array(shard.astype(np.int32)),
                       "grown_shard": pa.array(grown.astype(np.int32)), "place": pa.array(place),
                       "task": pa.array(np.full(len(key), task, np.int32))}
            for name, column in columns.items():
                batch = batch.append_column(name, column)
            yield batch

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in narrow.schema)
    placed = staged(narrow.mapInArrow(
        place, f"{fields}, shard int, grown_shard int, place long, task int"), "shard-places")
    before = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = staged(placed.groupBy("shard", "task").count().select(
        "shard", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")),
        "shard-offsets")
    return placed.join(offsets, ["shard", "task"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("key").alias("law"), "shard",
        (F.col("offset") + F.col("place")).alias("slot"), "grown_shard")
