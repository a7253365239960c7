"""Exact deduplication with a two-pass Bloom filter.

The first pass marks every text hash in a Bloom filter that remembers which
bits were set more than once.  The second pass looks each hash up: a hash
with any bit set only once cannot be repeated, so its row passes straight
through; only the others are shuffled and grouped.  False positives cost a
little extra shuffling and never change the result.

The filter takes ``BITS_PER_ROW`` bits a row up to ``MAX_FILTER_BITS``.  Past
that size more rows count as possibly repeated; results stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import staged

BITS_PER_ROW = 16
MAX_FILTER_BITS = 1 << 29
PROBES = 3
SLICE_BITS = 1 << 20


def filter_bits(rows: int) -> int:
    """Filter size for ``rows`` hashes: a power of two within the bounds."""
    wanted = max(rows * BITS_PER_ROW, SLICE_BITS)
    return min(1 << (wanted - 1).bit_length(), MAX_FILTER_BITS)


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """``PROBES`` bit positions per 64-bit hash, one row per probe."""
    hashes = hashes.astype(np.uint64)
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([(hashes + step * np.uint64(i * 0x9E3779B1)) >> np.uint64(7)
                     for i in range(PROBES)]) & np.uint64(bits - 1)


def _hash_column(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("hash").to_numpy(zero_copy_only=False)


def repeated_bits(hashes: DataFrame, bits: int) -> np.ndarray:
    """Bitmap (as bytes) of the filter positions set at least twice.

    Tasks send packed positions to the owner of each slice of the filter;
    owners stream them into two small bitmaps.  The driver receives the
    bitmap alone, at most ``MAX_FILTER_BITS`` / 8 bytes.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where = np.sort(_positions(_hash_column(batch), bits).ravel())
            owner = where // SLICE_BITS
            slices, first = np.unique(owner, return_index=True)
            parts = np.split((where % SLICE_BITS).astype("<u4"), first[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(slices.astype("int32")),
                 pa.array([p.tobytes() for p in parts[:len(slices)]], pa.binary())],
                ["slice", "positions"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen, twice = None, None, None

        def result():
            return pa.RecordBatch.from_arrays(
                [pa.array([current], pa.int32()),
                 pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())],
                ["slice", "twice"])

        for batch in batches:
            for part, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if part != current:
                    if current is not None:
                        yield result()
                    current = part
                    seen, twice = np.zeros(SLICE_BITS, bool), np.zeros(SLICE_BITS, bool)
                where = np.frombuffer(packed, "<u4")
                twice[where[seen[where]]] = True
                twice[where[1:][where[1:] == where[:-1]]] = True
                seen[where] = True
        if current is not None:
            yield result()

    slices = (hashes.mapInArrow(split, "slice int, positions binary")
              .repartition("slice").sortWithinPartitions("slice")
              .mapInArrow(mark, "slice int, twice binary").collect())
    bitmap = np.zeros(bits // 8, np.uint8)
    size = SLICE_BITS // 8
    for row in slices:
        bitmap[row["slice"] * size:(row["slice"] + 1) * size] = np.frombuffer(row["twice"], np.uint8)
    return bitmap


def possible_repeat(df: DataFrame, bits: int, bitmap: np.ndarray):
    """Column function: false where the filter rules out a second equal hash.

    Only the hash travels to Python; the rest of a row stays where it is.
    """
    shared = df.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def look_up(hashes: pd.Series) -> pd.Series:
        where = _positions(hashes.to_numpy(), bits)
        hit = shared.value[where >> np.uint64(3)] >> (where & np.uint64(7)).astype(np.uint8)
        return pd.Series((hit & 1).all(axis=0))

    return look_up


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose whole texts are equal; the largest id stays.

    Returns one row per input row: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``.  A null text counts
    as empty.  A null id is smaller than any other; of rows with equal id and
    text one is kept.  An empty table gives an empty result.  Other columns,
    whatever their names, are not read.
    """
    digests = staged(docs.select(
        F.col(id_col).alias("id"),
        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("sha"))
        .withColumn("hash", F.xxhash64("sha"))
        .withColumn("row", F.monotonically_increasing_id()), "text-digests")
    bits = filter_bits(digests.count())
    look_up = possible_repeat(digests, bits, repeated_bits(digests.select("hash"), bits))
    flagged = digests.withColumn("repeated", look_up("hash"))
    again = flagged.where("repeated")
    groups = staged(again.groupBy("sha").agg(F.max(F.struct("id", "row")).alias("keep"),
                                             F.count(F.lit(1)).alias("size")), "copy-groups")
    single = flagged.where("not repeated").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "sha")
    grouped = again.join(groups, "sha").select(
        "id", F.col("keep.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"), "sha")
    return single.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one whole row of every group of equal texts, that of the largest id.

    Rows that the filter clears are not shuffled.  Nulls, ties and empty
    tables are treated as in ``exact_copies``; all columns are carried.
    """
    rows = docs.select(F.struct("*").alias("doc"),
                       F.xxhash64(F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)).alias("hash"))
    hashes = staged(rows.select("hash"), "text-hashes")
    bits = filter_bits(hashes.count())
    flagged = rows.withColumn("repeated", possible_repeat(hashes, bits, repeated_bits(hashes, bits))("hash"))
    best = (flagged.where("repeated")
            .groupBy(F.sha2(F.coalesce(F.col(f"doc.{text_col}"), F.lit("")), 256).alias("sha"))
            .agg(F.max_by("doc", F.struct(f"doc.{id_col}")).alias("doc")))
    single = flagged.where("not repeated")
    return single.select("doc.*").unionByName(best.select("doc.*"))
