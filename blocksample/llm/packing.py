"""Best-fit packing of token sequences with certified repacking.

Documents are cut into pieces no longer than a sequence.  Pieces are dealt to
partitions at random and each partition packs its own by best-fit decreasing.
Dual-feasible functions give a lower bound on the sequences a partition needs;
where the packing meets the bound it is certified and kept, but for its
emptiest sequence.  Partitions with a gap exchange their documents: what they
hold is dealt anew, with the sequences left over, and packed again.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import staged
from .tokens import encoder

PIECES_PER_PARTITION = 4096
MAX_ROUNDS = 4


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Sequences that ``sizes`` need at least, by two families of
    dual-feasible functions."""
    if not len(sizes):
        return 0
    size, count = np.unique(sizes.astype(np.int64), return_counts=True)
    best = -(-int((size * count).sum()) // capacity)
    for small in size[size <= capacity // 2]:
        # Sizes above capacity - small fill a sequence; sizes below small are free.
        weight = np.where(size > capacity - small, capacity, np.where(size >= small, size, 0))
        best = max(best, -(-int((weight * count).sum()) // capacity))
    for k in range(1, 20):
        # Sizes are rounded down to multiples of 1/k, exact multiples of 1/(k+1) kept.
        scaled = size * (k + 1)
        weight = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((weight * count).sum()) // (capacity * k)))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece."""
    where, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some sequence has r places left
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, sequence, used = capacity, used, used + 1
        where[i], offset[i] = sequence, capacity - room
        if not by_room[room - size]:
            rooms |= 1 << (room - size)
        by_room[room - size].append(sequence)
    return where, offset


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut what is longer than
    ``capacity``; per piece its place in the document, length and checksum."""
    end, step = struct.pack("<I", end_id), capacity * 4
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for at in range(0, len(texts), 256):
                ids = batch.column("id").slice(at, 256).to_pylist()
                rows = []
                for doc_id, packed in zip(ids, encoder(tokenizer).encode(texts.slice(at, 256).to_pylist())):
                    packed += end
                    rows += [(doc_id, i // step, i // 4, min(step, len(packed) - i) // 4,
                              zlib.crc32(packed[i:i + step])) for i in range(0, len(packed), step)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _pack_partition(capacity: int):
    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        sizes = pdf["length"].to_numpy()
        where, offset = best_fit_decreasing(sizes, capacity)
        fill = np.bincount(where, weights=sizes)
        certified = len(fill) <= lower_bound(sizes, capacity)
        return pdf.assign(sequence=where, offset=offset, certified=certified,
                          free=(where == fill.argmin()) if certified else True)
    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Put pieces (``length`` at most ``capacity``) into few sequences.

    Adds ``sequence_id`` and ``offset``; each sequence is filled from 0
    without gaps.  Every piece is placed, repeated rows included.
    """
    pieces = staged(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    fields = [f for f in pieces.schema.names if f != "row"]
    full = pieces.where(F.col("length") == capacity).select(
        *fields, F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    schema += ", part int, sequence long, offset long, certified boolean, free boolean"

    def placed(rows: DataFrame, turn: int) -> DataFrame:
        number = F.col("part").cast("long") * (PIECES_PER_PARTITION * 64) + F.col("sequence")
        return rows.select(*fields, (-1 - number * MAX_ROUNDS - turn).alias("sequence_id"), "offset")

    result, pool = full, pieces.where(F.col("length") < capacity)
    waiting, held = None, None  # where the pool lies now, and in how many sequences
    for turn in range(MAX_ROUNDS):
        parts = max(1, -(-pool.count() // PIECES_PER_PARTITION))
        dealt = pool.withColumn("part", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(parts)).cast("int"))
        packed = staged(dealt.groupBy("part").applyInPandas(_pack_partition(capacity), schema), "packed")
        sequences = packed.groupBy("part", "sequence").agg(F.first("free").alias("free"))
        total, free = sequences.agg(F.count(F.lit(1)), F.count_if("free")).first()
        if held is not None and total >= held:
            break  # dealing anew gained nothing
        result = result.unionByName(placed(packed.where("not free"), turn))
        waiting, held = placed(packed.where("free"), turn), free
        pool = packed.where("free").select(*pieces.columns)
        if parts == 1:
            break
    return result.unionByName(waiting)


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenize and pack a whole corpus: one row per piece.

    A null text counts as empty and still holds the end id.  A null id and
    repeated ids are packed like any other row; an empty table gives no rows.
    """
    return pack_pieces(token_pieces(docs, tokenizer, capacity), capacity)
