"""Near-duplicate detection with HyperMinHash sketches.

A document is its set of word shingles.  Its sketch has one small register per
bucket of shingle hashes: the leading zeros of the smallest hash there and ten
bits after them.  Documents that agree on a whole band of registers are
candidates.  Inside a connected group of candidates the Jaccard similarity is
first estimated from the registers, corrected for chance collisions, and pairs
near the threshold or above are confirmed on their full sets.

Documents with equal sets are one node throughout, named by the smallest id and
a hash of its text, because an id can stand for several texts.  Groups of candidates are
cut into blocks of bounded size and every pair of blocks is compared; a Bloom
filter of the candidates keeps all other texts from being shuffled.  So no
task holds a large group and no link is lost; tasks return a spanning forest
of links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import connected_components
from .exact_dedup import filter_bits, possible_repeat, repeated_bits
from .storage import staged

BANDS = 44
BAND_MATCH = 0.27  # chance that one band agrees at the threshold; all 44 differ once in a million
MANTISSA_BITS = 10
HASH_BITS = 52
BLOCK = 96
MARGIN = 0.2
ODD = np.uint64(0x9E3779B97F4A7C15)
NODE = pa.struct([("id", pa.int64()), ("text_hash", pa.int64())])
LINK = "a struct<id:bigint,text_hash:bigint>, b struct<id:bigint,text_hash:bigint>"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, A-Z lower-cased.
    Fewer words form one shingle; a text without words has none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    size = min(size, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    combined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        combined = (combined ^ hashes[i:len(words) - size + 1 + i]) * ODD
        combined ^= combined >> np.uint64(29)
    return np.unique(_mix(combined))


def band_rows(threshold: float) -> int:
    """Registers per band."""
    return max(1, round(math.log(BAND_MATCH) / math.log(threshold)))


def sketch(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Registers of a non-empty set.  An empty bucket borrows from another one,
    tried in an order that depends on the bucket alone."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    value = _mix(hashes ^ ODD) >> np.uint64(64 - HASH_BITS)
    low = np.full(buckets, 1 << HASH_BITS, np.uint64)
    order = np.argsort(bucket, kind="stable")
    filled, first = np.unique(bucket[order], return_index=True)
    low[filled] = np.minimum.reduceat(value[order], first)
    part, exponent = np.frexp(low.astype(np.float64) + 1)
    registers = ((HASH_BITS + 1 - exponent) << MANTISSA_BITS) | ((part * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    full = np.zeros(buckets, bool)
    full[filled] = True
    source, turn = np.arange(buckets), 0
    empty = np.flatnonzero(~full)
    while len(empty):
        turn += 1
        tried = _mix((empty * 1_000_003 + turn).astype(np.uint64)) % np.uint64(buckets)
        source[empty] = tried
        empty = empty[~full[tried.astype(np.int64)]]
    return registers[source].astype(np.uint16)


def _level_shares(sizes: np.ndarray, buckets: int) -> np.ndarray:
    """Chance of each leading-zero count, for sets of the given sizes."""
    edge = 0.5 ** np.arange(HASH_BITS)
    above = (1 - edge)[None, :] ** np.maximum(1, sizes / buckets)[:, None]
    return np.diff(above, axis=1, append=1.0)


def estimated_similarity(registers: np.ndarray, sizes: np.ndarray, i: int) -> np.ndarray:
    """Jaccard similarity of set ``i`` with every set, from the share of equal
    registers less those that chance explains."""
    equal = (registers == registers[i]).mean(axis=1)
    shares = _level_shares(sizes, registers.shape[1])
    chance = shares @ shares[i] / (1 << MANTISSA_BITS)
    return (equal - chance) / (1 - chance)


def spanning_links(sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links of a spanning forest of the sets at least ``threshold`` similar."""
    buckets = band_rows(threshold) * BANDS
    registers = np.stack([sketch(s, buckets) for s in sets])
    sizes = np.array([len(s) for s in sets])
    values, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        others = np.flatnonzero((group != group[i]) & (np.arange(len(sets)) > i))
        if len(others):
            others = others[estimated_similarity(registers, sizes, i)[others] >= threshold - MARGIN]
        if not len(others):
            continue
        mine = np.zeros(len(values), np.int64)
        mine[tokens[starts[i]:starts[i] + sizes[i]]] = 1
        for j in others.tolist():
            shared = int(mine[tokens[starts[j]:starts[j] + sizes[j]]].sum())
            if group[i] != group[j] and 100 * shared >= round(100 * threshold) * (sizes[i] + sizes[j] - shared):
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def _bands(size: int, threshold: float):
    rows = band_rows(threshold)
    schema = pa.struct([("n", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])
    powers = _mix(np.arange(1, rows + 1).astype(np.uint64)) | np.uint64(1)

    @F.arrow_udf(T.StructType([T.StructField("n", T.LongType()), T.StructField("digest", T.BinaryType()),
                               T.StructField("bands", T.ArrayType(T.LongType()))]))
    def sketched(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            hashes = shingles(text.as_py(), size)
            bands = []
            if len(hashes):
                registers = sketch(hashes, rows * BANDS).reshape(BANDS, rows).astype(np.uint64)
                bands = _mix((registers * powers).sum(axis=1) ^ _mix(np.arange(BANDS).astype(np.uint64)))
                bands = bands.astype(np.int64).tolist()
            out.append({"n": len(hashes), "bands": bands,
                        "digest": xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None})
        return pa.array(out, schema)

    return sketched


def _compare(size: int, threshold: float):
    """Streams rows sorted by comparison key; links the texts of each key."""
    def links(key: tuple, rows: list[tuple]) -> Iterator[tuple]:
        sets = [shingles(text, size) for _, text in rows]
        for i, j in spanning_links(sets, threshold):
            yield rows[i][0], rows[j][0]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            found = []
            for *key, node, text in zip(*[c.to_pylist() for c in batch.columns]):
                if key != current:
                    found += links(current, rows) if len(rows) > 1 else ()
                    current, rows = key, []
                rows.append((node, text))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], NODE) for i in (0, 1)], ["a", "b"])
        found = list(links(current, rows)) if len(rows) > 1 else []
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], NODE) for i in (0, 1)], ["a", "b"])

    return compare


def _node(id_col: str, text_col: str):
    return F.struct(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"))


def _grouped(docs: DataFrame, size: int, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """(``id`` with the hash of the text, ``n``, ``component_id``) of every row."""
    rows = docs.select(_node(id_col, text_col).alias("id"), F.col(text_col).alias("text"))
    sketches = staged(rows.select("id", _bands(size, threshold)("text").alias("s")).select("id", "s.*"), "sketches")
    nodes = staged(sketches.where("n > 0 and id.id is not null").groupBy("digest").agg(
        F.min("id").alias("node"), F.first("bands").alias("bands")), "distinct-sets")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = staged(banded.groupBy("band").agg(F.min("node").alias("low"), F.count(F.lit(1)).alias("size"))
                    .where("size > 1").select("band", "low"), "shared-bands")
    candidates = staged(connected_components(
        banded.join(shared, "band").select(F.col("node").alias("a"), F.col("low").alias("b"))), "candidates")
    sizes = staged(candidates.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")),
                   "candidate-groups")
    # Each document goes to every pair of blocks that its own block is part of.
    blocks = (candidates.join(sizes, "component")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    # Texts that can't be candidates stay where they are.
    named = candidates.select(F.xxhash64("node").alias("hash"))
    bits = filter_bits(named.count())
    wanted = possible_repeat(named, bits, repeated_bits(named.unionByName(named), bits))
    texts = (rows.where(wanted(F.xxhash64("id"))).join(candidates.select("node"), F.col("id") == F.col("node"), "left_semi")
             .dropDuplicates(["id"]))
    keys = ["component", "i", "j"]
    links = staged(blocks.join(texts, blocks["node"] == texts["id"]).select(*keys, "node", "text")
                   .repartition(*keys).sortWithinPartitions(*keys)
                   .mapInArrow(_compare(size, threshold), LINK), "near-copy-links")
    found = connected_components(links)
    groups = staged(nodes.select("digest", "node").join(found, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")), "near-copy-groups")
    return sketches.join(groups, "digest", "left").select(
        "id", "n", F.when(F.col("id.id").isNotNull(), F.coalesce("component.id", "id.id")).alias("component_id"))


def near_copies(docs: DataFrame, size: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets are at least ``threshold`` similar.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (smallest id reachable over links) and ``kept`` (it is that document).  A
    text without words is linked with nothing.  Rows with a null id are
    grouped like others under a null ``component_id`` of their own and kept;
    rows that repeat an id are grouped by their own texts.  ``threshold`` counts in whole
    hundredths.
    """
    return _grouped(docs, size, threshold, id_col, text_col).select(
        F.col("id.id").alias(id_col), F.col("n").alias("n_shingles"), "component_id").withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame, size: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group of near copies,
    with all its columns.  Rows with a null id stay."""
    dropped = staged(_grouped(docs, size, threshold, id_col, text_col).where("id.id != component_id")
                     .select(F.col("id.id").alias("dropped"), "id.text_hash").distinct(), "dropped-copies")
    return docs.join(dropped, (docs[id_col] == dropped["dropped"])
                     & (F.xxhash64(docs[text_col]) == dropped["text_hash"]), "left_anti")
