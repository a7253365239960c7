"""Ranked lexical search: the best documents for each of many queries.

A document is a vector with an impact for every term it holds, a query one with
the weight of its terms; a score is their inner product.  Tasks sort their
documents by vector length and cut them into buckets.  By the Cauchy-Schwarz
inequality no document of a bucket can score more than the query's length times
the bucket's greatest length, so a bucket below a query's tenth best score so far
is skipped.  Inside a bucket the same threshold bounds single coordinates: a
document whose normalised impact for a query term lies below its bound can't
reach it either.  What survives is scored exactly in integers.

Queries are taken in blocks of bounded size.  Texts are read once for a block;
what stays of a document are its counts of the block's terms.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import staged

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCK_TERMS = 200_000  # of all queries in a block
BUCKET = 1_000
TASK_ENTRIES = 4_000_000  # counts that a task sorts at once
FIRST_DOCUMENTS = 2_000
NO_ID = (1 << 63) - 1
SLACK = 1 + 1e-9
VECTORS = "id long, n long, terms binary, counts binary"
FOUND = "query int, id long, score long"


@dataclass
class Queries:
    """A block of queries: ids, and per query the sorted numbers of its terms."""

    names: list[str | None]
    terms: list[np.ndarray]
    vocabulary: dict[bytes, int]


@dataclass
class Weights:
    """Term weights, and what the length of a document is measured by."""

    term: np.ndarray
    documents: int
    total: int

    def impacts(self, n: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Impact of terms that occur ``counts`` times in documents of ``n`` terms."""
        m = 100 - 90 + (90 * n * self.documents) // self.total
        return (1_000_000_000 * counts) // (1000 * counts + 8 * m)


def _query_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Queries]:
    found = F.regexp_extract_all(F.translate(F.col(text_col), UPPER, UPPER.lower()), F.lit(TERM_PATTERN), F.lit(0))
    queries = items.select(F.col(id_col).cast("string").alias("name"), found.alias("terms")).groupBy("name").agg(
        F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    block, size = Queries([], [], {}), 0
    for row in queries.toLocalIterator():
        words = [w.encode() for w in row["terms"]]
        block.names.append(row["name"])
        block.terms.append(np.array(sorted(block.vocabulary.setdefault(w, len(block.vocabulary)) for w in words), np.int64))
        size += len(words)
        if size >= BLOCK_TERMS:
            yield block
            block, size = Queries([], [], {}), 0
    if block.vocabulary:
        yield block


def _count_terms(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.vocabulary.get
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                words = TERM.findall((text.as_py() or "").encode("utf-8", "replace").lower())
                seen = Counter(map(number, words))
                seen.pop(None, None)
                sizes.append(len(words))
                terms.append(np.fromiter(seen, "<i4", len(seen)).tobytes())
                counts.append(np.fromiter(seen.values(), "<i4", len(seen)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()),
                 pa.array(counts, pa.binary())], ["id", "n", "terms", "counts"])

    return count


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of the task hold each term."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        part = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=len(total))
        part[:len(total)] += total
        total = part
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])


class Bucket:
    """Documents of similar length, their impacts listed by term."""

    def __init__(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, lengths: np.ndarray):
        order = np.argsort(term, kind="stable")
        self.ids, self.lengths, self.longest = ids, lengths, float(lengths.max())
        self.doc, self.impact, term = doc[order], impact[order], term[order]
        self.held, self.first = np.unique(term, return_index=True)
        self.end = np.append(self.first[1:], len(term))

    def search(self, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the documents that score ``least`` or more."""
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        length = math.sqrt(float(weights.sum()))
        if length * self.longest * SLACK < least or not length:
            return nothing
        at = np.minimum(np.searchsorted(self.held, terms), len(self.held) - 1)
        here = self.held[at] == terms
        cosine = min(1.0, least / (length * self.longest * SLACK))
        share = np.sqrt(weights) / length
        bound = share * cosine - np.sqrt((1 - share ** 2) * (1 - cosine ** 2))
        if (bound[~here] > 1e-9).any() or not here.any():
            return nothing
        at, weights, bound = at[here], weights[here], bound[here]
        allowed = None
        for i in np.flatnonzero(bound > 1e-9).tolist():
            rows = slice(self.first[at[i]], self.end[at[i]])
            near = self.impact[rows] * math.sqrt(weights[i]) * SLACK >= bound[i] * self.lengths[self.doc[rows]]
            reached = np.zeros(len(self.ids), bool)
            reached[self.doc[rows][near]] = True
            allowed = reached if allowed is None else allowed & reached
        count = self.end[at] - self.first[at]
        rows = np.repeat(self.first[at] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        weight = np.repeat(weights, count)
        if allowed is not None:
            kept = allowed[self.doc[rows]]
            rows, weight = rows[kept], weight[kept]
        scores = np.zeros(len(self.ids), np.int64)
        np.add.at(scores, self.doc[rows], weight * self.impact[rows])
        good = np.flatnonzero(scores >= max(1, least))
        return self.ids[good], scores[good]


def _buckets(batch: list[pa.RecordBatch], weights: Weights) -> Iterator[Bucket]:
    table = pa.Table.from_batches(batch)
    ids = table.column("id").fill_null(NO_ID).to_numpy()
    term, count = (np.frombuffer(b"".join(table.column(c).to_pylist()), "<i4").astype(np.int64) for c in ("terms", "counts"))
    sizes = np.array([len(t) // 4 for t in table.column("terms").to_pylist()])
    doc = np.repeat(np.arange(len(ids)), sizes)
    impact = weights.impacts(table.column("n").to_numpy()[doc], count)
    lengths = np.sqrt(np.bincount(doc, weights.term[term] * impact.astype(np.float64) ** 2, len(ids)))
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    place = np.full(len(ids), -1)
    place[order] = np.arange(len(order))
    rows = np.argsort(place[doc], kind="stable")
    edges = np.searchsorted(place[doc][rows], np.arange(0, len(order) + BUCKET, BUCKET))
    for i, (a, b) in enumerate(zip(edges, edges[1:])):
        mine, members = rows[a:b], order[i * BUCKET:(i + 1) * BUCKET]
        yield Bucket(ids[members], place[doc[mine]] - i * BUCKET, term[mine], impact[mine], lengths[members])


def _search(shared, weights_of, least_of, top: int):
    """Best ``top`` documents of a task for each query of the block."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value, weights_of.value
        least = list(least_of.value) if least_of else [1] * len(queries.terms)
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries.terms]

        def examine(held: list[pa.RecordBatch]) -> None:
            for bucket in _buckets(held, weights):
                for q, terms in enumerate(queries.terms):
                    ids, scores = bucket.search(terms, weights.term[terms], least[q])
                    if len(ids):
                        ids, scores = np.append(best[q][0], ids), np.append(best[q][1], scores)
                        order = np.lexsort((ids, -scores))[:top]
                        best[q] = ids[order], scores[order]
                        if len(order) == top:
                            least[q] = max(least[q], int(scores[order[-1]]))

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.column("terms").nbytes // 4
            if size >= TASK_ENTRIES:
                examine(held)
                held, size = [], 0
        if held:
            examine(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best), dtype=np.int32), [len(ids) for ids, _ in best])),
             pa.array(np.concatenate([ids for ids, _ in best])), pa.array(np.concatenate([s for _, s in best]))],
            ["query", "id", "score"])

    return search


def _search_block(docs: DataFrame, queries: Queries, top: int) -> DataFrame | None:
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(queries)
    vectors = staged(docs.mapInArrow(_count_terms(shared), VECTORS), "term-counts")
    documents, total = vectors.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    if not documents:
        return None
    holders = np.zeros(len(queries.vocabulary), np.int64)
    for row in vectors.select("terms").mapInArrow(_holders, "term long, documents long").groupBy("term").agg(
            F.sum("documents").alias("documents")).collect():
        holders[row["term"]] = row["documents"]
    weights = spark.sparkContext.broadcast(Weights(np.array(
        [math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64),
        documents, total))
    # A few documents with many of the terms give every query a threshold to start with.
    first = vectors.orderBy(F.octet_length("terms").desc()).limit(FIRST_DOCUMENTS)
    least = np.ones(len(queries.terms), np.int64)
    for row in first.mapInArrow(_search(shared, weights, None, top), FOUND).groupBy("query").agg(
            F.min("score").alias("least"), F.count(F.lit(1)).alias("n")).where(F.col("n") == top).collect():
        least[row["query"]] = row["least"]
    found = vectors.where(F.octet_length("terms") > 0).mapInArrow(
        _search(shared, weights, spark.sparkContext.broadcast(least), top), FOUND)
    names = spark.createDataFrame(list(enumerate(queries.names)), "query int, name string")
    return staged(found, "search-results").join(F.broadcast(names), "query").drop("query")


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``top`` highest-scoring documents for each item, best first.

    Returns the item's id, ``rank`` (from 1), the document's id and ``score``.
    Terms are runs of letters, digits and non-ASCII characters with A-Z
    lower-cased.  Equal scores go by ascending id, null ids last.  Texts without
    terms, null ones included, are never found, and items without terms find
    nothing; rows that share an item's id make one query of all their terms; an
    empty table gives an empty result.  Ids of documents are integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = [_search_block(texts, queries, top) for queries in _query_blocks(items, item_col, item_text_col)]
    blocks = [b for b in blocks if b is not None]
    found = (reduce(DataFrame.unionByName, blocks) if blocks
             else docs.sparkSession.createDataFrame([], "id long, score long, name string"))
    order = Window.partitionBy("name").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("name").cast(items.schema[item_col].dataType).alias(item_col), "rank",
                         F.when(F.col("id") != NO_ID, F.col("id")).alias(id_col), "score")
