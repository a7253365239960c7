"""Token totals kept up to date by signed changes.

A store holds additive totals per source, language and tokenizer version as
one small table of signed changes per batch.  An insert adds a document's
counts, a delete subtracts them, and a revised count does both.  Current
totals are the sum over the committed batches; no document is counted again.

A batch is committed by creating one file named after it, which the file
system does at most once.  A repeated or concurrent commit of the same batch
changes nothing, and tables of attempts that died before that are not read.
"""

from __future__ import annotations

import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_work_path
from ..sources.blockstore import path_exists
from ..sources.tables import read_table
from .exact_dedup import exact_copies
from .storage import staged
from .tokens import encoder, tokenizer_path

KEYS = ["source", "lang", "tokenizer"]
TOTALS = ["documents", "tokens", "bytes"]
CHANGES = ", ".join([*[f"{c} string" for c in KEYS], *[f"{c} long" for c in TOTALS]])


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Every row with ``tokens`` in place of its text; a null text has none."""
    rest = docs.drop(text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0)
            counts = []
            for at in range(0, len(texts), 256):
                counts += [len(ids) // 4 for ids in encoder(tokenizer).encode(texts.slice(at, 256).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(counts, pa.int64())], names)

    names = [*rest.columns, "tokens"]
    types = [*[f.dataType for f in rest.schema], T.LongType()]
    return docs.select(F.coalesce(text_col, F.lit("")).alias(text_col), *rest.columns).mapInArrow(
        count, T.StructType([T.StructField(n, t) for n, t in zip(names, types)]))


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add documents; ``counts`` has the keys, ``tokens`` and ``bytes``."""
    return counts.select(*KEYS, F.lit(1).cast("long").alias("documents"), "tokens", "bytes")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take documents with these counts out again."""
    return inserted(counts).select(*KEYS, *[(-F.col(c)).alias(c) for c in TOTALS])


def revised(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace old counts, or old keys, by new ones."""
    return deleted(old).unionByName(inserted(new))


def _publish(spark: SparkSession, store: str, batch: str, attempt: str) -> bool:
    """Name the attempt that holds a batch; false if another one does already.

    The name is written elsewhere and moved into place as a whole, so a crash
    leaves the batch either committed or free to be tried again.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    conf = spark._jsc.hadoopConfiguration()
    written, path = hadoop.Path(f"{store}/attempts/{attempt}"), _commit_path(spark, store, batch)
    files = path.getFileSystem(conf)
    out = files.create(written, False)
    out.write(attempt.encode())
    out.close()
    files.mkdirs(path.getParent())
    never_replace = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(files.getUri(), conf).rename(written, path, never_replace)
    except Exception:
        if files.exists(path):
            return False
        raise
    return True


def _commit_path(spark: SparkSession, store: str, batch: str):
    return spark._jvm.org.apache.hadoop.fs.Path(f"{store}/commits/{urllib.parse.quote(batch, safe='')}")


def is_committed(spark: SparkSession, store: str, batch: str) -> bool:
    path = _commit_path(spark, store, batch)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def commit_attempt(spark: SparkSession, store: str, batch: str, attempt: str) -> bool:
    """Commit a batch whose changes are written under ``attempt``; false if it
    was there.  A batch that changes nothing may have no files."""
    for table in ("changes", "documents"):
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/{table}/{attempt}")
        path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return _publish(spark, store, batch, attempt)


def commit_changes(changes: DataFrame, store: str, batch: str) -> bool:
    """Add one batch of signed changes to the store; false if it was there.

    Changes are summed per key before they are written, so a batch takes as
    many rows as it has keys.  Null keys form groups of their own.
    """
    spark = changes.sparkSession
    if is_committed(spark, store, batch):
        return False
    attempt = uuid.uuid4().hex
    changes.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in TOTALS]).write.parquet(f"{store}/changes/{attempt}")
    return _publish(spark, store, batch, attempt)


def committed_attempts(spark: SparkSession, store: str) -> list[str]:
    """Names of the attempts that hold the committed batches."""
    if not path_exists(spark, f"{store}/commits"):
        return []
    return [r[0] for r in spark.read.text(f"{store}/commits").collect()]


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """Current totals per source, language and tokenizer version.

    Keys whose documents are all gone are left out.
    """
    attempts = committed_attempts(spark, store)
    changes = spark.read.schema(CHANGES).parquet(*[f"{store}/changes/{a}" for a in attempts]) if attempts \
        else spark.createDataFrame([], CHANGES)
    return (changes.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in TOTALS])
            .where("documents != 0 or tokens != 0 or bytes != 0"))


def corpus_token_totals(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                        tokenizer: str = "byte_bpe_50k") -> DataFrame:
    """Token totals of all documents, and beside them those without copies.

    Three batches build them: all documents with a quick estimate of four
    bytes a token, the exact counts as a revision, and the deletion of exact
    copies.  ``documents``, ``tokens`` and ``bytes`` are the totals before that
    deletion, the ``distinct_`` columns those after it: there a text counts
    once, for the document with the largest id.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), F.octet_length(text).cast("long").alias("bytes"),
        F.sha2(text, 256).alias("sha"), "text")
    store = new_work_path(spark, "token-totals")
    estimate = docs.withColumn("tokens", F.expr("bytes div 4"))
    commit_changes(inserted(estimate), store, "estimate")
    # Ids can be null or repeated, so rows are told apart by a number of their own.
    exact = staged(count_tokens(docs, tokenizer_path(f"{tokenizer}.json", tokenizer_dir))
                   .withColumn("row", F.monotonically_increasing_id()), "token-counts")
    commit_changes(revised(estimate, exact), store, "exact counts")
    every = read_totals(spark, store)
    copies = exact_copies(exact.withColumn("place", F.struct("doc_id", "row")), "place", "sha").where("not kept")
    commit_changes(deleted(exact.join(copies.select("place.row"), "row", "left_semi")), store, "exact copies")
    distinct = read_totals(spark, store).withColumnsRenamed({c: f"distinct_{c}" for c in TOTALS})
    return every.unionByName(distinct, allowMissingColumns=True).groupBy(*KEYS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*TOTALS, *[f"distinct_{c}" for c in TOTALS]]])
