"""Token totals of a corpus whose documents change in batches.

Changes are numbered per document, and may arrive late, twice or out of order:
a document stands as its change with the highest version says.  Beside the signed
changes of totals, the store keeps what each batch newly said about documents, so
a later batch can take the old counts out again without seeing the old texts.

Both are written under one attempt's name before the batch is committed, so a
batch counts completely or, after a crash, not at all.  Different batches are
applied one after another; any order or grouping of them gives the same totals.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_work_path
from ..sources.tables import read_table
from .storage import staged
from .token_totals import KEYS, TOTALS, commit_attempt, committed_attempts, is_committed, read_totals

# Ways to count a text: UTF-8 bytes, code points, and runs without white space.
TOKENIZERS = ["bytes", "characters", "words"]
WORD = r"[^\p{IsWhite_Space}]+"

TOTALS_SQL = r"""
WITH newest AS (SELECT doc_id, arg_max(struct_pack(op, source, lang, text), version) AS d
                FROM document_changes GROUP BY doc_id),
standing AS (SELECT d.source AS source, d.lang AS lang, coalesce(d.text, '') AS text FROM newest WHERE d.op <> 'delete'),
counts AS (
  SELECT source, lang, 'bytes' AS tokenizer, strlen(text) AS tokens FROM standing
  UNION ALL SELECT source, lang, 'characters', length(text) FROM standing
  UNION ALL SELECT source, lang, 'words', len(regexp_extract_all(text,
    '[^\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) FROM standing)
SELECT source, lang, tokenizer, count(*) AS documents, sum(tokens)::BIGINT AS tokens FROM counts GROUP BY ALL
"""


def newest_states(changes: DataFrame, *within: str) -> DataFrame:
    """Per document, what its newest change says: ``now`` with its version, whether
    it stands, its keys and its counts.  A null text counts as empty.  Columns
    ``within`` keep groups of changes apart."""
    text = F.coalesce("text", F.lit(""))
    now = F.struct("version", (F.col("op") != "delete").alias("stands"), "source", "lang",
                   F.octet_length(text).cast("long").alias("bytes"), F.length(text).cast("long").alias("characters"),
                   F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    return changes.select(*within, "doc_id", now.alias("now")).groupBy(*within, "doc_id").agg(F.max("now").alias("now"))


def _counts(states: DataFrame, state: str, sign: int) -> DataFrame:
    """One signed change of totals per batch, standing document and tokenizer."""
    counts = F.explode(F.array(*[F.struct(F.lit(t).alias("tokenizer"), F.col(t).alias("tokens")) for t in TOKENIZERS]))
    return (states.where(f"{state}.stands").select("place", f"{state}.*")
            .select("place", "source", "lang", "bytes", counts.alias("count"))
            .select("place", "source", "lang", "count.tokenizer", F.lit(sign).cast("long").alias("documents"),
                    (F.col("count.tokens") * sign).alias("tokens"), (F.col("bytes") * sign).alias("bytes")))


def apply_batches(changes: DataFrame, store: str, batches: list[str]) -> list[str]:
    """Bring the store's totals up to date with batches of document changes
    (batch_file, doc_id, version, op, source, lang, text), one after another in
    the given order; returns those that were not applied before.

    One pass over the changes works out what each batch newly says, given the
    stored batches and those before it.  Then the batches are committed in turn,
    so the totals are current after each, and a crash between two loses none.
    Stored batches are read once, without texts.
    """
    spark = changes.sparkSession
    missing = [b for b in batches if not is_committed(spark, store, b)]
    if not missing:
        return []
    places = spark.createDataFrame(list(enumerate(missing)), "place int, batch_file string")
    states = newest_states(changes.join(F.broadcast(places), "batch_file"), "place")
    attempts = committed_attempts(spark, store)
    if attempts:
        states = staged(states, "changed-documents")
        new = states.select("doc_id").distinct().alias("new")
        known = spark.read.schema(states.drop("place").schema).parquet(*[f"{store}/documents/{a}" for a in attempts])
        known = (known.alias("known").join(new, F.col("known.doc_id").eqNullSafe(F.col("new.doc_id")), "left_semi")
                 .groupBy("doc_id").agg(F.max("now").alias("now")))
        states = states.unionByName(known.withColumn("place", F.lit(-1)))
    # Of changes with one version the first to arrive stands.
    earlier = Window.partitionBy("doc_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max(F.struct("now.version", -F.col("place"), "now")).over(earlier)["now"]
    news = (states.withColumn("before", before)
            .where("place >= 0 and (before is null or now.version > before.version)"))
    attempt = uuid.uuid4().hex
    _write_by_place(news, f"{store}/documents/{attempt}")
    news = spark.read.schema(news.schema).parquet(f"{store}/documents/{attempt}")
    totals = (_counts(news, "before", -1).unionByName(_counts(news, "now", 1))
              .groupBy("place", *KEYS).agg(*[F.sum(c).alias(c) for c in TOTALS]))
    _write_by_place(totals, f"{store}/changes/{attempt}")
    return [b for place, b in enumerate(missing) if commit_attempt(spark, store, b, f"{attempt}/place={place}")]


def _write_by_place(rows: DataFrame, path: str) -> None:
    rows.repartition("place").write.partitionBy("place").parquet(path)


def apply_changes(changes: DataFrame, store: str, batch: str) -> bool:
    """Apply one batch of document changes; false if it was applied before."""
    return bool(apply_batches(changes.withColumn("batch_file", F.lit(batch)), store, [batch]))


def changed_corpus_totals(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Apply every batch file of ``document_changes`` that the store lacks, and
    return the totals: documents and tokens per source, language and tokenizer.

    Without ``store`` a new one is made in the work folder.  Null sources and
    languages form groups of their own; without changes there are no rows.
    """
    store = store or new_work_path(spark, "corpus-totals")
    changes = read_table(spark, data_dir, "document_changes")
    apply_batches(changes, store, [b for (b,) in sorted(changes.select("batch_file").distinct().collect())])
    return read_totals(spark, store).select(*KEYS, "documents", "tokens")
