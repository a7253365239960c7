"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  ``run`` applies them in order;
a scheduler can also run them one by one, with a Parquet table in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocksample.llm.decontamination import contamination
from blocksample.llm.exact_dedup import drop_exact_copies
from blocksample.llm.near_dedup import drop_near_copies
from blocksample.llm.packing import packed_sequences
from blocksample.llm.quality import ACCEPT, quality_score
from blocksample.llm.storage import staged
from blocksample.llm.tokens import tokenizer_path
from blocksample.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    score = quality_score(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(score("text") >= ACCEPT)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of five-word shingles."""
    return drop_near_copies(docs, 5, 0.8)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item.

    Items of fewer than ten words drop nothing: clean text holds such phrases too.
    """
    found = contamination(read_table(spark, sf_dir, "benchmark"), 10, shortest=10)
    return docs.where(found("text")["n_hit"] == 0)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2,048 ids, one row per piece of a document."""
    return packed_sequences(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_copies),
    ("near dedup", drop_similar),
    ("benchmark decontamination", drop_benchmark_text),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
