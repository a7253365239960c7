"""Corpus jobs over the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table
from .decontamination import contaminated_documents
from .exact_dedup import exact_copies
from .fingerprints import fingerprinted_documents
from .lexical_search import best_documents
from .merkle import audited_documents
from .near_dedup import near_copies
from .packing import packed_sequences
from .passages import repeated_passages
from .quality import scored_documents
from .sharding import assign_shards
from .token_files import token_file_digests
from .tokens import tokenizer_path
from .warc import archived_pages


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one that stays."""
    return exact_copies(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 16 and its place there."""
    return assign_shards(read_table(spark, data_dir, "documents"), 16)


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and describe what they hold."""
    return token_file_digests(read_table(spark, data_dir, "documents"),
                              tokenizer_path("byte_bpe_50k.json", tokenizer_dir))


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 2,048 tokens."""
    return packed_sequences(read_table(spark, data_dir, "documents"),
                            tokenizer_path("word_bpe_49k.json", tokenizer_dir))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records and read them back by the index."""
    return archived_pages(read_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document."""
    return scored_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_copies(read_table(spark, data_dir, "documents"), 3, 0.85)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated passages."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to every benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies."""
    return fingerprinted_documents(read_table(spark, data_dir, "documents"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash trees over all documents, and an audit of a damaged copy."""
    return audited_documents(read_table(spark, data_dir, "documents"))
