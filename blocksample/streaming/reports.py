"""Streaming reports and ingest over landed files.

* ``stream_batch_summary``: describes each record file when it lands; a
  file is always processed whole within one micro-batch, so its figures
  are final when written.
* ``stream_feature_histogram`` and ``stream_itemset_support``: running
  counts kept as streaming state; every trigger writes the counts it
  changed, and readers take each key's newest count.
* ``stream_ingest_collision_csv``: parses arriving CSV files into the
  labelled table and the quarantine, once per file across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.features import element
from ..operators.itemsets import set_support, transactions
from ..plans.labelled import LABEL_FIRST_CSV, LABEL_LAST_LINES, parse_lines, truncated
from ..plans.records import LATE_AFTER_HOURS
from ..sources.text import number_split_lines, relative_to
from .sinks import epoch_writer, per_trigger, read_epochs, read_latest_values, run_available


def _text_stream(spark: SparkSession, landing: str, max_files: int) -> DataFrame:
    return (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .options(**per_trigger(max_files))
            .format("text").load(landing))


def stream_batch_summary(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows, records, event-time range and late rows of each landed file."""
    schema = spark.read.parquet(landing).schema
    stream = (spark.readStream.schema(schema)
              .options(**per_trigger(max_files_per_trigger)).parquet(landing))
    late = F.col("detected_at") < F.col("arrived_at") - F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")

    def describe(batch: DataFrame, _epoch: int) -> DataFrame:
        return batch.groupBy("batch_file").agg(
            F.min("arrived_at").alias("arrived_at"),
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("rec_id").alias("n_records"),
            F.min("detected_at").alias("min_detected"),
            F.max("detected_at").alias("max_detected"),
            F.count_if(late).alias("n_late"))

    run_available(stream.writeStream.foreachBatch(epoch_writer(out, describe)), checkpoint)
    return read_epochs(spark, out).drop("epoch")


def stream_feature_histogram(spark: SparkSession, landing: str, out: str, checkpoint: str,
                             i: int = 0, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running histogram of terrain feature i over valid lines."""
    lines = _text_stream(spark, landing, max_files_per_trigger).select(
        F.lit("").alias("src_file"), F.lit(0).cast("long").alias("line_no"),
        F.col("value").alias("line"))
    good, _ = parse_lines(lines, LABEL_LAST_LINES)
    hist = good.groupBy(truncated(element(i)).alias("data")).agg(F.count(F.lit(1)).alias("count"))
    run_available(hist.writeStream.outputMode("update")
                  .foreachBatch(epoch_writer(out, lambda df, _: df)), checkpoint)
    return read_latest_values(spark, out, ["data"])


def stream_itemset_support(spark: SparkSession, landing: str, candidates: DataFrame, out: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running support of every candidate over landed basket files.

    Every trigger counts its new baskets by the same containment join as the
    batch job; supports add up over the triggers.
    """
    sets = candidates.select(F.array_sort(F.array_distinct("items")).alias("set")).distinct()
    lines = _text_stream(spark, landing, max_files_per_trigger).select(
        F.col("_metadata.file_path").alias("src_file"), "value")

    def count(batch: DataFrame, _epoch: int) -> DataFrame:
        keyed = batch.withColumn("line_no", F.monotonically_increasing_id()).persist()
        return set_support(transactions(keyed), sets)

    run_available(lines.writeStream.foreachBatch(epoch_writer(out, count)), checkpoint)
    snap = read_epochs(spark, out).groupBy("set").agg(F.sum("support").alias("support"))
    cands = candidates.select("cand_id", "items",
                              F.array_sort(F.array_distinct("items")).alias("set"))
    return (cands.join(snap, "set", "left")
            .select("cand_id",
                    F.concat(F.lit("{"), F.array_join(F.col("items").cast("array<string>"), ","),
                             F.lit("}")).alias("itemset"),
                    F.coalesce("support", F.lit(0)).cast("long").alias("support")))


def stream_ingest_collision_csv(spark: SparkSession, landing: str, table: str, quarantine: str,
                                checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse label-first CSV files as they land into the labelled table,
    with invalid lines set aside; returns the table's rows."""
    raw = _text_stream(spark, landing, max_files_per_trigger).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"), "value")

    def ingest(batch: DataFrame, epoch: int) -> None:
        lines = relative_to(number_split_lines(batch), landing).persist()
        good, bad = parse_lines(lines, LABEL_FIRST_CSV, "value")
        epoch_writer(table, lambda df, _: df)(good, epoch)
        epoch_writer(quarantine, lambda df, _: df)(bad, epoch)
        lines.unpersist()

    run_available(raw.writeStream.foreachBatch(ingest), checkpoint)
    return read_epochs(spark, table).drop("epoch")
