"""Random-sample blocks of opaque text lines.

Lines are identified by (src_file, line_no), never by their text, so the
many identical lines of a stuck writer spread over all blocks.  Blocks are
written as plain text holding only the original lines, one directory per
block, with K and the seed stored beside them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.batches import BATCH_ID, batch_ranks
from ..operators.blocks import BLOCK_ID, assign_blocks, files_per_block_for, route_to_blocks
from ..operators.joins import join_small
from ..session import new_work_path
from ..sources.blockstore import write_meta
from ..sources.tables import read_table
from ..sources.text import scan_text

LINE_KEY = ["src_file", "line_no"]
SEED = 42


def write_text_blocks(df: DataFrame, root: str, meta: dict) -> None:
    """Write ``value`` per block as text; refuses an existing ``root``."""
    (df.select("value", BLOCK_ID).write.mode("errorifexists")
     .option("lineSep", "\n").partitionBy(BLOCK_ID).text(root))
    write_meta(df.sparkSession, root, meta)


def random_blocks(lines: DataFrame, k: int, seed: int) -> DataFrame:
    """Lines with a block id; no order inside a block."""
    return assign_blocks(lines, k, seed, LINE_KEY, unique_key=True)


def build_random_blocks(spark: SparkSession, data_dir: str, k: int = 8, seed: int = SEED,
                        root: str | None = None) -> DataFrame:
    """Regroup all text lines into K random blocks written as text.

    Returns (src_file, line_no, value, block_id) of every line.
    """
    lines = read_table(spark, data_dir, "text_lines")
    blocked = random_blocks(lines, k, seed)
    target = root or new_work_path(spark, "text-blocks")
    routed = route_to_blocks(blocked, k, seed, LINE_KEY, files_per_block=files_per_block_for(lines, k),
                             order_cols=(), with_occ=False)
    write_text_blocks(routed, target, {"k": k, "seed": seed, "key": LINE_KEY})
    return blocked.select("src_file", "line_no", "value", BLOCK_ID)


def ordered_text_blocks(lines: DataFrame, k: int | None,
                        seed: int) -> tuple[DataFrame, int]:
    """Tag lines with their file's rank (``batch_id``) and a block id."""
    ranks = batch_ranks(lines, "src_file").persist(StorageLevel.MEMORY_AND_DISK)
    k = k or ranks.count()
    tagged = join_small(lines, ranks, "src_file")
    return assign_blocks(tagged, k, seed, LINE_KEY, unique_key=True), k


def build_ordered_text_blocks(spark: SparkSession, input_path: str, root: str,
                              k: int | None = None, seed: int = SEED,
                              files_per_block: int | None = None) -> DataFrame:
    """Read text files (hidden and marker files skipped), split them into K
    ordered random blocks written as text at ``root``, return the lines.

    K defaults to the number of files; a file is one batch, ranked by its
    path relative to ``input_path``.
    """
    lines = scan_text(spark, input_path, root=input_path)
    blocked, k = ordered_text_blocks(lines, k, seed)
    if files_per_block is None:
        raw = spark.read.option("recursiveFileLookup", "true").text(input_path)
        files_per_block = files_per_block_for(raw, k)
    routed = route_to_blocks(blocked, k, seed, LINE_KEY, files_per_block=files_per_block,
                             order_cols=(BATCH_ID, "line_no"), with_occ=False)
    write_text_blocks(routed, root, {"k": k, "seed": seed, "key": LINE_KEY, "order": BATCH_ID})
    return blocked.select("src_file", "line_no", "value", BATCH_ID, BLOCK_ID)
