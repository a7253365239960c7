"""Block histograms on the shared event table.

The smallest end-to-end use of blocks: split ``events`` into K random
blocks by event identity, pick a few blocks at random and histogram the
integer part of ``value`` in each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.blocks import BLOCK_ID, assign_blocks
from ..operators.sampling import sample_blocks
from .labelled import truncated
from ..sources.tables import read_table

SEED = 42


def events_value_block_histograms(spark: SparkSession, data_dir: str, k: int = 8,
                                  n: int = 4, seed: int = SEED,
                                  pick_seed: int = SEED) -> DataFrame:
    """(block_id, data, count) for n random blocks out of K.

    ``data`` is value truncated toward zero (null for a null or NaN value);
    repeated event ids are told apart by their occurrence, numbered in
    content order.
    """
    events = read_table(spark, data_dir, "events")
    blocked = assign_blocks(events, k, seed, ["event_id"], copies_share_key=False)
    picked = sample_blocks(blocked.select(BLOCK_ID, "value"), k, n, pick_seed)
    return (picked.groupBy(BLOCK_ID, truncated(F.col("value")).alias("data"))
            .agg(F.count(F.lit(1)).alias("count")))
