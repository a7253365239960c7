"""Choosing blocks and splitting rows.

Block choices range over the ids ``0..K-1`` (a parameter), so they are made
from the seeded hash in Python and applied as a literal ``IN`` filter; on a
written block set that filter prunes whole directories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import HASH_BITS, SPLIT_SALT, pick_ids, seeded_hash
from .blocks import BLOCK_ID


def sample_blocks(df: DataFrame, k: int, n: int, pick_seed: int) -> DataFrame:
    """Rows of ``n`` distinct blocks chosen uniformly without replacement."""
    return df.where(F.col(BLOCK_ID).isin(pick_ids(k, n, pick_seed)))


def sample_one_block(df: DataFrame, k: int, pick_seed: int) -> DataFrame:
    """Rows of one block chosen uniformly among all K."""
    return sample_blocks(df, k, 1, pick_seed)


def is_test(key_cols: Sequence[str], seed: int, test_share: float = 0.1) -> Column:
    """True for the test side: a hash threshold on the key, so copies of a
    key share a side and reruns agree."""
    if not 0.0 <= test_share <= 1.0:
        raise ValueError("test share must lie in [0, 1]")
    return seeded_hash(seed, SPLIT_SALT, *key_cols) < int(test_share * (1 << HASH_BITS))


def train_test_split(df: DataFrame, key_cols: Sequence[str], seed: int,
                     test_share: float = 0.1) -> DataFrame:
    """Add ``side`` ('train' or 'test')."""
    return df.withColumn("side", F.when(is_test(key_cols, seed, test_share), "test")
                         .otherwise("train"))
