"""Join helpers that broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, in rows, that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000

_CACHED: ContextVar[list[DataFrame] | None] = ContextVar("cached", default=None)


def cached(df: DataFrame) -> DataFrame:
    """Persist ``df``, inside :func:`released_caches` until that block ends."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    frames = _CACHED.get()
    if frames is not None:
        frames.append(df)
    return df


@contextmanager
def released_caches() -> Iterator[None]:
    """Release every table that :func:`cached` persists in this block.

    For steps that write their result, such as micro-batches: a long stream
    would otherwise keep the tables of all its steps.
    """
    frames: list[DataFrame] = []
    token = _CACHED.set(frames)
    try:
        yield
    finally:
        _CACHED.reset(token)
        for df in reversed(frames):
            df.unpersist()


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The small side is persisted and counted first; it is broadcast only when
    it holds at most ``max_rows`` rows, and otherwise joined by shuffle (with
    adaptive execution splitting skewed keys).
    """
    small = cached(small)
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)
