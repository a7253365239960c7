"""Seeded, portable hashing that drives every random choice.

Randomness is a hash of a row's identity rather than ``rand()``: the result
does not depend on file layout, partitioning or task retries, so a rerun, a
recomputed partition after an executor loss and a SQL re-implementation all
agree.  The hash of ``(seed, salt, key...)`` is the first 15 hex digits of
the MD5 of ``seed:salt:key...`` read as a non-negative BIGINT.  Separate
salts keep the block, split and pick choices independent of one another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salts of the independent random choices.
BLOCK_SALT = "block"
SPLIT_SALT = "split"
PICK_SALT = "pick"
FILE_SALT = "file"

# Seeded hashes lie in [0, 2^HASH_BITS).
HASH_BITS = 60


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _key_string(c: str | Column) -> Column:
    col = _as_column(c)
    return F.when(col.isNull(), F.raise_error(F.lit("null row key"))).otherwise(
        col.cast("string"))


def seeded_hash(seed: int | str, salt: str, *keys: str | Column,
                optional: Iterable[Column] = ()) -> Column:
    """Non-negative BIGINT hash of ``seed:salt:key...``.

    ``keys`` must be non-null (a null raises).  ``optional`` columns are
    appended only when non-null, which lets an occurrence number join the
    identity of repeated rows while single rows hash by key alone.
    """
    parts = [F.lit(str(seed)), F.lit(salt)] + [_key_string(k) for k in keys]
    parts += [c.cast("string") for c in optional]
    digest = F.md5(F.concat_ws(":", *parts))
    # conv of 15 hex digits is never null; the coalesce tells the optimizer
    # so, which keeps it from re-evaluating the hash in inferred filters.
    return F.coalesce(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), F.lit(0).cast("bigint"))



def bucket(hash_col: Column, n: int) -> Column:
    """Map a hash to ``[0, n)`` as INT."""
    return F.coalesce(F.pmod(hash_col, F.lit(n)).cast("int"), F.lit(0))


def python_hash(seed: int | str, salt: str, *keys: object) -> int:
    """The same hash computed in Python, for choices over parameters."""
    text = ":".join([str(seed), salt] + [str(k) for k in keys])
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:15], 16)


def pick_ids(k: int, n: int, seed: int | str) -> list[int]:
    """Choose ``n`` distinct ids out of ``range(k)`` uniformly, reproducibly.

    The ids are ranked by their seeded hash (ties by id) and the first ``n``
    taken, so every id is eligible and the same seed gives the same choice.
    The choice ranges over the parameter ``k``, not over data.
    """
    if k < 1:
        raise ValueError("k must be positive")
    if n < 0 or n > k:
        raise ValueError(f"cannot pick {n} distinct blocks out of {k}")
    ranked = sorted(range(k), key=lambda i: (
        hashlib.md5(f"{seed}:{PICK_SALT}:{i}".encode()).hexdigest(), i))
    return ranked[:n]


def block_order(k: int, seed: int | str) -> list[int]:
    """All ``k`` block ids in the seeded random order used by pick_ids."""
    return pick_ids(k, k, seed)
