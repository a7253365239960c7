"""How well blocks keep the relations between columns.

Histograms of single features stay the same when the values of each column are
shuffled on their own, although every relation between the columns is gone.  The
mean products of standardised columns do change, so they are compared here: each
block's against the whole table's, in units of what random blocks of its size
show.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .blocks import BLOCK_ID

# A random block of some hundred rows practically never strays this far.
WORST_ALLOWED = 6.0


def _scales(rows: DataFrame, features: str, width: int, label: str) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Columns that vary (the label is the last), with their means and deviations."""
    columns = [F.get(features, F.lit(i)) for i in range(width)] + [F.col(label).cast("double")]
    stats = rows.agg(*[f(c).alias(f"{name}{i}") for i, c in enumerate(columns) for name, f in (
        ("low", F.min), ("high", F.max), ("mean", F.avg), ("sd", F.stddev_pop))]).first()
    vary = [i for i in range(width + 1) if stats[f"low{i}"] != stats[f"high{i}"]]
    return vary, np.array([stats[f"mean{i}"] for i in vary]), np.array([stats[f"sd{i}"] for i in vary])


def joint_distances(rows: DataFrame, width: int, features: str = "features", label: str = "label") -> DataFrame:
    """Per block, how far the mean products of all pairs of columns stray.

    ``rows`` hold a block id, a label and ``width`` features, none of them null or
    NaN.  With t the difference between a block's mean product and the whole's,
    divided by its standard error, ``distance`` is the root mean square of t over
    all pairs (about 1 for random blocks), ``worst`` the largest absolute t.
    Constant columns and constant products are left out; without any pair both
    are null.

    Every task adds up the products of its rows per block, so only sums move.
    """
    vary, mean, sd = _scales(rows, features, width, label)
    left, right = np.triu_indices(len(vary), 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            table = np.column_stack([batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width),
                                     batch.column(2).to_numpy(zero_copy_only=False)])
            scaled, blocks = (table[:, vary] - mean) / sd, batch.column(0).to_numpy(zero_copy_only=False)
            order = np.argsort(blocks, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(blocks[order])) + 1):
                if len(part):
                    z = scaled[part]
                    products, squares = (z.T @ z)[left, right], ((z * z).T @ (z * z))[left, right]
                    total = sums.setdefault(int(blocks[part[0]]), [0, 0.0, 0.0])
                    total[:] = total[0] + len(part), total[1] + products, total[2] + squares
        if sums:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(sums), pa.int32()), pa.array([s[0] for s in sums.values()], pa.int64()),
                 *[pa.array([s[i].tolist() for s in sums.values()], pa.list_(pa.float64())) for i in (1, 2)]],
                [BLOCK_ID, "n", "products", "squares"])

    partial = rows.select(BLOCK_ID, features, F.col(label).cast("double")).mapInArrow(
        add_up, f"{BLOCK_ID} int, n long, products array<double>, squares array<double>")
    # A pair without columns keeps every block in the result.
    sums = (partial.select(BLOCK_ID, "n", F.posexplode_outer(F.arrays_zip("products", "squares")).alias("pair", "of"))
            .groupBy(BLOCK_ID, "pair").agg(F.sum("n").alias("n"), F.sum("of.products").alias("sum"),
                                           F.sum("of.squares").alias("squares")))
    whole = Window.partitionBy("pair")
    rows_in_all = F.sum("n").over(whole)
    usual, square = F.sum("sum").over(whole) / rows_in_all, F.sum("squares").over(whole) / rows_in_all
    variance = square - usual * usual
    # Rounding leaves a constant product a variance just above zero.
    t = F.when(variance > 1e-12 * square, F.sqrt("n") * (F.col("sum") / F.col("n") - usual) / F.sqrt(variance))
    return (sums.select(BLOCK_ID, "n", t.alias("t")).groupBy(BLOCK_ID)
            .agg(F.max("n").alias("n"), F.sqrt(F.avg(F.col("t") * F.col("t"))).alias("distance"),
                 F.max(F.abs("t")).alias("worst"))
            .withColumn("within", F.col("worst") <= WORST_ALLOWED))
