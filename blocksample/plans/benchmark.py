"""How much does working on one block save?

Measures, on the landed records: block-set construction throughput, the
time of a full-table scan against a one-block scan of the written set
(partition pruning), and for each classifier the fit-time ratio and the
accuracy gap between a block model and a whole-data model.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import pick_ids
from ..operators import models as M
from ..session import new_work_path
from ..sources.blockstore import read_block_set, read_blocks, read_meta
from .blocksets import build_ordered_blocks
from .classifiers import compare_all_models_whole_vs_block
from .records import SEED, records

RESULT_SCHEMA = "metric string, value double, unit string"


def _scan_seconds(df: DataFrame) -> float:
    start = time.perf_counter()
    df.agg(F.count(F.lit(1)), F.sum(F.get("features", 0))).collect()
    return time.perf_counter() - start


def block_speedup_benchmark(spark: SparkSession, data_dir: str, k: int | None = None,
                            seed: int = SEED, models: bool = True) -> DataFrame:
    """Rows of (metric, value, unit)."""
    n_rows = records(spark, data_dir).count()
    root = new_work_path(spark, "bench-blocks")
    start = time.perf_counter()
    build_ordered_blocks(spark, data_dir, root, k, seed)
    build = time.perf_counter() - start
    k = int(read_meta(spark, root)["k"])
    whole = _scan_seconds(read_block_set(spark, root))
    one = _scan_seconds(read_blocks(spark, root, pick_ids(k, 1, seed)))
    out = [("build_rows_per_second", n_rows / build if build else None, "rows/s"),
           ("build_seconds", build, "s"),
           ("whole_scan_seconds", whole, "s"),
           ("block_scan_seconds", one, "s"),
           ("scan_time_ratio", one / whole if whole else None, "block/whole")]
    if models:
        scores = {(r["algorithm"], r["scope"]): r
                  for r in compare_all_models_whole_vs_block(spark, data_dir).collect()}
        for algorithm in M.ALGORITHMS:
            w, b = scores[(algorithm, "whole")], scores[(algorithm, "block")]
            ratio = (b["fit_seconds"] / w["fit_seconds"]
                     if w["fit_seconds"] and b["fit_seconds"] is not None else None)
            gap = (w["accuracy"] - b["accuracy"]
                   if w["accuracy"] is not None and b["accuracy"] is not None else None)
            out += [(f"{algorithm}_fit_time_ratio", ratio, "block/whole"),
                    (f"{algorithm}_accuracy_gap", gap, "whole-block")]
    return spark.createDataFrame(out, RESULT_SCHEMA)

