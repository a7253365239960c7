"""Staged tables and plain files in the shared work folder."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from ..session import new_work_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared work folder and read it back.

    This cuts the lineage at a copy that outlives lost executors, and pins
    values that must not change when a partition is computed again.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or absolute path, and the path inside it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)
