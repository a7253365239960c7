"""Folders of Parquet files whose columns changed over time, read as one table.

A column that only some files have is null in the others.  A column whose type
grew takes the widest one.  Columns that stand in folder names (``day=2026-01-31``)
are read from there.  Whatever can't be combined without loss is an error.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import decoded_path

INTEGERS = ["tinyint", "smallint", "int", "bigint"]
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
READERS = 16


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds every value of both without loss."""
    if a == b:
        return a
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return merged_schema(a, b)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(wider_type(a.elementType, b.elementType), a.containsNull or b.containsNull)
    names = {a.simpleString(), b.simpleString()}
    if names <= set(INTEGERS):
        return max(a, b, key=lambda t: INTEGERS.index(t.simpleString()))
    if names == {"float", "double"} or "double" in names and names - {"double"} <= set(INTEGERS[:3]):
        return T.DoubleType()
    raise ValueError(f"no common type for {a.simpleString()} and {b.simpleString()}")


def merged_schema(a: T.StructType, b: T.StructType) -> T.StructType:
    """Fields of both, in order of first appearance, all nullable."""
    fields = {f.name: f.dataType for f in a}
    for f in b:
        try:
            fields[f.name] = wider_type(fields[f.name], f.dataType) if f.name in fields else f.dataType
        except ValueError as error:
            raise ValueError(f"column {f.name}: {error}") from None
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def common_schema(spark: SparkSession, path: str, files: list[str]) -> T.StructType:
    """Spark merges the files' schemas in parallel.  Where types differ it can't,
    and one footer per file is read here; only names and types are kept."""
    try:
        return spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(path).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    with ThreadPoolExecutor(READERS) as pool:
        return reduce(merged_schema, pool.map(
            lambda f: spark.read.parquet(unquote(f)).schema, sorted(files)))


def folder_columns(path: str, files: list[str]) -> dict[str, set[str | None]]:
    """Columns in the names of folders below ``path``, with their values."""
    root = re.sub(r"^\w+:/*", "/", path).strip("/")
    found: dict[str, set[str | None]] = {}
    for file in files:
        inside = unquote(file).split(root + "/", 1)[-1]
        for name, value in re.findall(r"([^/=]+)=([^/]*)/", inside):
            found.setdefault(unquote(name), set()).add(None if value == NULL_FOLDER else unquote(value))
    return found


def folder_type(values: set[str | None]) -> str:
    """A type that gives back every value as it is written."""
    known = values - {None}
    if known and all(re.fullmatch(r"0|-?[1-9]\d{0,17}", v) for v in known):
        return "bigint"
    try:
        if known and all(date.fromisoformat(v).isoformat() == v for v in known):
            return "date"
    except ValueError:
        pass
    return "string"


def _folder_value(name: str, kind: str) -> Column:
    # Folder names escape special characters once more than paths do.
    value = F.regexp_extract(decoded_path(F.col("_metadata.file_path")), rf".*/{re.escape(name)}=([^/]*)/", 1)
    value = F.when(~value.isin("", NULL_FOLDER), F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B"))))
    return value.cast(kind)


def read_evolving(spark: SparkSession, path: str, file_col: str | None = None) -> DataFrame:
    """All rows of the Parquet files below ``path``, with every column that any
    file or folder name has.  ``file_col`` adds the path of each row's file."""
    reader = spark.read.option("recursiveFileLookup", "true")
    files = reader.parquet(path).inputFiles()
    schema, folders = common_schema(spark, path, files), folder_columns(path, files)
    twice = set(schema.names) & set(folders)
    if twice:
        raise ValueError(f"columns in files and in folder names: {sorted(twice)}")
    rows = spark.read.option("recursiveFileLookup", "true").schema(schema).parquet(path)
    columns = [_folder_value(name, folder_type(values)).alias(name) for name, values in folders.items()]
    if file_col:
        columns.append(decoded_path(F.col("_metadata.file_path")).alias(file_col))
    return rows.select("*", *columns)
