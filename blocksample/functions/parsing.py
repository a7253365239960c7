"""Line parsing as column expressions: CSV cells, numbers, item lists.

Every rule is a built-in expression (split, regex, cast, higher-order
array functions), so parsing runs inside generated JVM code with no Python
per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (or a
# point and digits), optional exponent.  nan, inf and empty cells fail.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integer: optional sign and digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def drop_trailing_cr(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def trim_ws(c: Column) -> Column:
    """Trim white space of any kind (spaces, tabs) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def cells(line: Column, drop_trailing_empty: bool = False) -> Column:
    """Comma-separated cells of a line, one trailing CR dropped; optionally
    without trailing empty cells."""
    body = drop_trailing_cr(line)
    if drop_trailing_empty:
        body = F.regexp_replace(body, ",+\\z", "")
    return F.split(body, ",", -1)


def all_decimal(arr: Column) -> Column:
    return F.forall(arr, lambda c: trim_ws(c).rlike(DECIMAL_PATTERN))


def to_doubles(arr: Column) -> Column:
    return F.transform(arr, lambda c: trim_ws(c).try_cast("double"))


def first_bad_decimal(arr: Column) -> Column:
    """1-based position of the first cell that is not a decimal number."""
    bad = F.filter(F.transform(arr, lambda c, i: F.when(
        ~trim_ws(c).rlike(DECIMAL_PATTERN), i + 1)), lambda x: x.isNotNull())
    return F.get(bad, 0)


def clamp_negative(c: Column) -> Column:
    """Negative values become 0.0; everything else, null included, passes."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def int_items(arr: Column) -> Column:
    """Cells as INT items, null for a cell that is not a 32-bit integer."""
    return F.transform(arr, lambda c: F.when(
        trim_ws(c).rlike(INTEGER_PATTERN), trim_ws(c).try_cast("int")))
