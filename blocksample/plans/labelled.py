"""Loading delimited measurement lines into labelled tables.

Two layouts are supported:

* label-first CSV (``label,f00,...,f27``): exactly 29 numeric cells; a
  negative label is clamped to 0.0 (two background codes become one), all
  other labels pass unchanged;
* label-last terrain lines (54 integer fields, then the class): trailing
  empty cells are ignored, exactly 55 numeric cells, the class is kept
  unchanged.

Every line is validated with built-in expressions.  Valid lines become
``(src_file, line_no, label, features)``; invalid ones go to a quarantine
with a reason, so valid plus quarantined equals all lines.  In strict mode
the job fails on an invalid line instead, naming it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import parsing as P
from ..sources.tables import read_table
from ..sources.text import scan_text


@dataclass(frozen=True)
class Layout:
    """How a line maps to a label and features."""
    n_cells: int
    label_first: bool
    drop_trailing_empty: bool
    clamp_label: bool
    files: int

    @property
    def n_features(self) -> int:
        return self.n_cells - 1


LABEL_FIRST_CSV = Layout(n_cells=29, label_first=True, drop_trailing_empty=False,
                         clamp_label=True, files=100)
LABEL_LAST_LINES = Layout(n_cells=55, label_first=False, drop_trailing_empty=True,
                          clamp_label=False, files=12)


def _parsed(lines: DataFrame, layout: Layout, line_col: str) -> DataFrame:
    cells = P.cells(F.col(line_col), layout.drop_trailing_empty)
    blank = P.trim_ws(P.drop_trailing_cr(F.col(line_col))) == ""
    n = F.size(cells)
    bad_at = P.first_bad_decimal(cells)
    reason = (F.when(blank, F.lit("blank line"))
              .when(n != layout.n_cells,
                    F.concat(F.lit(f"expected {layout.n_cells} cells, found "), n.cast("string")))
              .when(bad_at.isNotNull(),
                    F.concat(F.lit("not a number in cell "), bad_at.cast("string"))))
    nums = P.to_doubles(cells)
    if layout.label_first:
        label = F.get(nums, 0)
        features = F.slice(nums, 2, layout.n_features)
    else:
        label = F.get(nums, layout.n_features)
        features = F.slice(nums, 1, layout.n_features)
    if layout.clamp_label:
        label = P.clamp_negative(label)
    return lines.select("src_file", "line_no", reason.alias("reason"),
                        label.alias("label"), features.alias("features"))


def parse_lines(lines: DataFrame, layout: Layout, line_col: str = "line",
                strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split lines into (labelled rows, quarantined lines).

    ``strict`` makes any invalid line fail the job when the rows are
    computed, with the file, line number and reason in the error.
    """
    parsed = _parsed(lines, layout, line_col)
    if strict:
        failure = F.raise_error(F.concat(F.lit("invalid line "), F.col("src_file"), F.lit(":"),
                                         F.col("line_no").cast("string"), F.lit(": "),
                                         F.col("reason")))
        parsed = parsed.where(F.when(F.col("reason").isNotNull(), failure)
                              .otherwise(F.lit(True)))
    good = parsed.where(F.col("reason").isNull()).select("src_file", "line_no", "label", "features")
    bad = parsed.where(F.col("reason").isNotNull()).select("src_file", "line_no", "reason")
    return good, bad


def valid_rows(lines: DataFrame, layout: Layout, line_col: str = "line") -> DataFrame:
    return parse_lines(lines, layout, line_col)[0]


def write_labelled(good: DataFrame, bad: DataFrame, output_path: str, files: int,
                   quarantine_path: str | None = None) -> None:
    """Write the labelled table as ``files`` near-equal Parquet files (never
    over an existing path) and the quarantine beside it."""
    good.repartition(files).write.mode("errorifexists").parquet(output_path)
    bad.write.mode("errorifexists").parquet(quarantine_path or output_path.rstrip("/") + "_quarantine")


def ingest_files(spark: SparkSession, input_path: str, output_path: str, mode: str = "quarantine",
                 layout: Layout = LABEL_FIRST_CSV, files: int | None = None) -> DataFrame:
    """Job entry point: read delivered text files, parse, write, return rows.

    ``mode`` is ``"quarantine"`` (invalid lines set aside) or ``"strict"``
    (fail on the first invalid line).  Files are read as plain lines, so no
    type inference, quoting or padding happens before validation.
    """
    if mode not in ("quarantine", "strict"):
        raise ValueError("mode must be 'quarantine' or 'strict'")
    lines = scan_text(spark, input_path, root=input_path)
    good, bad = parse_lines(lines, layout, "value", strict=(mode == "strict"))
    write_labelled(good, bad, output_path, files or layout.files)
    return spark.read.parquet(output_path)


# -- jobs over the delivered-line tables ----------------------------------------

def _ingest_table(spark, data_dir, table, layout, output_path, mode, files=None):
    lines = read_table(spark, data_dir, table)
    good, bad = parse_lines(lines, layout, "line", strict=(mode == "strict"))
    write_labelled(good, bad, output_path, files or layout.files)
    return spark.read.parquet(output_path)


def ingest_collision_csv(spark, data_dir, output_path: str | None = None,
                         mode: str = "quarantine", files: int | None = None) -> DataFrame:
    """Label-first measurement lines to a labelled table (100 files unless
    ``files`` says otherwise)."""
    from ..session import new_work_path
    out = output_path or new_work_path(spark, "collisions-labelled")
    return _ingest_table(spark, data_dir, "collision_csv", LABEL_FIRST_CSV, out, mode, files)


def ingest_cover_lines(spark, data_dir, output_path: str | None = None,
                       mode: str = "quarantine", files: int | None = None) -> DataFrame:
    """Label-last terrain lines to a labelled table (12 files unless
    ``files`` says otherwise)."""
    from ..session import new_work_path
    out = output_path or new_work_path(spark, "cover-labelled")
    return _ingest_table(spark, data_dir, "cover_lines", LABEL_LAST_LINES, out, mode, files)


def cover_rows(spark, data_dir) -> DataFrame:
    """Valid terrain lines as (src_file, line_no, label, features)."""
    return valid_rows(read_table(spark, data_dir, "cover_lines"), LABEL_LAST_LINES)


def truncated(c: Column) -> Column:
    """Truncate toward zero to INT (1.7 -> 1, -1.7 -> -1); null for what an
    INT cannot hold."""
    return F.when(c.isNotNull() & ~F.isnan(c), c.try_cast("int"))
