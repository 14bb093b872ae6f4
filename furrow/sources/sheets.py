"""Raw offer-sheet exports: positional typed scans, banner skipping and the offers layout.

An export holds one line per sheet row as text cells ``c01`` ... ``c11`` in
sheet order, with the file name and 1-based line number.  Line 1 of every
file is a banner and line 2 repeats the header.  All parsing is done with
built-in expressions: cells are trimmed, blanks become null, and text that
does not parse as the position's type becomes null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.functions.expressions import blank_to_null, padded_week, parse_date, parse_double, parse_whole
from furrow.sources.tables import hub_tables

# Header names of the eleven cells, in sheet order.
SHEET_COLUMNS = (
    "week",
    "farm",
    "item",
    "unit",
    "av_min",
    "av_max",
    "case_size",
    "case_price",
    "cost",
    "notes",
    "archive_date",
)
CELLS = tuple(f"c{i:02d}" for i in range(1, len(SHEET_COLUMNS) + 1))

# One type letter per cell: i integer, n double, c text, D date.
SHEET_TYPES = "icccnnnnncD"
# Positions the older dashboards kept; '-' skips a cell.
LEGACY_TYPES = "icc-nn--n-D"

# Lines at the top of every file that carry no data: the banner and the header.
HEADER_LINES = 2

_PARSERS = {"i": parse_whole, "n": parse_double, "c": blank_to_null, "D": parse_date}


def typed_cells(cells: DataFrame, col_types: str = SHEET_TYPES) -> DataFrame:
    """``sheet_file``, ``sheet_row`` and each kept cell parsed by its type letter, named by its header."""
    if len(col_types) != len(CELLS) or any(c not in "incD-" for c in col_types):
        raise ValueError(f"col_types needs {len(CELLS)} letters from 'i', 'n', 'c', 'D', '-'")
    kept: list[Column] = [
        _PARSERS[letter](F.col(cell)).alias(name)
        for cell, name, letter in zip(CELLS, SHEET_COLUMNS, col_types)
        if letter != "-"
    ]
    return cells.select("sheet_file", "sheet_row", *kept)


def data_lines(cells: DataFrame) -> DataFrame:
    """Lines after each file's banner and header; a later line that looks like one stays."""
    return cells.filter(F.col("sheet_row") > HEADER_LINES)


def offer_rows(cells: DataFrame) -> DataFrame:
    """Data lines as offer rows in the main layout: padded season week, no date or order."""
    typed = typed_cells(data_lines(cells))
    return typed.select(
        "sheet_file",
        "sheet_row",
        "week",
        padded_week("week").alias("season_week"),
        "farm",
        "item",
        "unit",
        "av_min",
        "av_max",
        "case_size",
        "case_price",
        "cost",
        "notes",
        "archive_date",
        F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("double").alias("order_qty"),
    )


def typed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every export line with fixed positional types, banner and header lines included."""
    return typed_cells(hub_tables(spark, root).offer_sheet_export)


def scan_skip_columns(spark: SparkSession, root: str, col_types: str = LEGACY_TYPES) -> DataFrame:
    """Export lines keeping only the positions ``col_types`` marks; '-' skips a cell."""
    return typed_cells(hub_tables(spark, root).offer_sheet_export, col_types)


def scan_skip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Export lines without each file's banner and header, as raw text."""
    return data_lines(hub_tables(spark, root).offer_sheet_export)


def read_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV sheet exports into the export layout (file, row number, eleven text cells).

    A quoted cell may hold line breaks and still belongs to one row. Row numbers need the order of
    a file, which one task reads from its start; missing trailing cells become ''. Wholly empty
    lines are no rows.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in CELLS])
    cells = spark.read.schema(schema).option("multiLine", True).option("escape", '"').csv(path)
    cells = cells.select(F.input_file_name().alias("sheet_file"), F.monotonically_increasing_id().alias("place"), *CELLS)
    row = F.row_number().over(Window.partitionBy("sheet_file").orderBy("place"))
    return cells.select("sheet_file", row.alias("sheet_row"), *[F.coalesce(c, F.lit("")).alias(c) for c in CELLS])
