"""Farm matrices: which farms offer and supply which items.

Each matrix aggregates offer lines to one row per (item, farm) *before* it
attaches farm tiers, so the only large shuffle is the map-side-combined
aggregate; the tier lookup then joins two small tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.expressions import order_ratio, round2, strict_sum, whole_number
from furrow.operators.calendar import calendar_week_dates
from furrow.operators.common import Items, keep_items
from furrow.operators.lookups import with_tiers
from furrow.operators.reshape import header_values
from furrow.operators.offers import stated_lines
from furrow.sources.tables import HubTables, hub_tables

MATRIX_COLUMNS = ("item", "farm", "detail", "farm_label", "value")


def in_range(lines: DataFrame, column: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Lines whose ``column`` lies in [start, end]; a missing start means 'from the earliest'.

    The default start is the earliest non-null date of the lines themselves,
    so it only excludes null dates.
    """
    d = F.col(column)
    cond = d.isNotNull()
    if start is not None:
        cond = cond & (d >= F.lit(start))
    if end is not None:
        cond = cond & (d <= F.lit(end))
    return lines.filter(cond)


def matrix_lines(t: HubTables, start=None, end=None, items: Items = None) -> DataFrame:
    """Stated lines dated within the range, cut to ``items`` unless it is empty."""
    end = t.as_of if end is None else end
    lines = in_range(stated_lines(t.farm_produce), "date", start, end)
    if items is not None and not isinstance(items, DataFrame) and len(list(items)) == 0:
        items = None
    return keep_items(lines, items)


def farm_cells(t: HubTables, start=None, end=None, items: Items = None) -> DataFrame:
    """Availability and strict order totals per (item, farm) of the matrix lines."""
    return (
        matrix_lines(t, start, end, items)
        .groupBy("item", "farm")
        .agg(F.sum("availability").alias("a"), strict_sum("order_qty").alias("o"))
    )


def available_cells(cells: DataFrame, t: HubTables) -> DataFrame:
    kept = cells.filter(F.col("a") > 0).select("item", "farm", F.col("a").alias("value"))
    return with_tiers(kept, t).select(*MATRIX_COLUMNS)


def ordered_cells(cells: DataFrame, t: HubTables) -> DataFrame:
    kept = cells.filter(F.col("o") > 0).select("item", "farm", F.col("o").alias("value"))
    return with_tiers(kept, t).select(*MATRIX_COLUMNS)


def order_rate_cells(cells: DataFrame, t: HubTables) -> DataFrame:
    rate = whole_number(round2(order_ratio("o", "a")) * 100)
    kept = cells.filter(F.col("o").isNotNull()).select("item", "farm", rate.alias("value")).filter(F.col("value") != 0)
    return with_tiers(kept, t).select(*MATRIX_COLUMNS)


def available_matrix(spark: SparkSession, root: str, start=None, end=None, items: Items = None) -> DataFrame:
    """Available quantity per farm and item over a date range, farms marked with their tier."""
    t = hub_tables(spark, root)
    return available_cells(farm_cells(t, start, end, items), t)


def ordered_matrix(spark: SparkSession, root: str, start=None, end=None, items: Items = None) -> DataFrame:
    """Ordered quantity per farm and item over a date range; a blank order drops the cell."""
    t = hub_tables(spark, root)
    return ordered_cells(farm_cells(t, start, end, items), t)


def order_rate_matrix(spark: SparkSession, root: str, start=None, end=None, items: Items = None) -> DataFrame:
    """Ordered share of each farm's offered quantity per item, as a whole percentage."""
    t = hub_tables(spark, root)
    return order_rate_cells(farm_cells(t, start, end, items), t)


def with_farm_totals(matrix: DataFrame) -> DataFrame:
    """Matrix cells plus one total row per (farm, detail, farm_label) of the kept cells.

    One grouping-sets aggregate over the (small) matrix gives both levels, so
    the offer lines behind it are read once.  Cells are unique per (item,
    farm, detail), so their level reproduces each cell's value.
    """
    keys = ["farm", "detail", "farm_label"]
    both = matrix.groupingSets([[*keys, "item"], keys], *keys, "item").agg(
        F.sum("value").alias("value"), F.grouping("item").alias("level")
    )
    return both.select("item", "farm", "detail", "farm_label", (F.col("level") == 1).alias("is_total"), "value")


def matrix_farm_totals(spark: SparkSession, root: str, start=None, end=None, items: Items = None) -> DataFrame:
    """The availability matrix with a totals row per farm."""
    t = hub_tables(spark, root)
    return with_farm_totals(available_cells(farm_cells(t, start, end, items), t))


def plain_cells(t: HubTables, start=None, end=None, items: Items = None) -> DataFrame:
    """Older matrix: stated lines dated by their week from the whole calendar, summed per (item, farm).

    Lines are first summed per (item, farm, season_week), so the calendar join
    sees one row per week instead of one per line.  A week with two dates
    counts twice, as each of its lines would.
    """
    end = t.as_of if end is None else end
    weekly = (
        stated_lines(t.farm_produce)
        .groupBy("item", "farm", "season_week")
        .agg(F.sum("availability").alias("availability"))
    )
    if items is not None and not isinstance(items, DataFrame) and len(list(items)) == 0:
        items = None
    weekly = keep_items(weekly, items)
    dated = weekly.join(calendar_week_dates(t), "season_week", "left")
    kept = in_range(dated, "cal_date", start, end)
    return kept.groupBy("item", "farm").agg(F.sum("availability").alias("value"))


def plain_matrix(spark: SparkSession, root: str, start=None, end=None, items: Items = None) -> DataFrame:
    """Older farm matrix: calendar-dated offers, zero totals kept, farm names unmarked."""
    return plain_cells(hub_tables(spark, root), start, end, items).select("item", "farm", "value")


def bounds_cells(lines: DataFrame, *keys: str) -> DataFrame:
    """Summed upper bounds per ``keys``, falling back to summed lower bounds, else 0.

    One line lacking an upper bound sends the whole cell to its lower-bound total.
    """
    lo = strict_sum("av_min")
    hi = strict_sum("av_max")
    return lines.groupBy(*keys).agg(F.coalesce(hi, lo, F.lit(0.0)).alias("value"))


def bounds_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Notebook farm matrix with summed-bounds availability over all stated lines."""
    lines = stated_lines(hub_tables(spark, root).farm_produce)
    return bounds_cells(lines, "item", "farm").select("item", "farm", "value")


def farm_columns(matrix: DataFrame) -> list[tuple[str | None, str]]:
    """(farm label, column name) of the wide layout, ordered by unmarked farm name.

    Column names must differ in more than case.  A label that another one equals but for case,
    and the null farm, get a name with a number or the text ``(no farm)``.
    """
    pairs = matrix.groupBy("farm_label").agg(F.min("farm").alias("farm"))
    labels = header_values(pairs, "farm_label", [F.col("farm").asc_nulls_last(), F.col("farm_label").asc_nulls_last()])
    taken, columns = {"item"}, []
    for label in labels:
        base = name = "(no farm)" if label is None else label
        number = 2
        while name.lower() in taken:
            name, number = f"{base} ({number})", number + 1
        taken.add(name.lower())
        columns.append((label, name))
    return columns


def wide_matrix(matrix: DataFrame, fill: float = 0.0) -> DataFrame:
    """One row per item, one column per farm label as ``farm_columns`` names it, gaps ``fill``.

    Only the list of farm labels reaches the driver; the table itself is one aggregate by item.
    """
    cells = [
        F.coalesce(F.max(F.when(F.col("farm_label").eqNullSafe(F.lit(label)), F.col("value"))), F.lit(fill)).alias(name)
        for label, name in farm_columns(matrix)
    ]
    return matrix.groupBy("item").agg(*cells) if cells else matrix.select("item").distinct()


def available_matrix_wide(spark: SparkSession, root: str, start=None, end=None, items: Items = None) -> DataFrame:
    """The availability matrix as displayed: items down, tier-marked farms across, gaps 0."""
    t = hub_tables(spark, root)
    return wide_matrix(available_cells(farm_cells(t, start, end, items), t))
