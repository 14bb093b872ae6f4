"""Dense series construction and wide (pivoted) layouts.

Dense tables are built by densifying *after* the join: sparse facts are
collected per key into a small week-keyed map (at most one entry per
calendar week), joined to the key list, and only then expanded along the
week axis.  The dense rows are generated inside the tasks and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def week_entries(week: str, values: Sequence[str]) -> Column:
    """Map entry (week -> struct of ``values``); null, and so skipped by ``collect_list``, for a null week."""
    return F.when(F.col(week).isNotNull(), F.struct(F.col(week), F.struct(*[F.col(v) for v in values])))


def week_map(facts: DataFrame, keys: Sequence[str], week: str, values: Sequence[str], name: str = "by_week") -> DataFrame:
    """One row per key: a map from week to the struct of ``values``.

    ``facts`` must hold at most one row per (keys, week).  Rows with a null
    week match no calendar week and add no entry, but their key still gets a
    (possibly empty) map.
    """
    return facts.groupBy(*keys).agg(F.map_from_entries(F.collect_list(week_entries(week, values))).alias(name))


def week_lists(facts: DataFrame, keys: Sequence[str], week: str, value: str, name: str = "by_week") -> DataFrame:
    """One row per key: a map from week to the sorted array of distinct ``value``s."""
    per_week = (
        facts.filter(F.col(week).isNotNull() & F.col(value).isNotNull())
        .groupBy(*keys, week)
        .agg(F.sort_array(F.collect_set(value)).alias("__values"))
    )
    entry = F.struct(F.col(week), F.col("__values"))
    return per_week.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias(name))


def lookup(map_col: str, week: Column) -> Column:
    """The map's entry for ``week``, null when absent or when the map is null."""
    return F.try_element_at(F.col(map_col), week)


def header_values(df: DataFrame, column: str, order: Sequence[Column] | None = None) -> list:
    """Values of a column that become headers, in ``order``; ``df`` holds each value once."""
    return [r[0] for r in df.orderBy(*(order or [F.col(column)])).select(column).collect()]


def wide_from_map(keyed: DataFrame, index: Sequence[str], headers: Sequence[str], cell, fill) -> DataFrame:
    """Wide layout straight from a week-keyed map: one column per header, no pivot, no shuffle.

    ``cell`` turns the map's entry for a header (a column, null when absent)
    into the cell value; missing cells become ``fill``.

    A row's entries are first lined up with the headers, so its columns are read by position and
    its cost grows with the number of weeks, not with its square.
    """
    if not headers:
        return keyed.select(*index)
    axis = F.map_from_arrays(F.lit(list(headers)), F.array_repeat(F.lit(None).cast("string"), len(headers)))
    # Headers come first in the merged map, in their order.
    lined_up = F.map_values(F.map_zip_with(axis, F.col("by_week"), lambda week, nothing, found: cell(found)))
    rows = keyed.select(*index, lined_up.alias("__cells"))
    cols = [F.coalesce(F.get("__cells", F.lit(i)), F.lit(fill)).alias(str(h)) for i, h in enumerate(headers)]
    return rows.select(*index, *cols)
