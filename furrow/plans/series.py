"""Dense weekly series and the trends built on them.

A dense series has one row per active delivery week x item x unit, zero where
nothing was offered.  It is built in three steps, none of which shuffles the
dense rows:

1. one aggregate over the offer lines per (item, season_week) - the only
   large shuffle, combined map-side, so a hot item is summed per task first;
2. per item, the weeks' totals collected into a week-keyed map (at most one
   entry per calendar week) and joined to the small item list;
3. each item row expanded along the active-week axis, a scalar subquery
   array, with its totals looked up in the map.

Item and date cuts are applied to the item list and the week axis before the
expansion, so a narrow trend never builds the full grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.expressions import availability, is_positive_offer, month_start, order_ratio, strict_sum
from furrow.operators.calendar import active_week_dates
from furrow.operators.common import Items, axis, expand_over, keep_items
from furrow.operators.lookups import with_units
from furrow.operators.offers import stated_lines
from furrow.operators.reshape import lookup, week_entries
from furrow.operators.snapshots import SnapshotMismatchError
from furrow.sources.tables import DATED_LISTS, HubTables, hub_tables

SERIES_COLUMNS = ("season_week", "date", "item", "per", "availability", "order_qty")

# Text form of a season week that season filters understand: season, '.', two-digit week.
SEASON_WEEK = r"^([0-9]+)\.([0-9]{2})$"


def week_item_totals(offers: DataFrame) -> DataFrame:
    """Per (item, season_week): whether any line was positive, and the stated lines' totals.

    One pass over the lines serves both the item list and the totals; the
    order total is null when any stated line lacks an order.
    """
    a = availability()
    stated = a.isNotNull()
    o = F.when(stated, F.col("order_qty"))
    return offers.groupBy("item", "season_week").agg(
        F.max(is_positive_offer()).alias("positive"),
        F.count(a).alias("stated"),
        F.sum(a).alias("availability"),
        F.when(F.count(o) == F.count(F.when(stated, F.lit(1))), F.sum(o)).alias("order_qty"),
    )


def week_axis(t: HubTables, start=None, end=None) -> Column:
    """Active (season_week, date) pairs within [start, end], as a scalar-subquery array.

    ``start`` and ``end`` may be dates or columns (such as a scalar subquery).
    """
    weeks = active_week_dates(t)
    if start is not None:
        weeks = weeks.filter(F.col("date") >= (start if isinstance(start, Column) else F.lit(start)))
    if end is not None:
        weeks = weeks.filter(F.col("date") <= (end if isinstance(end, Column) else F.lit(end)))
    return axis(weeks, "season_week", "date")


def expand_items(
    t: HubTables, keyed: DataFrame, values: dict[str, float], weeks: Column, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Every keyed item x unit x week of ``weeks``, with ``values`` looked up in its week map.

    ``keyed`` holds one row per item with its ``by_week`` map; a week with no
    entry, or a null total, takes the value's default.  ``extra`` columns of
    ``keyed`` are carried along.
    """
    dense = expand_over(with_units(keyed, t), weeks, "item", "per")
    found = lookup("by_week", F.col("season_week"))
    cols = [F.coalesce(found[v], F.lit(d)).alias(v) for v, d in values.items()]
    return dense.select("season_week", "date", "item", "per", *cols, *extra)


def weekly_frame(t: HubTables, items: Items = None, start=None, end=None, carry_first: bool = False) -> DataFrame:
    """The dense weekly series of offered items, cut to ``items`` and [start, end].

    The archive is read once: per (item, week) totals, then per item the
    'offered' flag and the week map in a single aggregate.  With
    ``carry_first`` each row also carries ``first_date``, the earliest date of
    any stated line (the default start of the trend views), read together with
    the as-of date.
    """
    totals = week_item_totals(t.farm_produce)
    stated = totals.withColumn("season_week", F.when(F.col("stated") > 0, F.col("season_week")))
    per_item = stated.groupBy("item").agg(
        F.max("positive").alias("offered"),
        F.map_from_entries(F.collect_list(week_entries("season_week", ["availability", "order_qty"]))).alias("by_week"),
    )
    extra: tuple[str, ...] = ()
    if carry_first:
        per_item = per_item.withColumn("first_date", F.lit(t.first_stated))
        extra = ("first_date",)
    offered = per_item.filter(F.col("offered") & F.col("item").isNotNull()).select("item", "by_week", *extra)
    values = {"availability": 0.0, "order_qty": 0.0}
    return expand_items(t, keep_items(offered, items), values, week_axis(t, start, end), extra)


def weekly_series(spark: SparkSession, root: str) -> DataFrame:
    """Dense weekly series: active weeks x offered items x units, with summed availability and orders."""
    return weekly_frame(hub_tables(spark, root))


def stated_week_maps(t: HubTables, availability_total: Column) -> DataFrame:
    """Per item with any stated offer (zeros included): a week map of ``availability_total``.

    Each row also carries ``first_date``, the earliest date of any stated line
    of any item (null items included), read together with the as-of date.
    """
    lines = stated_lines(t.farm_produce)
    facts = lines.groupBy("item", "season_week").agg(availability_total.alias("availability"))
    per_item = facts.groupBy("item").agg(
        F.map_from_entries(F.collect_list(week_entries("season_week", ["availability"]))).alias("by_week")
    )
    return per_item.withColumn("first_date", F.lit(t.first_stated)).filter(F.col("item").isNotNull())


def availability_series(t: HubTables, total: Column, items: Items, start, end) -> DataFrame:
    """Dense availability-only series of items with a stated offer, cut to items and [start, end]."""
    end = t.as_of if end is None else end
    keyed = keep_items(stated_week_maps(t, total), items)
    values = {"availability": 0.0}
    if start is None:
        rows = expand_items(t, keyed, values, week_axis(t, None, end), ("first_date",))
        rows = rows.filter(F.col("date") >= F.col("first_date"))
    else:
        rows = expand_items(t, keyed, values, week_axis(t, start, end))
    return rows.select("season_week", "date", "item", "per", "availability")


def plain_frame(t: HubTables, items: Items = None, start=None, end=None) -> DataFrame:
    """Older series: items with any stated offer, availability only."""
    return availability_series(t, F.sum("availability"), items, start, end)


def plain_series(spark: SparkSession, root: str, items: Items = None, start=None, end=None) -> DataFrame:
    """Older dense weekly series: every item with a stated offer, availability only."""
    return plain_frame(hub_tables(spark, root), items, start, end)


def bounds_series(spark: SparkSession, root: str, items: Items = None, start=None, end=None) -> DataFrame:
    """Notebook series: summed upper bounds per item and week, falling back to summed lower bounds."""
    total = F.coalesce(strict_sum("av_max"), strict_sum("av_min"), F.lit(0.0))
    return availability_series(hub_tables(spark, root), total, items, start, end)


def trend_input(t: HubTables, items: Items, start, end, grain: str) -> tuple[DataFrame, Column]:
    """Weekly-series rows cut to the items and range, dates floored to months for 'month'.

    Returns the rows and the start as a column; without a start it is the
    rows' carried ``first_date``, so the archive is still read only once.
    """
    if grain not in ("week", "month"):
        raise ValueError("grain must be 'week' or 'month'")
    end = t.as_of if end is None else end
    if start is None:
        rows = weekly_frame(t, items, None, end, carry_first=True)
        start_col = F.col("first_date")
        rows = rows.filter(F.col("date") >= start_col)
    else:
        start_col = F.lit(start)
        rows = weekly_frame(t, items, start_col, end)
    if grain == "month":
        rows = rows.withColumn("date", month_start("date"))
    return rows, start_col


def with_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("ratio", order_ratio("order_qty", "availability"))


def item_trend_rows(rows: DataFrame, start_col: Column, grain: str) -> DataFrame:
    """Per (date, item, per) sums of trend input rows; monthly buckets starting before ``start`` vanish."""
    if grain == "month":
        rows = rows.filter(F.col("date") >= start_col)
    sums = rows.groupBy("date", "item", "per").agg(
        F.sum("availability").alias("availability"), F.sum("order_qty").alias("order_qty")
    )
    return with_ratio(sums).select("date", "item", "per", "availability", "order_qty", "ratio")


def combined_rows(rows: DataFrame) -> DataFrame:
    """Per-date sums of trend input rows across items, whatever their units."""
    sums = rows.groupBy("date").agg(F.sum("availability").alias("availability"), F.sum("order_qty").alias("order_qty"))
    return with_ratio(sums).select("date", "availability", "order_qty", "ratio")


def trend_frame(t: HubTables, items: Items = None, start=None, end=None, grain: str = "week") -> DataFrame:
    """Per-item trend of the chosen items and dates."""
    rows, start_col = trend_input(t, items, start, end, grain)
    return item_trend_rows(rows, start_col, grain)


def combined_frame(t: HubTables, items: Items = None, start=None, end=None, grain: str = "week") -> DataFrame:
    """Combined trend: sums per date across the chosen items."""
    rows, _ = trend_input(t, items, start, end, grain)
    return combined_rows(rows)


def item_trend(spark: SparkSession, root: str, items: Items = None, start=None, end=None, grain: str = "week") -> DataFrame:
    """Per-item weekly or monthly availability, orders and order ratio."""
    return trend_frame(hub_tables(spark, root), items, start, end, grain)


def combined_trend(
    spark: SparkSession, root: str, items: Items = None, start=None, end=None, grain: str = "week"
) -> DataFrame:
    """Weekly or monthly totals across the chosen items."""
    return combined_frame(hub_tables(spark, root), items, start, end, grain)


def season_series(
    spark: SparkSession, root: str, seasons: list[int] | None = None, weeks: list[int] | None = None
) -> DataFrame:
    """The weekly series cut to chosen seasons and week numbers, with both as columns."""
    rows = weekly_frame(hub_tables(spark, root))
    ok = F.col("season_week").rlike(SEASON_WEEK)
    season = F.regexp_extract("season_week", SEASON_WEEK, 1).cast("int")
    week = F.regexp_extract("season_week", SEASON_WEEK, 2).cast("int")
    out = rows.filter(ok).select(season.alias("season"), week.alias("week"), *SERIES_COLUMNS)
    if seasons is not None:
        out = out.filter(F.col("season").isin(list(seasons)) if seasons else F.lit(False))
    if weeks is not None:
        out = out.filter(F.col("week").isin(list(weeks)) if weeks else F.lit(False))
    return out


def check_lists_dated(t: HubTables, as_of: dt.date, lists: tuple[str, ...] = DATED_LISTS) -> None:
    """Raise unless every list has rows snapshotted exactly on ``as_of``."""
    frames = [
        t.table(name).filter(F.col("snapshot_date") == F.lit(as_of)).agg(F.lit(name).alias("name"), F.count(F.lit(1)).alias("n"))
        for name in lists
    ]
    counts = frames[0]
    for f in frames[1:]:
        counts = counts.unionByName(f)
    missing = [r["name"] for r in counts.collect() if r["n"] == 0]
    if missing:
        raise SnapshotMismatchError(f"no snapshot dated {as_of} in: {', '.join(missing)}")


def as_of_replay(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """The dense weekly series as it stood on an earlier archive date (default: 28 days back)."""
    t = hub_tables(spark, root)
    if as_of is None:
        as_of = t.as_of - dt.timedelta(days=28)
    check_lists_dated(t, as_of)
    return weekly_frame(t.as_archived_on(as_of))
