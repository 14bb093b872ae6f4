"""Inputs for planning: what farms were paid, when items are in season, how shares rotate, how lists changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.operators.calendar import active_week_names
from furrow.operators.common import axis, expand_over
from furrow.operators.offers import offered_item_names, stated_lines
from furrow.operators.shares import complete_lines, current_groups
from furrow.plans.history import produce_items
from furrow.plans.reviews import season_and_week
from furrow.sources.tables import hub_tables

# The dated lists: the columns that name an entry and that hold what may change about it.
LISTS = {
    "item": ("master_item_list", "item", "preferred_per_value"),
    "farm": ("farmer_list", "farm", "detail"),
    "group": ("share_list", "group_id", None),
}


def farm_spend(spark: SparkSession, root: str) -> DataFrame:
    """Quantity ordered and dollars spent per season, farm and item; orders without a cost are told apart."""
    lines = season_and_week(stated_lines(hub_tables(spark, root).farm_produce).where("order_qty > 0"))
    unpriced = F.when(F.col("cost").isNull(), F.col("order_qty")).otherwise(0.0)
    return lines.groupBy("season", "farm", "item").agg(
        F.sum("order_qty").alias("ordered"), F.sum(F.col("order_qty") * F.col("cost")).alias("spend"), F.sum(unpriced).alias("unpriced")
    )


def availability_calendar(spark: SparkSession, root: str) -> DataFrame:
    """For each offered item and week of the year: in how many seasons it was on offer, and how much on average.

    Seasons in which the hub delivered that week without the item count as 0.
    """
    t = hub_tables(spark, root)
    weeks = season_and_week(active_week_names(t)).select("season_week", "week")
    lines = stated_lines(t.farm_produce).where("item is not null")
    weekly = lines.groupBy("item", "season_week").agg(F.sum("availability").alias("quantity")).join(weeks, "season_week")
    sums = weekly.groupBy("item", "week").agg(F.count_if(F.col("quantity") > 0).alias("offered"), F.sum("quantity").alias("total"))
    by_week = sums.groupBy("item").agg(F.map_from_entries(F.collect_list(F.struct("week", F.struct("offered", "total")))).alias("by_week"))
    items = offered_item_names(t.farm_produce).join(by_week, "item", "left")
    seasons = weeks.groupBy("week").agg(F.count("*").alias("seasons"))
    found = F.try_element_at("by_week", "week")
    return expand_over(items, axis(seasons, "week", "seasons"), "item").select(
        "item", "week", "seasons",
        F.coalesce(found["offered"], F.lit(0)).alias("seasons_offered"),
        (F.coalesce(found["total"], F.lit(0.0)) / F.col("seasons")).alias("avg_quantity"),
    )


def share_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each produce item and delivery week, the fraction of current share groups that received it."""
    t = hub_tables(spark, root)
    lists = complete_lines(t).where("season_week is not null").select("item", "season_week", "group_id").distinct()
    counts = lists.join(current_groups(t), "group_id", "left_semi").groupBy("item", "season_week").agg(F.count("*").alias("groups"))
    by_week = counts.groupBy("item").agg(F.map_from_entries(F.collect_list(F.struct("season_week", "groups"))).alias("by_week"))
    items = produce_items(spark, t).select("item").join(by_week, "item", "left")
    everyone = current_groups(t).agg(F.count("*")).scalar()
    groups = F.coalesce(F.try_element_at("by_week", "season_week"), F.lit(0))
    dense = expand_over(items, axis(active_week_names(t), "season_week"), "item").select("season_week", "item", groups.alias("groups"))
    return dense.withColumn("fraction", F.try_divide("groups", everyone))


def list_history(spark: SparkSession, root: str) -> DataFrame:
    """When each item's unit, each farm's tier and each share group's listing held, from the lists' dated copies.

    An entry that is missing from a copy and returns later has a row for either time.
    """
    t = hub_tables(spark, root)
    parts = []
    for kind, (table, name, value) in LISTS.items():
        rows = t.table(table)
        copies = rows.select("snapshot_date").distinct().select(
            "snapshot_date", F.row_number().over(Window.orderBy("snapshot_date")).alias("copy")
        )
        held = rows.where(F.col(name).isNotNull()).select(
            F.lit(kind).alias("list_name"), F.col(name).alias("name"),
            (F.col(value) if value else F.lit(None)).cast("string").alias("value"), "snapshot_date",
        )
        latest = rows.agg(F.max("snapshot_date")).scalar()
        # Along an unbroken run, the copy's number and the entry's own count rise together.
        count = F.row_number().over(Window.partitionBy("name", "value").orderBy("snapshot_date"))
        runs = held.distinct().join(copies, "snapshot_date").withColumn("run", F.col("copy") - count)
        spans = runs.groupBy("list_name", "name", "value", "run").agg(
            F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to")
        )
        parts.append(spans.drop("run").withColumn("is_current", F.col("valid_to") == latest))
    items, farms, groups = parts
    return items.unionByName(farms).unionByName(groups)
