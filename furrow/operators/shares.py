"""Share lines, head counts and the share-group scaffolds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.expressions import members_served, partial_share, share_label, strict_sum
from furrow.operators.calendar import active_week_names
from furrow.operators.common import Items, keep_items, null_safe_join
from furrow.operators.snapshots import current_rows
from furrow.sources.tables import HubTables, hub_tables


def complete_lines(t: HubTables) -> DataFrame:
    """Share lines with item, amount and member fraction all present; repeats stay."""
    return t.weekly_share_lists.dropna(subset=["item", "amt_share", "prcnt_amnt"])


def head_counts(t: HubTables) -> DataFrame:
    """Head count per (season_week, group_id): the sum of its slots, null if any is null."""
    return t.share_numbers.groupBy("season_week", "group_id").agg(
        strict_sum("members").cast("long").alias("members"),
        F.count(F.lit(1)).alias("slots"),
    )


def lines_with_members(lines: DataFrame, t: HubTables) -> DataFrame:
    """Attach the group's head count that week; compute members served and the partial flag.

    A null group matches null groups.  A line with no head count serves null.
    """
    counts = head_counts(t).select("season_week", "group_id", "members")
    joined = null_safe_join(lines, counts, ["season_week", "group_id"], "left")
    served = members_served("prcnt_amnt", "members")
    return joined.withColumn("served", served).withColumn("partial", partial_share("served", "members"))


def rolled_up(members_lines: DataFrame, *keys: str) -> DataFrame:
    """Members served, partial lines and head count per ``keys``, with the display label."""
    agg = members_lines.groupBy(*keys).agg(
        strict_sum("served").alias("served"),
        strict_sum("partial").cast("long").alias("partial_lines"),
        F.max("members").alias("members"),
    )
    return agg.withColumn("label", share_label("served", "partial_lines", "members"))


def chosen_catalog_items(t: HubTables, items: Items = None) -> DataFrame:
    """Distinct non-null items of the current catalog, cut to ``items`` when given."""
    cat = current_rows(t, "master_item_list").select("item").filter(F.col("item").isNotNull()).distinct()
    return keep_items(cat, items)


def share_pairs(t: HubTables, items: Items = None) -> DataFrame:
    """Distinct (item, group_id) of complete lines, any week, whose item is a chosen catalog item."""
    pairs = complete_lines(t).select("item", "group_id").distinct()
    return pairs.join(chosen_catalog_items(t, items), "item", "left_semi")


def current_groups(t: HubTables) -> DataFrame:
    """Distinct non-null group_id of the current share list."""
    return current_rows(t, "share_list").select("group_id").filter(F.col("group_id").isNotNull()).distinct()


def groups_scaffold(t: HubTables, items: Items = None) -> DataFrame:
    """Every current group with each chosen item it ever received, or one row with no item."""
    return current_groups(t).join(share_pairs(t, items), "group_id", "left").select("group_id", "item")


def complete_share_lines(spark: SparkSession, root: str) -> DataFrame:
    """Share lines that share histories count."""
    return complete_lines(hub_tables(spark, root))


def group_members(spark: SparkSession, root: str) -> DataFrame:
    """Head count and slot count per share group and week."""
    return head_counts(hub_tables(spark, root)).select("season_week", "group_id", "members", "slots")


def share_members_join(spark: SparkSession, root: str) -> DataFrame:
    """Each complete share line with its group's head count, members served and partial flag."""
    t = hub_tables(spark, root)
    return lines_with_members(complete_lines(t), t).select(
        "season_week", "item", "group_id", "amt_share", "prcnt_amnt", "members", "served", "partial"
    )


def share_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Members served, partial lines, head count and label per week, item and group."""
    t = hub_tables(spark, root)
    out = rolled_up(lines_with_members(complete_lines(t), t), "season_week", "item", "group_id")
    return out.select("season_week", "item", "group_id", "served", "partial_lines", "members", "label")


def catalog_share_pairs(spark: SparkSession, root: str, items: Items = None) -> DataFrame:
    """Which groups ever received each chosen catalog item."""
    return share_pairs(hub_tables(spark, root), items).select("item", "group_id")


def all_groups_scaffold(spark: SparkSession, root: str, items: Items = None) -> DataFrame:
    """Every current share group with the chosen items it received, or one item-less row."""
    return groups_scaffold(hub_tables(spark, root), items)


def week_groups(t: HubTables) -> DataFrame:
    """Distinct (season_week, group_id) of share lines with an item, in active weeks only."""
    rows = t.weekly_share_lists.filter(F.col("item").isNotNull()).select("season_week", "group_id").distinct()
    return rows.join(active_week_names(t), "season_week", "left_semi")


def week_group_scaffold(spark: SparkSession, root: str) -> DataFrame:
    """Older share scaffold: groups with any share line, per active week."""
    return week_groups(hub_tables(spark, root)).select("season_week", "group_id")
