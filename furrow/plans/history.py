"""Item search views: pickers, sales and share histories, and the single-item views.

Histories are dense over the active weeks.  As with the weekly series, the
sparse facts are collected per key into a week-keyed map, joined to the
small key list (items, or groups and their items) and only then expanded
along the week axis, so the dense rows are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.expressions import PRODUCE_CATEGORIES, item_slug, legacy_share_label
from furrow.operators.calendar import active_week_names
from furrow.operators.common import Items, axis, byte_rank, expand_over, null_safe_join
from furrow.operators.pricing import DEFAULT_ITEM, card_rows, card_text, distribution, distribution_text, price_counts
from furrow.operators.reshape import header_values, lookup, week_lists, week_map, wide_from_map
from furrow.operators.sales import recorded
from furrow.operators.shares import (
    chosen_catalog_items,
    complete_lines,
    groups_scaffold,
    lines_with_members,
    rolled_up,
    week_groups,
)
from furrow.operators.snapshots import current_rows
from furrow.sources.tables import HubTables, hub_tables

SHARE_VALUES = ("served", "partial_lines", "members", "label")


def produce_items(spark: SparkSession, root: str) -> DataFrame:
    """Item picker of the item search: current fruit and vegetable items in byte order."""
    cat = current_rows(hub_tables(spark, root), "master_item_list")
    items = cat.filter(F.col("category").isin(list(PRODUCE_CATEGORIES)) & F.col("item").isNotNull())
    return items.select("item").distinct().select("item", byte_rank(F.col("item")))


def item_slugs(spark: SparkSession, root: str) -> DataFrame:
    """Column-safe slugs of current catalog items and how many items share each slug."""
    items = chosen_catalog_items(hub_tables(spark, root))
    slugged = items.select("item", item_slug("item").alias("slug"))
    return slugged.select("item", "slug", F.count("item").over(Window.partitionBy("slug")).alias("shared"))


def sales_keyed(t: HubTables, items: Items = None) -> DataFrame:
    """One row per chosen catalog item with a map from week to its distinct recorded sold texts."""
    chosen = chosen_catalog_items(t, items)
    sold = week_lists(recorded(t).join(chosen, "item", "left_semi"), ["item"], "season_week", "sold")
    return chosen.join(sold, "item", "left").select("item", item_slug("item").alias("slug"), "by_week")


def sales_dense(keyed: DataFrame, weeks) -> DataFrame:
    """Long sales history: each item x week of ``weeks``, one row per sold text or one null row."""
    dense = expand_over(keyed, weeks, "item")
    return dense.select(
        "item", "slug", "season_week", F.explode_outer(lookup("by_week", F.col("season_week"))).alias("sold")
    )


def sold_texts(texts):
    """The distinct sold texts of a week in one cell."""
    return F.array_join(texts, "; ")


def sales_frame(t: HubTables, items: Items = None) -> DataFrame:
    """Chosen catalog items x active weeks with each distinct recorded sold text, or null."""
    return sales_dense(sales_keyed(t, items), axis(active_week_names(t), "season_week"))


def sales_history(spark: SparkSession, root: str, items: Items = None) -> DataFrame:
    """Store purchase history of chosen catalog items in every active delivery week."""
    return sales_frame(hub_tables(spark, root), items)


def sales_history_wide(spark: SparkSession, root: str, items: Items = None) -> DataFrame:
    """The store history as displayed: one row per item, one column per active week, newest first.

    Each cell shows the item's sold text that week, several in text order joined by '; ', or ''.
    """
    t = hub_tables(spark, root)
    weeks = header_values(active_week_names(t), "season_week", [F.col("season_week").desc()])
    return wide_from_map(sales_keyed(t, items), ["item", "slug"], weeks, sold_texts, "")


def share_keyed(t: HubTables, items: Items = None) -> DataFrame:
    """Current groups with each chosen item they received (or none), and a week-keyed map of rollups."""
    chosen = chosen_catalog_items(t, items)
    lines = complete_lines(t).join(chosen, "item", "left_semi")
    roll = rolled_up(lines_with_members(lines, t), "season_week", "item", "group_id")
    maps = week_map(roll, ["group_id", "item"], "season_week", list(SHARE_VALUES))
    return groups_scaffold(t, items).join(maps, ["group_id", "item"], "left")


def share_dense(keyed: DataFrame, weeks) -> DataFrame:
    """Long share history: each (group, item) x week of ``weeks``."""
    dense = expand_over(keyed, weeks, "group_id", "item")
    found = lookup("by_week", F.col("season_week"))
    return dense.select("group_id", "item", "season_week", *[found[v].alias(v) for v in SHARE_VALUES])


def share_frame(t: HubTables, items: Items = None) -> DataFrame:
    """Current groups x their chosen items x active weeks, with members served and labels."""
    return share_dense(share_keyed(t, items), axis(active_week_names(t), "season_week"))


def share_history(spark: SparkSession, root: str, items: Items = None) -> DataFrame:
    """Which current share groups received chosen items, per active week."""
    return share_frame(hub_tables(spark, root), items)


def share_history_wide(spark: SparkSession, root: str, items: Items = None) -> DataFrame:
    """The share history as displayed: groups and slugged items down, active weeks across, newest first."""
    t = hub_tables(spark, root)
    weeks = header_values(active_week_names(t), "season_week", [F.col("season_week").desc()])
    return wide_shares(share_keyed(t, items), weeks)


def wide_shares(keyed: DataFrame, weeks: list[str]) -> DataFrame:
    """One row per (group, item) and one column per week with the share's label, or ''.

    Rows are in the order of the items' own names, and then show their slugs.
    """
    wide = wide_from_map(keyed, ["group_id", "item"], weeks, lambda cell: cell["label"], "")
    return wide.orderBy("group_id", "item").withColumn("item", item_slug("item"))


def ranked_active_weeks(t: HubTables) -> DataFrame:
    """Active weeks with their rank, latest first in text order."""
    return active_week_names(t).select("season_week", byte_rank(F.col("season_week").desc(), "week_rank"))


def single_item_card(spark: SparkSession, root: str, item: str = DEFAULT_ITEM, item_row: bool = False) -> DataFrame:
    """Older item card for one item: names and text values.

    With ``item_row`` (the exploratory notebook's layout) only fruit and
    vegetable items qualify, and each entry starts with an 'Item' row naming it.
    """
    t = hub_tables(spark, root)
    chosen = [item]
    if item_row:
        produce = current_rows(t, "master_item_list").filter(F.col("category").isin(list(PRODUCE_CATEGORIES)))
        chosen = produce.filter(F.col("item") == item).select("item")
    text = card_text(card_rows(t, chosen))
    if item_row:
        heading = text.filter(F.col("line") == 1).select(
            "entry", F.lit(0).alias("line"), F.lit("Item").alias("names"), F.col("item").alias("variables")
        )
        text = heading.unionByName(text.select("entry", "line", "names", "variables"))
    return text.select("entry", "names", "variables")


def single_item_prices(
    spark: SparkSession, root: str, item: str = DEFAULT_ITEM, item_column: bool = False
) -> DataFrame:
    """Older price table for one item, without an item column unless ``item_column`` asks for one."""
    text = distribution_text(distribution(price_counts(hub_tables(spark, root), [item])))
    cols = ["rank", "cost_text", "count", "percent_text"]
    return text.select(*(["item"] if item_column else []), *cols)


def single_item_chosen(t: HubTables, item: str, produce_only: bool) -> DataFrame:
    """The item if it is in the current catalog (and, with ``produce_only``, a fruit or vegetable)."""
    if not produce_only:
        return chosen_catalog_items(t, [item])
    cat = current_rows(t, "master_item_list").filter(F.col("category").isin(list(PRODUCE_CATEGORIES)))
    return cat.filter(F.col("item") == item).select("item").distinct()


def single_item_sales(
    spark: SparkSession, root: str, item: str = DEFAULT_ITEM, keep_name: bool = False
) -> DataFrame:
    """Older store history for one item, newest week first, item name left out.

    With ``keep_name`` (the exploratory notebook's layout) only fruit and
    vegetable items qualify and each row keeps the item name.
    """
    t = hub_tables(spark, root)
    chosen = single_item_chosen(t, item, keep_name)
    sold = week_lists(recorded(t).join(chosen, "item", "left_semi"), ["item"], "season_week", "sold")
    keyed = chosen.join(sold, "item", "left")
    dense = expand_over(keyed, axis(ranked_active_weeks(t), "season_week", "week_rank"), "item")
    return dense.select(
        *(["item"] if keep_name else []),
        "season_week",
        "week_rank",
        F.explode_outer(lookup("by_week", F.col("season_week"))).alias("sold"),
    )


def single_item_shares(
    spark: SparkSession, root: str, item: str = DEFAULT_ITEM, keep_name: bool = False
) -> DataFrame:
    """Older share history for one item: only groups with some share line that week.

    With ``keep_name`` (the exploratory notebook's layout) only fruit and
    vegetable items qualify and each row keeps the item name.
    """
    t = hub_tables(spark, root)
    chosen = single_item_chosen(t, item, keep_name)
    listed = chosen.select(F.count(F.lit(1))).scalar()
    lines = complete_lines(t).join(chosen, "item", "left_semi")
    roll = rolled_up(lines_with_members(lines, t), "season_week", "group_id")
    scaffold = week_groups(t).filter(listed > 0)
    out = null_safe_join(scaffold, roll.select("season_week", "group_id", "served", "partial_lines"),
                         ["season_week", "group_id"], "left")
    return out.select(
        *([F.lit(item).alias("item")] if keep_name else []),
        "group_id", "season_week", "served", "partial_lines",
        legacy_share_label("served", "partial_lines").alias("label"),
    )
