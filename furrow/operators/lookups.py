"""Unit and tier lookups from the current catalog and farmer list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.expressions import farm_label
from furrow.operators.common import null_safe_join
from furrow.operators.offers import offered_item_names
from furrow.operators.snapshots import current_rows
from furrow.sources.tables import HubTables, hub_tables


def unit_pairs(t: HubTables) -> DataFrame:
    """Distinct (item, per) of the current catalog; an item with two units has two rows."""
    return current_rows(t, "master_item_list").select("item", F.col("preferred_per_value").alias("per")).distinct()


def tier_pairs(t: HubTables) -> DataFrame:
    """Distinct (farm, detail) of the current farmer list."""
    return current_rows(t, "farmer_list").select("farm", "detail").distinct()


def with_units(items: DataFrame, t: HubTables) -> DataFrame:
    """Attach every current unit of each item; ``per`` is null when it has none."""
    return null_safe_join(items, unit_pairs(t), ["item"], "left")


def with_tiers(cells: DataFrame, t: HubTables) -> DataFrame:
    """Attach each current tier of the cell's farm and the tier-marked ``farm_label``.

    A farm with two current tiers repeats the cell; one with none keeps its
    plain name.
    """
    joined = null_safe_join(cells, tier_pairs(t), ["farm"], "left")
    return joined.withColumn("farm_label", farm_label("farm", "detail"))


def item_unit_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each offered item with its preferred unit(s) from the current catalog."""
    t = hub_tables(spark, root)
    return with_units(offered_item_names(t.farm_produce), t).select("item", "per")


def farm_tier_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each offering farm with its current tier(s) and tier-marked name."""
    t = hub_tables(spark, root)
    farms = t.farm_produce.select("farm").filter(F.col("farm").isNotNull()).distinct()
    return with_tiers(farms, t).select("farm", "detail", "farm_label")
