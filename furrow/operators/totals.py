"""Totals of stated offers per farm and item, and per item and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.expressions import strict_sum
from furrow.operators.offers import stated_lines
from furrow.sources.tables import hub_tables


def totals_by(lines: DataFrame, *keys: str) -> DataFrame:
    """Available and ordered totals of stated lines per ``keys``; a blank order blanks the total.

    Each key null is a group of its own.  The aggregate combines map-side, so
    a hot item spread over many files is summed before the shuffle.
    """
    return lines.groupBy(*keys).agg(
        F.sum("availability").alias("availability"),
        strict_sum("order_qty").alias("order_qty"),
        F.count(F.lit(1)).alias("lines"),
    )


def farm_item_totals(spark: SparkSession, root: str) -> DataFrame:
    """Available and ordered totals per farm and item over all stated offers."""
    lines = stated_lines(hub_tables(spark, root).farm_produce)
    return totals_by(lines, "farm", "item").select("farm", "item", "availability", "order_qty", "lines")


def item_week_totals(spark: SparkSession, root: str) -> DataFrame:
    """Available and ordered totals per item and season week over all farms' stated offers."""
    lines = stated_lines(hub_tables(spark, root).farm_produce)
    return totals_by(lines, "item", "season_week").select("item", "season_week", "availability", "order_qty")
