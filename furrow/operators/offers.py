"""Offer lines: availability, the stated, positive and priced subsets, and item pickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.expressions import availability, is_positive_offer
from furrow.operators.common import byte_rank
from furrow.sources.tables import HubTables, hub_tables


def with_availability(offers: DataFrame) -> DataFrame:
    """Add ``availability``: the upper bound when given, else the lower bound."""
    return offers.withColumn("availability", availability())


def stated_lines(offers: DataFrame) -> DataFrame:
    """Lines with at least one stated bound (zeros stay), with their availability."""
    return with_availability(offers).filter(F.col("availability").isNotNull())


def priced_lines(offers: DataFrame) -> DataFrame:
    """Stated lines that also carry a cost: the only lines price statistics use."""
    return stated_lines(offers).filter(F.col("cost").isNotNull())


def positive_lines(offers: DataFrame) -> DataFrame:
    """Lines where either bound is above zero."""
    return offers.filter(is_positive_offer())


def offered_item_names(offers: DataFrame) -> DataFrame:
    """Distinct non-null items with a positive offer."""
    return positive_lines(offers).select("item").filter(F.col("item").isNotNull()).distinct()


def line_availability(spark: SparkSession, root: str) -> DataFrame:
    """Availability of every offer line."""
    fp = hub_tables(spark, root).farm_produce
    return with_availability(fp).select("line_id", "av_min", "av_max", "availability")


def stated_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offer lines with a stated bound, all columns plus availability."""
    return stated_lines(hub_tables(spark, root).farm_produce)


def positive_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offer lines where either bound is above zero."""
    fp = hub_tables(spark, root).farm_produce
    return positive_lines(fp).select("line_id", "farm", "item", "season_week", "date", "av_min", "av_max")


def priced_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offer lines with a stated bound and a cost."""
    fp = hub_tables(spark, root).farm_produce
    return priced_lines(fp).select("line_id", "item", "cost", "availability", "archive_date")


def offered_items(spark: SparkSession, root: str) -> DataFrame:
    """Item picker of the availability views: positively offered items in byte order."""
    items = offered_item_names(hub_tables(spark, root).farm_produce)
    return items.select("item", byte_rank(F.col("item")))


def default_range(t: HubTables) -> DataFrame:
    """One row: the earliest stated offer's date and ``as_of``."""
    start = stated_lines(t.farm_produce).agg(F.min("date").alias("start"))
    return start.select("start", F.lit(t.as_of).cast("date").alias("end"))


def default_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Default date range of the availability views."""
    return default_range(hub_tables(spark, root))

