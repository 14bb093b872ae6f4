"""Web-store sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.sources.tables import HubTables, hub_tables


def recorded(t: HubTables) -> DataFrame:
    """Sales rows whose sold text is neither missing nor empty; repeats stay."""
    return t.sales_only.filter(F.col("sold").isNotNull() & (F.col("sold") != ""))


def recorded_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store sales rows with a recorded sold text."""
    return recorded(hub_tables(spark, root))
