"""What the hub ordered against where it went, what shares were worth, and which farms can't be replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.operators.offers import stated_lines
from furrow.operators.shares import complete_lines, lines_with_members
from furrow.plans.reviews import price_trend, season_and_week, store_purchases
from furrow.sources.tables import hub_tables


def farm_dependence(spark: SparkSession, root: str) -> DataFrame:
    """How much of what was bought from a farm the other farms could not have supplied in the same week."""
    lines = season_and_week(stated_lines(hub_tables(spark, root).farm_produce).where("item is not null"))
    weekly = lines.groupBy("farm", "item", "season", "week").agg(
        F.sum("availability").alias("offered"), F.coalesce(F.sum("order_qty"), F.lit(0.0)).alias("bought")
    )
    weekly = weekly.withColumn("spare", F.greatest(F.lit(0.0), F.col("offered") - F.col("bought")))
    others = F.sum("spare").over(Window.partitionBy("item", "season", "week")) - F.col("spare")
    weekly = weekly.withColumn("replaceable", F.least("bought", F.greatest(F.lit(0.0), others))).where("bought > 0")
    sums = weekly.groupBy("season", "farm", "item").agg(F.sum("bought").alias("ordered"), F.sum("replaceable").alias("replaceable"))
    return sums.withColumn("dependence", 1 - F.col("replaceable") / F.col("ordered"))


def supply_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per item and week what the hub ordered, what went into shares and what the store sold."""
    t = hub_tables(spark, root)
    key = ["season", "week", "item"]

    def sums(rows: DataFrame, **totals) -> DataFrame:
        found = season_and_week(rows.where("item is not null")).groupBy(*key)
        every = {"ordered": F.lit(0.0), "shared": F.lit(0), "uncounted": F.lit(0), "sold": F.lit(0)} | totals
        return found.agg(*[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in every.items()])

    shares = lines_with_members(complete_lines(t), t)
    parts = [
        sums(stated_lines(t.farm_produce), ordered=F.col("order_qty")),
        sums(shares, shared=F.col("amt_share") * F.col("served").cast("long"), uncounted=F.col("served").isNull().cast("long")),
        sums(store_purchases(spark, t), sold=F.col("units_sold")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    found = rows.groupBy(*key).agg(
        F.sum("ordered").cast("double").alias("ordered"), *[F.sum(c).cast("long").alias(c) for c in ("shared", "uncounted", "sold")]
    )
    return found.withColumn("balance", F.col("ordered") - F.col("shared") - F.col("sold"))


def share_value(spark: SparkSession, root: str) -> DataFrame:
    """What each group's weekly share was worth per member at that week's median prices, or the latest before it."""
    t = hub_tables(spark, root)
    lines = complete_lines(t).where("group_id is not null")
    weeks = season_and_week(lines.select("item", "season_week").distinct())
    asked = weeks.select("item", "season", "week", "season_week", F.lit(None).cast("double").alias("price"))
    prices = price_trend(spark, t).select("item", "season", "week", F.lit(None).cast("string").alias("season_week"), F.col("p50").alias("price"))
    # A week's own price comes before the row that asks for it.
    so_far = Window.partitionBy("item").orderBy("season", "week", F.col("season_week").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    known = prices.unionByName(asked).withColumn("price", F.last("price", ignorenulls=True).over(so_far))
    known = known.where("season_week is not null").select("item", "season_week", "price")
    worth = F.col("amt_share") * F.col("prcnt_amnt") * F.col("price")
    shares = lines.join(known, ["item", "season_week"], "left").groupBy("season_week", "group_id").agg(
        F.sum(worth).alias("value"), F.count_if(F.col("price").isNull()).alias("unpriced")
    )
    return shares.withColumn("week_value", F.avg("value").over(Window.partitionBy("season_week")))
