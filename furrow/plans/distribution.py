"""What the next shares could hold, and from which farms the shares are filled most cheaply."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.expressions import availability
from furrow.operators.calendar import active_week_names
from furrow.operators.common import axis, byte_rank, expand_over
from furrow.operators.offers import with_availability
from furrow.operators.shares import complete_lines, current_groups, head_counts
from furrow.plans.corrections import catalog_names, clean_offers
from furrow.plans.history import produce_items
from furrow.sources.tables import HubTables, hub_tables

# Shorter stretches of a running total come from rounding.
LEAST_QUANTITY = 1e-9
# What a need may seem to grow by when the same quantities are added up in another order.
ROUNDING = 1e-6


def share_candidates(spark: SparkSession, root: str) -> DataFrame:
    """For each current group the produce on offer this week, its price, and when the group last had it.

    ``weeks_since`` counts delivery weeks, so holiday weeks in between don't count.
    """
    t = hub_tables(spark, root)
    weeks = active_week_names(t).select("season_week", (byte_rank(F.col("season_week").desc()) - 1).alias("weeks_since"))
    this_week = active_week_names(t).agg(F.max("season_week")).scalar()
    lines = t.farm_produce.where((F.col("season_week") == this_week) & (availability() > 0))
    lines = with_availability(lines).join(produce_items(spark, t).select("item"), "item", "left_semi")
    offers = lines.groupBy("item").agg(F.sum("availability").alias("available"), F.min("cost").alias("low_cost"))
    had = complete_lines(t).where("group_id is not null").select("group_id", "item", "season_week").distinct().join(weeks, "season_week")
    latest = had.groupBy("group_id", "item").agg(F.max("season_week").alias("last_week"), F.min("weeks_since").alias("weeks_since"))
    by_item = F.map_from_entries(F.collect_list(F.struct("item", F.struct("last_week", "weeks_since")))).alias("by_item")
    groups = current_groups(t).join(latest.groupBy("group_id").agg(by_item), "group_id", "left")
    rows = expand_over(groups, axis(offers, "item", "available", "low_cost"), "group_id")
    return rows.select("group_id", "item", "available", "low_cost", F.inline_outer(F.array(F.try_element_at("by_item", "item"))))


def share_needs(t: HubTables) -> DataFrame:
    """How much of each item every group's share takes in a week: (season_week, item, group_id, quantity).

    A group without a head count that week has the latest earlier one; without any, its lines
    are left out. Items have their catalog names.
    """
    lines = complete_lines(t).where("group_id is not null and season_week is not null")
    weeks = lines.select("group_id", "season_week").distinct().withColumns({"members": F.lit(None).cast("long"), "wanted": F.lit(True)})
    counts = head_counts(t).select("group_id", "season_week", "members", F.lit(False).alias("wanted"))
    # Within a week the count comes before the row that asks for it.
    so_far = Window.partitionBy("group_id").orderBy("season_week", "wanted").rowsBetween(Window.unboundedPreceding, 0)
    known = weeks.unionByName(counts).withColumn("members", F.last("members", ignorenulls=True).over(so_far))
    known = known.where("wanted and members is not null").drop("wanted")
    lines = lines.join(catalog_names(t), "item", "left").withColumn("item", F.coalesce("catalog_item", "item"))
    served = F.col("amt_share") * F.ceil(F.col("prcnt_amnt") * F.col("members")).cast("double")
    needs = lines.join(known, ["group_id", "season_week"]).groupBy("season_week", "item", "group_id").agg(F.sum(served).alias("quantity"))
    return needs.where("quantity > 0")


def within_reach(offers: DataFrame, needs: DataFrame) -> DataFrame:
    """The offers of each week and item up to the highest price at which cheaper ones don't yet fill all needs."""
    key = ["season_week", "item"]
    cheaper = F.sum("quantity").over(Window.partitionBy(*key).orderBy("cost").rowsBetween(Window.unboundedPreceding, -1))
    prices = offers.groupBy(*key, "cost").agg(F.sum("quantity").alias("quantity")).withColumn("cheaper", F.coalesce(cheaper, F.lit(0.0)))
    wanted = needs.groupBy(*key).agg((F.sum("quantity") * (1 + ROUNDING)).alias("wanted"))
    highest = prices.join(wanted, key).where("cheaper <= wanted").groupBy(*key).agg(F.max("cost").alias("highest"))
    return offers.join(highest, key).where("cost <= highest").drop("highest")


def allocated(offers: DataFrame, needs: DataFrame) -> DataFrame:
    """Fills each need of a week and item from the cheapest offers that are left.

    ``offers`` has (season_week, item, line_id, farm, cost, quantity) and ``needs`` has
    (season_week, item, group_id, quantity). Offers in order of cost and needs in order of group
    lie end to end on one line; each stretch between two borders belongs to one offer and
    one need. So the work grows with their number, not with the pairs of both. Offers too dear
    to be needed are left out before any are put in order.
    """
    key = ["season_week", "item"]
    source, wanted = F.struct("line_id", "farm", "cost"), F.struct("group_id")

    def borders(rows: DataFrame, order: list[str], value: str, other: str) -> DataFrame:
        """Where each row begins on the line, and an empty value where the last one ends."""
        along = Window.partitionBy(*key).orderBy(*order)
        ends = rows.withColumn("end", F.sum("quantity").over(along.rowsBetween(Window.unboundedPreceding, 0)))
        ends = ends.withColumns({"start": F.coalesce(F.lag("end").over(along), F.lit(0.0)), "last": F.lead("end").over(along).isNull()})
        nothing = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema[value].dataType])
        begin, finish = F.struct("start", value), F.struct(F.col("end").alias("start"), nothing.alias(value))
        both = ends.select(*key, F.inline(F.when(F.col("last"), F.array(begin, finish)).otherwise(F.array(begin))))
        return both.withColumn(other, F.lit(None))

    offers = within_reach(offers, needs).withColumn("source", source)
    needs = needs.withColumn("wanted", wanted)
    supply = borders(offers, ["cost", "line_id"], "source", "wanted").withColumn("wanted", F.lit(None).cast(needs.schema["wanted"].dataType))
    demand = borders(needs, ["group_id"], "wanted", "source").withColumn("source", F.lit(None).cast(offers.schema["source"].dataType))
    along = Window.partitionBy(*key).orderBy("start")
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    stretches = supply.unionByName(demand).select(
        *key, F.last("source", ignorenulls=True).over(so_far).alias("source"), F.last("wanted", ignorenulls=True).over(so_far).alias("wanted"),
        (F.lead("start").over(along) - F.col("start")).alias("quantity"),
    )
    taken = stretches.where((F.col("wanted.group_id").isNotNull()) & (F.col("quantity") > LEAST_QUANTITY))
    return taken.select(*key, "wanted.group_id", "source.line_id", "source.farm", "source.cost", "quantity")


def share_supply_plan(spark: SparkSession, root: str) -> DataFrame:
    """From which farms' offers each group's weekly share is filled most cheaply, and what no farm can supply."""
    t = hub_tables(spark, root)
    offers = with_availability(clean_offers(spark, t)).where("availability > 0 and cost is not null")
    offers = offers.select("season_week", "item", "line_id", "farm", "cost", F.col("availability").alias("quantity"))
    return allocated(offers, share_needs(t))
