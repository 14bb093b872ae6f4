"""Reviews of prices, farms, store sales and availability over the seasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.expressions import availability
from furrow.operators.common import Items, byte_rank, keep_items
from furrow.operators.offers import stated_lines
from furrow.operators.pricing import exact_mean, with_exact_cost
from furrow.plans import supply
from furrow.plans.series import weekly_frame
from furrow.sources.tables import hub_tables

WEEK_FORM = r"\A([0-9]+)\.([0-9]+)\z"
SOLD_FORM = r"\A([0-9]+)/([0-9]+)\z"
# Matrix cells above this value are highlighted.
HIGHLIGHT_ABOVE = 1


def season_and_week(lines: DataFrame) -> DataFrame:
    """Lines with season and week as numbers, so 19.7 is 19.07.

    Lines of another form are left out, and so are numbers beyond an integer's range.
    """
    part = [F.regexp_extract("season_week", WEEK_FORM, i).try_cast("int") for i in (1, 2)]
    return lines.withColumns({"season": part[0], "week": part[1]}).where("season is not null and week is not null")


def taken_rate(ordered: Column, offered: Column) -> Column:
    """Ordered over offered quantity; without an offer 1 if something was ordered, else 0."""
    return F.when(offered != 0, ordered / offered).otherwise(F.when(ordered > 0, 1.0).otherwise(0.0))


def stated_items(spark: SparkSession, root: str) -> DataFrame:
    """Items for which any farm stated a quantity, 0 included, in order."""
    lines = stated_lines(hub_tables(spark, root).farm_produce)
    return lines.where(F.col("item").isNotNull()).select("item").distinct().select("item", byte_rank(F.col("item")))


def farm_fill_rate(spark: SparkSession, root: str) -> DataFrame:
    """How much of each farm's weekly offer was ordered, next to its rate over the season."""
    lines = hub_tables(spark, root).farm_produce.withColumn("availability", availability())
    lines = season_and_week(lines.where("availability is not null and order_qty is not null"))
    weekly = lines.groupBy("farm", "season", "week").agg(
        F.sum("availability").alias("offered"), F.sum("order_qty").alias("ordered")
    )
    season = Window.partitionBy("farm", "season")
    return weekly.withColumns({
        "rate": taken_rate(F.col("ordered"), F.col("offered")),
        "season_rate": taken_rate(F.sum("ordered").over(season), F.sum("offered").over(season)),
    })


def price_trend(spark: SparkSession, root: str, items: Items = None) -> DataFrame:
    """Mean and quartiles of the offered cost per item and week.

    Lines of equal cost are counted before the quartiles are taken.
    """
    lines = hub_tables(spark, root).farm_produce.where("item is not null and cost is not null")
    lines = season_and_week(keep_items(lines.where(availability().isNotNull()), items))
    counts = with_exact_cost(lines, "item", "season", "week", "cost")
    n = F.sum("count")
    found = counts.groupBy("item", "season", "week").agg(
        n.alias("lines"),
        exact_mean(F.sum("cost_total"), F.sum("cost_rest"), n).alias("avg_cost"),
        F.percentile("cost", [0.25, 0.5, 0.75], F.col("count")).alias("q"),
    )
    quartiles = [F.col("q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))]
    return found.select("item", "season", "week", "lines", "avg_cost", *quartiles)


def store_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Units sold and offered per item and week, from the sales texts that state both."""
    part = [F.regexp_extract("sold", SOLD_FORM, i).try_cast("long") for i in (1, 2)]
    sales = hub_tables(spark, root).sales_only.where("item is not null").withColumns({"units": part[0], "offered": part[1]})
    sales = sales.where("units is not null and offered is not null")
    found = sales.groupBy("item", "season_week").agg(F.sum("units").alias("units_sold"), F.sum("offered").alias("units_offered"))
    return found.withColumn("sell_through", F.try_divide("units_sold", "units_offered"))


def item_month_trend(spark: SparkSession, root: str, items: Items = None, start=None, end=None) -> DataFrame:
    """Monthly trend per item in which a month that starts before ``start`` keeps its later weeks."""
    t = hub_tables(spark, root)
    start, end = start or t.first_stated, end or t.as_of
    rows = weekly_frame(t, items, start, end).withColumn("month", F.trunc("date", "month"))
    sums = rows.groupBy("month", "item", "per").agg(
        F.sum("availability").alias("availability"), F.sum("order_qty").alias("order_qty")
    )
    return sums.withColumn("ratio", taken_rate(F.col("order_qty"), F.col("availability")))


def matrix_bands(spark: SparkSession, root: str, start=None, end=None, items: Items = None) -> DataFrame:
    """The three farm matrices with every gap filled, each cell marked as highlighted or not.

    A matrix has few farms, so its items are repeated along an array of them.
    """
    t = hub_tables(spark, root)
    cells = supply.farm_cells(t, start, end, items)
    parts = {
        "available": supply.available_cells(cells, t),
        "ordered": supply.ordered_cells(cells, t),
        "order_rate": supply.order_rate_cells(cells, t),
    }
    return _union([_banded(matrix, metric) for metric, matrix in parts.items()])


def _banded(matrix: DataFrame, metric: str) -> DataFrame:
    farm = F.struct("farm", "detail", "farm_label")
    farms = matrix.agg(F.collect_set(farm).alias("farms")).scalar()
    values = matrix.groupBy("item").agg(F.map_from_entries(F.collect_list(F.struct(F.to_json(farm), F.col("value").cast("double")))).alias("by_farm"))
    cells = values.select("item", "by_farm", F.explode(farms).alias("at"))
    value = F.coalesce(F.try_element_at("by_farm", F.to_json("at")), F.lit(0.0))
    return cells.select(F.lit(metric).alias("metric"), "item", "at.*", value.alias("value"), (value > HIGHLIGHT_ABOVE).alias("highlighted"))


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *rest = frames
    for frame in rest:
        first = first.unionByName(frame)
    return first
