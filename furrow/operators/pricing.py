"""Wholesale price statistics: quartiles, the item card, price distribution and histogram.

Everything starts from one pre-aggregate, the number of priced lines per
(item, cost).  Costs repeat heavily (quarter dollars), so that aggregate is
tiny even when one item holds a third of all lines, and the map-side combine
collapses the hot item before any shuffle.  Exact percentiles are then taken
with the counts as frequencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.expressions import money_text, note_or_placeholder, percent_text
from furrow.operators.common import Items, keep_items
from furrow.operators.offers import priced_lines
from furrow.operators.snapshots import current_rows
from furrow.sources.tables import HubTables, hub_tables

# Rows of the item card's text layout, in display order.
CARD_NAMES = ("Category", "Per", "Note", "Average Cost", "75th % Cost", "50th % Cost", "25th % Cost")

# Item shown by the single-item views when none is chosen.
DEFAULT_ITEM = "Lettuce - Salad Mix"


# Exact type of cost sums: ten decimals, more than most prices carry.
COST_SUM_TYPE = "decimal(24,10)"


def with_exact_cost(lines: DataFrame, *keys: str) -> DataFrame:
    """Lines per ``keys``, and the sum of their costs in two parts that add up in any order.

    These are an exact decimal, and what costs have beyond its ten decimals, which mostly is 0.
    """
    exact = F.col("cost").cast(COST_SUM_TYPE)
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("count"),
        F.sum(exact).alias("cost_total"),
        F.sum(F.col("cost") - exact.cast("string").cast("double")).alias("cost_rest"),
    )


def price_counts(t: HubTables, items: Items = None) -> DataFrame:
    """Number of priced lines per (item, cost), costs compared unrounded, and their sum."""
    lines = keep_items(priced_lines(t.farm_produce).select("item", "cost"), items)
    return with_exact_cost(lines, "item", "cost")


def exact_mean(total, rest, n):
    """Mean from an exact decimal total: the total rounded once to a double, then divided.

    A double sum would depend on the order Spark adds the partitions in, and a
    mean that lands on a cent boundary would then print differently from run
    to run.  The decimal goes through its text form, whose parse to double is
    correctly rounded.
    """
    return (total.cast("string").cast("double") + rest) / n


def price_stats(counts: DataFrame) -> DataFrame:
    """Line count, mean, exact linearly interpolated quartiles and maximum cost per item."""
    n = F.sum("count")
    qs = F.percentile(F.col("cost"), [0.75, 0.5, 0.25], F.col("count"))
    stats = counts.groupBy("item").agg(
        n.alias("lines"),
        exact_mean(F.sum("cost_total"), F.sum("cost_rest"), n).alias("avg_cost"),
        qs.alias("qs"),
        F.max("cost").alias("max_cost"),
    )
    return stats.select(
        "item",
        "lines",
        "avg_cost",
        F.col("qs")[0].alias("p75"),
        F.col("qs")[1].alias("p50"),
        F.col("qs")[2].alias("p25"),
        "max_cost",
    )


def item_price_counts(spark: SparkSession, root: str) -> DataFrame:
    """Priced offer lines per item and unrounded cost, over all history."""
    return price_counts(hub_tables(spark, root)).select("item", "cost", "count")


def item_price_totals(spark: SparkSession, root: str) -> DataFrame:
    """Priced offer lines and highest cost per item, over all history."""
    counts = price_counts(hub_tables(spark, root))
    return counts.groupBy("item").agg(F.sum("count").alias("lines"), F.max("cost").alias("max_cost"))


def cost_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Price statistics for every offered item over priced offers of all history."""
    return price_stats(price_counts(hub_tables(spark, root)))


def card_rows(t: HubTables, items: Items = None, counts: DataFrame | None = None) -> DataFrame:
    """Current catalog rows of the chosen items with all-history price statistics.

    ``counts`` may supply already computed (item, cost) counts covering the items.
    """
    catalog = keep_items(current_rows(t, "master_item_list"), items).select(
        "item",
        "category",
        F.col("preferred_per_value").alias("per"),
        note_or_placeholder("farmer_dashboard_notes").alias("note"),
    )
    chosen = catalog.select("item").distinct()
    counts = price_counts(t, chosen) if counts is None else counts.join(chosen, "item", "left_semi")
    stats = price_stats(counts).select("item", "avg_cost", "p75", "p50", "p25")
    return catalog.join(stats, "item", "left")


def item_card(spark: SparkSession, root: str, items: Items = None) -> DataFrame:
    """Catalog facts with mean and quartiles of offered cost, per current catalog row."""
    return card_rows(hub_tables(spark, root), items).select(
        "item", "category", "per", "note", "avg_cost", "p75", "p50", "p25"
    )


def card_text(card: DataFrame) -> DataFrame:
    """Seven (name, value) text rows per card row; the item is named on its Category row only."""
    order = Window.orderBy(*[F.col(c).asc_nulls_last() for c in ("item", "category", "per", "note")])
    numbered = card.withColumn("entry", F.row_number().over(order).cast("int"))
    texts = [
        F.col("category"),
        F.col("per"),
        F.col("note"),
        money_text("avg_cost"),
        money_text("p75"),
        money_text("p50"),
        money_text("p25"),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("line"),
                (F.col("item") if i == 0 else F.lit("")).alias("item_name"),
                F.lit(name).alias("names"),
                F.coalesce(value, F.lit("")).alias("variables"),
            )
            for i, (name, value) in enumerate(zip(CARD_NAMES, texts))
        ]
    )
    out = numbered.select("entry", F.inline(rows))
    return out.select("entry", "line", F.coalesce("item_name", F.lit("")).alias("item"), "names", "variables")


def item_card_text(spark: SparkSession, root: str, items: Items = None) -> DataFrame:
    """The item card as displayed: seven name and value rows per catalog row."""
    return card_text(card_rows(hub_tables(spark, root), items))


def distribution(counts: DataFrame) -> DataFrame:
    """Each price's line count and share of its item, the top price flagged, highest first."""
    per_item = Window.partitionBy("item")
    ranked = Window.partitionBy("item").orderBy(F.col("cost").desc())
    return counts.select(
        "item",
        "cost",
        "count",
        (F.col("count") / F.sum("count").over(per_item)).alias("share"),
        (F.col("cost") == F.max("cost").over(per_item)).alias("is_top"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def distribution_items(t: HubTables, items: Items) -> DataFrame:
    counts = price_counts(t, items)
    return counts.filter(F.col("item").isNotNull()) if items is None else counts


def price_distribution(spark: SparkSession, root: str, items: Items = None) -> DataFrame:
    """Wholesale price range per item: count and share of each price, highest first."""
    return distribution(distribution_items(hub_tables(spark, root), items))


def distribution_text(dist: DataFrame) -> DataFrame:
    """The price table as displayed: item on its top row, dollars, count and whole percent."""
    return dist.select(
        "item",
        "rank",
        F.when(F.col("is_top"), F.col("item")).otherwise(F.lit("")).alias("item_label"),
        money_text("cost").alias("cost_text"),
        "count",
        percent_text("share").alias("percent_text"),
    )


def price_distribution_text(spark: SparkSession, root: str, items: Items = None) -> DataFrame:
    """The price table as displayed."""
    return distribution_text(distribution(distribution_items(hub_tables(spark, root), items)))


def histogram(counts: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width cost bins per item between its lowest and highest cost.

    Bin ``i`` covers ``[lo + i*w, lo + (i+1)*w)``; the last bin also holds the
    highest cost.  An item with one distinct cost has the single bin 0.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    per_item = Window.partitionBy("item")
    lo = F.min("cost").over(per_item)
    hi = F.max("cost").over(per_item)
    framed = counts.select("item", "cost", "count", lo.alias("lo"), hi.alias("hi"))
    framed = framed.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    guess = F.floor(F.try_divide(F.col("cost") - F.col("lo"), F.col("w")))
    # Correct the division's rounding at bin edges, then keep the top cost in the last bin.
    fixed = (
        F.when(F.col("lo") + F.col("g") * F.col("w") > F.col("cost"), F.col("g") - 1)
        .when(F.col("lo") + (F.col("g") + 1) * F.col("w") <= F.col("cost"), F.col("g") + 1)
        .otherwise(F.col("g"))
    )
    binned = (
        framed.withColumn("g", F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(guess))
        .withColumn(
            "bin",
            F.when(F.col("hi") == F.col("lo"), F.lit(0))
            .otherwise(F.greatest(F.lit(0), F.least(F.lit(bins - 1), fixed)))
            .cast("int"),
        )
    )
    start = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * F.col("w"))
    end = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") + 1) * F.col("w"))
    return binned.groupBy("item", "bin", start.alias("bin_start"), end.alias("bin_end")).agg(
        F.sum("count").alias("lines")
    )


def price_histogram(spark: SparkSession, root: str, items: Items = None, bins: int = 30) -> DataFrame:
    """Binned histogram of offered costs per item."""
    return histogram(distribution_items(hub_tables(spark, root), items), bins).select(
        "item", "bin", "bin_start", "bin_end", "lines"
    )
