"""Faults in the hub's tables: names spelled in other ways, repeated offers, mistyped prices, rows that match nothing."""

from __future__ import annotations

import posixpath
import re
import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.functions.expressions import availability
from furrow.operators.calendar import active_week_names
from furrow.operators.common import null_safe_join
from furrow.operators.offers import priced_lines
from furrow.operators.shares import head_counts
from furrow.operators.snapshots import current_rows
from furrow.plans.jobs import job_folder, write
from furrow.sources.tables import SCHEMAS, HubTables, hub_tables

# A copy of an offer counts as archived again within so many days of the one before.
REPEAT_DAYS = 14
# Robust z-scores beyond this are outliers; the factor makes the median deviation comparable to
# a standard deviation.
OUTLIER_SCORE, DEVIATION_FACTOR = 3.5, 0.6745
# A steady price may move by the price over this.
LEAST_SPREAD = 10


def name_key(name: str) -> str:
    """What a name has in common with its other spellings.

    That is its composed Unicode form in lower case, without white space at the ends and
    beside hyphens, and with single blanks elsewhere.
    """
    lowered = unicodedata.normalize("NFC", name).lower()
    return re.sub(r"\s+", " ", re.sub(r"\s*-\s*", "-", lowered.strip()))


def with_name_key(names: DataFrame) -> DataFrame:
    """Adds ``name_key`` of the item. Spark has no function for Unicode forms, so ``names`` should be distinct."""
    @F.pandas_udf("string")
    def key(items: pd.Series) -> pd.Series:
        return items.map(name_key)

    return names.withColumn("key", key("item"))


def spelling_variants(t: HubTables) -> DataFrame:
    """Names of offers and share lists that are another spelling of a current catalog item."""
    catalog = current_rows(t, "master_item_list").select("item").distinct()

    def lines(table: str, name: str) -> DataFrame:
        return t.table(table).where("item is not null").groupBy("item").agg(F.count("*").alias(name))

    names = lines("farm_produce", "offer_lines").join(lines("weekly_share_lists", "share_lines"), "item", "full")
    names = with_name_key(names.join(catalog, "item", "left_anti"))
    found = names.withColumnRenamed("item", "name").join(with_name_key(catalog.where("item is not null")), "key")
    return found.select("name", "item", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("offer_lines", "share_lines")])


def catalog_names(t: HubTables) -> DataFrame:
    """(item, catalog_item) for names that are another spelling of exactly one catalog item."""
    names = spelling_variants(t).groupBy("name").agg(F.count("*").alias("n"), F.first("item").alias("catalog_item"))
    return names.where("n = 1").select(F.col("name").alias("item"), "catalog_item")


def item_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Item names that differ from a catalog item only by case, spacing, hyphen spacing or Unicode form."""
    return spelling_variants(hub_tables(spark, root))


def repeated_lines(offers: DataFrame, days: int = REPEAT_DAYS) -> DataFrame:
    """Offer lines that were archived again, each with the line it repeats and the first of its chain.

    Only a digest of each line's content is shuffled, not its notes.
    """
    same = [c for c in offers.columns if c not in ("line_id", "archive_date")]
    numbers = {f.name for f in offers.schema if f.dataType.typeName() == "double"}
    # Adding 0 turns -0 into 0, which equals it but is written in another way.
    content = F.to_json(F.struct(*[(F.col(c) + 0.0 if c in numbers else F.col(c)).alias(c) for c in same]), {"ignoreNullFields": "false"})
    lines = offers.select("line_id", "archive_date", F.unhex(F.sha2(content, 256)).alias("content"))
    order = Window.partitionBy("content").orderBy("archive_date", "line_id")
    lines = lines.withColumns({"previous_id": F.lag("line_id").over(order), "before": F.lag("archive_date").over(order)})
    lines = lines.withColumn("days_later", F.datediff("archive_date", "before"))
    begins = F.col("days_later").isNull() | (F.col("days_later") > days)
    lines = lines.withColumns({"begins": begins, "first_id": F.last(F.when(begins, F.col("line_id")), ignorenulls=True).over(order)})
    return lines.where(~F.col("begins")).select("line_id", "previous_id", "first_id", "days_later")


def rearchived_offers(spark: SparkSession, root: str, days: int = REPEAT_DAYS) -> DataFrame:
    """Offer lines that repeat another line's content under a new number, archived within ``days`` of it."""
    return repeated_lines(hub_tables(spark, root).farm_produce, days)


def unusual_prices(offers: DataFrame) -> DataFrame:
    """Priced offer lines whose cost is far from their item's median, measured by its median deviation.

    Medians are taken from how often each price occurs, and only unusual prices are matched with lines.
    """
    lines = priced_lines(offers).where("item is not null")
    counts = lines.groupBy("item", "cost").agg(F.count("*").alias("n"))
    half, n = F.lit(0.5), F.col("n")
    usual = counts.groupBy("item").agg(F.percentile("cost", half, n).alias("typical"))
    away = counts.join(usual, "item").withColumn("away", F.abs(F.col("cost") - F.col("typical")))
    spread = away.groupBy("item", "typical").agg(F.percentile("away", half, n).alias("mad"))
    spread = spread.select("item", "typical", F.greatest("mad", F.col("typical") / LEAST_SPREAD).alias("spread"))
    score = DEVIATION_FACTOR * (F.col("cost") - F.col("typical")) / F.col("spread")
    unusual = counts.join(spread.where("spread > 0"), "item").withColumn("score", score).where(F.abs("score") > OUTLIER_SCORE).drop("n")
    return lines.join(unusual, ["item", "cost"]).select("line_id", "farm", "item", "cost", "typical", "spread", "score")


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Offer lines whose price is far from the item's usual one, such as a mistyped 999."""
    return unusual_prices(hub_tables(spark, root).farm_produce)


def two_digit_week(week: str = "season_week") -> Column:
    """A week such as 19.7 as 19.07; any other text as it is."""
    return F.regexp_replace(week, r"\A([0-9]+)\.([0-9])\z", "$1.0$2")


def clean_offers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The offer archive with each offer once, under its catalog name and without mistyped prices.

    Writes the cleaned archive, each corrected value with its old and new text, and the lines
    left out as repeats.
    """
    t = hub_tables(spark, root)
    base = job_folder(spark, "clean_offers", out_dir, t)

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write(df, posixpath.join(base, name)))

    columns = SCHEMAS["farm_produce"].fieldNames()
    repeats = stored(repeated_lines(t.farm_produce), "repeated_lines")
    marks = repeats.select("line_id", F.lit(True).alias("repeats")).unionByName(
        unusual_prices(t.farm_produce).select("line_id", F.lit(False).alias("repeats"))
    )
    # One row for each line to correct, so the wide archive is joined once.
    marks = stored(marks.groupBy("line_id").agg(F.bool_or("repeats").alias("repeats"), F.bool_or(~F.col("repeats")).alias("mistyped")), "marks")
    names = stored(catalog_names(t), "names")
    lines = t.farm_produce.join(marks, "line_id", "left").join(names, "item", "left")
    kept = lines.where("repeats is null or not repeats")
    new = {
        "item": F.coalesce("catalog_item", "item"),
        "cost": F.when(~F.coalesce("mistyped", F.lit(False)), F.col("cost")),
        "season_week": two_digit_week(),
    }
    cleaned = stored(kept.select(*[new.get(c, F.col(c)).alias(c) for c in columns]), "offers")
    changes = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("old"), value.cast("string").alias("new")) for c, value in new.items()]
    changed = kept.select("line_id", F.inline(F.array(*changes))).where("not old <=> new")
    write(changed, posixpath.join(base, "corrections"))
    write(lines.where("repeats").select(*columns), posixpath.join(base, "left_out"))
    return cleaned


def _known(rows: DataFrame, names: DataFrame, column: str, flag: str) -> DataFrame:
    """Adds whether the row's value of ``column`` is among ``names``."""
    listed = names.select(column).where(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return rows.join(listed, column, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def _audited(rows: DataFrame, faults: Mapping[str, Column], columns: list[str]) -> DataFrame:
    """The rows with any fault, each once with the names of all its faults."""
    reasons = F.filter(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults.items()]), lambda r: r.isNotNull())
    return rows.select(*columns, reasons.alias("reasons")).where(F.size("reasons") > 0)


def input_audit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Counts the rows that the views drop or cannot match, by table and reason.

    Writes every such row once, with all its reasons, to a table named after its own.
    """
    t = hub_tables(spark, root)
    base = job_folder(spark, "input_audit", out_dir, t)
    weeks, items = active_week_names(t), current_rows(t, "master_item_list")
    week, item = ~F.col("active"), ~F.col("listed")

    def matched(table: str) -> DataFrame:
        return _known(_known(t.table(table), weeks, "season_week", "active"), items, "item", "listed")

    offers = _known(matched("farm_produce"), current_rows(t, "farmer_list"), "farm", "farm_listed")
    counts = head_counts(t).select("season_week", "group_id", F.col("members").alias("head_count"))
    shares = null_safe_join(matched("weekly_share_lists"), counts, ["season_week", "group_id"], "left")
    shares = _known(shares, current_rows(t, "share_list"), "group_id", "group_listed")
    incomplete = F.col("item").isNull() | F.col("amt_share").isNull() | F.col("prcnt_amnt").isNull()
    audits = {
        "farm_produce": (offers, {
            "no_availability": availability().isNull(), "no_cost": F.col("cost").isNull(), "no_date": F.col("date").isNull(),
            "inactive_week": week, "unknown_item": item, "unknown_farm": ~F.col("farm_listed"),
        }),
        "weekly_share_lists": (shares, {
            "incomplete": incomplete, "inactive_week": week, "unknown_item": item,
            "unknown_group": ~F.col("group_listed"), "no_head_count": F.col("head_count").isNull(),
        }),
        "sales_only": (matched("sales_only"), {
            "no_sold": F.coalesce("sold", F.lit("")) == "", "inactive_week": week, "unknown_item": item,
        }),
    }
    found = None
    for table, (rows, faults) in audits.items():
        failing = spark.read.parquet(write(_audited(rows, faults, SCHEMAS[table].fieldNames()), posixpath.join(base, table)))
        counted = failing.agg(*[F.count_if(F.array_contains("reasons", r)).alias(r) for r in faults])
        reasons = F.inline(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("failing")) for r in faults]))
        total = F.lit(t.table(table).count()).cast("long").alias("total")
        part = counted.select(reasons).select(F.lit(table).alias("table_name"), "reason", "failing", total)
        found = part if found is None else found.unionByName(part)
    return found
