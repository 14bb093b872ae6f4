"""Jobs behind the dashboards: check snapshots, compute the views and write them.

Every job writes its tables under ``<out_dir>/as_of=<date>/<table>`` with
overwrite, so a rerun for the same as-of date replaces what an earlier or
interrupted run wrote instead of appending to it.  Each job returns its main
table read back from what it wrote, which also cuts the lineage.  ``out_dir``
defaults to ``spark.furrow.output.dir`` or, failing that, a folder under the
session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.calendar import active_week_names
from furrow.operators.common import Items
from furrow.operators.offers import stated_lines
from furrow.operators.pricing import (
    DEFAULT_ITEM,
    card_rows,
    card_text,
    distribution,
    distribution_text,
    price_counts,
)
from furrow.operators.reshape import header_values, wide_from_map
from furrow.operators.shares import chosen_catalog_items
from furrow.operators.snapshots import check_snapshots, current_rows
from furrow.plans import history, supply
from furrow.plans.series import combined_rows, item_trend_rows, plain_frame, trend_input, weekly_frame
from furrow.session import output_dir
from furrow.sources.sheets import offer_rows
from furrow.sources.tables import DATED_LISTS, HubTables, hub_tables

CARD_COLUMNS = ("item", "category", "per", "note", "avg_cost", "p75", "p50", "p25")


def job_folder(spark: SparkSession, job: str, out_dir: str | None, t: HubTables, *parts: str, **parameters) -> str:
    """The job's output folder; calls with other ``parameters`` than the defaults get their own."""
    root = out_dir or output_dir(spark, job)
    given = {k: f"plan {v.semanticHash()}" if isinstance(v, DataFrame) else str(v) for k, v in parameters.items() if v is not None}
    if given:
        parts = (f"parameters={hashlib.sha256(repr(sorted(given.items())).encode()).hexdigest()[:16]}", *parts)
    return posixpath.join(root, f"as_of={t.as_of}", *parts)


def write(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    df.write.mode("overwrite").parquet(path)
    return path


def _weeks_newest_first(t: HubTables) -> list[str]:
    return header_values(active_week_names(t), "season_week", [F.col("season_week").desc()])


def dashboard_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Start-up job: gate the snapshots, write current lists, stated offers and the weekly series."""
    t = hub_tables(spark, root)
    check_snapshots(t)
    base = job_folder(spark, "dashboard_refresh", out_dir, t)
    for name in DATED_LISTS:
        write(current_rows(t, name), posixpath.join(base, f"current_{name}"))
    stated = write(stated_lines(t.farm_produce), posixpath.join(base, "stated_offers"))
    # Positive offers are stated offers too, so the series needs only the written stated lines.
    path = write(weekly_frame(t.with_offers(stated)), posixpath.join(base, "weekly_series"))
    return spark.read.parquet(path)


def farm_matrix_report(
    spark: SparkSession, root: str, start=None, end=None, items: Items = None, out_dir: str | None = None
) -> DataFrame:
    """Availability view: available, ordered and order-rate matrices, long and one wide table each."""
    t = hub_tables(spark, root)
    check_snapshots(t)
    base = job_folder(spark, "farm_matrix_report", out_dir, t, start=start, end=end, items=items)
    cells = spark.read.parquet(write(supply.farm_cells(t, start, end, items), posixpath.join(base, "cells")))
    parts = [
        ("available", supply.available_cells(cells, t)),
        ("ordered", supply.ordered_cells(cells, t)),
        ("order_rate", supply.order_rate_cells(cells, t)),
    ]
    long = None
    for metric, df in parts:
        tagged = df.select(F.lit(metric).alias("metric"), "item", "farm", "detail", "farm_label",
                           F.col("value").cast("double").alias("value"))
        long = tagged if long is None else long.unionByName(tagged)
    matrix = spark.read.parquet(write(long, posixpath.join(base, "matrix")))
    for metric, _ in parts:
        rows = matrix.filter(F.col("metric") == metric)
        wide = supply.wide_matrix(rows)
        write(wide.orderBy(F.col("item").asc_nulls_last()), posixpath.join(base, f"wide_{metric}"))
    return matrix


def trend_report(
    spark: SparkSession, root: str, items: Items = None, start=None, end=None, grain: str = "week",
    out_dir: str | None = None,
) -> DataFrame:
    """Trend view: per-item and combined series, each written, returned together by scope."""
    t = hub_tables(spark, root)
    check_snapshots(t)
    base = job_folder(spark, "trend_report", out_dir, t, items=items, start=start, end=end, grain=None if grain == "week" else grain)
    rows, start_col = trend_input(t, items, start, end, grain)
    weekly = spark.read.parquet(write(rows, posixpath.join(base, "trend_input")))
    per_item = spark.read.parquet(write(item_trend_rows(weekly, start_col, grain), posixpath.join(base, "item_trend")))
    combined = spark.read.parquet(write(combined_rows(weekly), posixpath.join(base, "combined_trend")))
    cols = ("date", "item", "per", "availability", "order_qty", "ratio")
    a = per_item.select(F.lit("item").alias("scope"), *cols)
    b = combined.select(
        F.lit("combined").alias("scope"), "date", F.lit(None).cast("string").alias("item"),
        F.lit(None).cast("string").alias("per"), "availability", "order_qty", "ratio",
    )
    return a.unionByName(b)


def item_report(spark: SparkSession, root: str, items: Items = None, out_dir: str | None = None) -> DataFrame:
    """Item search: card, price distribution, sales and share histories, text and wide layouts."""
    t = hub_tables(spark, root)
    check_snapshots(t)
    base = job_folder(spark, "item_report", out_dir, t, items=items)
    chosen = items if items is not None else chosen_catalog_items(t)
    counts = spark.read.parquet(write(price_counts(t, chosen), posixpath.join(base, "price_counts")))
    card = card_rows(t, items, counts).select(*CARD_COLUMNS)
    card = spark.read.parquet(write(card, posixpath.join(base, "item_card")))
    write(card_text(card), posixpath.join(base, "item_card_text"))
    dist = spark.read.parquet(write(distribution(counts), posixpath.join(base, "price_distribution")))
    write(distribution_text(dist), posixpath.join(base, "price_distribution_text"))
    weeks = _weeks_newest_first(t)
    axis_weeks = F.array(*[F.struct(F.lit(w).alias("season_week")) for w in weeks])
    sales = spark.read.parquet(write(history.sales_keyed(t, items), posixpath.join(base, "sales_by_week")))
    write(history.sales_dense(sales, axis_weeks), posixpath.join(base, "sales_history"))
    write(wide_from_map(sales, ["item", "slug"], weeks, history.sold_texts, ""), posixpath.join(base, "wide_sales"))
    shares = spark.read.parquet(write(history.share_keyed(t, items), posixpath.join(base, "shares_by_week")))
    write(history.share_dense(shares, axis_weeks), posixpath.join(base, "share_history"))
    write(history.wide_shares(shares, weeks), posixpath.join(base, "wide_shares"))
    return card


def legacy_availability_refresh(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Older availability dashboard: catalog date check only, plain series and plain matrix."""
    t = hub_tables(spark, root)
    check_snapshots(t, ("master_item_list",))
    base = job_folder(spark, "legacy_availability_refresh", out_dir, t)
    path = write(plain_frame(t), posixpath.join(base, "plain_series"))
    write(supply.plain_cells(t).select("item", "farm", "value"), posixpath.join(base, "plain_matrix"))
    return spark.read.parquet(path)


def _path_safe(text: str) -> str:
    """``text`` as a folder name; names that had to be changed get a digest, so no two are alike."""
    plain = re.sub(r"[^A-Za-z0-9_.-]+", "_", text)
    return plain if plain == text else f"{plain}-{hashlib.sha256(text.encode()).hexdigest()[:8]}"


def legacy_item_deepdive(
    spark: SparkSession, root: str, item: str = DEFAULT_ITEM, out_dir: str | None = None
) -> DataFrame:
    """Older single-item dashboard: card, prices, sales and shares of one item, no date check."""
    t = hub_tables(spark, root)
    base = job_folder(spark, "legacy_item_deepdive", out_dir, t, f"item={_path_safe(item)}")
    card = card_text(card_rows(t, [item])).select("entry", "names", "variables")
    path = write(card, posixpath.join(base, "card"))
    prices = distribution_text(distribution(price_counts(t, [item])))
    write(prices.select("rank", "cost_text", "count", "percent_text"), posixpath.join(base, "prices"))
    write(history.single_item_sales(spark, t, item), posixpath.join(base, "sales"))
    write(history.single_item_shares(spark, t, item), posixpath.join(base, "shares"))
    return spark.read.parquet(path)


def offer_export_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Turn raw offer-sheet exports into typed offer rows in the main layout, and write them."""
    t = hub_tables(spark, root)
    path = posixpath.join(out_dir or output_dir(spark, "offer_export_ingest"), "offers")
    return spark.read.parquet(write(offer_rows(t.offer_sheet_export), path))
