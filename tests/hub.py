"""Small hub tables written by the tests themselves (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from furrow.sources.tables import SCHEMAS

D = dt.date.fromisoformat


def write_hub(spark: SparkSession, root: str, tables: dict[str, list[dict]]) -> str:
    """Write each table as ``<root>/<name>.parquet`` with the full schema; missing cells are null."""
    os.makedirs(root, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet")
        )
    return root


def offer(line_id, farm, item, week, date, av_min, av_max, order_qty, cost, archive_date):
    return dict(
        line_id=line_id, farm=farm, item=item, season_week=week, date=D(date) if date else None,
        av_min=av_min, av_max=av_max, order_qty=order_qty, cost=cost, archive_date=D(archive_date),
    )


def worked_example() -> dict[str, list[dict]]:
    """Three farms, five items, four delivery weeks; as-of date 2021-06-14."""
    farm_produce = [
        offer(1, "Ash", "Leek - Baby", "14.01", "2021-05-24", 10.0, 20.0, 5.0, 2.00, "2021-05-24"),
        offer(2, "Ash", "Leek - Baby", "14.02", "2021-05-31", 20.0, None, 0.0, 2.50, "2021-05-31"),
        offer(3, "Birch", "Leek - Baby", "14.01", "2021-05-24", None, 8.0, None, 2.00, "2021-05-24"),
        offer(4, "Birch", "Leek - Baby", "14.04", "2021-06-14", 4.0, 4.0, 6.0, 4.00, "2021-06-14"),
        offer(5, "Cedar", "Plum", "14.02", "2021-05-31", 0.0, 0.0, 3.0, None, "2021-05-31"),
        offer(6, "Ash", "Plum", "14.03", "2021-06-07", 10.0, 10.0, 15.0, 1.25, "2021-06-07"),
        offer(7, "Cedar", "Yam", "14.04", "2021-06-14", None, None, 9.0, 9.00, "2021-06-14"),
        offer(8, "Birch", "Okra", "14.01", "2021-05-24", 0.0, None, 0.0, 3.00, "2021-05-24"),
    ]
    catalog = [
        dict(item="Leek - Baby", category="Produce - Vegetables", preferred_per_value="bunch", item_code="L1",
             snapshot_date=D("2021-06-14")),
        dict(item="Leek - Baby", category="Produce - Vegetables", preferred_per_value="case",
             farmer_dashboard_notes="old", item_code="L1", snapshot_date=D("2021-06-07")),
        dict(item="Plum", category="Produce - Fruits", preferred_per_value="lb", farmer_dashboard_notes="ripe only",
             item_code="P1", snapshot_date=D("2021-06-14")),
        dict(item="Yam", category="Produce - Vegetables", preferred_per_value="lb", farmer_dashboard_notes="cured",
             item_code="Y1", snapshot_date=D("2021-06-14")),
        dict(item="Honey", category="Pantry", preferred_per_value="jar", item_code="H1", snapshot_date=D("2021-06-14")),
    ]
    rotation = [
        dict(date=D("2021-05-24"), season_week="14.01", group_id="A"),
        dict(date=D("2021-05-24"), season_week="14.01", group_id="B"),
        dict(date=D("2021-05-31"), season_week="14.02", group_id="A"),
        dict(date=D("2021-06-07"), season_week="14.03", group_id="skip"),
        dict(date=D("2021-06-07"), season_week="14.03", group_id=None),
        dict(date=D("2021-06-14"), season_week="14.04", group_id="B"),
        dict(date=D("2021-06-21"), season_week="14.05", group_id="A"),
    ]
    share_lines = [
        dict(season_week="14.01", item="Leek - Baby", group_id="A", amt_share=1, prcnt_amnt=0.125),
        dict(season_week="14.01", item="Leek - Baby", group_id="B", amt_share=1, prcnt_amnt=0.5),
        dict(season_week="14.01", item="Leek - Baby", group_id="B", amt_share=1, prcnt_amnt=0.5),
        dict(season_week="14.02", item="Leek - Baby", group_id="A", amt_share=1, prcnt_amnt=0.07),
        dict(season_week="14.04", item="Leek - Baby", group_id="B", amt_share=1, prcnt_amnt=1.0),
        dict(season_week="14.01", item="Plum", group_id="B", amt_share=2, prcnt_amnt=0.99),
        dict(season_week="14.02", item="Plum", group_id="A", amt_share=None, prcnt_amnt=1.0),
    ]
    for r in share_lines:
        r["list_date"] = D("2021-06-14")
    head_counts = [
        dict(season_week="14.01", group_id="A", slot="am", members=5),
        dict(season_week="14.01", group_id="A", slot="pm", members=3),
        dict(season_week="14.01", group_id="B", slot="am", members=25),
        dict(season_week="14.02", group_id="A", slot="am", members=100),
        dict(season_week="14.04", group_id="B", slot="am", members=10),
        dict(season_week="14.04", group_id="B", slot="pm", members=None),
    ]
    for r in head_counts:
        r.update(share_type="full", entered_date=D("2021-06-14"))
    sales = [
        dict(season_week="14.01", item="Leek - Baby", sold="3/10", store="north"),
        dict(season_week="14.01", item="Leek - Baby", sold="3/10", store="south"),
        dict(season_week="14.02", item="Leek - Baby", sold="", store="north"),
        dict(season_week="14.04", item="Leek - Baby", sold="4/4", store="north"),
        dict(season_week="14.03", item="Plum", sold="2/10", store="north"),
    ]
    for r in sales:
        r["recorded_date"] = D("2021-06-14")
    groups = [
        dict(group_id="A", snapshot_date=D("2021-06-14")),
        dict(group_id="B", snapshot_date=D("2021-06-14")),
        dict(group_id="C", snapshot_date=D("2021-06-14")),
        dict(group_id=None, snapshot_date=D("2021-06-14")),
        dict(group_id="Z", snapshot_date=D("2021-06-07")),
    ]
    farmers = [
        dict(farm="Ash", detail="Primary", snapshot_date=D("2021-06-14")),
        dict(farm="Birch", detail="Secondary - Specialty", snapshot_date=D("2021-06-14")),
        dict(farm="Cedar", detail="Primary", snapshot_date=D("2021-06-07")),
    ]
    return dict(
        farm_produce=farm_produce,
        master_item_list=catalog,
        share_rotation=rotation,
        weekly_share_lists=share_lines,
        share_numbers=head_counts,
        sales_only=sales,
        share_list=groups,
        farmer_list=farmers,
    )


def rows(df, *cols):
    """Rows of ``df`` as sorted tuples of ``cols`` (nulls first)."""
    out = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is not None, v) for v in t))
