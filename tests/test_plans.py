"""Plan shape and properties that must hold at any scale."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from furrow.operators import pricing, snapshots, totals
from furrow.operators.calendar import active_week_dates
from furrow.plans import history, series, supply
from furrow.sources.tables import HubTables


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "build",
    [series.weekly_series, history.share_history, history.sales_history, supply.available_matrix,
     pricing.item_card_text, series.item_trend],
)
def test_no_python_udfs_and_no_cartesian_products(spark, root, build):
    text = plan(build(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_snapshot_filter_and_pruning_reach_the_scan(spark, root):
    text = plan(snapshots.current_snapshot(spark, root))
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date," in text
    scan = plan(totals.farm_item_totals(spark, root))
    assert "farm_notes" not in scan.split("ReadSchema")[1].split("\n")[0]


def test_grid_size_is_weeks_times_item_units(spark, root):
    t = HubTables(spark, root)
    weeks = active_week_dates(t).count()
    items = series.weekly_series(spark, root).select("item", "per").distinct().count()
    assert series.weekly_series(spark, root).count() == weeks * items


def test_price_shares_sum_to_one_and_quartiles_are_ordered(spark, root):
    sums = pricing.price_distribution(spark, root).groupBy("item").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in sums)
    q = pricing.cost_quartiles(spark, root).collect()
    assert all(r["p25"] <= r["p50"] <= r["p75"] <= r["max_cost"] for r in q)


def test_combined_trend_is_the_sum_of_item_trends(spark, root):
    per_item = series.item_trend(spark, root).groupBy("date").agg(F.sum("availability").alias("a"))
    combined = series.combined_trend(spark, root).select("date", F.col("availability").alias("c"))
    joined = per_item.join(combined, "date", "full").collect()
    assert joined and all(abs(r["a"] - r["c"]) < 1e-6 for r in joined)


def test_repartitioned_input_changes_nothing(spark, root, scratch):
    copy = os.path.join(scratch, "farm_produce.parquet")
    spark.read.parquet(os.path.join(root, "farm_produce.parquet")).repartition(13).write.parquet(copy)
    base = HubTables(spark, root)
    moved = HubTables(spark, root, paths={"farm_produce": copy})
    a = sorted(map(tuple, supply.available_cells(supply.farm_cells(base), base).collect()), key=str)
    b = sorted(map(tuple, supply.available_cells(supply.farm_cells(moved), moved).collect()), key=str)
    assert a == b


def test_weekly_series_reads_the_archive_once(spark, root):
    scans = [line for line in plan(series.weekly_series(spark, root)).splitlines()
             if line.startswith("Location:") and "farm_produce" in line]
    assert len(scans) == 1


def test_dense_series_are_made_by_several_tasks(spark, root):
    for frame in (series.weekly_series(spark, root), series.plain_series(spark, root), series.item_trend(spark, root)):
        text = plan(frame)
        grid = text.index("Generate")
        assert "REPARTITION_BY_NUM" in text
        assert "SinglePartition" not in text[:grid]


def test_matrix_with_totals_reads_the_archive_once(spark, root):
    scans = [line for line in plan(supply.matrix_farm_totals(spark, root)).splitlines()
             if line.startswith("Location:") and "farm_produce" in line]
    assert len(scans) == 1


def test_trend_with_default_start_reads_the_archive_once(spark, root):
    scans = [line for line in plan(series.item_trend(spark, root)).splitlines()
             if line.startswith("Location:") and "farm_produce" in line]
    assert len(scans) == 1


def test_older_series_read_the_archive_once(spark, root):
    for build in (series.plain_series, series.bounds_series):
        scans = [line for line in plan(build(spark, root)).splitlines()
                 if line.startswith("Location:") and "farm_produce" in line]
        assert len(scans) == 1
