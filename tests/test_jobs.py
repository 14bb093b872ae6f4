"""Jobs: snapshot checks before any write, replaceable outputs, wide layouts (made-up tables)."""

import os

import pytest

from furrow.operators.snapshots import SnapshotMismatchError
from furrow.plans import jobs
from hub import D, worked_example, write_hub


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_hub(spark, str(tmp_path_factory.mktemp("jobs")), worked_example())


def _files(folder):
    return sorted(os.path.relpath(os.path.join(d, f), folder) for d, _, fs in os.walk(folder) for f in fs
                  if f.endswith(".parquet"))


def test_dashboard_refresh_writes_and_replaces(spark, root, scratch):
    out = os.path.join(scratch, "dash")
    first = jobs.dashboard_refresh(spark, root, out_dir=out)
    base = os.path.join(out, "as_of=2021-06-14")
    assert sorted(os.listdir(base)) == [
        "current_farmer_list", "current_master_item_list", "current_share_list", "stated_offers", "weekly_series",
    ]
    n_files = len(_files(out))
    assert first.count() == 6
    second = jobs.dashboard_refresh(spark, root, out_dir=out)
    assert second.count() == 6 and len(_files(out)) == n_files
    assert spark.read.parquet(os.path.join(base, "stated_offers")).count() == 7


def test_failed_gate_writes_nothing(spark, scratch):
    tables = worked_example()
    tables["share_list"] = [r for r in tables["share_list"] if r["snapshot_date"] != D("2021-06-14")]
    stale = write_hub(spark, os.path.join(scratch, "stale"), tables)
    for job in (jobs.dashboard_refresh, jobs.farm_matrix_report, jobs.trend_report, jobs.item_report):
        out = os.path.join(scratch, job.__name__)
        with pytest.raises(SnapshotMismatchError):
            job(spark, stale, out_dir=out)
        assert not os.path.exists(out)
    # The older availability dashboard checks the catalog only.
    assert jobs.legacy_availability_refresh(spark, stale, out_dir=os.path.join(scratch, "legacy")).count() > 0


def test_farm_matrix_report_wide_layout(spark, root, scratch):
    out = os.path.join(scratch, "fmr")
    long = jobs.farm_matrix_report(spark, root, out_dir=out)
    assert sorted({r["metric"] for r in long.collect()}) == ["available", "order_rate", "ordered"]
    wide = spark.read.parquet(os.path.join(out, "as_of=2021-06-14", "wide_ordered"))
    assert wide.columns == ["item", "Ash*", "Cedar"]
    got = {r["item"]: (r["Ash*"], r["Cedar"]) for r in wide.collect()}
    assert got == {"Leek - Baby": (5.0, 0.0), "Plum": (15.0, 3.0)}


def test_item_report_wide_weeks_newest_first(spark, root, scratch):
    out = os.path.join(scratch, "ir")
    card = jobs.item_report(spark, root, items=["Leek - Baby", "Plum"], out_dir=out)
    assert card.count() == 2
    base = os.path.join(out, "as_of=2021-06-14")
    (parameters,) = os.listdir(base)  # other items have a folder of their own
    base = os.path.join(base, parameters)
    sales = spark.read.parquet(os.path.join(base, "wide_sales"))
    assert sales.columns == ["item", "slug", "14.04", "14.02", "14.01"]
    leek = [r for r in sales.collect() if r["slug"] == "Leek_Baby"][0]
    assert (leek["14.04"], leek["14.02"], leek["14.01"]) == ("4/4", "", "3/10")
    share = spark.read.parquet(os.path.join(base, "wide_shares"))
    cells = {(r["group_id"], r["item"]): (r["14.04"], r["14.02"], r["14.01"]) for r in share.collect()}
    assert cells[("B", "Leek_Baby")] == ("", "", "26(104%)")
    assert cells[("C", None)] == ("", "", "")


def test_legacy_item_deepdive_outputs(spark, root, scratch):
    out = os.path.join(scratch, "lid")
    card = jobs.legacy_item_deepdive(spark, root, item="Leek - Baby", out_dir=out)
    assert card.count() == 7
    (folder,) = [f for f in os.listdir(os.path.join(out, "as_of=2021-06-14")) if f.startswith("item=Leek")]
    base = os.path.join(out, "as_of=2021-06-14", folder)
    assert sorted(os.listdir(base)) == ["card", "prices", "sales", "shares"]
    absent = jobs.legacy_item_deepdive(spark, root, item="Okra", out_dir=out)
    assert absent.count() == 0
    prices = spark.read.parquet(os.path.join(out, "as_of=2021-06-14", "item=Okra", "prices"))
    assert prices.count() == 1
