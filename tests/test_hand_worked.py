"""Queries over the small made-up hub, each with its rows worked out by hand."""

import pytest

from furrow.operators import calendar, pricing, shares, snapshots
from furrow.plans import history, jobs, planning, reviews, series, supply
from hub import D, rows, worked_example, write_hub

LEEK = "Leek - Baby"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_hub(spark, str(tmp_path_factory.mktemp("hand")), worked_example())


def test_high_water_marks(spark, root):
    assert rows(snapshots.high_water_marks(spark, root), "table_name", "max_date", "rows") == [
        ("farm_produce", D("2021-06-14"), 8), ("farmer_list", D("2021-06-14"), 3),
        ("master_item_list", D("2021-06-14"), 5), ("share_list", D("2021-06-14"), 5),
    ]


def test_lines_are_dated_by_their_week(spark, root):
    found = rows(calendar.week_date_lookup(spark, root), "line_id", "season_week", "cal_date")
    assert found[4:8] == [(5, "14.02", D("2021-05-31")), (6, "14.03", D("2021-06-07")), (7, "14.04", D("2021-06-14")), (8, "14.01", D("2021-05-24"))]


def test_catalog_share_pairs(spark, root):
    assert rows(shares.catalog_share_pairs(spark, root), "item", "group_id") == [(LEEK, "A"), (LEEK, "B"), ("Plum", "B")]
    assert rows(shares.catalog_share_pairs(spark, root, ["Plum", "Okra"]), "item", "group_id") == [("Plum", "B")]


def test_older_series(spark, root):
    columns = "item", "season_week", "availability"
    plain = rows(series.plain_series(spark, root), *columns)
    assert plain == [
        (LEEK, "14.01", 28.0), (LEEK, "14.02", 20.0), (LEEK, "14.04", 4.0), ("Okra", "14.01", 0.0), ("Okra", "14.02", 0.0),
        ("Okra", "14.04", 0.0), ("Plum", "14.01", 0.0), ("Plum", "14.02", 0.0), ("Plum", "14.04", 0.0),
    ]
    # Upper bounds are added up only where all are stated, and lower ones then likewise.
    bounds = rows(series.bounds_series(spark, root, [LEEK]), *columns)
    assert bounds == [(LEEK, "14.01", 28.0), (LEEK, "14.02", 20.0), (LEEK, "14.04", 4.0)]


def test_seasons_and_weeks(spark, root):
    columns = "season_week", "item", "availability", "order_qty"
    found = rows(series.season_series(spark, root, seasons=["14"], weeks=["02", "04"]), *columns)
    assert found == [("14.02", LEEK, 20.0, 0.0), ("14.02", "Plum", 0.0, 3.0), ("14.04", LEEK, 4.0, 6.0), ("14.04", "Plum", 0.0, 0.0)]
    assert rows(series.season_series(spark, root, seasons=["13"]), *columns) == []


def test_matrix_totals_per_farm(spark, root):
    found = supply.matrix_farm_totals(spark, root)
    totals = {(r.farm, r.value) for r in found.collect() if r.item is None or r.item == "Total"}
    assert totals >= {("Ash", 50.0), ("Birch", 12.0)}


def test_trend_report(spark, root, scratch):
    found = rows(jobs.trend_report(spark, root, items=["Plum", LEEK], out_dir=scratch), "scope", "date", "item", "availability", "order_qty", "ratio")
    combined = [r[1:] for r in found if r[0] == "combined"]
    assert [(d, a, o) for d, _, a, o, _ in combined] == [(D("2021-05-24"), 28.0, 0.0), (D("2021-05-31"), 20.0, 3.0), (D("2021-06-14"), 4.0, 6.0)]
    assert [r[3:5] for r in found if r[:3] == ("item", D("2021-05-31"), "Plum")] == [(0.0, 3.0)]


def test_monthly_trend_keeps_a_partial_first_month(spark, root):
    found = rows(reviews.item_month_trend(spark, root, start=D("2021-05-31")), "month", "item", "per", "availability", "order_qty", "ratio")
    assert found == [
        (D("2021-05-01"), LEEK, "bunch", 20.0, 0.0, 0.0), (D("2021-05-01"), "Plum", "lb", 0.0, 3.0, 1.0),
        (D("2021-06-01"), LEEK, "bunch", 4.0, 6.0, 1.5), (D("2021-06-01"), "Plum", "lb", 0.0, 0.0, 0.0),
    ]


def test_farm_spend(spark, root):
    assert rows(planning.farm_spend(spark, root), "season", "farm", "item", "ordered", "spend", "unpriced") == [
        (14, "Ash", LEEK, 5.0, 10.0, 0.0), (14, "Ash", "Plum", 15.0, 18.75, 0.0), (14, "Birch", LEEK, 6.0, 24.0, 0.0), (14, "Cedar", "Plum", 3.0, None, 3.0),
    ]


def test_availability_calendar(spark, root):
    assert rows(planning.availability_calendar(spark, root), "item", "week", "seasons", "seasons_offered", "avg_quantity") == [
        (LEEK, 1, 1, 1, 28.0), (LEEK, 2, 1, 1, 20.0), (LEEK, 4, 1, 1, 4.0), ("Plum", 1, 1, 0, 0.0), ("Plum", 2, 1, 0, 0.0), ("Plum", 4, 1, 0, 0.0),
    ]


def test_share_coverage(spark, root):
    found = {(r.item, r.season_week): (r.groups, r.fraction) for r in planning.share_coverage(spark, root).collect()}
    assert len(found) == 9 and found[LEEK, "14.01"] == (2, pytest.approx(2 / 3)) and found["Plum", "14.02"] == (0, 0.0)
    assert found[LEEK, "14.02"] == found[LEEK, "14.04"] == found["Plum", "14.01"] == (1, pytest.approx(1 / 3))


def test_list_history(spark, root):
    found = rows(planning.list_history(spark, root).where("list_name <> 'item' or name like 'Leek%'"), "list_name", "name", "value", "valid_from", "valid_to", "is_current")
    old, new = D("2021-06-07"), D("2021-06-14")
    assert found == [
        ("farm", "Ash", "Primary", new, new, True), ("farm", "Birch", "Secondary - Specialty", new, new, True), ("farm", "Cedar", "Primary", old, old, False),
        ("group", "A", None, new, new, True), ("group", "B", None, new, new, True), ("group", "C", None, new, new, True), ("group", "Z", None, old, old, False),
        ("item", LEEK, "bunch", new, new, True), ("item", LEEK, "case", old, old, False),
    ]


def test_histogram_bins(spark, root):
    found = pricing.price_histogram(spark, root, bins=2).where("item = 'Leek - Baby'")
    assert rows(found, "bin", "bin_start", "bin_end", "lines") == [(0, 2.0, 3.0, 3), (1, 3.0, 4.0, 1)]


def test_wide_shares_are_in_the_order_of_the_items_own_names(spark):
    keyed = spark.createDataFrame([("A", i, {"14.01": ("x",)}) for i in ("Kale Green", "Kale - Red")] + [("A", None, None)], "group_id string, item string, by_week map<string, struct<label: string>>")
    wide = history.wide_shares(keyed, ["14.02", "14.01"])
    assert [tuple(r) for r in wide.collect()][1:] == [("A", "Kale_Red", "", "x"), ("A", "KaleGreen", "", "x")]
