"""Worked example: small made-up tables whose results are worked out by hand."""

import datetime as dt

import pytest

from furrow.operators import offers, pricing, shares, snapshots
from furrow.operators.snapshots import SnapshotMismatchError
from furrow.plans import history, series, supply
from hub import D, rows, worked_example, write_hub

LEEK = "Leek - Baby"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_hub(spark, str(tmp_path_factory.mktemp("worked")), worked_example())


def test_offered_and_produce_items(spark, root):
    assert rows(offers.offered_items(spark, root), "item", "position") == [(LEEK, 1), ("Plum", 2)]
    assert rows(history.produce_items(spark, root), "item", "position") == [(LEEK, 1), ("Plum", 2), ("Yam", 3)]


def test_weekly_series_zero_fills_and_blanks_orders(spark, root):
    got = rows(series.weekly_series(spark, root), "season_week", "item", "per", "availability", "order_qty")
    assert got == [
        ("14.01", LEEK, "bunch", 28.0, 0.0),
        ("14.01", "Plum", "lb", 0.0, 0.0),
        ("14.02", LEEK, "bunch", 20.0, 0.0),
        ("14.02", "Plum", "lb", 0.0, 3.0),
        ("14.04", LEEK, "bunch", 4.0, 6.0),
        ("14.04", "Plum", "lb", 0.0, 0.0),
    ]


def test_matrices(spark, root):
    cols = ("item", "farm", "detail", "farm_label", "value")
    assert rows(supply.available_matrix(spark, root), *cols) == [
        (LEEK, "Ash", "Primary", "Ash*", 40.0),
        (LEEK, "Birch", "Secondary - Specialty", "Birch****", 12.0),
        ("Plum", "Ash", "Primary", "Ash*", 10.0),
    ]
    assert rows(supply.ordered_matrix(spark, root), *cols) == [
        (LEEK, "Ash", "Primary", "Ash*", 5.0),
        ("Plum", "Ash", "Primary", "Ash*", 15.0),
        ("Plum", "Cedar", None, "Cedar", 3.0),
    ]
    assert rows(supply.order_rate_matrix(spark, root), *cols) == [
        (LEEK, "Ash", "Primary", "Ash*", 12),
        ("Plum", "Ash", "Primary", "Ash*", 150),
        ("Plum", "Cedar", None, "Cedar", 100),
    ]


def test_older_and_notebook_matrices(spark, root):
    assert rows(supply.plain_matrix(spark, root), "item", "farm", "value") == [
        (LEEK, "Ash", 40.0), (LEEK, "Birch", 12.0), ("Okra", "Birch", 0.0), ("Plum", "Ash", 10.0), ("Plum", "Cedar", 0.0),
    ]
    got = dict(((i, f), v) for i, f, v in rows(supply.bounds_matrix(spark, root), "item", "farm", "value"))
    assert got[(LEEK, "Ash")] == 30.0


def test_trends(spark, root):
    weekly = rows(series.item_trend(spark, root), "date", "item", "ratio")
    assert [r for _, i, r in weekly if i == LEEK] == [0.0, 0.0, 1.5]
    assert [r for _, i, r in weekly if i == "Plum"] == [0.0, 1.0, 0.0]
    kw = dict(items=[LEEK, "Plum"], start=D("2021-05-31"), grain="month")
    monthly = rows(series.item_trend(spark, root, **kw), "date", "item", "availability")
    assert monthly == [(D("2021-06-01"), LEEK, 4.0), (D("2021-06-01"), "Plum", 0.0)]
    combined = rows(series.combined_trend(spark, root, **kw), "date", "availability")
    assert combined == [(D("2021-05-01"), 20.0), (D("2021-06-01"), 4.0)]
    assert series.item_trend(spark, root, items=[]).count() == 0


def test_item_card_and_text(spark, root):
    card = {r["item"]: r for r in pricing.item_card(spark, root).collect()}
    leek = card[LEEK]
    assert (leek["avg_cost"], leek["p75"], leek["p50"], leek["p25"]) == (2.625, 2.875, 2.25, 2.0)
    assert leek["per"] == "bunch" and leek["note"] == "FILL ME IN PLEASE!!!"
    assert card["Yam"]["avg_cost"] is None and card["Yam"]["p50"] is None
    text = rows(pricing.item_card_text(spark, root, items=[LEEK]), "line", "item", "names", "variables")
    assert text == [
        (1, LEEK, "Category", "Produce - Vegetables"),
        (2, "", "Per", "bunch"),
        (3, "", "Note", "FILL ME IN PLEASE!!!"),
        (4, "", "Average Cost", "$2.62"),
        (5, "", "75th % Cost", "$2.88"),
        (6, "", "50th % Cost", "$2.25"),
        (7, "", "25th % Cost", "$2.00"),
    ]


def test_price_distribution_text(spark, root):
    got = rows(pricing.price_distribution_text(spark, root, items=[LEEK]),
               "rank", "item_label", "cost_text", "count", "percent_text")
    assert got == [(1, LEEK, "$4.00", 1, "25%"), (2, "", "$2.50", 1, "25%"), (3, "", "$2.00", 2, "50%")]


def test_sales_history(spark, root):
    got = rows(history.sales_history(spark, root, items=[LEEK, "Plum"]), "slug", "season_week", "sold")
    assert got == [
        ("Leek_Baby", "14.01", "3/10"), ("Leek_Baby", "14.02", None), ("Leek_Baby", "14.04", "4/4"),
        ("Plum", "14.01", None), ("Plum", "14.02", None), ("Plum", "14.04", None),
    ]


def test_share_history(spark, root):
    got = rows(history.share_history(spark, root, items=[LEEK, "Plum"]), "group_id", "item", "season_week", "label")
    labels = {(g, i, w): lab for g, i, w, lab in got}
    assert labels[("A", LEEK, "14.01")] == "1(12%)"
    assert labels[("A", LEEK, "14.02")] == "8(8%)"
    assert labels[("A", LEEK, "14.04")] is None
    assert labels[("B", LEEK, "14.01")] == "26(104%)"
    assert labels[("B", LEEK, "14.04")] is None
    assert labels[("B", "Plum", "14.01")] == "25"
    assert [k for k in labels if k[0] == "C"] == [("C", None, w) for w in ("14.01", "14.02", "14.04")]
    assert len(got) == 4 * 3
    empty = rows(history.share_history(spark, root, items=[]), "group_id", "item", "served")
    assert sorted({g for g, _, _ in empty}) == ["A", "B", "C"] and all(i is None for _, i, _ in empty)


def test_single_item_shares(spark, root):
    got = rows(history.single_item_shares(spark, root, item=LEEK), "group_id", "season_week", "label")
    assert got == [("A", "14.01", "1_(%)"), ("A", "14.02", "8_(%)"), ("B", "14.01", "26_(%)"), ("B", "14.04", None)]
    assert history.single_item_shares(spark, root, item="Okra").count() == 0


def test_share_members_join_ceiling_in_doubles(spark, root):
    got = rows(shares.share_members_join(spark, root), "season_week", "group_id", "prcnt_amnt", "members", "served", "partial")
    assert ("14.02", "A", 0.07, 100, 8, 1) in got
    assert ("14.01", "B", 0.99, 25, 25, 0) in got
    assert ("14.04", "B", 1.0, None, None, None) in got


def test_snapshot_gate(spark, root, tmp_path):
    assert all(r["ok"] for r in snapshots.snapshot_gate(spark, root).collect())
    tables = worked_example()
    tables["farmer_list"] = [r for r in tables["farmer_list"] if r["snapshot_date"] != D("2021-06-14")]
    stale = write_hub(spark, str(tmp_path / "stale"), tables)
    with pytest.raises(SnapshotMismatchError):
        snapshots.snapshot_gate(spark, stale)


def test_default_range_and_replay(spark, root):
    (start, end), = [tuple(r) for r in offers.default_date_range(spark, root).collect()]
    assert (start, end) == (D("2021-05-24"), D("2021-06-14"))
    with pytest.raises(SnapshotMismatchError):
        series.as_of_replay(spark, root, as_of=dt.date(2021, 6, 1))


def test_replay_uses_offers_and_lists_of_that_day(spark, root):
    got = rows(series.as_of_replay(spark, root, as_of=D("2021-06-07")),
               "season_week", "item", "per", "availability", "order_qty")
    assert got == [
        ("14.01", LEEK, "case", 28.0, 0.0),
        ("14.01", "Plum", None, 0.0, 0.0),
        ("14.02", LEEK, "case", 20.0, 0.0),
        ("14.02", "Plum", None, 0.0, 3.0),
    ]


def test_notebook_layouts_of_single_item_views(spark, root):
    card = rows(history.single_item_card(spark, root, item=LEEK, item_row=True), "names", "variables")
    assert ("Item", LEEK) in card and len(card) == 8
    assert history.single_item_card(spark, root, item="Honey", item_row=True).count() == 0
    assert history.single_item_card(spark, root, item="Honey").count() == 7
    prices = history.single_item_prices(spark, root, item=LEEK, item_column=True)
    assert prices.columns[0] == "item" and {r["item"] for r in prices.collect()} == {LEEK}


def test_notebook_layouts_of_single_item_histories(spark, root):
    sales = history.single_item_sales(spark, root, item=LEEK, keep_name=True)
    assert sales.columns == ["item", "season_week", "week_rank", "sold"] and sales.count() == 3
    assert history.single_item_sales(spark, root, item="Honey", keep_name=True).count() == 0
    assert history.single_item_sales(spark, root, item="Honey").count() == 3
    got = rows(history.single_item_shares(spark, root, item=LEEK, keep_name=True), "item", "group_id", "season_week")
    assert got == [(LEEK, "A", "14.01"), (LEEK, "A", "14.02"), (LEEK, "B", "14.01"), (LEEK, "B", "14.04")]
