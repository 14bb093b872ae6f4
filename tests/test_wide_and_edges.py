"""Wide layouts against their long forms, the preview against a sort, and edge cases on made-up tables."""

import os

import pandas as pd
import pytest

from furrow.operators import lookups, pricing, shares, snapshots
from furrow.plans import history, series, supply
from hub import D, offer, rows, worked_example, write_hub


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "odd")


def test_wide_matrix_matches_long_cells(spark, sf):
    long = {(r["item"], r["farm_label"] or "(no farm)"): r["value"] for r in supply.available_matrix(spark, sf).collect()}
    wide = supply.available_matrix_wide(spark, sf)
    labels = wide.columns[1:]
    assert wide.count() == len({i for i, _ in long})
    for r in wide.collect():
        for label in labels:
            assert r[label] == long.get((r["item"], label), 0.0)


def test_wide_sales_matches_long_history(spark, sf):
    long = history.sales_history(spark, sf)
    sold = {}
    for r in long.collect():
        key = (r["item"], r["season_week"])
        if r["sold"] is not None:
            sold.setdefault(key, []).append(r["sold"])
    wide = history.sales_history_wide(spark, sf)
    weeks = wide.columns[2:]
    assert weeks == sorted(weeks, reverse=True)
    for r in wide.collect():
        for w in weeks:
            assert r[w] == "; ".join(sorted(sold.get((r["item"], w), [])))


def test_preview_is_the_first_six_in_sorted_order(spark, sf):
    got = [r["line_id"] for r in snapshots.offer_preview(spark, sf).collect()]
    ids = pd.read_parquet(os.path.join(sf, "farm_produce.parquet"), columns=["line_id"])["line_id"]
    assert got == sorted(ids)[:6]


def _edges():
    # Made-up tables that exercise null keys, fan-out, zero head counts, unpadded weeks,
    # conflicting sales text and slug collisions.
    t = worked_example()
    t["farm_produce"] += [
        offer(20, None, "Plum", "14.01", "2021-05-24", 2.0, None, 1.0, 1.0, "2021-05-24"),
        offer(21, "Ash", "Plum", "14.1", "2021-05-24", 5.0, None, 1.0, 1.0, "2021-05-24"),
        offer(22, "Dell", "Kale-Red", "14.02", "2021-05-31", 3.0, None, 0.0, 2.0, "2021-05-31"),
        offer(23, "Dell", "Kale - Red", "14.02", "2021-05-31", 4.0, None, 0.0, 2.0, "2021-05-31"),
    ]
    t["master_item_list"] += [
        dict(item="Plum", category="Produce - Fruits", preferred_per_value="case", item_code="P1",
             snapshot_date=D("2021-06-14")),
        dict(item="Kale-Red", category="Produce - Vegetables", preferred_per_value="bunch", item_code="K1",
             snapshot_date=D("2021-06-14")),
        dict(item="Kale - Red", category="Produce - Vegetables", preferred_per_value="bunch", item_code="K2",
             snapshot_date=D("2021-06-14")),
    ]
    t["farmer_list"] += [
        dict(farm="Ash", detail="Other", snapshot_date=D("2021-06-14")),
    ]
    t["share_rotation"] += [dict(date=D("2021-06-01"), season_week="14.02", group_id="C")]
    t["weekly_share_lists"] += [
        dict(season_week="14.02", item="Plum", group_id=None, amt_share=1, prcnt_amnt=0.5, list_date=D("2021-06-14")),
        dict(season_week="14.02", item="Plum", group_id="C", amt_share=1, prcnt_amnt=0.5, list_date=D("2021-06-14")),
    ]
    t["share_numbers"] += [
        dict(season_week="14.02", group_id=None, slot="am", members=4, share_type="full", entered_date=D("2021-06-14")),
        dict(season_week="14.02", group_id="C", slot="am", members=0, share_type="full", entered_date=D("2021-06-14")),
    ]
    t["sales_only"] += [
        dict(season_week="14.01", item="Leek - Baby", sold="sold out", store="east", recorded_date=D("2021-06-14")),
    ]
    return t


@pytest.fixture(scope="module")
def edges(spark, tmp_path_factory):
    return write_hub(spark, str(tmp_path_factory.mktemp("edges")), _edges())


def test_fan_out_is_kept(spark, edges):
    units = rows(lookups.item_unit_lookup(spark, edges), "item", "per")
    assert ("Plum", "case") in units and ("Plum", "lb") in units
    tiers = rows(lookups.farm_tier_lookup(spark, edges), "farm", "detail", "farm_label")
    assert ("Ash", "Other", "Ash") in tiers and ("Ash", "Primary", "Ash*") in tiers
    weekly = series.weekly_series(spark, edges)
    leek = rows(weekly.filter("item = 'Leek - Baby' AND season_week = '14.02'"), "date", "availability")
    assert leek == [(D("2021-05-31"), 20.0), (D("2021-06-01"), 20.0)]


def test_unpadded_weeks_match_nothing(spark, edges):
    plum = rows(series.weekly_series(spark, edges).filter("item = 'Plum' AND per = 'lb'"), "season_week", "availability")
    assert dict(plum)["14.01"] == 2.0


def test_null_farm_and_null_group_are_values(spark, edges):
    cells = rows(supply.available_matrix(spark, edges), "item", "farm", "farm_label", "value")
    assert ("Plum", None, None, 2.0) in cells
    joined = rows(shares.share_members_join(spark, edges).filter("group_id IS NULL"), "members", "served", "partial")
    assert joined == [(4, 2, 1)]


def test_zero_head_count_serves_nobody(spark, edges):
    got = rows(shares.share_members_join(spark, edges).filter("group_id = 'C'"), "members", "served", "partial")
    assert got == [(0, 0, 0)]


def test_conflicting_sales_texts_both_show(spark, edges):
    got = rows(history.sales_history(spark, edges, items=["Leek - Baby"]).filter("season_week = '14.01'"), "sold")
    assert got == [("3/10",), ("sold out",)]


def test_slug_collisions_are_flagged(spark, edges):
    got = dict(((i, s), n) for i, s, n in rows(history.item_slugs(spark, edges), "item", "slug", "shared"))
    assert got[("Kale-Red", "Kale_Red")] == 2 and got[("Kale - Red", "Kale_Red")] == 2


def test_hot_item_totals_match_brute_force(spark, tmp_path):
    # Made-up archive where one item holds most lines, spread over many files.
    lines = [offer(i, f"F{i % 7}", "Hot" if i % 3 else f"I{i % 11}", f"20.{i % 9 + 1:02d}", "2026-01-05",
                   float(i % 5), None if i % 4 == 0 else float(i % 6), None if i == 500 else float(i % 3),
                   0.25 * (i % 13), "2026-01-05") for i in range(3000)]
    tables = worked_example()
    tables["farm_produce"] = lines
    root = write_hub(spark, str(tmp_path / "hot"), tables)
    df = pd.DataFrame(lines)
    df["a"] = df["av_max"].where(df["av_max"].notna(), df["av_min"])
    stated = df[df["a"].notna()]
    want = {}
    for (farm, item), g in stated.groupby(["farm", "item"]):
        o = None if g["order_qty"].isna().any() else g["order_qty"].sum()
        want[(farm, item)] = (g["a"].sum(), o)
    from furrow.operators import totals
    got = {(r["farm"], r["item"]): (r["availability"], r["order_qty"]) for r in totals.farm_item_totals(spark, root).collect()}
    assert got == want
    q = {r["item"]: r for r in pricing.cost_quartiles(spark, root).collect()}
    hot = stated[(stated["item"] == "Hot") & stated["cost"].notna()]["cost"]
    assert q["Hot"]["p50"] == pytest.approx(hot.quantile(0.5)) and q["Hot"]["p25"] == pytest.approx(hot.quantile(0.25))
    assert q["Hot"]["lines"] == len(hot)
