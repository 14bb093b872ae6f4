"""Every query against the SQL statement of its result, run by DuckDB over the same tables."""

from pathlib import Path

import pytest

import furrow
from furrow.operators import calendar, lookups, offers, pricing, sales, shares, snapshots, totals
from furrow.plans import history, jobs, planning, series, supply
from furrow.sources import sheets
from frames import compare, duck

SQL = Path(furrow.__file__).parent

CASES = {
    "farm_spend": (planning.farm_spend, "plans/farm_spend.sql"),
    "availability_calendar": (planning.availability_calendar, "plans/availability_calendar.sql"),
    "share_coverage": (planning.share_coverage, "plans/share_coverage.sql"),
    "list_history": (planning.list_history, "plans/list_history.sql"),
    "scan_skip_rows": (sheets.scan_skip_rows, "sources/scan_skip_rows.sql"),
    "offer_export_ingest": (jobs.offer_export_ingest, "sources/offer_rows.sql"),
    "high_water_marks": (snapshots.high_water_marks, "operators/high_water_marks.sql"),
    "snapshot_gate": (snapshots.snapshot_gate, "operators/snapshot_gate.sql"),
    "current_snapshot": (snapshots.current_snapshot, "operators/current_snapshot.sql"),
    "availability": (offers.line_availability, "operators/line_availability.sql"),
    "stated_offers": (offers.stated_offers, "operators/stated_offers.sql"),
    "positive_offers": (offers.positive_offers, "operators/positive_offers.sql"),
    "priced_offers": (offers.priced_offers, "operators/priced_offers.sql"),
    "offered_items": (offers.offered_items, "operators/offered_items.sql"),
    "default_date_range": (offers.default_date_range, "operators/default_date_range.sql"),
    "active_weeks": (calendar.active_weeks, "operators/active_weeks.sql"),
    "week_date_lookup": (calendar.week_date_lookup, "operators/week_date_lookup.sql"),
    "item_unit_lookup": (lookups.item_unit_lookup, "operators/item_unit_lookup.sql"),
    "farm_tier_lookup": (lookups.farm_tier_lookup, "operators/farm_tier_lookup.sql"),
    "farm_item_totals": (totals.farm_item_totals, "operators/farm_item_totals.sql"),
    "recorded_sales": (sales.recorded_sales, "operators/recorded_sales.sql"),
    "complete_share_lines": (shares.complete_share_lines, "operators/complete_share_lines.sql"),
    "group_members": (shares.group_members, "operators/group_members.sql"),
    "share_members_join": (shares.share_members_join, "operators/share_members_join.sql"),
    "all_groups_scaffold": (shares.all_groups_scaffold, "operators/all_groups_scaffold.sql"),
    "week_group_scaffold": (shares.week_group_scaffold, "operators/week_group_scaffold.sql"),
    "cost_quartiles": (pricing.cost_quartiles, "operators/cost_quartiles.sql"),
    "item_card": (pricing.item_card, "operators/item_card.sql"),
    "item_card_text": (pricing.item_card_text, "operators/item_card_text.sql"),
    "price_distribution": (pricing.price_distribution, "operators/price_distribution.sql"),
    "price_distribution_text": (pricing.price_distribution_text, "operators/price_distribution_text.sql"),
    "price_histogram": (pricing.price_histogram, "operators/price_histogram.sql"),
    "available_matrix": (supply.available_matrix, "plans/available_matrix.sql"),
    "plain_matrix": (supply.plain_matrix, "plans/plain_matrix.sql"),
    "bounds_matrix": (supply.bounds_matrix, "plans/bounds_matrix.sql"),
    "bounds_series": (series.bounds_series, "plans/bounds_series.sql"),
    "combined_trend": (series.combined_trend, "plans/combined_trend.sql"),
    "as_of_replay": (series.as_of_replay, "plans/as_of_replay.sql"),
    "produce_items": (history.produce_items, "plans/produce_items.sql"),
    "item_slugs": (history.item_slugs, "plans/item_slugs.sql"),
    "sales_history": (history.sales_history, "plans/sales_history.sql"),
    "share_history": (history.share_history, "plans/share_history.sql"),
    "single_item_sales": (history.single_item_sales, "plans/single_item_sales.sql"),
    "single_item_shares": (history.single_item_shares, "plans/single_item_shares.sql"),
    "farm_matrix_report": (jobs.farm_matrix_report, "plans/farm_matrix_report.sql"),
    "item_report": (jobs.item_report, "operators/item_card.sql"),
    "price_counts": (pricing.item_price_counts, "operators/item_price_counts.sql"),
    "offer_preview": (snapshots.offer_preview, "operators/offer_preview.sql"),
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_its_sql(spark, tables, name):
    root, con = tables
    fn, sql = CASES[name]
    diffs = compare(fn(spark, root), con, (SQL / sql).read_text())
    assert not diffs, "\n".join(diffs)
