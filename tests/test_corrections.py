"""Spelling variants, repeated offers, unusual prices, the cleaned archive and the audit, on made-up rows."""

import glob

import pytest

from furrow.plans import corrections
from hub import D, offer, rows, write_hub

TODAY = "2021-06-14"


def catalog(*items):
    return [dict(item=i, item_code="x", snapshot_date=D(TODAY)) for i in items]


@pytest.mark.parametrize("name", ["kale - RED", "Kale-Red", "Kale - Red ", "Kale - Red", "\tkale  -red\n"])
def test_names_that_are_the_same(name):
    assert corrections.name_key(name) == corrections.name_key("Kale - Red")


@pytest.mark.parametrize("name", ["KaleRed", "Kale Red", "Kale - Réd", "Kale - Red.", "Kale​ - Red"])
def test_names_that_differ(name):
    assert corrections.name_key(name) != corrections.name_key("Kale - Red")


def test_composed_and_decomposed_accents_are_the_same():
    assert corrections.name_key("Jalapeño") == corrections.name_key("JALAPEÑO") != corrections.name_key("Jalapeno")


def test_spelling_variants(spark, scratch):
    def line(i, item):
        return offer(i, "Ash", item, "14.01", TODAY, 1.0, None, 0.0, 2.0, TODAY)

    offers = [line(i, item) for i, item in enumerate(["Leek-Baby", "Leek-Baby", "Leek - Baby", "leek", None, "BEET"])]
    lists = [dict(item=i, season_week="14.01", list_date=D(TODAY)) for i in ("Leek-Baby", "Leek -baby", "Plum ", None)]
    old = [dict(item="beet", item_code="b", snapshot_date=D("2021-06-07"))]
    root = write_hub(spark, scratch, dict(farm_produce=offers, weekly_share_lists=lists, master_item_list=catalog("Leek - Baby", "Leek - baby", "Plum", "Plum") + old))
    assert rows(corrections.item_spelling_variants(spark, root), "name", "item", "offer_lines", "share_lines") == [
        ("Leek -baby", "Leek - Baby", 0, 1), ("Leek -baby", "Leek - baby", 0, 1),
        ("Leek-Baby", "Leek - Baby", 2, 1), ("Leek-Baby", "Leek - baby", 2, 1), ("Plum ", "Plum", 0, 1),
    ]


@pytest.fixture(scope="module")
def copies(spark, tmp_path_factory):
    """One offer archived five times, and others that only look like it."""
    def line(i, day, **changes):
        return offer(i, "Ash", "Leek", "14.1", TODAY, 1.0, None, 0.0, 5.0, day) | changes

    lines = [
        line(10, "2021-05-01"), line(9, "2021-05-11"), line(8, "2021-05-21"), line(7, "2021-06-05"), line(11, "2021-06-05"),
        line(20, "2021-05-01", unit="null"), line(21, "2021-05-02", order_qty=None), line(22, "2021-05-02", farm=None, unit="Ash"),
        line(30, "2021-05-03", av_min=0.0, order_qty=-0.0), line(31, "2021-05-03", av_min=-0.0), line(40, TODAY, item="leek", cost=999.0),
    ]
    lines += [line(50 + i, TODAY, farm=f"F{i}", item="Leek") for i in range(9)] + [line(60, TODAY, cost=999.0)]
    return write_hub(spark, str(tmp_path_factory.mktemp("copies")), dict(farm_produce=lines, master_item_list=catalog("Leek")))


def test_repeats_form_chains(spark, copies):
    columns = "line_id", "previous_id", "first_id", "days_later"
    assert rows(corrections.rearchived_offers(spark, copies), *columns) == [(8, 9, 10, 10), (9, 10, 10, 10), (11, 7, 7, 0), (31, 30, 30, 0)]
    assert rows(corrections.rearchived_offers(spark, copies, days=15), *columns)[0] == (7, 8, 10, 15)


def test_unusual_prices(spark, scratch):
    costs = {"Leek": [5, 5, 5.25, 999], "Plum": [3, 3, 3], "Fig": [0, 0, 0, 9], "Yam": [10, 11, 12, 13, 14, 23], "Kale": [1, 1.3]}
    lines = [(item, c) for item, known in costs.items() for c in known] + [(None, 999)]
    lines = [offer(i, "Ash", item, "14.01", TODAY, 1.0, None, 0.0, float(c), TODAY) for i, (item, c) in enumerate(lines)]
    lines += [offer(99, "Ash", "Leek", "14.01", TODAY, None, None, 0.0, 999.0, TODAY)]
    found = rows(corrections.price_outliers(spark, write_hub(spark, scratch, dict(farm_produce=lines))), "line_id", "item", "cost", "typical", "spread", "score")
    leek, yam = found
    assert leek == (3, "Leek", 999.0, 5.125, 0.5125, pytest.approx(0.6745 * 993.875 / 0.5125))
    assert yam == (16, "Yam", 23.0, 12.5, 1.5, pytest.approx(0.6745 * 10.5 / 1.5))


def test_cleaned_archive(spark, copies, scratch):
    cleaned = {r.line_id: r for r in corrections.clean_offers(spark, copies, scratch).collect()}
    repeats = {8, 9, 11, 31}
    assert set(cleaned) == {10, 7, 20, 21, 22, 30, 40, *range(50, 59), 60}
    assert {r.season_week for r in cleaned.values()} == {"14.01"} and {r.item for r in cleaned.values()} == {"Leek"}
    assert {i for i, r in cleaned.items() if r.cost is None} == {60}  # "leek" has a single price of its own
    folder = glob.glob(f"{scratch}/as_of=*")[0]
    assert {r.line_id for r in spark.read.parquet(f"{folder}/left_out").collect()} == repeats
    changes = rows(spark.read.parquet(f"{folder}/corrections").where("column <> 'season_week'"), "line_id", "column", "old", "new")
    assert changes == [(40, "item", "leek", "Leek"), (60, "cost", "999.0", None)]


def test_audit_counts_each_fault_and_writes_each_row_once(spark, scratch):
    good = offer(1, "Ash", "Leek", "14.01", TODAY, 1.0, None, 0.0, 2.0, TODAY)
    lines = [good, good | dict(line_id=2, av_min=None, cost=None, farm=None), good | dict(line_id=3, season_week="14.02", item="leek", date=None)]
    share = dict(season_week="14.01", item="Leek", group_id="A", amt_share=1, prcnt_amnt=1.0, list_date=D(TODAY))
    shares = [share, share | dict(group_id=None), share | dict(group_id="B", amt_share=None), share | dict(group_id="B", amt_share=None)]
    heads = [dict(season_week="14.01", group_id=g, slot="am", members=m, share_type="full", entered_date=D(TODAY)) for g, m in (("A", 3), (None, 2), ("B", None))]
    sales = [dict(season_week="14.01", item=i, sold=s, store="n", recorded_date=D(TODAY)) for i, s in (("Leek", "1/2"), ("Leek", ""), (None, None))]
    root = write_hub(spark, f"{scratch}/hub", dict(
        farm_produce=lines, weekly_share_lists=shares, share_numbers=heads, sales_only=sales, master_item_list=catalog("Leek"),
        share_rotation=[dict(date=D(TODAY), season_week="14.01", group_id="A"), dict(date=D(TODAY), season_week="14.02", group_id="skip")],
        farmer_list=[dict(farm="Ash", snapshot_date=D(TODAY))], share_list=[dict(group_id=g, snapshot_date=D(TODAY)) for g in ("A", "B")],
    ))
    found = {(r.table_name, r.reason): (r.failing, r.total) for r in corrections.input_audit(spark, root, f"{scratch}/out").collect()}
    assert found == {
        ("farm_produce", "no_availability"): (1, 3), ("farm_produce", "no_cost"): (1, 3), ("farm_produce", "no_date"): (1, 3),
        ("farm_produce", "inactive_week"): (1, 3), ("farm_produce", "unknown_item"): (1, 3), ("farm_produce", "unknown_farm"): (1, 3),
        ("weekly_share_lists", "incomplete"): (2, 4), ("weekly_share_lists", "inactive_week"): (0, 4), ("weekly_share_lists", "unknown_item"): (0, 4),
        ("weekly_share_lists", "unknown_group"): (1, 4), ("weekly_share_lists", "no_head_count"): (2, 4),
        ("sales_only", "no_sold"): (2, 3), ("sales_only", "inactive_week"): (0, 3), ("sales_only", "unknown_item"): (1, 3),
    }
    failing = spark.read.parquet(f"{scratch}/out/as_of={TODAY}/farm_produce")
    assert rows(failing.selectExpr("line_id", "array_join(reasons, ' ') reasons"), "line_id", "reasons") == [
        (2, "no_availability no_cost unknown_farm"), (3, "no_date inactive_week unknown_item"),
    ]
