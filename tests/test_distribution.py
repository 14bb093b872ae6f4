"""Candidates for the next shares and the cheapest supply, against rows and loops worked out by hand."""

import random

import pytest

from furrow.plans import distribution
from hub import D, offer, rows, write_hub

TODAY = "2021-06-14"


@pytest.fixture(scope="module")
def hub(spark, tmp_path_factory):
    dates = {"14.01": "2021-05-17", "14.02": "2021-05-24", "14.03": "2021-05-31", "14.04": "2021-06-07", "14.05": TODAY, "14.06": "2021-06-21"}
    share = dict(amt_share=2, prcnt_amnt=0.5, list_date=D(TODAY))
    lists = [("14.05", "Leek", "A"), ("14.02", "Leek", "A"), ("14.02", "Leek", "B"), ("14.02", "Leek", "B"), ("14.06", "Plum", "B"), ("14.03", "Plum", "B")]
    heads = [("14.01", "B", 4), ("14.02", "B", None), ("14.05", "A", 3), ("14.06", "B", 5)]
    return write_hub(spark, str(tmp_path_factory.mktemp("next")), dict(
        farm_produce=[
            offer(1, "Ash", "Leek", "14.05", TODAY, 1.0, 4.0, 0.0, 3.0, TODAY), offer(2, "Birch", "Leek", "14.05", TODAY, 2.0, None, 0.0, None, TODAY),
            offer(3, "Ash", "Plum", "14.05", TODAY, 5.0, 0.0, 0.0, 1.0, TODAY), offer(4, "Ash", "Plum", "14.05", TODAY, 5.0, None, 0.0, None, TODAY),
            offer(5, "Ash", "Honey", "14.05", TODAY, 5.0, None, 0.0, 1.0, TODAY), offer(6, "Ash", "Yam", "14.04", TODAY, 5.0, None, 0.0, 1.0, TODAY),
            offer(7, "Ash", "leek", "14.02", TODAY, 3.0, None, 0.0, 2.0, TODAY),
        ],
        master_item_list=[dict(item=i, category=c, item_code="x", snapshot_date=D(TODAY)) for i, c in
                          (("Leek", "Produce - Vegetables"), ("Plum", "Produce - Fruits"), ("Yam", "Produce - Vegetables"), ("Honey", "Pantry"))],
        share_list=[dict(group_id=g, snapshot_date=D(TODAY)) for g in ("A", "B", "C", None)],
        share_rotation=[dict(date=D(d), season_week=w, group_id="skip" if w == "14.03" else "A") for w, d in dates.items()],
        weekly_share_lists=[share | dict(season_week=w, item=i, group_id=g) for w, i, g in lists],
        share_numbers=[dict(season_week=w, group_id=g, slot="am", members=m, share_type="full", entered_date=D(TODAY)) for w, g, m in heads],
    ))


def test_candidates_never_now_and_over_a_holiday(spark, hub):
    found = rows(distribution.share_candidates(spark, hub), "group_id", "item", "available", "low_cost", "last_week", "weeks_since")
    assert found == [
        ("A", "Leek", 6.0, 3.0, "14.05", 0), ("A", "Plum", 5.0, None, None, None),
        ("B", "Leek", 6.0, 3.0, "14.02", 2), ("B", "Plum", 5.0, None, None, None),
        ("C", "Leek", 6.0, 3.0, None, None), ("C", "Plum", 5.0, None, None, None),
    ]


def test_supply_plan(spark, hub):
    found = rows(distribution.share_supply_plan(spark, hub), "season_week", "item", "group_id", "line_id", "farm", "cost", "quantity")
    # Group B has no head count in week 14.02, so that of 14.01 holds; A has none before 14.05.
    assert found == [
        ("14.02", "Leek", "B", None, None, None, 5.0), ("14.02", "Leek", "B", 7, "Ash", 2.0, 3.0), ("14.03", "Plum", "B", None, None, None, 4.0),
        ("14.05", "Leek", "A", 1, "Ash", 3.0, 4.0), ("14.06", "Plum", "B", None, None, None, 6.0),
    ]


def test_allocation_equals_a_greedy_loop(spark):
    random.seed(3)
    keys = [("14.01", "Leek"), ("14.01", "Plum"), ("14.02", "Leek")]
    offers = [(*random.choice(keys), i, f"F{i % 4}", random.choice([1.0, 1.5, 2.0]), random.randint(1, 30) / 2) for i in range(60)]
    needs = [(*key, f"G{g:02d}", float(random.randint(1, 20))) for key in keys for g in range(25)] + [("15.01", "Fig", "G", 2.0)]
    expected = []
    for week, item, group, wanted in sorted(needs):
        mine = sorted((o for o in offers if o[:2] == (week, item)), key=lambda o: (o[4], o[2]))
        for line in mine:
            taken = min(wanted, line[5])
            if taken > 0:
                expected.append((week, item, group, *line[2:5], taken))
                offers[offers.index(line)] = (*line[:5], line[5] - taken)
                wanted -= taken
        if wanted > 0:
            expected.append((week, item, group, None, None, None, wanted))
    random.seed(3)
    offers = [(*random.choice(keys), i, f"F{i % 4}", random.choice([1.0, 1.5, 2.0]), random.randint(1, 30) / 2) for i in range(60)]
    supply = spark.createDataFrame(offers, "season_week string, item string, line_id long, farm string, cost double, quantity double")
    demand = spark.createDataFrame(needs, "season_week string, item string, group_id string, quantity double")
    found = rows(distribution.allocated(supply, demand), "season_week", "item", "group_id", "line_id", "farm", "cost", "quantity")
    assert found == sorted(expected, key=lambda t: tuple((v is not None, v) for v in t))


def test_only_offers_cheap_enough_to_be_needed_are_put_in_order(spark):
    offers = [("14.01", "Leek", i, "Ash", float(i // 10), 1.0) for i in range(100)] + [("14.02", "Leek", 100, "Ash", 1.0, 1.0)]
    supply = spark.createDataFrame(offers, "season_week string, item string, line_id long, farm string, cost double, quantity double")
    demand = spark.createDataFrame([("14.01", "Leek", "A", 9.0), ("14.01", "Leek", "B", 6.0)], "season_week string, item string, group_id string, quantity double")
    assert sorted(r.line_id for r in distribution.within_reach(supply, demand).collect()) == list(range(20))
    assert sorted(r.line_id for r in distribution.allocated(supply, demand).collect()) == list(range(15))
