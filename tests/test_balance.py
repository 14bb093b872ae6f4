"""Farm dependence, supply balance and share values on made-up rows worked out by hand."""

import pytest

from furrow.plans import balance
from hub import D, offer, rows, write_hub

TODAY = "2021-06-14"


@pytest.fixture(scope="module")
def hub(spark, tmp_path_factory):
    def line(i, farm, item, week, quantity, order, cost):
        return offer(i, farm, item, week, None, quantity, None, order, cost, TODAY)

    share = dict(list_date=D(TODAY), amt_share=2, prcnt_amnt=0.5)
    lists = [("14.01", "Leek", "A"), ("14.01", "Leek", "A"), ("14.02", "Leek", "A"), ("14.02", "Fig", "B"), ("14.01", "Plum", "B"), ("14.02", "Leek", None)]
    return write_hub(spark, str(tmp_path_factory.mktemp("balance")), dict(
        farm_produce=[
            line(1, "Ash", "Leek", "14.1", 10.0, 6.0, 3.0), line(2, "Birch", "Leek", "14.01", 5.0, 1.0, 4.0), line(3, None, "Leek", "14.01", 2.0, 3.0, 5.0),
            line(4, "Ash", "Leek", "14.02", 4.0, 2.0, None), line(5, "Ash", "Leek", "14.02", 4.0, None, None), line(6, "Ash", "Leek", "soon", 9.0, 9.0, 9.0),
            line(7, "Ash", "Plum", "14.02", 1.0, 0.0, 2.0),
        ],
        weekly_share_lists=[share | dict(season_week=w, item=i, group_id=g) for w, i, g in lists],
        share_numbers=[dict(season_week="14.01", group_id="A", slot="am", members=5, share_type="full", entered_date=D(TODAY))],
        sales_only=[dict(season_week=w, item=i, sold="7/9", store="n", recorded_date=D(TODAY)) for w, i in (("14.01", "Leek"), ("14.1", "Leek"), ("14.03", "Yam"))],
    ))


def test_farm_dependence(spark, hub):
    assert rows(balance.farm_dependence(spark, hub), "season", "farm", "item", "ordered", "replaceable", "dependence") == [
        (14, None, "Leek", 3.0, 3.0, 0.0), (14, "Ash", "Leek", 8.0, 4.0, 0.5), (14, "Birch", "Leek", 1.0, 1.0, 0.0),
    ]


def test_supply_balance(spark, hub):
    assert rows(balance.supply_balance(spark, hub), "season", "week", "item", "ordered", "shared", "uncounted", "sold", "balance") == [
        (14, 1, "Leek", 10.0, 12, 0, 14, -16.0), (14, 1, "Plum", 0.0, 0, 1, 0, 0.0), (14, 2, "Fig", 0.0, 0, 1, 0, 0.0),
        (14, 2, "Leek", 2.0, 0, 2, 0, 2.0), (14, 2, "Plum", 0.0, 0, 0, 0, 0.0), (14, 3, "Yam", 0.0, 0, 0, 7, -7.0),
    ]


def test_share_value(spark, hub):
    # Leeks cost 4 in week 1 and have no price of their own in week 2; plums have one only later.
    assert rows(balance.share_value(spark, hub), "season_week", "group_id", "value", "unpriced", "week_value") == [
        ("14.01", "A", 8.0, 0, 8.0), ("14.01", "B", None, 1, 8.0), ("14.02", "A", 4.0, 0, 4.0), ("14.02", "B", None, 1, 4.0),
    ]
