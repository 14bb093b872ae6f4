"""Reviews of prices, farms and sales, and the wide farm matrix, on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from furrow.plans import reviews, supply
from furrow.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("reviews"))
    day = dt.date(2023, 1, 2)

    def save(name, rows):
        names = [f.name for f in spark.createDataFrame([], SCHEMAS[name]).schema]
        frame = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[name])
        frame.write.parquet(f"{root}/{name}.parquet")

    offers = [
        ("Dell", "Plum", "19.7", 4.0, 2.0, 2.0), ("Dell", "Plum", "19.07", 4.0, 4.0, 4.0), ("dell", "Plum", "19.8", 0.0, 1.0, 1 / 3),
        (None, "Leek", "19.07", 3.0, None, 2.5), ("Dell", "Plum", "19.07", 2.0, None, 2.5), ("Dell", None, "x", 5.0, 5.0, 1.0),
    ]
    save("farm_produce", [
        {"line_id": i, "farm": f, "item": it, "season_week": w, "date": day, "av_max": a, "order_qty": o, "cost": c, "archive_date": day}
        for i, (f, it, w, a, o, c) in enumerate(offers)
    ])
    save("farmer_list", [])
    save("sales_only", [{"item": "Plum", "season_week": "19.07", "sold": s} for s in ("12/20", "0/0", "sold out", None, "3/5")])
    return root


def test_farm_fill_rate(spark, made_up):
    rows = {(r.farm, r.season, r.week): r[3:] for r in reviews.farm_fill_rate(spark, made_up).collect()}
    assert rows == {("Dell", 19, 7): (8.0, 6.0, 0.75, 0.75), ("dell", 19, 8): (0.0, 1.0, 1.0, 1.0)}


def test_price_trend_keeps_all_digits(spark, made_up):
    rows = {(r.item, r.season, r.week): r[3:] for r in reviews.price_trend(spark, made_up, ["Plum"]).collect()}
    assert rows == {("Plum", 19, 7): (3, 8.5 / 3, 2.25, 2.5, 3.25), ("Plum", 19, 8): (1, 1 / 3, 1 / 3, 1 / 3, 1 / 3)}


def test_store_purchases_and_stated_items(spark, made_up):
    assert [tuple(r) for r in reviews.store_purchases(spark, made_up).collect()] == [("Plum", "19.07", 15, 25, 0.6)]
    assert sorted(map(tuple, reviews.stated_items(spark, made_up).collect())) == [("Leek", 1), ("Plum", 2)]


def test_wide_matrix_has_the_null_farm_and_names_that_differ_in_case(spark, made_up):
    matrix = spark.createDataFrame(
        [("Plum", "Dell", "Dell", 8.0), ("Plum", "dell", "dell", 1.0), ("Leek", None, None, 3.0)],
        "item string, farm string, farm_label string, value double",
    )
    wide = supply.wide_matrix(matrix)
    assert wide.columns == ["item", "Dell", "dell (2)", "(no farm)"]
    assert sorted(map(tuple, wide.collect())) == [("Leek", 0.0, 0.0, 3.0), ("Plum", 8.0, 1.0, 0.0)]
    bands = {(r.item, r.farm): (r.value, r.highlighted) for r in reviews._banded(matrix.withColumn("detail", F.lit(None).cast("string")), "x").collect()}
    assert len(bands) == 6 and bands["Plum", "dell"] == (1.0, False) and bands["Leek", None] == (3.0, True)
