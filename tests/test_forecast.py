"""The purchase forecast: its error, what its backtest may see, and odd histories (made-up rows)."""

import glob
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from furrow.plans import forecast
from furrow.plans.reviews import store_purchases

WEEKS = [f"{season}.{week:02d}" for season in (17, 18) for week in range(1, 53)]
COLUMNS = "item string, season_week string, units_sold long"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_backtest_error_next_to_that_of_the_mean(spark, data_dir, scratch, folder):
    root = str(Path(data_dir) / folder)
    rows = forecast.purchase_forecast(spark, root, scratch)
    counts = {r.kind: (r.weeks, r.n) for r in rows.groupBy("kind").agg(F.countDistinct("season_week").alias("weeks"), F.count("*").alias("n")).collect()}
    items = store_purchases(spark, root).select("item").distinct().count()
    assert counts == {"backtest": (8, 8 * items), "forecast": (4, 4 * items)}
    assert rows.where("forecast is null or forecast < 0 or (kind = 'forecast') <> (actual is null)").isEmpty()
    error = spark.read.parquet(glob.glob(f"{scratch}/as_of=*/backtest_error")[0]).first()
    assert error.forecast_error <= (1.0 if error.units_sold >= 20_000 else 1.05) * error.baseline_error


def test_the_backtest_sees_no_later_sales(spark):
    sold = [("Leek", w, 10 + i) for i, w in enumerate(WEEKS)] + [("Plum", w, 3) for w in WEEKS[::3]]
    changed = [(item, w, 1000 if w in WEEKS[-8:] else n) for item, w, n in sold]

    def tested(rows):
        found = forecast.forecast_rows(spark.createDataFrame(rows, COLUMNS), WEEKS, ["19.01"])
        return {(r.item, r.season_week, r.baseline, r.forecast) for r in found.where("kind = 'backtest'").collect()}

    assert tested(sold) == tested(changed)


def test_a_season_is_recognised(spark):
    sold = [("Leek", w, 20 if 20 <= int(w[3:]) < 30 else 2) for w in WEEKS]
    rows = forecast.forecast_rows(spark.createDataFrame(sold, COLUMNS), WEEKS, ["19.10", "19.25"]).where("kind = 'forecast'")
    winter, summer = (r.forecast for r in rows.orderBy("season_week").collect())
    assert summer > 5 * winter


def test_short_and_empty_histories(spark):
    short = forecast.forecast_rows(spark.createDataFrame([("Leek", "17.01", 4), ("Plum", "x", 4)], COLUMNS), ["17.01", "17.02"], ["17.03"])
    assert sorted(map(tuple, short.collect())) == sorted([
        ("Leek", "17.01", "backtest", 4, None, 0.0), ("Leek", "17.02", "backtest", 0, None, 0.0), ("Leek", "17.03", "forecast", None, None, 2.0),
        ("Plum", "17.01", "backtest", 0, None, 0.0), ("Plum", "17.02", "backtest", 0, None, 0.0), ("Plum", "17.03", "forecast", None, None, 0.0),
    ])
    assert forecast.forecast_rows(spark.createDataFrame([], COLUMNS), [], []).count() == 0
