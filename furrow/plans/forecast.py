"""How much members will buy from the web store in the coming delivery weeks."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.calendar import SKIP_GROUP, active_week_names
from furrow.operators.reshape import header_values, lookup
from furrow.plans.jobs import job_folder, write
from furrow.plans.reviews import store_purchases
from furrow.sources.tables import HubTables, hub_tables

BACKTEST_WEEKS, FORECAST_WEEKS = 8, 4
# Weeks of earlier seasons count towards a week if they lie at most so many weeks from it in the year.
AROUND = 2
WEEKS_A_YEAR = 52
# The season's effect starts out as if it had shown nothing for so many weeks.
PRIOR_WEEKS = 1.0


def week_of_year(season_week: str) -> int | None:
    """The week number of a 'season.week' name, or None for a name of another form."""
    season, dot, week = season_week.partition(".")
    return int(week) if dot and season.isdecimal() and week.isdecimal() else None


def seasonal_factor(week: str, sold: Mapping[str, float]) -> float:
    """How much the store sells around this week of the year, compared with its mean week.

    ``sold`` has the units of all items in each week that may be used, weeks without sales
    included. The factor is 1 where nothing is known.
    """
    usual, place = sum(sold.values()) / max(1, len(sold)), week_of_year(week)
    if not usual or place is None:
        return 1.0
    others = {w: week_of_year(w) for w in sold}
    near = [sold[w] for w, o in others.items() if o is not None and min((o - place) % WEEKS_A_YEAR, (place - o) % WEEKS_A_YEAR) <= AROUND]
    return (sum(near) / usual + PRIOR_WEEKS) / (len(near) + PRIOR_WEEKS)


def coming_weeks(t: HubTables, past: list[str]) -> list[str]:
    """The next delivery weeks after the as-of date, in order."""
    group = F.col("group_id")
    rows = t.share_rotation.where((F.col("date") > F.lit(t.as_of)) & group.isNotNull() & (group != SKIP_GROUP))
    names = header_values(rows.select("season_week").distinct(), "season_week")
    return [w for w in names if w not in set(past)][:FORECAST_WEEKS]


def forecast_rows(purchases: DataFrame, past: list[str], coming: list[str]) -> DataFrame:
    """Expected units per item for the last weeks, as if they were still to come, and the coming ones.

    ``purchases`` has (item, season_week, units_sold), one row for each pair that sold. An item's
    forecast is its mean week times the season's effect on the whole store. For the last
    ``BACKTEST_WEEKS`` both come from earlier weeks alone.
    """
    known, tested = past[:-BACKTEST_WEEKS], past[-BACKTEST_WEEKS:]
    sold = purchases.where(F.col("season_week").isin(past))
    totals = {w: 0.0 for w in past} | {r.season_week: float(r.units) for r in sold.groupBy("season_week").agg(F.sum("units_sold").alias("units")).collect()}
    earlier = {w: totals[w] for w in known}

    def target(week: str, kind: str, history: dict[str, float]) -> Column:
        return F.struct(F.lit(week).alias("season_week"), F.lit(kind).alias("kind"), F.lit(seasonal_factor(week, history)).alias("factor"))

    targets = [target(w, "backtest", earlier) for w in tested] + [target(w, "forecast", totals) for w in coming]
    is_tested = F.col("season_week").isin(tested)
    items = purchases.groupBy("item").agg(
        F.sum(F.when(F.col("season_week").isin(known), F.col("units_sold"))).alias("before"),
        F.sum(F.when(F.col("season_week").isin(past), F.col("units_sold"))).alias("ever"),
        F.map_from_entries(F.collect_list(F.when(is_tested, F.struct("season_week", "units_sold")))).alias("by_week"),
    )
    rows = items.select("*", F.inline(F.array(*targets))) if targets else items.withColumns({"season_week": F.lit(""), "kind": F.lit(""), "factor": F.lit(1.0)}).limit(0)
    backtest = F.col("kind") == "backtest"

    def mean(total: str, weeks: list[str]) -> Column:
        return F.coalesce(F.col(total), F.lit(0)) / F.lit(float(len(weeks))) if weeks else F.lit(None).cast("double")

    usual = F.coalesce(F.when(backtest, mean("before", known)).otherwise(mean("ever", past)), F.lit(0.0))
    actual = F.when(backtest, F.coalesce(lookup("by_week", F.col("season_week")), F.lit(0)))
    return rows.select(
        "item", "season_week", "kind", actual.cast("long").alias("actual"), mean("before", known).alias("baseline"), (usual * F.col("factor")).alias("forecast")
    )


def backtest_error(rows: DataFrame) -> DataFrame:
    """Squared error of the forecast and of the baseline over the weeks that were tested, next to the units sold."""
    def squared(column: str) -> Column:
        return F.sum((F.col("actual") - F.col(column)) ** 2)

    tested = rows.where("kind = 'backtest'")
    return tested.agg(F.sum("actual").alias("units_sold"), squared("forecast").alias("forecast_error"), squared("baseline").alias("baseline_error"))


def purchase_forecast(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Forecast store purchases per item, with a backtest over the last eight delivery weeks.

    Writes the rows, the coming weeks' forecasts by themselves, and the backtest's error beside
    that of each item's mean.
    """
    t = hub_tables(spark, root)
    base = job_folder(spark, "purchase_forecast", out_dir, t)
    past = header_values(active_week_names(t), "season_week")
    rows = forecast_rows(store_purchases(spark, t), past, coming_weeks(t, past))
    rows = spark.read.parquet(write(rows, posixpath.join(base, "forecast_and_backtest")))
    write(rows.where("kind = 'forecast'"), posixpath.join(base, "forecast"))
    write(backtest_error(rows), posixpath.join(base, "backtest_error"))
    return rows
