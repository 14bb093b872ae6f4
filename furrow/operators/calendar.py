"""The delivery calendar: active weeks, the week axis of dense series, and week dating."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators.common import byte_rank
from furrow.sources.tables import HubTables, hub_tables

# Group id of a holiday week's placeholder rows.
SKIP_GROUP = "skip"


def active_week_dates(t: HubTables) -> DataFrame:
    """Distinct (season_week, date) of calendar rows up to ``as_of`` with a real group.

    A week whose rows are all ``skip`` or null is inactive; a week delivered on
    two dates appears twice.
    """
    cal = t.share_rotation
    return (
        cal.filter(
            (F.col("date") <= F.lit(t.as_of))
            & F.col("group_id").isNotNull()
            & (F.col("group_id") != SKIP_GROUP)
        )
        .select("season_week", "date")
        .distinct()
    )


def active_week_names(t: HubTables) -> DataFrame:
    """Distinct active season_week values."""
    return active_week_dates(t).select("season_week").distinct()


def active_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Active delivery weeks with their rank, latest week first in text order."""
    weeks = active_week_dates(hub_tables(spark, root))
    return weeks.select("season_week", "date", byte_rank(F.col("season_week").desc(), "week_rank"))


def calendar_week_dates(t: HubTables) -> DataFrame:
    """Distinct (season_week, date) of the whole calendar, skip rows and later weeks included."""
    return t.share_rotation.select("season_week", F.col("date").alias("cal_date")).distinct()


def week_date_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Date every offer line by its week from the whole calendar (the older dashboards' rule).

    A week with two dates gives the line two rows; an unknown week one row with
    a null date.  Spark broadcasts the calendar's distinct week-date pairs when
    their measured size allows, and splits hot weeks otherwise.
    """
    t = hub_tables(spark, root)
    lines = t.farm_produce.select("line_id", "season_week")
    return lines.join(calendar_week_dates(t), "season_week", "left").select("line_id", "season_week", "cal_date")
