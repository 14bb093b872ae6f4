"""High-water marks, the snapshot gate and current snapshots.

The offers' latest archive date, ``as_of``, fixes which copy of every dated
list is current.  Views must not run on lists snapshotted on another date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from furrow.sources.tables import DATED_LISTS, HubTables, hub_tables

# Date column of each table that carries a high-water mark.
MARK_COLUMNS = {
    "farm_produce": "archive_date",
    "master_item_list": "snapshot_date",
    "share_list": "snapshot_date",
    "farmer_list": "snapshot_date",
}

GATE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("max_date", T.DateType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("ok", T.BooleanType()),
    ]
)


class SnapshotMismatchError(RuntimeError):
    """A dated list was not snapshotted on the offers' latest archive date."""


def _mark(df: DataFrame, name: str, column: str) -> DataFrame:
    d = F.col(column)
    return df.agg(
        F.lit(name).alias("table_name"),
        # Null when the table is empty or any of its dates is missing.
        F.when(F.count(d) == F.count(F.lit(1)), F.max(d)).alias("max_date"),
        F.count(F.lit(1)).alias("rows"),
    )


def marks_frame(t: HubTables, tables: tuple[str, ...] = tuple(MARK_COLUMNS)) -> DataFrame:
    """One row per table: its latest date (null if empty or any date is null) and row count."""
    frames = [_mark(t.table(name).select(MARK_COLUMNS[name]), name, MARK_COLUMNS[name]) for name in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def high_water_marks(spark: SparkSession, root: str) -> DataFrame:
    """Latest archive or snapshot date, and row count, of the offers and each dated list."""
    return marks_frame(hub_tables(spark, root))


def check_snapshots(t: HubTables, lists: tuple[str, ...] = DATED_LISTS) -> list[tuple]:
    """Compare each list's latest snapshot with the offers' mark; raise unless all agree.

    Only the four marks reach the driver.  Returns the gate rows
    ``(table_name, max_date, as_of, ok)``.
    """
    marks = {r["table_name"]: r["max_date"] for r in marks_frame(t, ("farm_produce", *lists)).collect()}
    as_of: dt.date | None = marks["farm_produce"]
    rows = []
    for name in lists:
        max_date = marks[name]
        ok = as_of is not None and max_date is not None and max_date == as_of
        rows.append((name, max_date, as_of, ok))
    failed = [r for r in rows if not r[3]]
    if failed:
        detail = ", ".join(f"{r[0]} latest {r[1]}" for r in failed)
        raise SnapshotMismatchError(f"snapshots disagree with the offers' latest archive date {as_of}: {detail}")
    # A passing gate has seen every archive date, so its mark is the as-of date: no second scan.
    t.remember_as_of(as_of)
    return rows


def snapshot_gate(spark: SparkSession, root: str) -> DataFrame:
    """The gate's verdict per dated list; raises ``SnapshotMismatchError`` when any disagrees."""
    return spark.createDataFrame(check_snapshots(hub_tables(spark, root)), GATE_SCHEMA)


def current_rows(t: HubTables, name: str) -> DataFrame:
    """Rows of a dated list snapshotted exactly on ``as_of``, whole, repeats kept."""
    return t.table(name).filter(F.col("snapshot_date") == F.lit(t.as_of))


def current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The current item catalog: rows dated exactly the offers' latest archive date."""
    return current_rows(hub_tables(spark, root), "master_item_list")


def table_preview(t: HubTables, name: str, n: int = 6) -> DataFrame:
    """The first ``n`` rows of a table in ascending order of all its columns (nulls last).

    A quick look at a table; Spark keeps only a top-``n`` per task before merging.
    """
    df = t.table(name)
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in df.columns]).limit(n)


def offer_preview(spark: SparkSession, root: str, n: int = 6) -> DataFrame:
    """The first six offer lines, a quick look at the archive."""
    return table_preview(hub_tables(spark, root), "farm_produce", n)
