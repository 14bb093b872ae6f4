"""How weekly totals grew as offers were archived, kept up to date from newly archived lines."""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from furrow.operators.offers import stated_lines
from furrow.session import output_dir
from furrow.sources.tables import hub_tables, table_path

REFRESHES = "since date, through date, lines_through long, folder string, number int"


def _refreshes(spark: SparkSession, base: str) -> list:
    """The refreshes so far, in order; none before the first."""
    try:
        return spark.read.schema(REFRESHES).parquet(posixpath.join(base, "refreshes")).orderBy("number").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def refresh_daily_totals(offers: DataFrame, base: str) -> DataFrame:
    """Totals of stated offer lines by item, week and archive date, kept below ``base``.

    A refresh reads the lines archived since the last one. That includes the last day it
    covered, on which more may have been archived since; the new totals of that day replace the
    old ones. A refresh counts once its row is in the list of refreshes, so an
    interrupted one leaves nothing behind that is read.
    """
    spark = offers.sparkSession
    done = _refreshes(spark, base)
    since = done[-1].through if done else None
    lines = stated_lines(offers)
    if since:
        lines = lines.where(F.col("archive_date") >= F.lit(since))
    through = lines.agg(F.max("archive_date")).first()[0]
    many = lines.where(F.col("archive_date") == F.lit(through)).count() if through else 0
    if through and (through, many) != (since, done[-1].lines_through if done else 0):
        folder = f"totals-{uuid.uuid4().hex}"
        totals = lines.groupBy("item", "season_week", "archive_date").agg(
            F.count("*").alias("new_lines"), F.sum("availability").alias("availability"),
            F.sum("order_qty").alias("order_qty"), F.count_if(F.col("order_qty").isNull()).alias("blank_orders"),
        )
        totals.write.parquet(posixpath.join(base, folder))
        row = spark.createDataFrame([(since, through, many, folder, len(done))], REFRESHES)
        row.coalesce(1).write.mode("append").parquet(posixpath.join(base, "refreshes"))
        done = _refreshes(spark, base)
    if not done:
        return lines.selectExpr("item", "season_week", "archive_date", "0L new_lines", "availability", "order_qty", "0L blank_orders").limit(0)
    found = None
    for one, following in zip(done, [*done[1:], None]):
        part = spark.read.parquet(posixpath.join(base, one.folder))
        if following:
            part = part.where(F.col("archive_date") < F.lit(following.since))
        found = part if found is None else found.unionByName(part)
    return found


def running_totals(daily: DataFrame) -> DataFrame:
    """Adds up daily totals per item and week; orders are null from the first day with a blank one."""
    so_far = Window.partitionBy("item", "season_week").orderBy("archive_date").rowsBetween(Window.unboundedPreceding, 0)
    order = F.when(F.sum("blank_orders").over(so_far) == 0, F.sum("order_qty").over(so_far))
    return daily.select(
        "item", "season_week", "archive_date", "new_lines", F.sum("availability").over(so_far).alias("availability"), order.alias("order_qty")
    )


def availability_revisions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Each item's weekly totals as they stood after every archive date.

    The totals are kept between calls, in a folder for each offer archive.
    """
    t = hub_tables(spark, root)
    source = t.paths.get("farm_produce") or table_path(t.root, "farm_produce", t.fmt)
    name = hashlib.sha256(source.encode()).hexdigest()[:16]
    base = posixpath.join(out_dir or output_dir(spark, "availability_revisions"), f"archive={name}")
    return running_totals(refresh_daily_totals(t.farm_produce, base))
