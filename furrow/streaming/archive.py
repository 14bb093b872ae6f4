"""The offer archive read as a stream: per-item, per-week totals kept current.

New archive files are picked up by Spark's file source, which records every
file it has processed in the query's checkpoint; a restart therefore resumes
where it stopped and never counts a file twice.  The totals are a streaming
aggregation whose state (one row per item and week, bounded by the calendar
and the catalog) also lives in the checkpoint, so late lines for earlier
weeks update those weeks' totals.  Each micro-batch rewrites the complete,
small result table, which makes a replayed batch harmless.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from furrow.operators.offers import stated_lines
from furrow.operators.totals import totals_by
from furrow.session import output_dir
from furrow.sources.tables import SCHEMAS, HubTables, read_csv_table, table_path

TOTAL_COLUMNS = ("item", "season_week", "availability", "order_qty", "lines")


def archive_source(root: str | HubTables) -> str:
    """Pattern that only the offer archive of ``root`` matches, a single file or a folder of parts."""
    if isinstance(root, HubTables):
        path = root.paths.get("farm_produce") or table_path(root.root, "farm_produce", root.fmt)
    else:
        path = table_path(root, "farm_produce")
    return f"{path[:-1]}[{path[-1]}]"


def archive_totals(lines: DataFrame) -> DataFrame:
    """Totals per (item, season_week) of stated lines; works on a stream or a batch."""
    return totals_by(stated_lines(lines), "item", "season_week").select(*TOTAL_COLUMNS)


def start_archive_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start the totals query over the archive files under ``source`` and return it.

    With ``processing_time`` (such as ``"10 minutes"``) it keeps running and
    picks up new files on that schedule; without it, it consumes what has
    arrived (in batches of ``max_files_per_trigger`` files if given) and stops.
    Each batch rewrites the complete totals table at ``out_dir``.
    """
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    if fmt == "csv":
        lines = read_csv_table(spark, source, "farm_produce", stream=options)
    else:
        lines = spark.readStream.schema(SCHEMAS["farm_produce"]).options(**options).parquet(source)
    totals = archive_totals(lines)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_archive_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Process every archive file not yet seen, update the totals and return them.

    Calling it again later picks up only the files that arrived since.
    """
    start_archive_stream(spark, source, checkpoint, out_dir, max_files_per_trigger, fmt=fmt).awaitTermination()
    return spark.read.schema(archive_totals_schema(spark)).parquet(out_dir)


def archive_totals_schema(spark: SparkSession):
    """Schema of the totals table."""
    empty = spark.createDataFrame([], SCHEMAS["farm_produce"])
    return archive_totals(empty).schema


def offer_archive_stream(
    spark: SparkSession,
    root: str,
    checkpoint: str | None = None,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the offer archive under ``root`` into per-item, per-week totals.

    The default checkpoint and output live in the job's output folder (see
    ``furrow.session.output_dir``), one per source location and output folder, so a
    rerun over the same archive into the same folder resumes its query.
    """
    source = archive_source(root)
    fmt = root.formats.get("farm_produce", root.fmt) if isinstance(root, HubTables) else "parquet"
    home = posixpath.join(output_dir(spark, "offer_archive_stream"), hashlib.sha1(source.encode()).hexdigest()[:16])
    out_dir = out_dir or posixpath.join(home, "totals")
    # A new output folder starts anew, as it lacks the totals of the files read so far.
    checkpoint = checkpoint or posixpath.join(home, "checkpoints", hashlib.sha1(out_dir.encode()).hexdigest()[:16])
    return run_archive_stream(spark, source, checkpoint, out_dir, max_files_per_trigger, fmt)
