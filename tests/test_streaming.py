"""The archive stream against the batch totals, across batch splits, restarts and late files."""

import os

from furrow.sources.tables import SCHEMAS
from furrow.sources.tables import HubTables
from furrow.streaming.archive import TOTAL_COLUMNS, archive_totals, offer_archive_stream, run_archive_stream
from hub import rows, worked_example, write_hub
from hub import offer, rows

COLS = ("item", "season_week", "availability", "order_qty", "lines")


def _lines():
    out = []
    for i in range(60):
        week = f"20.{(i % 5) + 1:02d}"
        order = None if i == 17 else float(i % 4)
        out.append(offer(i, f"F{i % 3}", f"I{i % 4}", week, "2026-01-05", float(i % 7), None if i % 5 == 0 else 3.0,
                         order, 2.0, "2026-01-05"))
    out.append(offer(100, "F0", "I0", "20.01", "2026-01-05", 5.0, 6.0, 1.0, 2.0, "2026-01-05"))
    out.append(offer(101, "F0", "I0", "20.01", "2026-01-05", 5.0, 6.0, 1.0, 2.0, "2026-01-19"))
    out.append(offer(102, "F1", None, None, None, None, None, 4.0, None, "2026-01-19"))
    return out


def _drop(spark, folder, name, lines):
    schema = SCHEMAS["farm_produce"]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in lines]
    spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_stream_matches_batch_across_restarts(spark, scratch):
    lines = _lines()
    arrivals = os.path.join(scratch, "archive")
    os.makedirs(arrivals)
    source = os.path.join(arrivals, "*")
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    _drop(spark, arrivals, "part-a", lines[:25])
    _drop(spark, arrivals, "part-b", lines[25:40])
    first = run_archive_stream(spark, source, ck, out, max_files_per_trigger=1)
    assert first.count() > 0
    # Restart with nothing new: nothing is counted twice.
    again = run_archive_stream(spark, source, ck, out)
    assert rows(again, *COLS) == rows(first, *COLS)
    # Late lines, for weeks already totalled, arrive after the restart.
    _drop(spark, arrivals, "part-c", lines[40:])
    final = run_archive_stream(spark, source, ck, out)
    schema = SCHEMAS["farm_produce"]
    batch = archive_totals(spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in lines], schema))
    assert rows(final, *COLS) == rows(batch, *COLS)
    assert sum(r["lines"] for r in final.collect()) == sum(
        1 for r in lines if (r["av_max"] if r["av_max"] is not None else r["av_min"]) is not None
    )


def test_scheduled_stream_keeps_running_until_stopped(spark, scratch):
    from furrow.streaming.archive import start_archive_stream

    arrivals = os.path.join(scratch, "archive")
    os.makedirs(arrivals)
    _drop(spark, arrivals, "part-a", _lines()[:30])
    ck, out = os.path.join(scratch, "ck"), os.path.join(scratch, "out")
    query = start_archive_stream(spark, os.path.join(arrivals, "*"), ck, out, processing_time="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        first = spark.read.parquet(out).count()
        _drop(spark, arrivals, "part-b", _lines()[30:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(out).count() >= first


def test_the_stream_reads_the_tables_of_a_bundle(spark, scratch):
    root = write_hub(spark, f"{scratch}/hub", worked_example())
    spark.read.parquet(f"{root}/farm_produce.parquet").write.option("header", True).csv(f"{scratch}/sheets/farm_produce.csv")
    expected = rows(offer_archive_stream(spark, root, out_dir=f"{scratch}/a"), *TOTAL_COLUMNS)
    moved = HubTables(spark, f"{scratch}/none", {"farm_produce": f"{root}/farm_produce.parquet"})
    assert rows(offer_archive_stream(spark, moved, out_dir=f"{scratch}/b"), *TOTAL_COLUMNS) == expected
    exported = HubTables(spark, f"{scratch}/sheets", fmt="csv")
    assert rows(offer_archive_stream(spark, exported, out_dir=f"{scratch}/c"), *TOTAL_COLUMNS) == expected
