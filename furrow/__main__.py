"""Run the hub's jobs from the command line, for example under ``spark-submit``.

    python -m furrow refresh --root /data/hub [--out /shared/furrow]
    python -m furrow matrix  --root /data/hub --start 2026-05-01 --end 2026-09-30
    python -m furrow trend   --root /data/hub --items "Lettuce - Salad Mix" --grain month
    python -m furrow items   --root /data/hub --items "Lettuce - Salad Mix" "Carrots - Orange"
    python -m furrow legacy-availability --root /data/hub
    python -m furrow legacy-item --root /data/hub --item "Lettuce - Salad Mix"
    python -m furrow ingest  --root /data/hub
    python -m furrow stream  --root /data/hub

Each job checks the snapshot dates first (except the older dashboards, see
``furrow.plans.jobs``) and writes its tables under ``--out`` (default: the
session's ``spark.furrow.output.dir`` or its shared ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import datetime as dt

from furrow.plans import jobs
from furrow.session import hub_session
from furrow.streaming.archive import offer_archive_stream


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="furrow", description="Run a food hub dashboard job.")
    parser.add_argument("job", choices=[
        "refresh", "matrix", "trend", "items", "legacy-availability", "legacy-item", "ingest", "stream",
    ])
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet for each table")
    parser.add_argument("--out", default=None, help="output folder (default: from the session)")
    parser.add_argument("--items", nargs="*", default=None, help="item names (default: the job's own)")
    parser.add_argument("--item", default=None, help="one item, for legacy-item")
    parser.add_argument("--start", type=_date, default=None)
    parser.add_argument("--end", type=_date, default=None)
    parser.add_argument("--grain", choices=["week", "month"], default="week")
    args = parser.parse_args(argv)

    spark = hub_session("furrow-" + args.job)
    if args.job == "refresh":
        result = jobs.dashboard_refresh(spark, args.root, out_dir=args.out)
    elif args.job == "matrix":
        result = jobs.farm_matrix_report(spark, args.root, args.start, args.end, args.items, out_dir=args.out)
    elif args.job == "trend":
        result = jobs.trend_report(spark, args.root, args.items, args.start, args.end, args.grain, out_dir=args.out)
    elif args.job == "items":
        result = jobs.item_report(spark, args.root, args.items, out_dir=args.out)
    elif args.job == "legacy-availability":
        result = jobs.legacy_availability_refresh(spark, args.root, out_dir=args.out)
    elif args.job == "legacy-item":
        kwargs = {"item": args.item} if args.item else {}
        result = jobs.legacy_item_deepdive(spark, args.root, out_dir=args.out, **kwargs)
    elif args.job == "ingest":
        result = jobs.offer_export_ingest(spark, args.root, out_dir=args.out)
    else:
        result = offer_archive_stream(spark, args.root, out_dir=args.out)
    print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
