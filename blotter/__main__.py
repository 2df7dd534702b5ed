"""Command line: ``python -m blotter list`` and ``python -m blotter run JOB BASE_DIR [--out PATH] [--param k=v]``.

``run`` writes the job's result to a new folder ``--out`` (Parquet, or CSV with
``--format csv``; an existing folder is an error) or, without ``--out``, prints
the first rows. ``--lake`` gives landing jobs their
lake folder. The session comes from ``spark-submit`` or the environment;
``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from blotter.jobs import JOBS, run_job
from blotter.session import build_session
from blotter.sources.csv_files import write_csv

LANDING_JOBS = {"crime_window_ingest", "arrest_window_ingest", "crime_yearly_backfill", "arrest_yearly_backfill",
                "batch_manifest", "recent_window_refresh", "indicator_snapshot_refresh", "disadvantaged_area_refresh",
                "crime_record_upsert", "csv_round_trip", "monthly_trend_report", "case_enrichment_build",
                "district_results_publish", "crime_incremental_ingest", "arrest_incremental_ingest",
                "streaming_district_counts", "streaming_monthly_counts", "streaming_case_enrichment"}


def parse_value(text: str):
    """A parameter value: int, float, ISO date-time, true/false/none, or text."""
    lowered = text.lower()
    if lowered in ("true", "false"):
        return lowered == "true"
    if lowered == "none":
        return None
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    try:
        return dt.datetime.fromisoformat(text)
    except ValueError:
        return text


def parse_params(items: list[str]) -> dict:
    params = {}
    for item in items:
        key, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"--param expects key=value, got {item!r}")
        params[key] = parse_value(value)
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="blotter")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("base_dir", help="folder holding one {table}.parquet dataset per raw table")
    run.add_argument("--out", help="write the result here instead of printing it")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--lake", help="lake folder for jobs that land data")
    run.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    run.add_argument("--param", action="append", default=[],
                     help="job parameter as key=value, e.g. start=2024-01-01T00:00:00 or max_records=500")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(master=args.master, app_name=f"blotter-{args.job}")
    parameters = parse_params(args.param)
    if args.lake and args.job in LANDING_JOBS:
        parameters["lake_dir"] = args.lake
    result = run_job(spark, args.job, args.base_dir, **parameters)
    if args.out is None:
        result.show(args.show, truncate=False)
    elif args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
