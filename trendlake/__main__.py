r"""Run a named query from the command line.

    python -m trendlake --list
    python -m trendlake category_view_share --data-dir /data/tables --show 20
    python -m trendlake channel_rankings --data-dir /data/tables --output /data/out/channel_rankings

    python -m trendlake load-csv --source /raw/csv --target /silver/statistics --table cleansed.clean_statistics \
        --regions us,gb --run-time 2024-04-01T00:00:00Z --job-name nightly

With ``--output`` the result is written as Parquet (overwriting); otherwise
the first rows are shown. ``--master`` is for local runs; on a cluster leave it
to spark-submit.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from trendlake import queries
from trendlake.operators.cleaning import DEFAULT_JOB_NAME


def named_queries() -> dict:
    """Every public function of ``trendlake.queries`` taking (spark, data_dir)."""
    helpers = {"latest_silver", "dimension", "named_silver", "silver_from_raw"}
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and not name.startswith("_") and name not in helpers}


def load_csv(argv) -> int:
    """Load landed CSV files into a registered silver table with the user's parameters."""
    from trendlake.plans.csv_job import ALL_REGIONS, load_csv_files
    from trendlake.session import build_session
    parser = argparse.ArgumentParser(prog="python -m trendlake load-csv", description=load_csv.__doc__)
    parser.add_argument("--source", required=True, help="folder with region=/date=/hour= folders of CSV files")
    parser.add_argument("--target", required=True, help="folder of the silver table")
    parser.add_argument("--table", default="cleansed.clean_statistics", help="database and table name")
    parser.add_argument("--regions", default=",".join(ALL_REGIONS), help="regions to keep, separated by commas")
    parser.add_argument("--run-time", help="time recorded as _processed_at (default: now)")
    parser.add_argument("--job-name", default=DEFAULT_JOB_NAME, help="name recorded as _job_name")
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)
    database, _, table = args.table.rpartition(".")
    counts = load_csv_files(build_session("trendlake-load-csv", master=args.master), args.source, args.target,
                            database or "cleansed", table, args.regions.split(","), args.run_time, args.job_name)
    print(counts)
    return 0


def main(argv=None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["load-csv"]:
        return load_csv(argv[1:])
    parser = argparse.ArgumentParser(prog="python -m trendlake", description="Run a named trendlake query.")
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("--list", action="store_true", help="list the query names and exit")
    parser.add_argument("--data-dir", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    args = parser.parse_args(argv)
    available = named_queries()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.query not in available or not args.data_dir:
        parser.error("give a query name from --list and --data-dir")
    from trendlake.session import build_session
    spark = build_session(f"trendlake-{args.query}", master=args.master)
    result = available[args.query](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
