"""Command line: run a query or a job on a folder of landing tables.

    spark-submit --py-files churnwise.zip -m churnwise query rep_churn_monthly --landing /data/landing --out /data/out/churn
    python -m churnwise build-reports --landing /data/landing

``query`` writes the query's rows as Parquet to ``--out`` (a new folder);
the jobs write to the stored tables of the session
(``spark.churnwise.warehouse.dir``, else under ``spark.checkpoint.dir``) and
print the row counts they report.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from churnwise.plans import queries

JOBS = {
    "build-core": queries.build_core_models,
    "build-reports": queries.build_reporting_models,
    "rebuild": queries.rebuild_all_layers,
    "load-staging": queries.load_staging,
    "load-csv": queries.load_csv_feeds,
    "load-staging-quarantine": queries.load_staging_quarantine,
    "upsert-billing": queries.upsert_billing_batches,
    "close-months": queries.close_months,
    "refresh": queries.incremental_refresh,
}

SHOWN_ROWS = 200


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="churnwise", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one query and write its rows as Parquet")
    q.add_argument("name")
    q.add_argument("--landing", required=True, help="folder with members, subscriptions, workouts Parquet")
    q.add_argument("--out", required=True, help="new folder for the result")
    for job in JOBS:
        j = sub.add_parser(job, help=f"run the {job} job")
        j.add_argument("--landing", required=True)
    for command in sub.choices.values():
        command.add_argument("--as-of", type=dt.date.fromisoformat, help="reporting cut-off, as 2025-02-28")
    args = parser.parse_args(argv)

    if args.command == "query":
        fn = getattr(queries, args.name, None)
        if fn is None or args.name.startswith("_") or args.name in ("models",):
            parser.error(f"unknown query {args.name!r}")
    else:
        fn = JOBS[args.command]
    cut_off = {"as_of": args.as_of} if args.as_of else {}
    if cut_off and "as_of" not in inspect.signature(fn).parameters:
        parser.error("this one has no reporting cut-off")

    spark = SparkSession.builder.appName(f"churnwise-{args.command}").getOrCreate()
    if args.command == "query":
        fn(spark, args.landing, **cut_off).write.mode("errorifexists").parquet(args.out)
        return 0
    # Some jobs return a whole table; the shell gets a look at it.
    for row in fn(spark, args.landing, **cut_off).limit(SHOWN_ROWS).collect():
        print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
