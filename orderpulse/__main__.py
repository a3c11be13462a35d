"""Command line: run one named job over a folder of tables.

    python -m orderpulse list
    python -m orderpulse run kpi_report /data/orders [--show 20] [--out /path/result.parquet]

The session comes from ``SparkSession.builder`` (configure it with
``spark-submit`` options or ``spark-defaults.conf``); jobs that write need
``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from orderpulse.plans import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding delivery_orders.parquet, order_feed.parquet, feed_batches.parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when no --out is given")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m orderpulse list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"orderpulse-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
