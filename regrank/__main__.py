"""Command line: ``python -m regrank refresh SOURCE OUT [--load-time T] [--force] [--publish]``.

Rebuilds every raw, typed and analytic table from the Parquet tables in
SOURCE into the new folder OUT and prints the row count of each table.
Run it with ``spark-submit`` on a cluster; locally it starts a local session.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from regrank.plans.refresh import rebuild
from regrank.session import DEFAULT_CONF


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m regrank")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild every table into a new folder")
    refresh.add_argument("source", help="folder with the raw Parquet tables")
    refresh.add_argument("out", help="new folder for the rebuilt tables")
    refresh.add_argument("--load-time", help="load time stamped on file loads (ISO text; default now)")
    refresh.add_argument("--force", action="store_true",
                         help="replace the raw complaint table even when requests failed")
    refresh.add_argument("--publish", action="store_true",
                         help="also register the tables in the catalog as bronze/silver/gold.<name>")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName("regrank-refresh")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    counts = rebuild(spark, args.source, args.out, args.load_time, args.force, args.publish)
    for row in counts.collect():
        print(f"{row.tabela}\t{row.registros}")


if __name__ == "__main__":
    main()
