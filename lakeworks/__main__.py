"""Run one named job from the command line and write its result.

    python -m lakeworks list
    python -m lakeworks run monthly_reading_stats /data/raw /data/out/monthly --format parquet

The session comes from ``spark-submit`` when there is one, else a local session; set
``spark.checkpoint.dir`` (or ``lakeworks.work.dir``) to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


def jobs() -> dict:
    from lakeworks.plans import climate, daily, feed, film, people, streams, weather

    return {name: getattr(m, name) for m in (weather, feed, daily, climate, film, people, streams) for name in m.QUERIES}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lakeworks")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a job over a folder of raw tables and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "orc"])
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append", "ignore"])
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    active = SparkSession.getActiveSession()
    if active is None:
        from lakeworks.session import local_session

        active = local_session()
    table = jobs()[args.job](active, args.data_dir)
    writer = table.write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    # launched as a file by spark-submit: make the package importable
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    sys.exit(main())
