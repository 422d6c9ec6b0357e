"""Run one named job from the command line and show or write its result.

    python -m blotter offence_ranking /data/tables
    python -m blotter district_month_counts /data/tables --write /data/out/dm --format parquet

The job name is looked up among the functions of ``blotter.plans`` modules that
take ``(spark, data_dir)``. Without ``--write`` the first rows are shown.
"""

from __future__ import annotations

import argparse
import sys

from blotter.plans import extracts, features, models, patterns, reports, streams
from blotter.session import build_session

MODULES = (reports, extracts, features, models, patterns, streams)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None, stop_session: bool = True) -> None:
    parser = argparse.ArgumentParser(prog="python -m blotter", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--write", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="a Spark setting")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master, extra_conf=dict(c.split("=", 1) for c in args.conf))
    result = find_job(args.job)(spark, args.data_dir)
    if args.write:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.write)
    else:
        result.show(args.rows, truncate=False)
    if stop_session:
        spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
