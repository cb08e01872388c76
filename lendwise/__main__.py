"""Command line: ``python -m lendwise list`` or ``python -m lendwise run NAME DATA_DIR``."""

from __future__ import annotations

import argparse

from lendwise.plans.catalog import jobs
from lendwise.session import build_session, shared_dir
from lendwise.sources import import_csv_tables
from lendwise.sources.sinks import new_version_path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lendwise", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job on the tables under a folder")
    run.add_argument("name")
    run.add_argument("data_dir", help="folder holding <table>.parquet for each lending table")
    run.add_argument("--csv", action="store_true", help="the folder holds headed <table>.csv files instead")
    run.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", default=None, help="also write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(jobs()):
            print(name)
        return
    spark = build_session(master=args.master)
    folder = args.data_dir
    if args.csv:
        folder = import_csv_tables(spark, folder, new_version_path(f"{shared_dir(spark)}/csv_tables"))
    result = jobs()[args.name](spark, folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
