"""Run one job from the command line.

    python -m vitrine catalogue_reports.top_authors /data/catalogue --show 20
    spark-submit vitrine/__main__.py production.promote_to_production /data/catalogue --output /out/production

The job is ``<plans module>.<function>``; every such function takes the
session and the folder holding the tables. ``--output`` writes the result as
Parquet; otherwise up to ``--show`` rows are printed.

Jobs that keep tables up to date have commands of their own; ``--help`` after
the command lists its arguments, and ``--master`` before it sets the master:

    python -m vitrine database-feed /data/incoming --archive /data/archive ...
"""

from __future__ import annotations

import argparse
import importlib
import os
import sys

COMMANDS = {
    "database-feed": "vitrine.streaming.database_feed",
    "feed-monitor": "vitrine.streaming.feed_monitor",
    "warehouse-refresh": "vitrine.plans.refresh",
}


def run_command(argv: list[str]) -> int:
    """Run one of ``COMMANDS``: ``[--master MASTER] COMMAND ARGUMENT...``."""
    from vitrine.session import build_session

    master = argv[1] if argv[0] == "--master" else None
    command, *rest = argv[2:] if master else argv
    module = importlib.import_module(COMMANDS[command])
    spark = build_session(master, f"vitrine {command}", shuffle_partitions=None if not master else 8,
                          extra=getattr(module, "SESSION_SETTINGS", None))
    module.main(spark, rest)
    return 0


def main(argv: list[str] | None = None) -> int:
    from vitrine.session import build_session

    argv = sys.argv[1:] if argv is None else argv
    if argv and (argv[0] in COMMANDS or argv[0] == "--master" and argv[2:] and argv[2] in COMMANDS):
        return run_command(argv)
    parser = argparse.ArgumentParser(prog="vitrine", description="Run a vitrine job over a folder of tables.")
    parser.add_argument("job", help="plans module and function, e.g. catalogue_reports.top_authors")
    parser.add_argument("root", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", default=None, help="Spark master; left to spark-submit when omitted")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"vitrine.plans.{module_name}"), function_name)
    spark = build_session(args.master, f"vitrine {args.job}", shuffle_partitions=None if not args.master else 8)
    result = job(spark, args.root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    if __package__ in (None, ""):
        sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    sys.exit(main())
