"""Run a named job from the command line.

    python -m seriescast list
    python -m seriescast run JOB TABLES_DIR OUTPUT [--master local[8]] [--checkpoint-dir DIR]

The job reads the tables in TABLES_DIR (``<name>.parquet``) and its result is
written to OUTPUT as Parquet, replacing what is there.
"""

from __future__ import annotations

import argparse
import sys

from seriescast.catalog import jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m seriescast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("output")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and the data lake")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.command == "list":
        for name in sorted(catalog):
            print(name)
        return 0
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from seriescast.session import build_session

    spark = build_session(args.master, app_name=f"seriescast-{args.job}")
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    catalog[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
