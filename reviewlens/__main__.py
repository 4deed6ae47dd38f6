"""Command line: run one job over a folder of tables.

    python -m reviewlens list
    python -m reviewlens run daily_brand_ranking /data/tables --show 20
    python -m reviewlens run stream_brand_ranking /data/tables --out /data/results/brands
    python -m reviewlens watch /data/tables /data/work/brands --every "1 second"

Jobs that write tables (streams, quarantine, models) put them under the
session's ``spark.checkpoint.dir``; ``--out`` also writes the final result
as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from reviewlens.catalog import JOBS
from reviewlens.session import build_session
from reviewlens.streaming.feed_rankings import feed_source, start_brand_messages


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", default="local[*]")
    watch = sub.add_parser("watch", help="rank brands live until interrupted; the same work folder goes on where it stopped")
    watch.add_argument("tables_dir")
    watch.add_argument("work_dir")
    watch.add_argument("--every", default="1 second", help="time between micro-batches")
    watch.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:42s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(args.master)
    if args.command == "watch":
        _, query = start_brand_messages(spark, feed_source(spark, args.tables_dir), args.work_dir, args.every, console=print)
        try:
            query.awaitTermination()
        except KeyboardInterrupt:
            query.stop()
        return 0
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(f"{result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
