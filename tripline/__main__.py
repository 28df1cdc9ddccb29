"""Command line: run the scheduled refresh, one job over a tables folder, or the streaming ingest.

    python -m tripline refresh --landing L --bronze B --ledger G --warehouse W [--months 2024-01 2024-02]
    python -m tripline job revenue_by_zone --tables /data/tables [--output /data/out/revenue] [--show 20]
    python -m tripline stream-ingest --incoming 'L/yellow_tripdata_*.parquet' --bronze B --checkpoint C [--continuous]

Under ``spark-submit`` the master and resources come from the submit command.
"""

from __future__ import annotations

import argparse
import sys

from tripline import schema


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripline", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refresh", help="land pending months, rebuild views and marts, run the checks")
    r.add_argument("--landing", required=True)
    r.add_argument("--bronze", required=True)
    r.add_argument("--ledger", required=True)
    r.add_argument("--warehouse", required=True)
    r.add_argument("--months", nargs="+", default=list(schema.DEFAULT_MONTHS))
    r.add_argument("--return-report", action="store_true", help="print the report instead of failing on a check")

    j = sub.add_parser("job", help="run one job of tripline.plans.jobs over a tables folder")
    j.add_argument("name")
    j.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    j.add_argument("--warehouse", help="folder where the tables of a job that stores any last")
    j.add_argument("--output", help="write the result as Parquet to this new folder")
    j.add_argument("--show", type=int, default=20, help="rows to print when no output is given")

    s = sub.add_parser("stream-ingest", help="land arriving trip files into bronze")
    s.add_argument("--incoming", required=True, help="folder or glob of arriving monthly files")
    s.add_argument("--bronze", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--continuous", action="store_true", help="keep running instead of stopping when idle")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from tripline.session import build_session

    spark = build_session()
    if args.command == "refresh":
        from tripline.plans.refresh import daily_refresh

        report = daily_refresh(spark, args.landing, args.bronze, args.ledger, args.warehouse, args.months,
                               return_report=args.return_report)
        report.show(truncate=False)
    elif args.command == "job":
        from tripline.plans import jobs

        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            print(f"unknown job {args.name!r}", file=sys.stderr)
            return 2
        result = job(spark, args.tables, **({"warehouse": args.warehouse} if args.warehouse else {}))
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    else:
        from tripline.streaming.streams import stream_ingest

        query = stream_ingest(spark, args.incoming, args.bronze, args.checkpoint,
                              available_now=not args.continuous, wait=True)
        if args.continuous:
            query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
