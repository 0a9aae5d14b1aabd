"""Command line: run the jobs or any named report.

Examples::

    python -m loglens clean --raw /logs/access --geo /geo --out /warehouse/web --fmt text
    python -m loglens top-referers --clean /warehouse/web/access --counts /out/counts --top /out/top -n 10
    python -m loglens retention --clean /warehouse/web/access --days /out/days --report /out/report
    python -m loglens referer-counts --input /warehouse/web/access --out /out/counts
    python -m loglens report next_day_retention --tables /landed --out /out/next_day_retention
"""

from __future__ import annotations

import argparse
import inspect

from loglens.plans import catalog, jobs
from loglens.session import build_session


# Single stages of the jobs, which read what an earlier stage saved.
STAGES = {
    "referer-counts": "count hits per referer over clean logs",
    "referer-top": "rank saved referer counts",
    "visitor-days": "save each visitor's active days from clean logs",
    "retention-report": "count days and day pairs from saved visitor days",
}


def _reports() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == catalog.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loglens", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)

    clean = sub.add_parser("clean", help="clean raw access logs into access/yyyy/MM/dd text files")
    clean.add_argument("--raw", nargs="+", required=True)
    clean.add_argument("--geo", nargs="+", required=True)
    clean.add_argument("--out", required=True)
    clean.add_argument("--quarantine")
    clean.add_argument("--fmt", default="parquet", choices=["parquet", "text"])

    clean.add_argument("--by-range", action="store_true", help="--geo is a table of IP ranges")

    for name, about in STAGES.items():
        stage = sub.add_parser(name, help=about)
        stage.add_argument("--input", nargs="+", required=True)
        stage.add_argument("--out", required=True)
        stage.add_argument("--fmt", default="text", choices=["parquet", "text"])
        if name == "referer-top":
            stage.add_argument("-n", type=int, default=10)
            stage.add_argument("--legacy", action="store_true")

    top = sub.add_parser("top-referers", help="count referers over clean logs and save the top n")
    top.add_argument("--clean", nargs="+", required=True)
    top.add_argument("--counts", required=True)
    top.add_argument("--top", required=True)
    top.add_argument("-n", type=int, default=10)
    top.add_argument("--legacy", action="store_true")
    top.add_argument("--fmt", default="text", choices=["parquet", "text"])

    ret = sub.add_parser("retention", help="visitor day sets and the day and day-pair report")
    ret.add_argument("--clean", nargs="+", required=True)
    ret.add_argument("--days", required=True)
    ret.add_argument("--report", required=True)
    ret.add_argument("--fmt", default="text", choices=["parquet", "text"])

    rep = sub.add_parser("report", help="run a named report over a folder of landed tables")
    rep.add_argument("name", choices=sorted(_reports()))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", help="write the result as Parquet here (default: print 20 rows)")

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "clean":
        jobs.clean_job(spark, args.raw, args.geo, args.out, args.quarantine, args.fmt, args.by_range)
    elif args.command == "referer-counts":
        jobs.referer_count_job(spark, args.input, args.out, args.fmt)
    elif args.command == "referer-top":
        jobs.referer_top_job(spark, args.input, args.out, args.n, args.legacy, args.fmt).show()
    elif args.command == "visitor-days":
        jobs.visitor_days_job(spark, args.input, args.out, args.fmt)
    elif args.command == "retention-report":
        jobs.retention_counts_job(spark, args.input, args.out, args.fmt).show()
    elif args.command == "top-referers":
        jobs.top_referer_job(spark, args.clean, args.counts, args.top, args.n, args.legacy, args.fmt).show()
    elif args.command == "retention":
        jobs.retention_job(spark, args.clean, args.days, args.report, args.fmt).show()
    else:
        result = _reports()[args.name](spark, args.tables)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(20, truncate=False)


if __name__ == "__main__":
    main()
