"""Command line: build the warehouse, publish the reports, or run one job.

    python -m tillroll build   SOURCE_DIR WAREHOUSE_DIR
    python -m tillroll reports SOURCE_DIR REPORTS_DIR [--warehouse WAREHOUSE_DIR]
    python -m tillroll run     JOB SOURCE_DIR [--rows N]

The session takes its master and settings from the launcher (``spark-submit``
options or ``spark-defaults.conf``), plus the settings in ``tillroll.session``.
"""

from __future__ import annotations

import argparse
import sys

from tillroll import jobs
from tillroll.session import build_session


def _job_names() -> list[str]:
    return sorted(
        name
        for name in dir(jobs)
        if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
        and name != "warehouse_dir_for"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="clean, type, check and publish the star schema")
    build.add_argument("source_dir")
    build.add_argument("warehouse_dir")
    reports = sub.add_parser("reports", help="run the nine standard reports, one folder each")
    reports.add_argument("source_dir")
    reports.add_argument("reports_dir")
    reports.add_argument("--warehouse", help="read the star last published in this warehouse folder")
    run = sub.add_parser("run", help="run one job and print its first rows")
    run.add_argument("job", choices=_job_names())
    run.add_argument("source_dir")
    run.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session(master=None)
    if args.command == "build":
        jobs.build_warehouse(spark, args.source_dir, args.warehouse_dir).show(truncate=False)
    elif args.command == "reports":
        jobs.run_all_reports(spark, args.source_dir, args.reports_dir, args.warehouse).show(truncate=False)
    else:
        getattr(jobs, args.job)(spark, args.source_dir).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
