"""Run one reporting job from the command line.

    python -m funnel_kpi JOB DATA_DIR [--as-of YYYY-MM-DD] [--branch NAME]
                         [--warehouse PATH] [--output PATH] [--show N]

JOB is any job of ``funnel_kpi.plans.jobs`` (``python -m funnel_kpi --list``
names them). The result is written as Parquet to ``--output`` (replacing it),
or its first rows are shown. Under ``spark-submit`` the session settings come
from the submit command; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import sys

from pyspark.sql import SparkSession

from funnel_kpi.plans import jobs


def job_names() -> list[str]:
    """Names of the jobs callable as ``(spark, data_dir, ...)``."""
    out = []
    for name, fn in vars(jobs).items():
        if inspect.isfunction(fn) and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            out.append(name)
    return sorted(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m funnel_kpi", description="Run one reporting job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, help="run date (default: newest export)")
    parser.add_argument("--branch", help="branch label")
    parser.add_argument("--warehouse", help="folder for published tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.data_dir:
        parser.error("JOB and DATA_DIR are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    fn = getattr(jobs, args.job)
    accepted = inspect.signature(fn).parameters
    options = {
        key: value
        for key, value in (("as_of", args.as_of), ("branch", args.branch), ("warehouse", args.warehouse))
        if value is not None and key in accepted
    }
    logging.basicConfig()
    logging.getLogger("funnel_kpi").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"funnel_kpi {args.job}").getOrCreate()
    result = fn(spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
