"""Run one job from the command line.

    python -m tillroll monthly_revenue /data/store --show 20
    python -m tillroll customer_profile /data/store --out /data/reports/customer_profile
    python -m tillroll --list

The session takes its master and settings from ``spark-submit`` or the environment; the
settings the reports rely on are added unless already set.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll import jobs
from tillroll.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run a retail report job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the store_*.parquet tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    args = parser.parse_args(argv)

    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error("give a job from --list and the tables folder")

    spark = build_session(app_name=f"tillroll-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
