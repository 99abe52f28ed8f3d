"""Run one job by name: ``python -m martflow <job> <data_dir> [--output-dir ...]``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame

from martflow.functions.times import utc_now
from martflow.plans.quality.suite import all_passed
from martflow.session import checkpoint, get_session

_JOB_PACKAGES = (
    "plans.ingest",
    "plans.shop",
    "plans.quality",
    "plans.audit",
    "plans.reports",
    "plans.lineage",
    "plans.insights",
    "streaming",
)


def discover_jobs(
    packages: Sequence[str] = _JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in ``jobs`` modules that take ``spark`` and ``data_dir`` first."""
    modules = (import_module(f"martflow.{package}.jobs") for package in packages)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = _JOB_PACKAGES
) -> int:
    """Run a job and show or save its result. The exit code is 1 if the data tests fail."""
    jobs = discover_jobs(packages)
    parser = argparse.ArgumentParser(
        prog="martflow",
        epilog="\n".join(
            f"{name}: {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("data_dir", help="the folder that holds the source tables")
    parser.add_argument("--output-dir", help="where the job keeps its tables")
    parser.add_argument("--run-id", help="the run to log or to report on")
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="the time of a load or freshness check, in UTC (default: now)",
    )
    parser.add_argument("--save", help="write the result to this new Parquet folder")
    args = parser.parse_args(argv)

    job = jobs[args.job]
    kwargs = {
        name: value
        for name in ("output_dir", "run_id")
        if (value := getattr(args, name))
    }
    job_params = inspect.signature(job).parameters.keys()
    if unsupported := kwargs.keys() - job_params:
        parser.error(f"{args.job} takes no {', '.join(sorted(unsupported))}")
    kwargs |= dict.fromkeys(job_params & {"loaded_at", "checked_at"}, args.at)

    result_df = job(get_session(), args.data_dir, **kwargs)
    exit_code = 0
    if args.job == "data_test_suite":
        result_df = checkpoint(result_df)
        exit_code = 0 if all_passed(result_df) else 1
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)
    return exit_code


if __name__ == "__main__":
    sys.exit(main())
