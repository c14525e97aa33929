"""Run one job over a folder of tables from the command line.

    python -m fleetlens JOB TABLES_DIR [--set NAME=VALUE ...] [--out PATH] [--show N] [--master URL]

JOB is the name of a function in ``fleetlens.plans.*_jobs`` or
``fleetlens.streaming.jobs`` (``python -m fleetlens --list`` prints them).  The
result is written as Parquet to PATH when given, and its first N rows are
printed.  ``--set`` gives the job's own arguments, such as ``latitude=60.2 n=5``
or ``store_dir=/data/store``; times are ISO text, in UTC unless they name a zone.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from fleetlens.config import build_session
from fleetlens.plans import (cleaning_jobs, daily_jobs, ingest_jobs, map_jobs, proximity_jobs, source_jobs,
                             speed_jobs, summary_jobs)
from fleetlens.streaming import jobs as stream_jobs

MODULES = [cleaning_jobs, daily_jobs, ingest_jobs, map_jobs, proximity_jobs, source_jobs, speed_jobs, summary_jobs,
           stream_jobs]


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    jobs[name] = fn
    return jobs


def job_arguments(job, given: list[str]) -> dict:
    """``name=value`` texts as arguments of ``job``, each in the type of its default."""
    defaults = {p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]}
    arguments = {}
    for text in given:
        name, equals, value = text.partition("=")
        if not equals or name not in defaults:
            raise ValueError(f"{text!r}: this job takes {', '.join(f'{x}=' for x in defaults) or 'no arguments'}")
        default = defaults[name]
        if isinstance(default, dt.datetime):
            time = dt.datetime.fromisoformat(value)
            arguments[name] = time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)
        else:
            arguments[name] = type(default)(value) if isinstance(default, (int, float)) else value
    return arguments


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--set", nargs="+", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error("give a job from --list and a folder of tables")
    try:
        arguments = job_arguments(jobs[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables_dir, **arguments)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
