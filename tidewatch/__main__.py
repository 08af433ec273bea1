"""Command line: run one job over a landing folder and write its result.

    python -m tidewatch list
    python -m tidewatch run weekly_weather /data/landed /data/out/weekly_weather [--format parquet]
    python -m tidewatch run weekly_weather /data/landed /data/out/y2020 --set from_year=2020 --set to_year=2020

The session comes from ``spark-submit`` settings (or local defaults);
``spark.checkpoint.dir`` must name shared storage for jobs that keep tables.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from tidewatch.plans import forecast, geo, health, outlook, regressors, reports, sites, tables, weather
from tidewatch.streaming import jobs as streams


def available_jobs() -> dict:
    """Job name -> function taking (spark, source_dir)."""
    found = {}
    for module in (sites, reports, health, weather, geo, forecast, regressors, outlook, tables):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name.removesuffix("_job")] = fn
    for name, fn in inspect.getmembers(streams, inspect.isfunction):
        if name.startswith("stream_") and fn.__module__ == streams.__name__:
            found[name] = fn
    return found


def job_settings(job, given: list[str]) -> dict:
    """Keyword arguments of ``job`` from ``name=value`` texts; values are JSON, or else taken as text."""
    known = list(inspect.signature(job).parameters)[2:]
    settings = {}
    for item in given:
        name, _, value = item.partition("=")
        if name not in known:
            raise ValueError(f"unknown setting {name!r}; this job has: {', '.join(known) or 'none'}")
        try:
            settings[name] = json.loads(value)
        except json.JSONDecodeError:
            settings[name] = value
    return settings


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidewatch", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("source_dir", help="folder of the landed tables (streams: the landing folder)")
    run.add_argument("output", help="where to write the result (must not exist)")
    run.add_argument("--format", default="parquet")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings",
                     help="a setting of the job, such as from_year=2020 or sites=[10041,10054]; may be repeated")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m tidewatch list'")
    try:
        settings = job_settings(registry[args.job], args.settings)
    except ValueError as error:
        parser.error(str(error))
    from tidewatch.session import build_session
    spark = build_session(f"tidewatch-{args.job}")
    registry[args.job](spark, args.source_dir, **settings).write.format(args.format).mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
