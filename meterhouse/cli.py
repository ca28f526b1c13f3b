"""The command line: export the reports, or run any other job into a Parquet table."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from numbers import Number
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.exports.reports import REPORTS, export_all_reports
from meterhouse.exports.upkeep import catch_up
from meterhouse.periods import Days, Months, Periods
from meterhouse.session import build_session
from meterhouse.sources.database import Database
from meterhouse.sources.relations import Naming, read_relations
from meterhouse.sources.tables import Tables

JOB_PACKAGES = (
    "exports",
    "usage",
    "billing",
    "accounts",
    "quality",
    "loads",
    "streaming",
    "models",
    "stages",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions in the job packages with a ``(spark, source, ...)`` signature, keyed by name."""
    jobs = {}
    for package in (
        importlib.import_module(f"meterhouse.{name}") for name in JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_job = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "source",
                ]
                if (
                    is_job
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def parse_job_argument(
    job: Callable[..., DataFrame], setting: str
) -> tuple[str, object]:
    """Parse ``name=value`` into a job argument, inferring its type from the parameter's default or annotation."""
    name, _, raw_value = setting.partition("=")
    parameters = inspect.signature(job).parameters
    if name not in parameters:
        raise SystemExit(
            f"{job.__name__} has no argument {name}; it takes {', '.join(list(parameters)[2:])}"
        )
    default = parameters[name].default
    if isinstance(default, Periods):
        first, last = map(date.fromisoformat, raw_value.split(".."))
        return name, (
            Days(first, last) if isinstance(default, Days) else Months(first, last)
        )
    if parameters[name].annotation in (date, date | None):
        return name, date.fromisoformat(raw_value)
    if isinstance(default, Naming):
        return name, _naming(raw_value)
    if isinstance(default, tuple):
        return name, tuple(raw_value.split(","))
    return name, type(default)(raw_value) if isinstance(default, Number) else raw_value


def _naming(path: str) -> Naming:
    return Naming(**json.loads(Path(path).read_text(encoding="utf-8")))


def _database(path: str) -> Database:
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _export(options: argparse.Namespace) -> None:
    spark = build_session()
    report_names = options.reports or list(REPORTS)
    source = options.source or read_relations(
        spark, options.relations or options.database, options.naming
    )
    if options.catch_up:
        for report in map(REPORTS.get, report_names):
            periods = report.periods(options.first_day, options.last_day)
            catch_up(report, Tables(spark, source), periods, options.output)
        return
    manifest_df = export_all_reports(
        spark, source, report_names, options.last_day, options.output, options.first_day
    )
    totals_df = manifest_df.groupBy("report").agg(
        F.count("*").alias("files"), F.sum("row_count").alias("records")
    )
    totals_df.show(truncate=False)


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_kwargs = dict(parse_job_argument(job, setting) for setting in options.settings)
    result_df = job(build_session(), options.source, **job_kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


def _list(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    source_help = "folder that holds the source tables as <table>.parquet"

    export_parser = subparsers.add_parser(
        "export", help="write reports as one CSV file per period"
    )
    source_group = export_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help=source_help)
    source_group.add_argument(
        "--relations",
        help="folder that holds the application's relations as <relation>.parquet",
    )
    source_group.add_argument(
        "--database",
        type=_database,
        help="JSON file with the url, options and connections to use",
    )
    export_parser.add_argument(
        "--naming",
        type=_naming,
        default=Naming(),
        help="JSON file of other tables, columns, decimals",
    )
    export_parser.add_argument(
        "--output",
        required=True,
        help="folder in which each report gets a folder of its own",
    )
    export_parser.add_argument(
        "--report",
        dest="reports",
        action="append",
        choices=list(REPORTS),
        help="default: all four",
    )
    export_parser.add_argument(
        "--first-day",
        type=date.fromisoformat,
        help="default: the start of each report's history",
    )
    export_parser.add_argument(
        "--last-day",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    export_parser.add_argument(
        "--catch-up",
        action="store_true",
        help="write only the periods that aren't finished",
    )
    export_parser.set_defaults(command=_export)

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("--source", required=True, help=source_help)
    run_parser.add_argument("job", choices=list(discover_jobs()), metavar="job")
    run_parser.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job argument",
    )
    run_parser.add_argument(
        "--result",
        help="new folder for the result as Parquet; default: show its first rows",
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)
