"""Run a job from the command line."""

import argparse
import inspect
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from typing import Any, get_args

from pyspark.sql import DataFrame

from pledgeline.jobs import JOBS
from pledgeline.loads.publishing import get_published_table
from pledgeline.plans.rules import with_cutoff_grace
from pledgeline.plans.run import WINDOW_MONTHS, Run, months_before
from pledgeline.quality.validation import MalformedValuesError
from pledgeline.session import build_session
from pledgeline.sources.tables import SchemaError, check_schemas
from pledgeline.streaming.runner import Pace

# How `--set` reads a value, by the type of the job's parameter.
_PARAM_PARSERS: dict[Any, Callable[[str], Any]] = {
    bool: lambda text: bool(["false", "true"].index(text)),
    int: int,
    float: float,
    date: date.fromisoformat,
    str: str,
    Collection[str]: lambda text: text.split(","),
}


class OptionError(ValueError):
    """The options do not fit the chosen job."""


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.action(options)
    except OptionError as error:
        parser.error(str(error))
    except (SchemaError, MalformedValuesError) as error:
        parser.exit(1, f"pledgeline: {error}\n")


def _list(_options: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _check(options: argparse.Namespace) -> None:
    print(
        "Stored as declared:", ", ".join(check_schemas(build_session(), options.source))
    )


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    parameters = _build_job_kwargs(job, options)
    spark = build_session()
    check_schemas(spark, options.source)
    _write_or_show(job(spark, options.source, **parameters), options)


def _sql(options: argparse.Namespace) -> None:
    spark = build_session()
    get_published_table(spark, options.target).offer_as("published")
    _write_or_show(spark.sql(options.query), options)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _build_job_kwargs(
    job: Callable[..., Any], options: argparse.Namespace
) -> dict[str, Any]:
    """The keyword arguments that the options ask for; fails on any that the job does not take."""
    accepted = inspect.signature(job).parameters

    def parameter(name: str, option: str) -> inspect.Parameter:
        if name not in accepted:
            raise OptionError(f"{job.__name__} does not take {option}")
        return accepted[name]

    chosen: dict[str, Any] = {}
    if options.target:
        chosen[parameter("target", "--target").name] = options.target
    if options.every or options.files_per_batch:
        chosen[parameter("pace", "stream options").name] = Pace(
            options.files_per_batch, options.every
        )
    if (options.clock, options.window_months, options.store, options.grace_minutes) != (
        None,
    ) * 4:
        chosen["run"] = _apply_run_overrides(
            parameter("run", "run options").default, options
        )
    for setting in options.set:
        name, _, text = setting.partition("=")
        annotation = parameter(name, name).annotation
        kinds = [
            kind
            for kind in (annotation, *get_args(annotation))
            if kind in _PARAM_PARSERS
        ]
        if not kinds:
            raise OptionError(f"{name} cannot be given with --set")
        try:
            chosen[name] = _PARAM_PARSERS[kinds[0]](text)
        except ValueError:
            raise OptionError(
                f"{name} must be of type {kinds[0].__name__}, not {text!r}"
            ) from None
    return chosen


def _apply_run_overrides(run: Run, options: argparse.Namespace) -> Run:
    if options.clock or options.window_months is not None:
        clock = options.clock or run.clock
        months = (
            WINDOW_MONTHS if options.window_months is None else options.window_months
        )
        run = replace(
            run, clock=clock, window_start=months_before(clock.date(), months)
        )
    if options.store:
        run = replace(run, store=None if options.store == "all" else options.store)
    if options.grace_minutes:
        run = replace(run, rules=with_cutoff_grace(run.rules, options.grace_minutes))
    return run


def _clock(text: str) -> datetime:
    moment = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def _build_parser() -> argparse.ArgumentParser:
    source_help = (
        "folder that holds each source table as <table>.parquet, or catalog:<database>"
    )
    output_help = (
        "new folder for the result as Parquet; without it, the first rows are shown"
    )
    parser = argparse.ArgumentParser(
        prog="pledgeline", description="Delivery-promise analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(action=_list)

    check = commands.add_parser(
        "check", help="check the columns and types of the source tables"
    )
    check.set_defaults(action=_check)
    check.add_argument("source", help=source_help)

    sql = commands.add_parser("sql", help="query the current rows of a published table")
    sql.set_defaults(action=_sql)
    sql.add_argument("target", help="the --target of the job that published it")
    sql.add_argument("query", help="SQL in which the table is named `published`")
    sql.add_argument("--output", help=output_help)

    run = commands.add_parser("run", help="run a job")
    run.set_defaults(action=_run)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from `pledgeline list`"
    )
    run.add_argument("source", help=source_help)
    run.add_argument("--output", help=output_help)
    run.add_argument(
        "--target", help="folder in which the job keeps its tables, model or checkpoint"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another parameter of the job",
    )

    scope = run.add_argument_group("run options")
    scope.add_argument(
        "--clock", type=_clock, help="ISO date and time of the run, or `now` (in UTC)"
    )
    scope.add_argument(
        "--window-months",
        type=int,
        help=f"months of promises to publish (default {WINDOW_MONTHS})",
    )
    scope.add_argument(
        "--store", help="store whose reservations are looked up, or `all`"
    )
    scope.add_argument(
        "--grace-minutes",
        type=int,
        help="minutes that a shipment may leave after its cutoff",
    )

    stream = run.add_argument_group("stream options")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep polling at this interval, such as '5 minutes'",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files that go into one batch"
    )
    return parser
