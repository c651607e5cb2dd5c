"""Run one job: lakewright SUBJECT JOB [options].

SUBJECT is a command group. Each public function in the group's `commands` module is exposed as a job, with its
parameters as CLI options. The `query` group exposes the functions in the `queries` modules in the same way.
"""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from lakewright.errors import DuplicateKeyError, MissingInputError
from lakewright.plans import commands as tables
from lakewright.plans.changes import commands as changes
from lakewright.plans.changes import queries as change_queries
from lakewright.plans.inflation import commands as inflation
from lakewright.plans.inflation import queries as inflation_queries
from lakewright.plans.sales import commands as sales
from lakewright.plans.sales import queries as sales_queries
from lakewright.plans.trips import commands as trips
from lakewright.plans.trips import queries as trip_queries
from lakewright.plans.trips.months import Month
from lakewright.plans.users import commands as users
from lakewright.plans.users import queries as user_queries
from lakewright.plans.warehouse import queries as warehouse_queries
from lakewright.session import build_session
from lakewright.sinks.views import publish_view
from lakewright.sources.object_store import ObjectStore
from lakewright.workspace import scratch_scope

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame | None]

COMMAND_GROUPS = {
    "trips": trips,
    "inflation": inflation,
    "users": users,
    "changes": changes,
    "sales": sales,
    "tables": tables,
}
QUERY_MODULES = (
    trip_queries,
    inflation_queries,
    user_queries,
    change_queries,
    sales_queries,
    warehouse_queries,
)

# (parser, metavar) for option types that cannot be constructed directly from a string.
ARG_PARSERS = {
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "ISO_TIME"),
    Month: (Month.parse, "YYYY-MM"),
}
DEFAULT_SHOW_ROWS = 40

EXIT_BAD_INPUT = 3
EXIT_FAILED_CHECKS = 4


def discover_jobs(module: ModuleType) -> list[Job]:
    """Return a module's public functions in definition order, excluding imported ones."""
    members = (
        member for name, member in vars(module).items() if not name.startswith("_")
    )
    return [
        member
        for member in members
        if inspect.isfunction(member) and member.__module__ == module.__name__
    ]


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    flag = f"--{name.replace('_', '-')}"
    if kind is bool:
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help="default: %(default)s",
        )
        return
    value_type = next(iter(get_args(kind)), kind)
    converter, metavar = ARG_PARSERS.get(value_type, (value_type, None))
    required = default is inspect.Parameter.empty
    parser.add_argument(
        flag,
        type=converter,
        metavar=metavar,
        nargs="+" if get_origin(kind) is Sequence else None,
        required=required,
        default=default,
        help=None if required or default is None else "default: %(default)s",
    )


def _build_common_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    group = parser.add_argument_group("options of every job")
    group.add_argument("--master", help="Spark master, unless spark-submit gives one")
    group.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    group.add_argument(
        "--object-store",
        metavar="URL",
        help="the S3-compatible endpoint behind s3a:// paths",
    )
    group.add_argument(
        "--sql",
        help="a query on the view `result` and on the views that the job has published",
    )
    group.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result; otherwise its start is shown",
    )
    group.add_argument(
        "--strict",
        action="store_true",
        help=f"exit with {EXIT_FAILED_CHECKS} if a data check failed",
    )
    return parser


def _add_job_subparsers(
    group_parser: argparse.ArgumentParser, jobs: dict[str, Job]
) -> None:
    subparsers = group_parser.add_subparsers(required=True, metavar="JOB")
    common = _build_common_parser()
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        parser = subparsers.add_parser(
            name,
            help=summary,
            description=doc,
            parents=[common],
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        parser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        parser,
                        field.name,
                        field.type,
                        getattr(parameter.default, field.name),
                    )
            else:
                _add_option(
                    parser, parameter.name, parameter.annotation, parameter.default
                )


def build_parser(
    program: str = "lakewright",
    command_groups: Mapping[str, ModuleType] = COMMAND_GROUPS,
    query_modules: Sequence[ModuleType] = QUERY_MODULES,
) -> argparse.ArgumentParser:
    """Build the argument parser for all command groups and their jobs. Does not require a Spark session."""
    parser = argparse.ArgumentParser(
        prog=program, description="Batch and streaming lake jobs on PySpark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="SUBJECT")
    for name, module in command_groups.items():
        group_parser = subparsers.add_parser(
            name, help=module.__doc__.splitlines()[0], description=module.__doc__
        )
        _add_job_subparsers(
            group_parser,
            {job.__name__.replace("_", "-"): job for job in discover_jobs(module)},
        )
    query_parser = subparsers.add_parser(
        "query",
        help="Reports, models and trial runs of the jobs on a folder of tables.",
    )
    _add_job_subparsers(
        query_parser,
        {
            job.__name__: job
            for module in query_modules
            for job in discover_jobs(module)
        },
    )
    return parser


def _resolve_argument(parameter: inspect.Parameter, options: argparse.Namespace) -> Any:
    if not dataclasses.is_dataclass(parameter.default):
        return getattr(options, parameter.name)
    fields = dataclasses.fields(parameter.default)
    return dataclasses.replace(
        parameter.default,
        **{field.name: getattr(options, field.name) for field in fields},
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    kwargs = {
        parameter.name: _resolve_argument(parameter, options)
        for parameter in _get_job_parameters(options.job)
    }
    result_df = options.job(spark, **kwargs)
    if result_df is None:
        return 0
    publish_view(result_df, "result")
    output_df = spark.sql(options.sql) if options.sql else result_df
    if options.output:
        output_df.write.parquet(options.output)
    else:
        output_df.show(DEFAULT_SHOW_ROWS, truncate=False)
    if (
        options.strict
        and "passed" in result_df.columns
        and not result_df.filter("NOT passed").isEmpty()
    ):
        return EXIT_FAILED_CHECKS
    return 0


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run the job specified by the command-line arguments and return the exit code."""
    options = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakewright").setLevel(logging.INFO)

    spark_conf = (
        ObjectStore(options.object_store).settings() if options.object_store else {}
    )
    spark_conf |= dict(setting.partition("=")[::2] for setting in options.conf)
    spark = build_session(
        f"lakewright {options.job.__name__}", options.master, spark_conf
    )
    try:
        with scratch_scope(spark):
            return _run_job(spark, options)
    except (MissingInputError, DuplicateKeyError) as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT
