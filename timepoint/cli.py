"""Command-line interface. Each job and query is a subcommand whose arguments are derived from its signature."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from timepoint import plans
from timepoint.errors import MissingInputError, TimepointError
from timepoint.jobs import event_files, loading, maintenance, refresh, reporting
from timepoint.session import build_session
from timepoint.sources.exports import write_export
from timepoint.sources.network import Network
from timepoint.sources.scratch import scratch_scope
from timepoint.sources.store import TableStore
from timepoint.streaming import deliveries, events, messages

_PARAMETER_TYPES = {"text": str, "int": int, "float": float, "date": date.fromisoformat}


def sql(
    spark: SparkSession, location: str, statement: str, bind: Sequence[str] = ()
) -> DataFrame:
    """Run SQL over a network folder or a warehouse.

    Use name=value to bind the named parameter :name as text, or name:type=value for an int, float or date.
    """
    parameters = dict(map(_typed_parameter, bind))
    if TableStore(spark, location).tables():
        return loading.query_warehouse(spark, location, statement, parameters)
    network = Network(spark, location)
    if not network.loaded_tables():
        raise MissingInputError(
            f"{location} is neither a warehouse nor a network folder"
        )
    return network.sql(statement, parameters)


def _typed_parameter(binding: str) -> tuple[str, Any]:
    key, _, value = binding.partition("=")
    name, _, type_name = key.partition(":")
    try:
        return name, _PARAMETER_TYPES[type_name or "text"](value)
    except (KeyError, ValueError) as error:
        raise TimepointError(
            f"cannot bind '{binding}'; the types are {', '.join(_PARAMETER_TYPES)}"
        ) from error


COMMANDS: tuple[Callable[..., DataFrame | None], ...] = (
    sql,
    loading.load_feeds,
    loading.load_timetables,
    loading.load_delay_files,
    loading.quarantine_delay_records,
    loading.extract_network,
    refresh.full_refresh,
    event_files.generate_events,
    event_files.export_events,
    reporting.export_kpi_tables,
    reporting.export_punctuality,
    reporting.prioritize_routes,
    reporting.prioritize_routes_from_exports,
    reporting.find_stop_hotspots,
    reporting.run_scenario,
    reporting.run_scenario_from_exports,
    reporting.summarize_exports,
    maintenance.merge_corrections,
    maintenance.refresh_daily_kpis,
    maintenance.summarize_days,
    deliveries.ingest_delay_files,
    events.track_route_priority,
    events.track_delay_windows,
    events.track_disruptions,
    messages.track_trip_status,
    messages.track_update_lag,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, preview or export its result, and return the exit code."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("timepoint").setLevel(logging.INFO)
    job, spark = args["job"], spark or build_session()
    try:
        with scratch_scope(spark):
            result = job(spark, **_build_kwargs(job, args))
            if args["export_to"]:
                write_export(result, args["export_to"], job.__name__)
            elif result is not None:
                result.show(args["show"], truncate=False)
    except TimepointError as error:
        print(f"timepoint: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="timepoint", description="Timetable and punctuality analytics on Spark."
    )
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)
    query_parser = commands.add_parser(
        "query", help="Show the result of a named query, or export it as CSV."
    )
    queries = query_parser.add_subparsers(
        title="queries", metavar="QUERY", required=True
    )

    command_specs = [
        (commands, job.__name__.replace("_", "-"), job) for job in COMMANDS
    ]
    command_specs += [(queries, name, query) for name, query in plans.catalog().items()]
    for group, name, job in command_specs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = group.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job, export_to=None)
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="rows to print (default: 40)",
        )
        if group is queries or job is sql:
            subparser.add_argument(
                "--export-to",
                metavar="FOLDER",
                help=f"write all rows as CSV to FOLDER/{name}",
            )
        _add_arguments(subparser, job)
    return parser


def _inspect_parameters(target: Callable) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each parameter except ``spark``, unwrapping optional types."""
    type_hints = typing.get_type_hints(target)
    return [
        (
            name,
            (typing.get_args(type_hints[name]) or [type_hints[name]])[0],
            parameter.default,
        )
        for name, parameter in inspect.signature(target).parameters.items()
        if name != "spark"
    ]


def _is_option_group(arg_type: type) -> bool:
    """Return whether the type is a dataclass or named tuple whose fields each become a CLI option."""
    return dataclasses.is_dataclass(arg_type) or issubclass(arg_type, tuple)


def _add_arguments(
    parser: argparse.ArgumentParser, target: Callable, prefix: str = ""
) -> None:
    for name, arg_type, default in _inspect_parameters(target):
        option = f"--{prefix}{name}".replace("_", "-")
        if default is inspect.Parameter.empty:
            parser.add_argument(name)
        elif _is_option_group(arg_type):
            _add_arguments(parser, arg_type, f"{name}_")
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        elif default == ():
            parser.add_argument(option, nargs="+", default=default)
        else:
            converter = date.fromisoformat if arg_type is date else arg_type
            parser.add_argument(
                option,
                type=converter,
                default=default,
                metavar=arg_type.__name__.upper(),
                help=f"default: {default}",
            )


def _build_kwargs(
    target: Callable, args: dict[str, Any], prefix: str = ""
) -> dict[str, Any]:
    return {
        name: (
            arg_type(**_build_kwargs(arg_type, args, f"{name}_"))
            if _is_option_group(arg_type)
            else args[prefix + name]
        )
        for name, arg_type, _ in _inspect_parameters(target)
    }
