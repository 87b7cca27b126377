"""The command line: load a table, run a job, print or save a report, or keep a stream going.

Job, report and stream commands are discovered from the public functions in ``plans`` and
``streaming`` that require only a session and directories. Their remaining parameters become
options, and their docstrings become the help text.
"""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from prepkit import plans, streaming
from prepkit.plans.delivery import write_result
from prepkit.plans.from_database import wrangle_from_database
from prepkit.session import build_session
from prepkit.sources.catalog import SCHEMAS
from prepkit.sources.jdbc import DEFAULT_CONNECTIONS
from prepkit.sources.loading import load_from_csv, load_from_database
from prepkit.streaming.job import StreamJob

_DIRECTORY_HELP = {
    "data_dir": "the folder that holds the source tables",
    "state_dir": "the folder for the stream's table and progress; reuse it to resume",
}
_COMMAND_HELP = {
    "run": "run a job and write all its tables",
    "report": "print or write one table",
    "stream": "bring a stream's stored table up to date",
}
_DATABASE_HELP = "its name in the spark.prepkit.jdbc.<name>.* settings"
_MAX_PRINTED_ROWS = 50


def find_commands() -> dict[str, dict[str, Callable]]:
    """Discover the command functions and return them keyed by kind, then by name."""
    commands = {kind: {} for kind in _COMMAND_HELP}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            for name, function in members:
                signature = inspect.signature(function)
                required = [
                    p.name
                    for p in signature.parameters.values()
                    if p.default is p.empty
                ]
                if name.startswith("_") or required[:2] != ["spark", "data_dir"]:
                    continue
                short_name = name.removeprefix("run_").removesuffix("_job")
                if signature.return_annotation is StreamJob:
                    commands["stream"][short_name] = function
                elif name.startswith("run_"):
                    commands["run"][short_name] = function
                elif signature.return_annotation is DataFrame and len(required) == 2:
                    commands["report"][name] = function
    return commands


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for ``prepkit <kind> <name> <directories> [options]``."""
    parser = argparse.ArgumentParser(
        prog="prepkit", description=__doc__.splitlines()[0]
    )
    kinds = parser.add_subparsers(dest="kind", required=True)
    _add_load_command(
        kinds.add_parser("load", help="copy a source table into a data folder")
    )
    _add_wrangle_command(
        kinds.add_parser("wrangle", help="run the property job from databases")
    )
    for kind, commands in find_commands().items():
        subcommands = kinds.add_parser(kind, help=_COMMAND_HELP[kind])
        subcommands = subcommands.add_subparsers(required=True, metavar="NAME")
        for name, function in sorted(commands.items()):
            docstring = inspect.getdoc(function)
            summary = docstring.splitlines()[0].replace("%", "%%")
            command = subcommands.add_parser(name, help=summary, description=docstring)
            command.set_defaults(function=function)
            _add_parameters(command, function)
            if kind == "stream":
                command.add_argument(
                    "--every", help='keep running, such as every "5 minutes"'
                )
            else:
                command.add_argument(
                    "--out", required=kind == "run", help="a new output folder"
                )
    return parser


def _add_load_command(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "name", choices=list(SCHEMAS), metavar="TABLE", help=", ".join(SCHEMAS)
    )
    command.add_argument("data_dir", help=_DIRECTORY_HELP["data_dir"])
    sources = command.add_subparsers(required=True, metavar="ORIGIN")
    database = sources.add_parser("database", help="read it over JDBC")
    database.add_argument("database", help=_DATABASE_HELP)
    database.add_argument(
        "--query", help="SQL to run instead of reading the table of that name"
    )
    database.add_argument("--split-by", help="an integer column to divide the read by")
    database.add_argument(
        "--connections", type=int, default=DEFAULT_CONNECTIONS, help="parallel reads"
    )
    database.set_defaults(function=load_from_database)
    csv = sources.add_parser("csv", help="read it from CSV files with headers")
    csv.add_argument("path")
    csv.set_defaults(function=load_from_csv)


def _add_wrangle_command(command: argparse.ArgumentParser) -> None:
    for name in ("homes_database", "customers_database"):
        command.add_argument(name, help=_DATABASE_HELP)
    command.add_argument(
        "snapshot_dir", help="the folder for the snapshot of the acquired homes"
    )
    command.add_argument(
        "export_dir", help="the folder for the export of the customers"
    )
    command.add_argument("tables_dir", help="a new folder for the job's tables")
    command.add_argument(
        "--connections", type=int, default=DEFAULT_CONNECTIONS, help="parallel reads"
    )
    command.set_defaults(function=wrangle_from_database)


def _add_parameters(command: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        option = "--" + name.replace("_", "-")
        default = parameter.default
        if name in _DIRECTORY_HELP:
            command.add_argument(name, help=_DIRECTORY_HELP[name])
        elif default is False:
            command.add_argument(option, action="store_true")
        elif (
            default is not parameter.empty
            and parameter.kind is not parameter.KEYWORD_ONLY
        ):
            parse = {int: int, date: date.fromisoformat}.get(parameter.annotation, str)
            command.add_argument(
                option, type=parse, default=default, help=f"default: {default}"
            )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Tables are written as Parquet, and existing ones are never overwritten."""
    options = vars(build_parser().parse_args(argv))
    kind = options.pop("kind")
    function = options.pop("function")
    output_dir = options.pop("out", None)
    trigger_interval = options.pop("every", None)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("prepkit").setLevel(logging.INFO)
    result = function(spark or build_session(), **options)
    if kind == "run":
        write_result(result, output_dir)
    elif trigger_interval:
        result.start(trigger_interval).awaitTermination()
    elif kind == "stream":
        result.catch_up().show(_MAX_PRINTED_ROWS)
    elif output_dir:
        result.write.parquet(output_dir)
    elif kind == "report":
        result.show(_MAX_PRINTED_ROWS, truncate=40)
