"""Command-line interface: ``python -m touchline --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import queries as analytics
from touchline.audits import queries as audits
from touchline.maintenance import jobs as maintenance_jobs
from touchline.maintenance import queries as maintenance
from touchline.models import queries as models
from touchline.plans import deliveries, league_report, loads, release, steps
from touchline.plans import queries as plans
from touchline.ratings import queries as ratings
from touchline.session import build_session
from touchline.sources.folders import FolderError, validate_folders
from touchline.sources.parquet import overwrite_table
from touchline.streaming import jobs as streaming_jobs
from touchline.streaming import queries as streaming

PREVIEW_ROWS = 10

QUERIES = {
    name: function
    for module in (
        plans,
        steps,
        maintenance,
        audits,
        analytics,
        ratings,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a query on a warehouse directory and optionally write the result as a Parquet table."""
    validate_folders(spark, inputs=[data_dir], outputs=[output_dir])
    result_df = QUERIES[name](spark, data_dir)
    return overwrite_table(result_df, output_dir) if output_dir else result_df


COMMANDS = {
    "report": league_report.run_league_report,
    "release": release.run_release,
    "team-seasons": league_report.run_team_seasons,
    "league-summary": league_report.run_league_summary,
    "load-matches": loads.load_match_files,
    "load-teams": loads.load_team_files,
    "load-archive": loads.load_season_archive,
    "load-lines": loads.load_file_lines,
    "export-lines": deliveries.export_deliveries,
    "quarantine": loads.quarantine_match_files,
    "merge-totals": maintenance_jobs.run_totals_merge,
    "upsert-matches": maintenance_jobs.run_match_upsert,
    "backfill": maintenance_jobs.run_backfill,
    "stream": streaming_jobs.run_stream,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, preview its result and return the exit code."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    if command == "list":
        print(
            "\n".join(
                f"{name:30}{_get_docstring_summary(query)}"
                for name, query in QUERIES.items()
            )
        )
        return 0
    if command == "query" and args["name"] not in QUERIES:
        parser.error(
            f"unknown query {args['name']!r}; the command 'list' shows them all"
        )

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = COMMANDS[command](build_session(), **args)
    except FolderError as error:
        print(f"touchline: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(PREVIEW_ROWS, truncate=60)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job.

    Required job parameters become positional arguments, and the rest become options.
    """
    parser = argparse.ArgumentParser(
        prog="touchline", description="Football analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(job), description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    subparsers.add_parser("list", help="List the queries.")
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    choices = [
        value for value in get_args(parameter.annotation) if isinstance(value, str)
    ] or None
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, choices=choices)
    elif parameter.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        parser.add_argument(flag, choices=choices, default=parameter.default)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
