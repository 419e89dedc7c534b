"""Command-line interface: ``python -m candlemill JOB --data FOLDER``. Keyword-only job parameters become options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from candlemill.catalog.browse import preview
from candlemill.jobs import discover_jobs
from candlemill.plans.upkeep import report_superseded
from candlemill.session import build_session
from candlemill.workspace import Workspace, materialize_parquet


def _get_keyword_params(job: Callable[..., DataFrame]) -> dict[str, Any]:
    """Return the job's keyword-only parameters mapped to their type hints."""
    hints = typing.get_type_hints(job)
    parameters = inspect.signature(job).parameters
    return {
        name: hints[name]
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _unwrap_optional(hint: Any) -> Any:
    return typing.get_args(hint)[0] if isinstance(hint, types.UnionType) else hint


def _convert_to_type(hint: Any, value: Any) -> Any:
    """Convert a parsed JSON value to the type given by ``hint``."""
    hint = _unwrap_optional(hint)
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if value is None:
        return None
    if hint is date:
        return date.fromisoformat(value)
    if origin is Sequence:
        return [_convert_to_type(type_args[0], item) for item in value]
    if origin is tuple:
        return tuple(map(_convert_to_type, type_args, value))
    if dataclasses.is_dataclass(hint):
        return hint(
            **{
                name: _convert_to_type(typing.get_type_hints(hint)[name], item)
                for name, item in value.items()
            }
        )
    return value


def parse_option(hint: Any, text: str) -> Any:
    """Parse a command-line option value. Strings and dates are given as plain text, and all other types as JSON."""
    return _convert_to_type(
        hint, text if _unwrap_optional(hint) in (str, date) else json.loads(text)
    )


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="candlemill", description="Data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="folder for all that the job writes (default: a scratch folder)",
        )
        subparser.add_argument(
            "--database",
            default="candlemill",
            help="database for its tables, used with --output",
        )
        subparser.add_argument(
            "--save",
            action="store_true",
            help="also write the result to results/JOB in that folder",
        )
        subparser.add_argument(
            "--reclaim",
            action="store_true",
            help="delete table versions that this run superseded",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for param_name, hint in _get_keyword_params(job).items():
            option = f"--{param_name.replace('_', '-')}"
            subparser.add_argument(
                option, type=partial(parse_option, hint), default=argparse.SUPPRESS
            )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the job named in ``argv`` and print a preview of its result. ``jobs`` defaults to the market data jobs."""
    jobs = jobs or discover_jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job = jobs[args.job]
    spark = spark or build_session(
        settings=dict(setting.split("=", 1) for setting in args.conf)
    )
    workspace = (
        Workspace(spark, args.output, args.database)
        if args.output
        else Workspace.scratch(spark)
    )
    job_kwargs = {
        name: getattr(args, name) for name in _get_keyword_params(job) if name in args
    }
    if "workspace" in inspect.signature(job).parameters:
        job_kwargs["workspace"] = workspace
    result_df = job(spark, args.data, **job_kwargs)
    if args.save:
        result_df = materialize_parquet(result_df, workspace.path("results", args.job))
    preview(result_df, args.show).show(args.show, truncate=40)
    if args.reclaim:
        report_superseded(workspace, free=True)
