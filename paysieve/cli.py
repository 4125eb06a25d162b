"""Command-line interface that exposes each job and report as a subcommand, with its parameters as arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from paysieve.plans import (
    daily,
    exchange,
    exploration,
    intake,
    ledgers,
    preparation,
    quality,
    review,
    scoring,
    service,
    training,
)
from paysieve.session import build_session
from paysieve.sources.sinks import write_parquet
from paysieve.streaming import feedback, metrics
from paysieve.streaming import scoring as stream_scoring

_MODEL_MODULES = (exploration, preparation, training, exchange, scoring, daily)
_REPORT_MODULES = (intake, quality, review, service, ledgers)
_STREAM_MODULES = (stream_scoring, metrics, feedback)
_MODULES = _MODEL_MODULES + _REPORT_MODULES + _STREAM_MODULES


def discover_commands(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Callable]:
    """Find the public functions that take a SparkSession and return a DataFrame or StreamingQuery."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in (hints := get_type_hints(function))
        and hints["return"] in (DataFrame, StreamingQuery)
    }


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        option = "--" + name.replace("_", "-")
        if name == "spark" or parameter.kind is parameter.KEYWORD_ONLY:
            continue
        if parameter.default is parameter.empty:
            parser.add_argument(name)
        elif hints[name] is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option,
                type=int if hints[name] is int else str,
                default=parameter.default,
            )
    if hints["return"] is DataFrame:
        parser.add_argument(
            "--result",
            help="write the result here as Parquet instead of showing its first rows",
        )


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function found by ``discover_commands``."""
    parser = argparse.ArgumentParser(
        prog="paysieve", description="Run one job or report on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in discover_commands(modules).items():
        doc = inspect.getdoc(function)
        _add_parameters(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc),
            function,
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run a command from ``modules``, reusing the active SparkSession if there is one."""
    arguments = vars(build_parser(modules).parse_args(argv))
    name = arguments.pop("command")
    result_path = arguments.pop("result", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("paysieve").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"paysieve {name}")
    result = discover_commands(modules)[name](spark, **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result_path:
        write_parquet(result, result_path)
    else:
        result.show(50, truncate=60)
