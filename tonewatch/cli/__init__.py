"""The ``tonewatch`` command-line interface.

Each command is a function in ``batch`` or ``streams``. Its parameters become the command's options, defined in
``options``, and its docstring becomes the help text.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from numbers import Number

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tonewatch.cli import batch, streams
from tonewatch.cli.options import OPTIONS, setting
from tonewatch.session import build_session
from tonewatch.streaming.runner import run_until_caught_up

MAX_DISPLAY_ROWS = 50


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tonewatch", description="Toxic text detection on Spark."
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, command in {**batch.COMMANDS, **streams.COMMANDS}.items():
        help_text = inspect.getdoc(command)
        _add_options(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        option_kwargs = dict(OPTIONS[parameter.name])
        if parameter.default is parameter.empty:
            option_kwargs["required"] = True
        else:
            option_kwargs["default"] = parameter.default
            if parameter.default and isinstance(parameter.default, str | Number):
                option_kwargs["help"] += " (default: %(default)s)"
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **option_kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then print the resulting DataFrame or wait for the streaming query to finish."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    spark_conf = dict(args.pop("conf") or ())
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tonewatch").setLevel(logging.INFO)

    result = command(build_session(f"tonewatch {command.__name__}", spark_conf), **args)
    if isinstance(result, StreamingQuery) and args["interval"]:
        result.awaitTermination()
    elif isinstance(result, StreamingQuery):
        run_until_caught_up(result)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=80)
