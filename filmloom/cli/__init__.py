"""Command-line interface. Each command is a function whose parameters define its options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from filmloom.cli import batch, streams
from filmloom.cli.options import OPTIONS
from filmloom.errors import FilmloomError
from filmloom.session import build_session

MAX_DISPLAY_ROWS = 100


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands. An option is required unless its parameter has a default."""
    parser = argparse.ArgumentParser(
        prog="filmloom", description="Load, explore and model a film catalogue."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **OPTIONS[name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result, if any, and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("filmloom").setLevel(logging.INFO)
    try:
        result_df = command(
            SparkSession.getActiveSession()
            or build_session(f"filmloom {command.__name__}"),
            **options,
        )
    except FilmloomError as error:
        print(f"filmloom: {error}", file=sys.stderr)
        return 1
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0
