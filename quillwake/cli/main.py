"""Command-line argument parsing and command dispatch."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quillwake.cli.commands import COMMANDS
from quillwake.cli.options import OPTIONS


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function and one option per parameter."""
    parser = argparse.ArgumentParser(
        prog="quillwake", description="Run a job or a named query."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for key, parameter in inspect.signature(command).parameters.items():
            if key != "spark":
                subparser.add_argument(
                    f"--{key.replace('_', '-')}",
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **OPTIONS[key].parsing,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Spark configuration comes from `spark-submit`."""
    parsed_args = vars(build_parser().parse_args(argv))
    command = parsed_args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quillwake").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"quillwake {command.__name__}").getOrCreate()
    kwargs = {
        key: OPTIONS[key].build(spark, value) for key, value in parsed_args.items()
    }
    if "spark" in inspect.signature(command).parameters:
        kwargs["spark"] = spark
    return command(**kwargs) or 0
