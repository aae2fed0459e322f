"""Command-line interface: ``python -m assayer COMMAND``.

A command exits with status 1 if it detects an issue, and with 2 if its configuration or rules are invalid.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from assayer.cli import monitoring, rules, runs
from assayer.cli.options import Commands
from assayer.plans.rules import InvalidRuleError
from assayer.runtime import get_session
from assayer.sources.config import ConfigError


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status. ``spark`` defaults to the active session or a new one."""
    parser = argparse.ArgumentParser(
        prog="assayer", description="Profile, check and monitor data with Spark."
    )
    parser.add_argument(
        "--checks",
        action="append",
        default=[],
        metavar="MODULE",
        help="registers your own checks",
    )
    commands = Commands(parser)
    for group in (runs, rules, monitoring):
        group.add_commands(commands)
    arguments = parser.parse_args(argv)
    for module in arguments.checks:
        importlib.import_module(module)
    return arguments.command(spark or get_session(), arguments) or 0


def run_cli(argv: Sequence[str] | None = None) -> int:
    """Run `main` from a terminal or scheduler, reporting configuration errors in one line without a traceback."""
    try:
        return main(argv)
    except (ConfigError, InvalidRuleError, FileNotFoundError) as error:
        print(f"assayer: {error}", file=sys.stderr)
        return 2
