"""Shared CLI helpers: subcommand registration and the options that select run configurations."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from assayer.sources.config import ConfigError, RunConfig, Settings, load_settings
from assayer.workflows.checking import configs_for_patterns

Command = Callable[[SparkSession, Namespace], int | None]


class Commands:
    """Registers functions as subcommands, taking the command name and help text from the name and docstring."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(self, command: Command) -> ArgumentParser:
        """Register a command and return its argument parser."""
        name = command.__name__.replace("_", "-")
        parser = self._subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        parser.set_defaults(command=command)
        return parser

    def add_configured(self, command: Command) -> ArgumentParser:
        """Register a command with the configuration file options that `load_selected_runs` reads."""
        parser = self.add(command)
        parser.add_argument(
            "--config", required=True, help="a YAML or JSON file with run_configs"
        )
        parser.add_argument(
            "--run-config", help="the name of one run configuration (default: all)"
        )
        parser.add_argument(
            "--patterns",
            nargs="+",
            help="use the run configuration for all tables that match",
        )
        parser.add_argument("--exclude-patterns", nargs="+", default=[])
        parser.add_argument(
            "--set",
            dest="variables",
            type=_variable,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="fills ${NAME} in the configuration file",
        )
        return parser


def load_selected_runs(
    spark: SparkSession, arguments: Namespace
) -> tuple[Settings, list[RunConfig]]:
    """Load the configuration file and return its settings and the run configurations selected by the CLI options."""
    settings = load_settings(spark, arguments.config, dict(arguments.variables))
    configs = settings.select(arguments.run_config)
    if not arguments.patterns:
        return settings, configs
    if len(configs) > 1:
        raise ConfigError(
            "--patterns needs one run configuration as its template; choose it with --run-config"
        )
    exclude_patterns = arguments.exclude_patterns
    return settings, configs_for_patterns(
        spark, arguments.patterns, configs[0], exclude_patterns=exclude_patterns
    )


def _variable(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value
