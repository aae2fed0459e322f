"""CLI commands that profile and check the inputs defined in a configuration file."""

from __future__ import annotations

from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, current_timestamp

from assayer.cli.options import Commands, load_selected_runs
from assayer.governance.enforcement import audit_at_rest
from assayer.governance.history import RuleHistory
from assayer.governance.platform import ENVIRONMENTS
from assayer.plans.rules import ERROR
from assayer.sources.config import OutputConfig
from assayer.sources.readers import read_input
from assayer.sources.writers import write
from assayer.workflows.checking import check_tables
from assayer.workflows.daily import DailyChecks
from assayer.workflows.loads import check_and_save_loads
from assayer.workflows.profiler import profile_tables


def profile(spark: SparkSession, arguments: Namespace) -> None:
    """Profile the configured inputs, and save their statistics and rule candidates."""
    settings, configs = load_selected_runs(spark, arguments)
    profile_tables(spark, configs, settings.profiler_max_parallelism)


def apply_checks(spark: SparkSession, arguments: Namespace) -> None:
    """Check the configured batches or streams, and write their output, quarantine and metrics."""
    settings, configs = load_selected_runs(spark, arguments)
    check_tables(
        spark, configs, settings.quality_checker_max_parallelism, as_of=arguments.as_of
    )


def e2e(spark: SparkSession, arguments: Namespace) -> None:
    """Profile the configured inputs, then check them with the rules that the profiler saved."""
    for config in load_selected_runs(spark, arguments)[1]:
        config.require("input_config", "checks_location", "output_config")
    profile(spark, arguments)
    apply_checks(spark, arguments)


def check_days(spark: SparkSession, arguments: Namespace) -> None:
    """Check a date range, overwriting only those dates' results and metrics in the configured folders."""
    for config in load_selected_runs(spark, arguments)[1]:
        config.require("input_config")
        job = DailyChecks.of(spark, config, arguments.date_column, arguments.as_of)
        job.run(read_input(spark, config.input_config), arguments.first, arguments.last)


def check_loads(spark: SparkSession, arguments: Namespace) -> None:
    """Check some loads of the configured inputs, replacing just their partitions of output and quarantine."""
    for config in load_selected_runs(spark, arguments)[1]:
        run = config.new_run(arguments.as_of)
        check_and_save_loads(
            spark, config, arguments.load_column, arguments.loads, run=run
        )


def audit(spark: SparkSession, arguments: Namespace) -> int:
    """Audit the configured inputs read-only and append a result per active rule; fails if an error-level rule fails."""
    settings, configs = load_selected_runs(spark, arguments)
    history_df = RuleHistory(spark, arguments.history).frame(must_exist=True)
    results_df = audit_at_rest(
        spark,
        history_df,
        arguments.env,
        configs,
        settings.quality_checker_max_parallelism,
    )
    write(
        results_df.withColumn("audited_at", current_timestamp()),
        OutputConfig(arguments.results),
    )
    return int(
        not results_df.filter(
            (col("criticality") == ERROR) & (col("failed_rows") > 0)
        ).isEmpty()
    )


def add_commands(registry: Commands) -> None:
    """Register this module's commands and their options."""
    commands = (profile, apply_checks, e2e, check_days, check_loads)
    parsers = {command: registry.add_configured(command) for command in commands}
    for parser in parsers.values():
        parser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="the time that checks take as now",
        )
    parsers[check_days].add_argument("--date-column", required=True)
    parsers[check_days].add_argument(
        "--first", type=date.fromisoformat, help="the first day, as yyyy-mm-dd"
    )
    parsers[check_days].add_argument(
        "--last", type=date.fromisoformat, help="the last day, inclusive"
    )
    parsers[check_loads].add_argument("--load-column", required=True)
    parsers[check_loads].add_argument(
        "--loads", nargs="+", required=True, help="the values of that column to check"
    )

    parser = registry.add_configured(audit)
    parser.add_argument(
        "--history", required=True, help="the table or folder with the rule history"
    )
    parser.add_argument("--env", required=True, choices=ENVIRONMENTS)
    parser.add_argument(
        "--results", required=True, help="the table or folder to append the results to"
    )
