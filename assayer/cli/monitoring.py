"""Commands for scheduled monitoring of metrics and schemas."""

from __future__ import annotations

import logging
from argparse import Namespace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from assayer.cli.options import Commands
from assayer.monitoring.scores import DEFAULT_WEIGHTS, Weights
from assayer.sources.catalog import find_tables
from assayer.sources.config import InputConfig
from assayer.sources.readers import read_input
from assayer.sources.workspace import Workspace
from assayer.workflows.drift import reprofile_drifted
from assayer.workflows.monitoring import refresh_monitoring

logger = logging.getLogger(__name__)

_VOLUME_EVALUATION_DAYS = 14


def monitor(spark: SparkSession, arguments: Namespace) -> None:
    """Update failure rates, quality scores and alerts from the metrics table."""
    volume_start_date = arguments.volumes_from or datetime.now(UTC).date() - timedelta(
        _VOLUME_EVALUATION_DAYS
    )
    metrics_df = read_input(spark, InputConfig(arguments.metrics))
    weights = Weights(arguments.error_weight, arguments.warning_weight)
    refresh_monitoring(
        metrics_df, Workspace(spark, arguments.workspace), volume_start_date, weights
    )


def watch_schemas(spark: SparkSession, arguments: Namespace) -> int:
    """Snapshot matching tables and profile those that drifted; fails if a column was dropped or changed its type."""
    tables = {
        name: spark.table(name)
        for name in find_tables(spark, arguments.patterns, arguments.exclude_patterns)
    }
    now = datetime.now(UTC).replace(tzinfo=None)
    schema_diff_df = reprofile_drifted(
        spark, tables, arguments.snapshots, arguments.profiles, now
    )
    breaking_changes = schema_diff_df.filter(
        col("change_kind").isin("dropped", "type_changed")
    ).collect()
    for change in breaking_changes:
        logger.error(
            "column %s of %s: %s",
            change.column_name,
            change.table_name,
            change.change_kind,
        )
    return int(bool(breaking_changes))


def add_commands(commands: Commands) -> None:
    """Register the monitoring commands and their options."""
    parser = commands.add(monitor)
    parser.add_argument("metrics", help="the metrics table or folder")
    parser.add_argument(
        "--workspace", required=True, help="the folder that keeps the series"
    )
    parser.add_argument("--error-weight", type=float, default=DEFAULT_WEIGHTS.error)
    parser.add_argument("--warning-weight", type=float, default=DEFAULT_WEIGHTS.warning)
    parser.add_argument(
        "--volumes-from",
        type=date.fromisoformat,
        help=f"judge volumes from this day on, against earlier days (default: {_VOLUME_EVALUATION_DAYS} days ago)",
    )

    parser = commands.add(watch_schemas)
    parser.add_argument("patterns", nargs="+", help="wildcards such as shop.user_*")
    parser.add_argument("--exclude-patterns", nargs="+", default=[])
    parser.add_argument(
        "--snapshots", required=True, help="the table or folder with the schema history"
    )
    parser.add_argument(
        "--profiles",
        required=True,
        help="the table or folder to append new profiles to",
    )
