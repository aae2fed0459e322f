"""Compute the metrics of a check run and save them to a metrics table shared by many jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from assayer.plans.results import has_errors, has_warnings
from assayer.plans.run import DEFAULT_COLUMNS, ResultColumns, Run
from assayer.runtime import create_local_df
from assayer.sources.config import OutputConfig, RunConfig
from assayer.sources.readers import dataset_exists, read_stored
from assayer.sources.writers import append_file_if_absent, write

INPUT_ROWS = "input_row_count"
ERROR_ROWS = "error_row_count"
WARNING_ROWS = "warning_row_count"
VALID_ROWS = "valid_row_count"

METRICS_SCHEMA = (
    "run_id string, run_name string, run_time timestamp, batch_no bigint, data_domain string, "
    "input_location string, output_location string, quarantine_location string, checks_location string, "
    "error_column_name string, warning_column_name string, metric_name string, metric_value double, "
    "user_metadata map<string,string>"
)

Metrics = dict[str, float | None]

# Concurrent appends to the same path share a staging directory, so serialize writes within this application.
_append_lock = threading.Lock()


def row_count_aggregates(has_error: Column, has_warning: Column) -> list[Column]:
    """Return the aggregates for the built-in metrics. A row with an error and a warning counts toward both."""
    return [
        count("*").alias(INPUT_ROWS),
        count_if(has_error).alias(ERROR_ROWS),
        count_if(has_warning).alias(WARNING_ROWS),
        count_if(~has_error).alias(VALID_ROWS),
    ]


def metric_columns(
    custom: Mapping[str, str] | None = None, columns: ResultColumns = DEFAULT_COLUMNS
) -> list[Column]:
    """Return the built-in metric aggregates for checked rows, followed by the ``custom`` SQL aggregates."""
    custom_aggs = [
        expr(sql_expr).cast("double").alias(name)
        for name, sql_expr in (custom or {}).items()
    ]
    return [
        *row_count_aggregates(has_errors(columns), has_warnings(columns)),
        *custom_aggs,
    ]


def measure(
    checked: DataFrame,
    custom: Mapping[str, str] | None = None,
    columns: ResultColumns = DEFAULT_COLUMNS,
) -> Metrics:
    """Compute metrics over all checked rows by running a separate aggregation."""
    return checked.agg(*metric_columns(custom, columns)).first().asDict()


def observe_metrics(
    checked: DataFrame,
    custom: Mapping[str, str] | None = None,
    columns: ResultColumns = DEFAULT_COLUMNS,
) -> tuple[DataFrame, Callable[[], Metrics]]:
    """Collect metrics over all checked rows as they are written, without an extra scan.

    Returns the DataFrame to use in place of ``checked``, and a function to call for the metrics once an
    action has fully consumed it. That function falls back to `measure` if Spark can't observe a metric,
    such as a distinct count.
    """
    observation = Observation()
    fallback = partial(measure, checked, custom, columns)
    try:
        observed_df = checked.observe(observation, *metric_columns(custom, columns))
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith("INVALID_OBSERVED_METRICS"):
            raise
        return checked, fallback
    return observed_df, lambda: _get_observed_metrics(observation) or fallback()


def build_metrics_df(
    spark: SparkSession, metrics: Metrics, run: Run, config: RunConfig
) -> DataFrame:
    """Build a DataFrame with one row per metric, including the run's metadata and data locations."""
    run_metadata = {
        "run_id": run.id,
        "run_name": run.name,
        "run_time": run.started_at.isoformat(),
        "batch_no": run.batch_no,
        "data_domain": config.data_domain,
        "input_location": config.input_config and config.input_config.location,
        "output_location": config.output_config and config.output_config.location,
        "quarantine_location": config.quarantine_config
        and config.quarantine_config.location,
        "checks_location": config.checks_location,
        "error_column_name": run.columns.errors,
        "warning_column_name": run.columns.warnings,
        "user_metadata": dict(run.user_metadata),
    }
    records = [
        {**run_metadata, "metric_name": name, "metric_value": value}
        for name, value in metrics.items()
    ]
    return create_local_df(spark, records, METRICS_SCHEMA)


def save_metrics(
    spark: SparkSession, metrics: Metrics, run: Run, config: RunConfig
) -> None:
    """Append a run's metrics to the configured metrics table. Idempotent for replayed micro-batches.

    A micro-batch's file is named after its run ID and batch number, so no lookup is needed. Only tables
    that manage their own file layout (partitioned or in a table format) are queried for the batch.
    """
    table_config = replace(config.metrics_config, mode="append")
    metrics_df = build_metrics_df(spark, metrics, run, config)
    with _append_lock:
        if (
            run.batch_no is not None
            and table_config.is_plain_files
            and not table_config.partition_by
        ):
            append_file_if_absent(
                metrics_df, table_config, f"batch-{run.id}-{run.batch_no}"
            )
        elif run.batch_no is None or not _has_batch(spark, table_config, run):
            write(metrics_df, table_config)


def _has_batch(spark: SparkSession, table_config: OutputConfig, run: Run) -> bool:
    batch_filter = (col("run_id") == run.id) & (col("batch_no") == run.batch_no)
    return (
        dataset_exists(spark, table_config)
        and not read_stored(spark, table_config, METRICS_SCHEMA)
        .filter(batch_filter)
        .isEmpty()
    )


def _get_observed_metrics(observation: Observation) -> Metrics:
    """Return the observed metrics, or an empty dict if the optimizer pruned the observation on empty input."""
    return observation.get if observation._jo.getRow().size() else {}
