"""Streaming jobs for the shop's clickstream events."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from assayer import Run, apply_checks, get_invalid, get_valid
from assayer.jobs.common import (
    load_packaged_rules,
    build_stream_config,
    build_stream_input,
)
from assayer.monitoring.metrics import (
    ERROR_ROWS,
    INPUT_ROWS,
    METRICS_SCHEMA,
    VALID_ROWS,
    WARNING_ROWS,
)
from assayer.sources.readers import read_if_stored, read_input
from assayer.sources.workspace import Workspace
from assayer.streaming.listener import MetricsListener
from assayer.streaming.sinks import await_all, start_sink
from assayer.workflows.saving import SavedResults


def stream_event_metrics(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Route valid and invalid events to native Spark sinks while a listener records metrics per micro-batch.

    Returns a single row with the metric totals and the row counts of both sinks, for reconciliation.
    """
    workspace = workspace or Workspace(spark)
    run = Run("events")
    config = build_stream_config(
        workspace, run.name, build_stream_input(data_dir, "events")
    )
    config = replace(config, metrics_config=workspace.output("metrics", "append"))
    checked_df = apply_checks(
        read_input(spark, config.input_config), load_packaged_rules("events"), run=run
    )

    with MetricsListener(spark, config, run) as listener:
        silver_query = start_sink(
            get_valid(listener.observe(checked_df)), config.output_config
        )
        await_all(
            [
                silver_query,
                start_sink(get_invalid(checked_df), config.quarantine_config),
            ]
        )
        listener.await_metrics(silver_query)

    saved = SavedResults(spark, config, run, checked_df)
    total_exprs = [
        expr(
            f"bigint(coalesce(sum(metric_value) FILTER (WHERE metric_name = '{name}'), 0)) AS {name}"
        )
        for name in (INPUT_ROWS, ERROR_ROWS, WARNING_ROWS, VALID_ROWS)
    ]
    sink_dfs = {"silver_rows": saved.output, "quarantine_rows": saved.quarantine}
    metrics_df = read_if_stored(spark, config.metrics_config, METRICS_SCHEMA).filter(
        col("run_name") == run.name
    )
    return metrics_df.agg(*total_exprs).withColumns(
        {name: df.agg(count("*")).scalar() for name, df in sink_dfs.items()}
    )
