"""Refresh the stored time series, scores and alerts from the metrics table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from assayer.monitoring.alerts import find_drift, find_spikes, find_volume_anomalies
from assayer.monitoring.scores import (
    DEFAULT_WEIGHTS,
    Weights,
    domain_scores,
    table_scores,
)
from assayer.monitoring.series import daily_error_rates, daily_volumes, failure_rates
from assayer.runtime import materialize
from assayer.sources.workspace import Workspace
from assayer.sources.writers import upsert_by_month


def refresh_monitoring(
    metrics_df: DataFrame,
    workspace: Workspace,
    volume_start_date: date,
    weights: Weights = DEFAULT_WEIGHTS,
) -> None:
    """Update the workspace's failure rates, table and domain scores, spikes, drift and volume anomalies.

    Volume anomalies are detected from ``volume_start_date`` onward, using the days before it as the baseline.
    """
    upsert_daily_series(workspace, "failure_rates", failure_rates(metrics_df))
    upsert_daily_series(
        workspace, "table_scores", table_scores(metrics_df, weights), "score_date"
    )
    workspace.store("domain_scores", domain_scores(metrics_df, weights))

    error_rates_df = materialize(daily_error_rates(metrics_df))
    upsert_daily_series(workspace, "spikes", find_spikes(error_rates_df))
    upsert_daily_series(workspace, "drift", find_drift(error_rates_df))
    upsert_daily_series(
        workspace,
        "volume_anomalies",
        find_volume_anomalies(daily_volumes(metrics_df), volume_start_date),
    )


def upsert_daily_series(
    workspace: Workspace, name: str, daily_df: DataFrame, date_column: str = "run_date"
) -> DataFrame:
    """Upsert rows into the time series ``name``, keyed by table and date, and return the full series."""
    return upsert_by_month(
        daily_df, workspace.path(name), ["input_location", date_column], date_column
    )
