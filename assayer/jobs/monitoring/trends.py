"""Time series, scores and alerts from ``run_metrics``. Daily results are upserted, so reruns are idempotent."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from assayer.jobs.common import read_table
from assayer.monitoring.alerts import find_drift, find_spikes, find_volume_anomalies
from assayer.monitoring.scores import (
    DEFAULT_WEIGHTS,
    Weights,
    domain_scores,
    table_scores,
)
from assayer.monitoring.series import daily_error_rates, daily_volumes, failure_rates
from assayer.sources.workspace import Workspace
from assayer.workflows.monitoring import upsert_daily_series

VOLUME_TRAINING_END = date(2025, 4, 17)


def failure_rate_series(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert each table's daily error and warning rates."""
    rates_df = failure_rates(read_table(spark, data_dir, "run_metrics"))
    return upsert_daily_series(workspace or Workspace(spark), "failure_rates", rates_df)


def table_quality_scores(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Upsert each table's daily and rolling 7-day quality scores."""
    scores_df = table_scores(read_table(spark, data_dir, "run_metrics"), weights)
    return upsert_daily_series(
        workspace or Workspace(spark), "table_scores", scores_df, "score_date"
    )


def domain_score_rollup(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Save all-time quality scores per table, per business domain and overall."""
    scores_df = domain_scores(read_table(spark, data_dir, "run_metrics"), weights)
    return (workspace or Workspace(spark)).store("domain_scores", scores_df)


def metric_spikes(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Detect daily error rate spikes against each table's trailing two-week baseline and upsert the results."""
    rates_df = daily_error_rates(read_table(spark, data_dir, "run_metrics"))
    return upsert_daily_series(
        workspace or Workspace(spark), "spikes", find_spikes(rates_df)
    )


def metric_drift(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Detect drift (a sustained doubling or halving) in each table's error rate and upsert the results."""
    rates_df = daily_error_rates(read_table(spark, data_dir, "run_metrics"))
    return upsert_daily_series(
        workspace or Workspace(spark), "drift", find_drift(rates_df)
    )


def metric_volume_model(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Fit each table's day-of-week volume baseline and upsert anomaly flags for the days after the training period.

    The baseline is trained on the days before `VOLUME_TRAINING_END`.
    """
    anomaly_flags_df = find_volume_anomalies(
        daily_volumes(read_table(spark, data_dir, "run_metrics")), VOLUME_TRAINING_END
    )
    return upsert_daily_series(
        workspace or Workspace(spark), "volume_anomalies", anomaly_flags_df
    )
