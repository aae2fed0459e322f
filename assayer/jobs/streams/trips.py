"""Streaming jobs for taxi trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from assayer import WARN, InputConfig, RunConfig, check_and_save, checks, rule
from assayer.jobs.batch.trips import build_tipped_trip_rules
from assayer.jobs.common import AS_OF, read_table, build_stream_input
from assayer.monitoring.metrics import METRICS_SCHEMA
from assayer.operators.feeds import union_all
from assayer.profiling.anomaly import (
    SCORE,
    AnomalySplit,
    ModelRegistry,
    exceeds_threshold,
    train,
)
from assayer.sources.readers import read_input, read_stored
from assayer.sources.workspace import Workspace
from assayer.streaming.scoring import get_pinned_model, start_anomaly_routing
from assayer.streaming.sinks import await_all

FARE_MODEL_NAME = "trip_fares"
TRAINING_TRIPS_FILTER = "pickup_datetime < TIMESTAMP_NTZ '2025-04-01 00:00:00'"


def record_trip_batch_metrics(
    input_config: InputConfig, workspace: Workspace
) -> DataFrame:
    """Check a stream of trips, record metrics per micro-batch, and return the cumulative total of each metric."""
    config = RunConfig(
        "trips_stream",
        input_config,
        workspace.stream_output("trips_checked"),
        metrics_config=workspace.output("metrics", "append"),
        custom_metrics={"refund_row_count": "count_if(total_amount < 0)"},
    )
    rules = [
        *build_tipped_trip_rules(min_distance=1),
        rule(checks.is_not_in_future, "pickup_datetime", criticality=WARN),
    ]
    check_and_save(workspace.spark, config, rules, run=config.new_run(AS_OF))
    return (
        read_stored(workspace.spark, config.metrics_config, METRICS_SCHEMA)
        .filter(col("run_name") == config.name)
        .groupBy("metric_name")
        .agg(
            F.sum("metric_value").cast("bigint").alias("metric_total"),
            count("*").alias("batches"),
        )
    )


def stream_anomaly_scoring(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Score the full trip stream with a model trained on earlier trips, and route anomalies to a separate sink."""
    workspace = workspace or Workspace(spark)
    registry = ModelRegistry(spark, workspace.path("anomaly_models"))
    if registry.latest_version(FARE_MODEL_NAME) is None:
        training_df = read_table(spark, data_dir, "taxi_trips").filter(
            TRAINING_TRIPS_FILTER
        )
        registry.register(
            FARE_MODEL_NAME, train(training_df, ["trip_distance", "total_amount"])
        )

    sinks = [workspace.stream_output(name) for name in AnomalySplit._fields]
    scored_df = get_pinned_model(registry, FARE_MODEL_NAME, sinks[0]).score(
        read_input(spark, build_stream_input(data_dir, "taxi_trips"))
    )
    await_all(start_anomaly_routing(scored_df, *sinks))
    stored_df = union_all(read_stored(spark, sink, scored_df.schema) for sink in sinks)
    return stored_df.select("trip_id", SCORE, exceeds_threshold().alias("is_anomalous"))
