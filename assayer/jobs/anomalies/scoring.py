"""Anomaly scoring jobs. Each trains and registers a model, then loads it from the registry for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer

from assayer.jobs.common import read_table
from assayer.operators.feeds import union_feeds
from assayer.profiling.anomaly import (
    FLAG_THRESHOLD,
    SCORE,
    AnomalyModel,
    ModelRegistry,
    exceeds_threshold,
    split_anomalies,
    train,
)
from assayer.sources.workspace import Workspace

MIN_SEGMENT_ROWS = 30


def orders_anomaly_split(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Score orders by amount and item count, and write normal, anomalous and unscored rows separately."""
    workspace = workspace or Workspace(spark)
    orders_df = read_table(spark, data_dir, "user_orders")
    model = _register_and_load_model(
        workspace, "order_amounts", train(orders_df, ["total_amount", "item_count"])
    )

    splits = split_anomalies(model.score(orders_df))._asdict()
    stored_df = union_feeds(dict(zip(splits, workspace.store_all(**splits))), "bucket")
    return stored_df.select(
        "record_id",
        SCORE,
        exceeds_threshold(FLAG_THRESHOLD).alias("is_flagged"),
        "bucket",
    )


def segmented_anomaly_model(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Score readings with a model segmented by sensor type."""
    readings_df = read_table(spark, data_dir, "sensor_readings")
    model = train(
        readings_df,
        ["reading_value"],
        segment_by=["sensor_type"],
        min_rows=MIN_SEGMENT_ROWS,
    )
    scored_df = _register_and_load_model(
        workspace or Workspace(spark), "readings_by_type", model
    ).score(readings_df)
    return scored_df.select(
        "measurement_id",
        "sensor_type",
        SCORE,
        exceeds_threshold().alias("is_anomalous"),
    )


def anomaly_contributions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Score trips on automatically selected features and return the score contribution per trip and feature."""
    trips_df = read_table(spark, data_dir, "taxi_trips")
    model = _register_and_load_model(
        workspace or Workspace(spark), "trips", train(trips_df, allow_gaps=True)
    )
    contributions_df = model.score(trips_df, explain=True, allow_gaps=True).select(
        "trip_id",
        SCORE,
        "severity",
        explode_outer("contributions").alias("feature", "contribution"),
    )
    return contributions_df.select(
        "trip_id", "feature", SCORE, "severity", "contribution"
    )


def _register_and_load_model(
    workspace: Workspace, name: str, model: AnomalyModel
) -> AnomalyModel:
    registry = ModelRegistry(workspace.spark, workspace.table("anomaly_models"))
    return registry.load(name, registry.register(name, model))
