"""Profile and sample tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_set, sort_array

from assayer import InputConfig
from assayer.jobs.batch.trips import run_trips_command
from assayer.jobs.common import read_table, register_table, build_batch_input
from assayer.operators.sampling import sample_rows
from assayer.profiling.summary import QUARTILES
from assayer.runtime import fixed_inputs, create_local_df
from assayer.sources.files import read_document
from assayer.sources.workspace import Workspace
from assayer.workflows.profiler import store_profile

TRIP_MEASURES = ("passenger_count", "trip_distance", "tip_amount", "total_amount")


@fixed_inputs()
def profile_table(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Compute and save exact statistics for every column of ``sensor_readings``."""
    workspace = workspace or Workspace(spark)
    input_config = InputConfig(register_table(workspace, data_dir, "sensor_readings"))
    profile_df = store_profile(
        spark, input_config, workspace.output("profiles", as_table=True), exact=True
    )
    count_columns = ["row_count", "null_count", "empty_count", "distinct_count"]
    numeric_stat_columns = ["min_value", "max_value", "mean", "stddev", *QUARTILES]
    return profile_df.select(
        "column_name", *count_columns, *numeric_stat_columns, "min_text", "max_text"
    )


def approximate_profile(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Save a profile of all line items, computed in two scans with approximate distinct counts and quartiles."""
    workspace = workspace or Workspace(spark)
    profile_df = store_profile(
        spark,
        build_batch_input(data_dir, "lineitem"),
        workspace.output("profiles", as_table=True),
    )
    distinct_estimate = col("distinct_count").alias("distinct_estimate")
    return profile_df.select(
        "column_name", "row_count", "null_count", distinct_estimate, *QUARTILES
    )


def trips_profile_workflow(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run ``profile`` on a sample of trips and return the saved `TRIP_MEASURES` statistics and sampled trip IDs."""
    profiler_config = run_trips_command(
        workspace or Workspace(spark), data_dir, "profile", "first_look"
    ).profiler_config
    summary_stats = read_document(spark, profiler_config.summary_stats_file)
    stats_df = create_local_df(
        spark,
        [summary_stats[column] for column in TRIP_MEASURES],
        "column_name string, row_count long, null_count long, min_value double, max_value double, mean double",
    )
    # The configured sample limit bounds the size of the collected array.
    sample_ids = array_join(
        sort_array(collect_set("trip_id")).cast("array<string>"), ","
    )
    return stats_df.select(
        "column_name",
        col("row_count").alias("sample_rows"),
        spark.read.parquet(profiler_config.sample_location)
        .agg(sample_ids)
        .scalar()
        .alias("sample_ids"),
        *stats_df.columns[2:],
    )


def repeatable_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 30% of measurement IDs, keeping all rows for each. Deterministic across runs and file layouts."""
    sample_df = sample_rows(
        read_table(spark, data_dir, "sensor_readings"), 0.3, keys=["measurement_id"]
    )
    return sample_df.select(
        "measurement_id", "sensor_id", "reading_value", "ingest_date"
    )
