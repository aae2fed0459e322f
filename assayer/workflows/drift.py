"""Detect schema drift and reprofile only the affected tables to limit profiling cost."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.functions.columns import literal
from assayer.governance.schema_drift import (
    SNAPSHOT_SCHEMA,
    UNCHANGED,
    capture_schema_snapshot,
    compare_with_latest,
)
from assayer.operators.feeds import union_all
from assayer.profiling.summary import exact_profile
from assayer.runtime import create_local_df, materialize
from assayer.sources.config import OutputConfig
from assayer.sources.readers import read_if_stored
from assayer.sources.writers import write
from assayer.workflows.profiler import with_profile_metadata

_COUNTS_SCHEMA = (
    "table_name string, column_name string, null_count bigint, distinct_count bigint"
)


def reprofile_drifted(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    snapshots_location: str,
    profiles_location: str,
    captured_at: datetime,
) -> DataFrame:
    """Compare table schemas with their latest snapshots, then append profiles of drifted tables and a new snapshot.

    The snapshot is written last, so retrying an interrupted run detects the same drift. Returns the current
    and previous columns of the drifted tables, each with its ``change_kind`` and new null and distinct counts.
    """
    snapshots_config = OutputConfig(snapshots_location)
    history_df = read_if_stored(spark, snapshots_config, SNAPSHOT_SCHEMA)
    current_df = capture_schema_snapshot(spark, tables, captured_at)
    schema_diff_df = materialize(compare_with_latest(history_df, current_df))
    changed_df = schema_diff_df.filter(col("change_kind") != UNCHANGED)
    drifted_tables = sorted(
        row.table_name for row in changed_df.select("table_name").distinct().collect()
    )

    profiles_df = create_local_df(spark, [], _COUNTS_SCHEMA)
    if drifted_tables:
        new_profiles = [
            with_profile_metadata(exact_profile(tables[name], quartiles=()), name)
            for name in drifted_tables
        ]
        profiles_df = materialize(union_all(new_profiles))
        write(profiles_df, OutputConfig(profiles_location))
    already_captured_df = history_df.filter(col("captured_at") == literal(captured_at))
    write(
        current_df.join(already_captured_df, "table_name", "left_anti"),
        snapshots_config,
    )

    return (
        schema_diff_df.filter(col("table_name").isin(drifted_tables))
        .withColumnRenamed("field_path", "column_name")
        .join(profiles_df, ["table_name", "column_name"], "left")
        .select(
            "table_name",
            "column_name",
            "change_kind",
            "old_type",
            "new_type",
            "null_count",
            "distinct_count",
        )
    )
