"""Detect schema drift from the weekly catalog snapshots in ``schema_snapshots``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer.governance.compatibility import find_rules_on_missing_columns
from assayer.governance.history import get_active_rules
from assayer.governance.platform import PROD
from assayer.governance.schema_drift import schema_changes, tables_to_reprofile
from assayer.jobs.common import AS_OF, read_table, read_tables
from assayer.runtime import fixed_inputs
from assayer.sources.workspace import Workspace
from assayer.sources.writers import write
from assayer.workflows.drift import reprofile_drifted

MONITORED_TABLES = ("dining_bills", "sensor_specs", "user_accounts", "user_orders")


@fixed_inputs()
def schema_drift_history(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Save the schema changes between consecutive snapshots and the list of tables to reprofile."""
    workspace = workspace or Workspace(spark)
    snapshots_df = read_table(spark, data_dir, "schema_snapshots")
    changes_df = workspace.store("schema_changes", schema_changes(snapshots_df))
    workspace.store(
        "tables_to_reprofile", tables_to_reprofile(snapshots_df, changes_df)
    )
    return changes_df


def schema_drift_reprofile(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Snapshot the current schemas of `MONITORED_TABLES` and reprofile only the tables that drifted.

    Returns one row per column of the drifted tables, with its schema change and updated counts.
    """
    workspace = workspace or Workspace(spark)
    snapshots_config = workspace.output(
        "snapshots", "ignore"
    )  # Seeded once; later runs append to the existing copy
    write(read_table(spark, data_dir, "schema_snapshots"), snapshots_config)
    tables = read_tables(spark, data_dir, MONITORED_TABLES)
    return reprofile_drifted(
        spark, tables, snapshots_config.location, workspace.path("profiles"), AS_OF
    )


@fixed_inputs()
def rules_broken_by_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List prod rules that a run would skip because their column is missing from the table's latest snapshot."""
    history_df, snapshots_df = read_tables(
        spark, data_dir, ["rule_history", "schema_snapshots"]
    ).values()
    return find_rules_on_missing_columns(
        get_active_rules(history_df, PROD), snapshots_df
    )
