"""Validate taxi trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if

from assayer import WARN, Rule, RunConfig, check_and_save, checks, cli, rule
from assayer.jobs.common import (
    AS_OF,
    deploy_resource,
    load_packaged_rules,
    read_table,
    build_split_config,
    build_batch_input,
    summarize_row_routing,
)
from assayer.operators.feeds import union_feeds
from assayer.sources.config import load_settings
from assayer.sources.workspace import Workspace
from assayer.workflows.expectations import (
    FAIL,
    enforce_expectations,
    expectations_to_df,
    to_expectations,
)
from assayer.workflows.recheck import recheck_quarantine
from assayer.workflows.saving import SavedResults


def run_trips_command(
    workspace: Workspace, data_dir: str, command: str, run_config_name: str
) -> RunConfig:
    """Run a CLI command with the named run config from the packaged trips config file, and return that run config."""
    config_file = deploy_resource(workspace, "configs/trips.yml")
    variables = {"data": data_dir, "workspace": workspace.root}
    cli_args = [
        command,
        "--config",
        config_file,
        "--run-config",
        run_config_name,
        "--as-of",
        AS_OF.isoformat(),
    ]
    cli.main(
        [*cli_args, *(f"--set={name}={value}" for name, value in variables.items())],
        workspace.spark,
    )
    return load_settings(workspace.spark, config_file, variables).select(
        run_config_name
    )[0]


def trips_apply_checks_workflow(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run ``apply-checks`` on the trips of the known vendors; returns each trip's issues and the tables it is in."""
    workspace = workspace or Workspace(spark)
    deploy_resource(workspace, "rules/trips.yml")
    config = run_trips_command(workspace, data_dir, "apply-checks", "reviewed_rules")
    return summarize_row_routing(
        SavedResults(spark, config), "trip_id", "in_output", "in_quarantine"
    )


def expectations_enforcement(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Store the trip rules as SQL expectations, enforce them, and return the counts per expectation.

    A missing trip ID fails the job, other errors drop the row, and warnings are only counted.
    """
    workspace = workspace or Workspace(spark)
    expectations = to_expectations(
        load_packaged_rules("trip_expectations"), actions={"trip_id_present": FAIL}
    )
    workspace.store("expectations", expectations_to_df(spark, expectations))
    return enforce_expectations(
        read_table(spark, data_dir, "taxi_trips"),
        expectations,
        workspace.output("trips"),
    )


def build_tipped_trip_rules(min_distance: float) -> list[Rule]:
    """Build the trip rules, with ``min_distance`` as the minimum plausible distance for a tipped trip."""
    return [
        rule(
            checks.is_not_less_than,
            "trip_distance",
            min_distance,
            name="tipped_but_short",
            filter="tip_amount > 0",
        ),
        rule(
            checks.sql_expression,
            "pickup_datetime <= dropoff_datetime",
            name="times_out_of_order",
        ),
        rule(checks.is_not_null, "passenger_count", criticality=WARN),
    ]


def quarantine_recheck(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Split trips, then halve the minimum distance and recheck only the quarantined rows.

    Returns each trip's final silver and quarantine row counts, and whether it was released from quarantine.
    """
    config = build_split_config(
        workspace or Workspace(spark),
        "taxi_trips",
        build_batch_input(data_dir, "taxi_trips"),
    )
    saved = check_and_save(spark, config, build_tipped_trip_rules(min_distance=1))
    released_df = recheck_quarantine(
        spark, config, build_tipped_trip_rules(min_distance=0.5), ["trip_id"]
    )

    combined_df = union_feeds(
        {
            "silver": saved.output,
            "quarantine": saved.quarantine,
            "released": released_df,
        },
        "place",
    )
    source_col = col("place")
    return combined_df.groupBy("trip_id").agg(
        count_if(source_col == "silver").alias("silver_rows"),
        count_if(source_col == "quarantine").alias("quarantine_rows"),
        bool_or(source_col == "released").alias("released"),
    )
