"""Validate plant sensor readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from assayer import RunConfig, check_and_save, save_checks
from assayer.jobs.common import (
    AS_OF,
    load_packaged_rules,
    read_table,
    build_batch_input,
)
from assayer.jobs.custom_checks import starts_with
from assayer.monitoring.series import ROW_COUNTS
from assayer.plans.declared import to_rules
from assayer.plans.results import failed_rule_names
from assayer.sources.workspace import Workspace
from assayer.workflows.daily import DailyChecks

FIRST_RUN_UNTIL = date(2025, 4, 15)
SECOND_RUN_FROM = date(2025, 4, 10)


def sensor_quarantine(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the sensor rules to a file, then quarantine and return the readings that fail them."""
    workspace = workspace or Workspace(spark)
    custom_checks = {"starts_with": starts_with}
    config = RunConfig(
        "sensor_readings",
        build_batch_input(data_dir, "sensor_readings"),
        quarantine_config=workspace.output("quarantine"),
        checks_location=workspace.path("sensor_rules.yml"),
    )
    rule_definitions = load_packaged_rules("sensor_readings")
    to_rules(
        rule_definitions, custom_checks
    )  # Fail fast so a malformed rule is never published
    save_checks(spark, rule_definitions, config.checks_location)

    saved = check_and_save(
        spark, config, custom_checks=custom_checks, run=config.new_run(AS_OF)
    )
    return saved.quarantine.select(
        "measurement_id", "sensor_id", "machine_id", *failed_rule_names()
    )


def daily_checks_restart(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Simulate failure recovery with overlapping daily runs, one of which is interrupted and retried.

    The result must match a single clean run. Returns each day's final metrics and stored row count.
    """
    workspace = workspace or Workspace(spark)
    readings_df = read_table(spark, data_dir, "sensor_readings")
    output_paths = workspace.path("results"), workspace.path("metrics")
    job = DailyChecks(
        load_packaged_rules("sensor_basics"), "ingest_date", *output_paths
    )

    job.run(readings_df, last=FIRST_RUN_UNTIL)
    job.save_results(
        readings_df, first=SECOND_RUN_FROM
    )  # Simulate a run that fails before writing metrics
    results_df, metrics_df = job.run(readings_df, first=SECOND_RUN_FROM)

    stored_counts_df = results_df.groupBy("ingest_date").agg(
        count("*").alias("stored_rows")
    )
    count_cols = [col(metric).alias(column) for column, metric in ROW_COUNTS.items()]
    return metrics_df.select("ingest_date", *count_cols).join(
        stored_counts_df, "ingest_date", "full"
    )
