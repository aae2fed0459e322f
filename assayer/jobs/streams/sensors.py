"""Streaming jobs for sensor readings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from assayer import (
    WARN,
    InputConfig,
    RunConfig,
    apply_checks,
    check_and_save,
    checks,
    for_each_column,
    rule,
)
from assayer.functions.times import days_late
from assayer.governance.enforcement import enforce_in_transit
from assayer.governance.platform import PROD
from assayer.jobs.common import (
    load_packaged_rules,
    read_tables,
    stored_rows,
    build_stream_config,
    build_stream_input,
)
from assayer.jobs.custom_checks import with_sensor_limit
from assayer.plans.results import failed_rule_names
from assayer.sources.workspace import Workspace
from assayer.streaming.rates import HourlyRates
from assayer.streaming.sinks import await_all

MAX_DAYS_LATE = 2

TIMELINESS_RULES = [
    rule(checks.is_not_null, "days_late", name="no_time"),
    rule(checks.is_not_less_than, "days_late", 0, name="future"),
    rule(checks.is_not_greater_than, "days_late", MAX_DAYS_LATE, name="late"),
]
SENSOR_REFERENCE_RULES = [
    rule(
        checks.foreign_key,
        ["sensor_id"],
        ["sensor_id"],
        ref_df_name="sensor_specs",
        name="unknown_sensor",
    ),
    rule(
        checks.sql_expression,
        "reading_value <= effective_threshold",
        name="above_limit",
        criticality=WARN,
    ),
]
COMPLETENESS_RULES = for_each_column(
    ["sensor_id", "machine_id", "reading_value"], checks.is_not_null_and_not_empty
)
ZONE_RATES = HourlyRates(
    "measurement_id",
    "reading_timestamp",
    "ingest_date",
    ["facility_zone"],
    MAX_DAYS_LATE,
)


def stream_late_readings(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Quarantine readings that arrive late or have invalid timestamps, which a watermark would silently drop.

    Lateness is measured against each reading's own ingest date, so it doesn't depend on other rows.
    """
    config = build_stream_config(
        workspace or Workspace(spark),
        "timeliness",
        build_stream_input(data_dir, "sensor_readings"),
    )
    delay_days = days_late(col("reading_timestamp"), col("ingest_date"))
    saved = check_and_save(
        spark,
        config,
        TIMELINESS_RULES,
        transform=lambda df: df.withColumn("days_late", delay_days),
    )
    return stored_rows(saved, "valid").select(
        "measurement_id", "days_late", col("errors").alias("reason"), "target"
    )


def stream_reference_checks(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Check streaming readings against the static sensor reference table, and return the quarantined rows."""
    ref_dfs = read_tables(spark, data_dir, ["sensor_specs"])
    config = build_stream_config(
        workspace or Workspace(spark),
        "sensor_register",
        build_stream_input(data_dir, "sensor_readings"),
    )
    add_limit = partial(with_sensor_limit, register=ref_dfs["sensor_specs"])
    saved = check_and_save(
        spark, config, SENSOR_REFERENCE_RULES, transform=add_limit, ref_dfs=ref_dfs
    )
    return saved.quarantine.select(
        "measurement_id", "sensor_id", "effective_threshold", *failed_rule_names()
    )


def enforce_stored_rules(
    readings_table: str, rule_history_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Apply the prod sensor rules to new rows streamed from a catalog table, and return all stored rows."""
    input_config = InputConfig(readings_table, is_streaming=True)
    config = build_stream_config(
        workspace, "sensor_readings", input_config, as_tables=True
    )
    saved, skipped_rules_df = enforce_in_transit(
        workspace.spark, rule_history_df, PROD, config
    )
    workspace.store("skipped_rules", skipped_rules_df)
    return stored_rows(saved, "valid", sort=True).select(
        "target", "measurement_id", "errors", "warnings"
    )


def check_weekly_batches(input_config: InputConfig, workspace: Workspace) -> DataFrame:
    """Apply dataset-level rules to each micro-batch (one week of readings), and return all stored rows."""
    config = build_stream_config(workspace, "sensor_weeks", input_config)
    rules = load_packaged_rules("sensor_weeks")
    week_start = trunc("ingest_date", "week")
    saved = check_and_save(
        workspace.spark,
        config,
        rules,
        transform=lambda df: df.withColumn("batch_start", week_start),
    )
    return stored_rows(saved, "valid").select(
        "target", "batch_start", "measurement_id", "errors", "warnings"
    )


def update_hourly_failure_rates(
    readings_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Update hourly failure rates per zone from a stream ordered by ingest date, and return all stored rates."""
    checked_df = apply_checks(readings_df, COMPLETENESS_RULES)
    output_config = workspace.stream_output("hourly_rates")
    await_all([ZONE_RATES.start(checked_df, output_config)])
    return ZONE_RATES.stored(checked_df, output_config).select(
        "hour_start",
        "facility_zone",
        col("row_count").alias("readings"),
        col("failed_rows").alias("failed_readings"),
        "failure_rate",
    )


def check_evolving_readings(landing_dir: str, workspace: Workspace) -> DataFrame:
    """Check newly landed readings with schema evolution enabled, and return the full output table.

    New columns are merged into the table schema, and a rule is skipped until its column exists.
    """
    input_config = InputConfig(
        landing_dir,
        is_streaming=True,
        schema_location=workspace.path("source_schema.json"),
    )
    output_config = workspace.stream_output(
        "readings_checked", as_table=True, mergeSchema="true"
    )
    config = RunConfig("sensor_uploads", input_config, output_config)
    return check_and_save(
        workspace.spark,
        config,
        load_packaged_rules("sensor_uploads"),
        on_unusable="skip",
    ).output


def build_upload_report(readings_df: DataFrame) -> DataFrame:
    """Report the latency (null for older uploads) and issues of each reading written by `check_evolving_readings`."""
    return readings_df.select(
        "measurement_id", "ingest_date", "latency_ms", *failed_rule_names()
    )
