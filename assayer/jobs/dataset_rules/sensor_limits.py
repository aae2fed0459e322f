"""Validate sensor readings against thresholds at the row, sensor and dataset level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get

from assayer import apply_checks, checks, get_invalid, rule
from assayer.checks.base import Check
from assayer.jobs.common import load_packaged_rules, read_table, read_tables
from assayer.jobs.custom_checks import sensor_within_limit_sql, with_sensor_limit
from assayer.plans.results import failed_rule_names, has_errors
from assayer.runtime import fixed_inputs


@fixed_inputs()
def enrich_then_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its sensor's threshold and flag the readings that exceed it."""
    readings_df, specs_df = read_tables(
        spark, data_dir, ["sensor_readings", "sensor_specs"]
    ).values()
    threshold_rule = rule(
        checks.is_not_greater_than, "reading_value", col("effective_threshold")
    )
    return apply_checks(
        with_sensor_limit(readings_df, specs_df), [threshold_rule]
    ).select(
        "measurement_id",
        "sensor_id",
        "reading_value",
        "effective_threshold",
        has_errors().alias("failed"),
    )


@fixed_inputs()
def window_expression_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a window function rule to flag all readings from sensors with any reading above 100."""
    checked_df = apply_checks(
        read_table(spark, data_dir, "sensor_readings"),
        load_packaged_rules("sensor_peak"),
    )
    return checked_df.select("measurement_id", "sensor_id", *failed_rule_names()).drop(
        "warnings"
    )


@fixed_inputs()
def sensor_limit_query_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a SQL query rule to flag all readings from sensors that ever exceeded their ``sensor_specs`` threshold."""
    first_error = get("_errors", 0)
    return _check_with_sensor_specs(spark, data_dir, "sensor_limit_query").select(
        "measurement_id",
        "sensor_id",
        first_error["name"].alias("rule_name"),
        first_error["message"].alias("message"),
    )


@fixed_inputs()
def dataset_query_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dataset-level coverage checks between the readings and ``sensor_specs``; all rows get the same results."""
    return _check_with_sensor_specs(spark, data_dir, "sensor_coverage").select(
        "measurement_id", *failed_rule_names()
    )


@fixed_inputs()
def custom_dataset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the custom threshold check twice: as an error, and as a warning with a stricter default threshold."""
    checked_df = _check_with_sensor_specs(spark, data_dir, "sensor_custom_limits")
    return checked_df.select("measurement_id", "sensor_id", *failed_rule_names())


@fixed_inputs()
def custom_dataset_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the custom threshold rules with the check's SQL implementation and count flagged readings per sensor."""
    checked_df = _check_with_sensor_specs(
        spark,
        data_dir,
        "sensor_custom_limits",
        sensor_within_limit=sensor_within_limit_sql,
    )
    return (
        get_invalid(checked_df)
        .groupBy("sensor_id", *failed_rule_names())
        .agg(count("*").alias("flagged_rows"))
    )


def _check_with_sensor_specs(
    spark: SparkSession, data_dir: str, rule_file: str, **custom_checks: Check
) -> DataFrame:
    return apply_checks(
        read_table(spark, data_dir, "sensor_readings"),
        load_packaged_rules(rule_file),
        ref_dfs=read_tables(spark, data_dir, ["sensor_specs"]),
        custom_checks=custom_checks,
    )
