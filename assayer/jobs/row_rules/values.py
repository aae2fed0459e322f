"""Rules for scalar, nested and JSON values. Each job runs in a single scan without shuffling input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer import WARN, ResultColumns, Run, apply_checks, checks, explode_issues, rule
from assayer.functions.json_text import (
    has_member,
    get_integer_member,
    with_json_members,
)
from assayer.jobs.common import load_packaged_rules, read_table, read_tables
from assayer.jobs.custom_checks import avoids_suffix
from assayer.monitoring.reports import count_failures_per_rule
from assayer.operators.feeds import union_feeds
from assayer.plans.results import failed_rule_names

FIRMWARE_RULES = [
    rule(
        checks.is_not_null_and_not_empty,
        "firmware_version",
        name="firmware_version_missing",
        user_metadata={"check_category": "completeness"},
    ),
    rule(
        avoids_suffix,
        "firmware_version",
        suffix="beta",
        name="firmware_version_ends_with_beta",
        criticality=WARN,
    ),
    rule(
        checks.sql_expression,
        "firmware_version LIKE 'v%'",
        name="firmware_version_prefix",
        criticality=WARN,
    ),
]


def nested_target_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the struct fields, map values and array elements of each maintenance record."""
    checked_df = apply_checks(
        read_table(spark, data_dir, "maintenance_records"),
        load_packaged_rules("maintenance_nested"),
    )
    return checked_df.select("maintenance_id", *failed_rule_names())


def maintenance_expression_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each maintenance record against business rules that span several columns."""
    checked_df = apply_checks(
        read_table(spark, data_dir, "maintenance_records"),
        load_packaged_rules("maintenance_business"),
    )
    return checked_df.select("maintenance_id", *failed_rule_names())


def date_format_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag accounts whose creation date or last login is not a valid date or timestamp in the expected format."""
    checked_df = apply_checks(
        read_table(spark, data_dir, "user_accounts"),
        load_packaged_rules("account_dates"),
    )
    return checked_df.select(
        "record_id", "created_on", "last_login", *failed_rule_names()
    )


def json_payload_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each trip's meter payload is a JSON object with a valid integer zone, and return the parsed zone."""
    trips_df = read_table(spark, data_dir, "taxi_trips")
    payload = col("payload")
    parsed_df = with_json_members(
        trips_df, "payload", col("meter_payload"), ["zone"]
    ).withColumns(
        {
            "has_zone": has_member(payload, "zone"),
            "zone": get_integer_member(payload, "zone"),
        }
    )
    return apply_checks(parsed_df, load_packaged_rules("meter_payload")).select(
        "trip_id", "zone", *failed_rule_names()
    )


def issues_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every firmware issue with its team and category, using the plant team's custom result column names."""
    run = Run(
        "firmware",
        ResultColumns("dq_errors", "dq_warnings"),
        {"team": "plant", "check_category": "general"},
    )
    checked_df = apply_checks(
        read_table(spark, data_dir, "sensor_readings"), FIRMWARE_RULES, run=run
    )
    return explode_issues(checked_df, run.columns).select(
        "measurement_id",
        "result_column",
        col("issue.name").alias("rule_name"),
        "issue.user_metadata.team",
        "issue.user_metadata.check_category",
        "issue.message",
    )


def event_issues_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed events by rule and data quality category. The rules use string, datetime and JSON functions."""
    rules = load_packaged_rules("events")
    failure_counts_df = count_failures_per_rule(
        apply_checks(read_table(spark, data_dir, "events"), rules), rules
    )
    return failure_counts_df.select(
        "user_metadata.check_category", "rule_name", "criticality", "failed_rows"
    )


def union_feeds_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the shop and migrated orders by column name, and check both with one rule set."""
    shop_df, migrated_df = read_tables(
        spark, data_dir, ["user_orders", "migrated_orders"]
    ).values()
    column_mapping = {"order_id_ref": "order_id", "user_id_ref": "user_id"}
    orders_df = union_feeds(
        {"shop": shop_df, "migrated": migrated_df}, "origin", column_mapping
    )
    return apply_checks(orders_df, load_packaged_rules("order_feeds")).select(
        "origin",
        "record_id",
        "order_id",
        "user_id",
        "total_amount",
        "order_status",
        *failed_rule_names(),
    )
