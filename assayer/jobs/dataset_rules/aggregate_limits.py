"""Aggregate limit checks. Reports are aggregated from the checked rows, so they reflect what was actually flagged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from assayer import WARN, Rule, apply_checks, checks, rule
from assayer.functions.columns import finite_or_null
from assayer.jobs.common import load_packaged_rules, read_table
from assayer.monitoring.reports import count_failures_per_rule
from assayer.plans.declared import to_rules
from assayer.plans.evaluation import evaluate_table_rules
from assayer.plans.results import all_failed_rules, has_errors, has_issues
from assayer.runtime import fixed_inputs

# Upper limit for each distribution statistic of a sensor type's readings.
SHAPE_LIMITS = {
    "variance": 400,
    "median": 80,
    "mode": 80,
    "skewness": 2,
    "kurtosis": 10,
}


@fixed_inputs()
def table_aggregate_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bill counts, sums, means and min/max values against their limits, and return one row per rule."""
    bills_df = read_table(spark, data_dir, "dining_bills")
    rule_definitions = load_packaged_rules("bill_totals")
    failure_counts_df = count_failures_per_rule(
        apply_checks(bills_df, rule_definitions), rule_definitions
    )
    return evaluate_table_rules(bills_df, to_rules(rule_definitions)).join(
        failure_counts_df.select("rule_name", col("failed_rows").alias("flagged_rows")),
        "rule_name",
    )


@fixed_inputs()
def machine_stddev_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a machine's temperature readings if their standard deviation exceeds 3."""
    temperature_filter = "sensor_type = 'temperature'"
    stddev_rule = _build_upper_limit_rule(
        3,
        "stddev",
        "reading_value",
        per="machine_id",
        report_as="machine_stddev",
        filter=temperature_filter,
    )
    checked_df = apply_checks(
        read_table(spark, data_dir, "sensor_readings"), [stddev_rule]
    )
    return checked_df.select(
        "measurement_id", "machine_id", "machine_stddev", has_errors().alias("failed")
    )


@fixed_inputs()
def country_code_dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag all accounts whose country maps to more than one country code."""
    single_code_rule = _build_upper_limit_rule(
        1, "count_distinct", "country_code", per="country", report_as="code_count"
    )
    checked_df = apply_checks(
        read_table(spark, data_dir, "user_accounts"), [single_code_rule]
    )
    return checked_df.select(
        "record_id", "country", "code_count", has_errors().alias("failed")
    )


@fixed_inputs()
def group_statistics_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate distribution statistics against `SHAPE_LIMITS`, and return one row per sensor type and statistic."""
    rules = [
        _build_upper_limit_rule(
            limit,
            statistic,
            "reading_value",
            per="sensor_type",
            report_as=statistic,
            name=statistic,
        )
        for statistic, limit in SHAPE_LIMITS.items()
    ]
    checked_df = apply_checks(read_table(spark, data_dir, "sensor_readings"), rules)

    def build_result_struct(statistic: str) -> Column:
        flagged_count = count_if(array_contains("failed_rules", statistic))
        return struct(
            lit(statistic).alias("statistic"),
            F.max(statistic).alias("actual"),
            (flagged_count > 0).alias("failed"),
            flagged_count.alias("flagged_rows"),
        )

    grouped_by_type = checked_df.withColumn("failed_rules", all_failed_rules()).groupBy(
        "sensor_type"
    )
    return grouped_by_type.agg(
        array(*map(build_result_struct, SHAPE_LIMITS)).alias("rules")
    ).select("sensor_type", inline("rules"))


@fixed_inputs()
def latency_percentile_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the upload SLA: exact daily p95 latency must not exceed 950 ms."""
    rule_kwargs = {"aggr_params": {"percentile": 0.95}, "decimals": 6}
    p95_rule = _build_upper_limit_rule(
        950,
        "percentile",
        "latency_ms",
        per="ingest_date",
        report_as="p95",
        **rule_kwargs,
    )
    return _summarize_by_group(
        read_table(spark, data_dir, "sensor_readings"),
        p95_rule,
        _count_finite_latencies(),
        "failed",
    )


@fixed_inputs()
def latency_approx_percentile_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check tail latency: each machine's approximate p99 must not exceed 1500 ms."""
    params = {"percentile": 0.99, "accuracy": 10_000}
    p99_rule = _build_upper_limit_rule(
        1500,
        "approx_percentile",
        "latency_ms",
        per="machine_id",
        report_as="p99",
        aggr_params=params,
    )
    return _summarize_by_group(
        read_table(spark, data_dir, "sensor_readings"),
        p99_rule,
        _count_finite_latencies(),
        "failed",
    )


@fixed_inputs()
def daily_users_approx_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn when the approximate distinct count of users who ordered on a given day is below 60,000."""
    min_users_rule = rule(
        checks.is_aggr_not_less_than,
        "user_id",
        60_000,
        aggr_type="approx_count_distinct",
        group_by=["order_on"],
        report_as="user_estimate",
        criticality=WARN,
    )
    return _summarize_by_group(
        read_table(spark, data_dir, "user_orders"),
        min_users_rule,
        count("*").alias("order_rows"),
        "warned",
    )


@fixed_inputs()
def any_aggregate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn if an arbitrary reading from a sensor exceeds 100, using an aggregate outside the curated set."""
    spot_check_rule = _build_upper_limit_rule(
        100,
        "any_value",
        "reading_value",
        per="sensor_id",
        report_as="picked_value",
        criticality=WARN,
    )
    readings_df = read_table(spark, data_dir, "sensor_readings")
    return _summarize_by_group(
        readings_df, spot_check_rule, count("*").alias("reading_rows"), "warned"
    )


def _build_upper_limit_rule(
    limit: float, aggr_type: str, column: str, *, per: str, **kwargs: object
) -> Rule:
    return rule(
        checks.is_aggr_not_greater_than,
        column,
        limit,
        aggr_type,
        group_by=[per],
        **kwargs,
    )


def _count_finite_latencies() -> Column:
    return count(finite_or_null(col("latency_ms"))).alias("value_count")


def _summarize_by_group(
    df: DataFrame, limit: Rule, size: Column, status_col: str
) -> DataFrame:
    """Apply the ``limit`` rule and return each group's ``size``, aggregate value, status and flagged row count."""
    metric_col = limit.arguments["report_as"]
    return (
        apply_checks(df, [limit])
        .groupBy(*limit.arguments["group_by"])
        .agg(
            size,
            F.max(metric_col).alias(metric_col),
            bool_or(has_issues()).alias(status_col),
            count_if(has_issues()).alias("flagged_rows"),
        )
    )
