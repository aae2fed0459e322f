"""Uniqueness and referential integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assayer import WARN, apply_checks, checks, rule
from assayer.jobs.common import load_packaged_rules, read_table, read_tables
from assayer.operators.integrity import ForeignKey, audit_foreign_keys
from assayer.plans.results import failed_rule_names, has_errors
from assayer.runtime import fixed_inputs

SALES_FOREIGN_KEYS = [
    ForeignKey("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ForeignKey("lineitem", "l_partkey", "part", "p_partkey"),
    ForeignKey("lineitem", "l_suppkey", "supplier", "s_suppkey"),
    ForeignKey("orders", "o_custkey", "customer", "c_custkey"),
    ForeignKey("customer", "c_nationkey", "nation", "n_nationkey"),
    ForeignKey("supplier", "s_nationkey", "nation", "n_nationkey"),
    ForeignKey("nation", "n_regionkey", "region", "r_regionkey"),
]


@fixed_inputs()
def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders whose ``user_id`` has no match in ``user_accounts``."""
    checked_df = apply_checks(
        read_table(spark, data_dir, "user_orders"),
        [
            rule(
                checks.foreign_key,
                ["user_id"],
                ["user_id"],
                ref_df_name="user_accounts",
                name="unknown_user",
            )
        ],
        ref_dfs=read_tables(spark, data_dir, ["user_accounts"]),
    )
    return checked_df.select("record_id", "user_id", has_errors().alias("failed"))


@fixed_inputs()
def composite_foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings from sensors missing from ``sensor_specs``, and warn on sensor/machine mismatches."""
    checked_df = apply_checks(
        read_table(spark, data_dir, "sensor_readings"),
        load_packaged_rules("sensor_register"),
        ref_dfs=read_tables(spark, data_dir, ["sensor_specs"]),
    )
    return checked_df.select(
        "measurement_id", "sensor_id", "machine_id", *failed_rule_names()
    )


@fixed_inputs()
def composite_uniqueness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag all readings with a duplicate (sensor, timestamp) key or a duplicate measurement ID.

    ``key_rows`` is the row count per (sensor, timestamp) key.
    """
    rules = [
        rule(
            checks.is_unique,
            ["sensor_id", "reading_timestamp"],
            report_as="key_rows",
            name="sensor_time_not_unique",
        ),
        rule(
            checks.is_unique,
            ["measurement_id"],
            name="measurement_id_not_unique",
            criticality=WARN,
        ),
    ]
    checked_df = apply_checks(read_table(spark, data_dir, "sensor_readings"), rules)
    return checked_df.select("measurement_id", *failed_rule_names(), "key_rows")


def referential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, orphaned rows and unreferenced parent rows for each foreign key in the sales schema."""
    table_names = {
        table
        for fk in SALES_FOREIGN_KEYS
        for table in (fk.child_table, fk.parent_table)
    }
    return audit_foreign_keys(
        read_tables(spark, data_dir, table_names), SALES_FOREIGN_KEYS
    )
