"""Validate line items, the largest table in the sales schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from assayer import WARN, apply_checks, check_and_save, checks, explode_issues, rule
from assayer.jobs.common import (
    load_packaged_rules,
    read_table,
    build_split_config,
    stored_rows,
    build_batch_input,
)
from assayer.jobs.custom_checks import not_before_parent
from assayer.plans.results import failed_rule_names
from assayer.sources.workspace import Workspace

PRICING_RULES = [
    rule(checks.is_in_range, "l_discount", 0, 0.08, name="discount_range"),
    rule(
        checks.is_not_greater_than,
        "l_quantity",
        45,
        name="quantity_high",
        criticality=WARN,
    ),
]


def lineitem_rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the line items that fail each pricing rule, in a single scan of two columns."""
    issues_df = explode_issues(
        apply_checks(read_table(spark, data_dir, "lineitem"), PRICING_RULES)
    )
    return issues_df.groupBy(col("issue.name").alias("rule_name"), "criticality").agg(
        count("*").alias("failed_rows")
    )


def lineitem_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate line items against ten row-level rules, in a single scan without a shuffle."""
    checked_df = apply_checks(
        read_table(spark, data_dir, "lineitem"), load_packaged_rules("lineitem_values")
    )
    return checked_df.select("l_orderkey", "l_linenumber", *failed_rule_names())


def lineitem_full_audit(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Apply row, key, cross-table and aggregate rules as one rule set, and return every line item with its issues.

    The split is strict, so each line item appears exactly once across silver and quarantine.
    """
    workspace = workspace or Workspace(spark)
    config = build_split_config(
        workspace,
        "lineitem",
        build_batch_input(data_dir, "lineitem"),
        metrics_config=workspace.output("metrics", "append"),
        reference_tables={
            table: build_batch_input(data_dir, table)
            for table in ("orders", "part", "supplier")
        },
        strict_split=True,
    )
    custom_checks = {"not_before_parent": not_before_parent}
    saved = check_and_save(
        spark, config, load_packaged_rules("lineitem"), custom_checks=custom_checks
    )
    return stored_rows(saved).select(
        "l_orderkey", "l_linenumber", "l_partkey", "errors", "warnings"
    )
