"""Run, promote and test the stored rules for the platform's governed tables."""

from __future__ import annotations

import os
from functools import partial

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from assayer import Rule, Run, RunConfig, apply_checks, explode_issues
from assayer.governance.enforcement import (
    audit_at_rest,
    enforce_in_transit,
    load_rules,
    get_runnable_rules,
)
from assayer.governance.history import get_active_rules
from assayer.governance.platform import DEV, ENV_SETTING, PROD, TEST
from assayer.governance.promotion import (
    promote_if_no_new_rejections,
    promote_safe_changes,
)
from assayer.governance.regression import RuleTest
from assayer.jobs.common import (
    build_test_platform,
    read_table,
    read_tables,
    read_resource_text,
    build_split_config,
    build_batch_input,
    summarize_row_routing,
)
from assayer.monitoring.scores import DEFAULT_WEIGHTS, Weights, audit_scores
from assayer.plans.usability import run_with_usable_rules
from assayer.runtime import fixed_inputs
from assayer.sources.rule_store import RuleTable
from assayer.sources.scratch import single_use
from assayer.sources.workspace import Workspace

GOVERNED_TABLES = (
    "sensor_readings",
    "dining_bills",
    "taxi_trips",
    "user_accounts",
    "user_orders",
)


def stored_rules_in_transit(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Split orders into valid and quarantined rows using the prod rules before writing them.

    Returns each record's issues and target tables.
    """
    workspace = workspace or Workspace(spark)
    metrics_config = workspace.output("metrics", "append")
    config = build_split_config(
        workspace,
        "user_orders",
        build_batch_input(data_dir, "user_orders"),
        metrics_config=metrics_config,
    )
    saved_results, skipped_rules_df = enforce_in_transit(
        spark, read_table(spark, data_dir, "rule_history"), PROD, config
    )
    workspace.store("skipped_rules", skipped_rules_df)
    return summarize_row_routing(
        saved_results, "record_id", "in_valid", "in_quarantine", sort=True
    )


def stored_rules_at_rest(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Audit `GOVERNED_TABLES` against their prod rules and save per-rule results and per-table metrics."""
    workspace = workspace or Workspace(spark)
    metrics_config = workspace.output("metrics", "append")
    configs = [
        RunConfig(
            table, build_batch_input(data_dir, table), metrics_config=metrics_config
        )
        for table in GOVERNED_TABLES
    ]
    results_df = audit_at_rest(
        spark, read_table(spark, data_dir, "rule_history"), PROD, configs
    )
    return workspace.store("validation_results", results_df).drop("skip_reason")


def audit_quality_scores(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Audit `GOVERNED_TABLES` and save a quality score per table, weighting failures by rule severity."""
    workspace = workspace or Workspace(spark)
    return workspace.store(
        "audit_scores",
        audit_scores(stored_rules_at_rest(spark, data_dir, workspace), weights),
    )


def shared_quarantine_report(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write invalid rows from all `GOVERNED_TABLES` to the shared quarantine table and count issues per rule."""
    platform = build_test_platform(workspace or Workspace(spark))
    run = Run("governed_tables")
    platform.bootstrap(spark)
    rule_sets = load_rules(
        read_table(spark, data_dir, "rule_history"), PROD, GOVERNED_TABLES
    )

    def quarantine_invalid_rows(
        table: str, df: DataFrame, rules: list[Rule]
    ) -> DataFrame:
        with single_use(spark):
            return platform.quarantine({table: apply_checks(df, rules, run=run)}, run)

    for table, df in read_tables(spark, data_dir, GOVERNED_TABLES).items():
        quarantine_df, _ = run_with_usable_rules(
            df,
            get_runnable_rules(rule_sets[table]),
            partial(quarantine_invalid_rows, table, df),
        )
    issues_df = explode_issues(quarantine_df)
    issues_by_rule = issues_df.groupBy(
        "input_location", col("issue.name").alias("rule_name"), "criticality"
    )
    return issues_by_rule.agg(count("*").alias("issues"))


def rule_promotion_merge(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Promote safe dev changes to the workspace's test rule table, returning one row per rule in either environment."""
    history_df = read_table(spark, data_dir, "rule_history")
    plan_df = promote_safe_changes(
        history_df,
        DEV,
        get_or_create_rule_table(workspace or Workspace(spark), history_df, TEST),
    )
    return plan_df.withColumnsRenamed(
        {"source_version": "dev_version", "target_version": "test_version"}
    )


@fixed_inputs()
def rule_promotion_gate(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Promote each table's test rules to the workspace's prod rule table, unless they would reject additional rows."""
    history_df = read_table(spark, data_dir, "rule_history")
    prod_rule_table = get_or_create_rule_table(
        workspace or Workspace(spark), history_df, PROD
    )
    impact_df = promote_if_no_new_rejections(
        history_df,
        TEST,
        PROD,
        read_tables(spark, data_dir, GOVERNED_TABLES),
        prod_rule_table,
    )
    return impact_df.withColumnsRenamed(
        {"target_rejected": "prod_rejected", "source_rejected": "test_rejected"}
    )


def rule_regression_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject faults into clean bills and test whether current and candidate rules detect them. Not allowed in prod."""
    rule_test = RuleTest(
        **yaml.safe_load(read_resource_text("configs/bill_rule_test.yml"))
    )
    return rule_test.run(
        read_table(spark, data_dir, "dining_bills"), os.environ.get(ENV_SETTING, TEST)
    )


def get_or_create_rule_table(
    workspace: Workspace, history_df: DataFrame, env: str
) -> RuleTable:
    """Return the workspace's rule table for ``env``, creating it from the rule history if it doesn't exist."""
    rule_table = RuleTable(workspace.spark, workspace.table(f"{env}_rules"))
    rule_table.save(get_active_rules(history_df, env), mode="ignore")
    return rule_table
