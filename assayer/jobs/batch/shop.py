"""Validate shop accounts and orders in single-table and multi-table runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, regexp_replace

from assayer import (
    WARN,
    OutputConfig,
    RunConfig,
    check_and_save,
    check_tables,
    checks,
    configs_for_patterns,
    for_each_column,
    rule,
    save_checks,
)
from assayer.jobs.common import (
    load_packaged_rules,
    register_table,
    build_split_config,
    build_batch_input,
    summarize_row_routing,
)
from assayer.operators.feeds import union_feeds
from assayer.plans.results import failed_rule_names
from assayer.sources.catalog import find_tables
from assayer.sources.workspace import Workspace

SHOP_TABLES = ("user_accounts", "user_orders", "migrated_orders")
CHECKED_SUFFIX = "_checked"
QUARANTINE_SUFFIX = "_quarantine"

ACCOUNT_RULES = [
    *for_each_column(
        ["user_id", "age", "country"],
        checks.is_not_null_and_not_empty,
        name="{column}_missing",
    ),
    rule(checks.is_unique, ["user_id"], name="user_id_not_unique"),
    rule(
        checks.is_in_range,
        "age",
        min_limit=18,
        max_limit=120,
        name="age_not_in_range",
        criticality=WARN,
        filter="country IN ('Germany', 'France')",
    ),
    rule(
        checks.is_in_list,
        "country",
        ["Germany", "France"],
        name="country_not_in_list",
        criticality=WARN,
    ),
]


def users_annotate_and_split(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Split accounts using `ACCOUNT_RULES` and return each record's issues and valid/invalid flags."""
    config = build_split_config(
        workspace or Workspace(spark),
        "user_accounts",
        build_batch_input(data_dir, "user_accounts"),
    )
    return summarize_row_routing(
        check_and_save(spark, config, ACCOUNT_RULES),
        "record_id",
        "in_valid",
        "in_invalid",
    )


def check_tables_by_config(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Validate accounts and orders against their stored rule sets in one call, and return all result rows.

    Only accounts have a quarantine table. All orders are written to the output, annotated with their issues.
    """
    workspace = workspace or Workspace(spark)
    rule_table = workspace.table("rules")
    configs = []
    for table, quarantine in [
        ("user_accounts", workspace.output("user_accounts_quarantine")),
        ("user_orders", None),
    ]:
        save_checks(spark, load_packaged_rules(table), rule_table, table)
        output = workspace.output(table + CHECKED_SUFFIX)
        configs.append(
            RunConfig(
                table,
                build_batch_input(data_dir, table),
                output,
                quarantine,
                checks_location=rule_table,
            )
        )

    account_results, order_results = check_tables(spark, configs, max_parallelism=2)
    result_dfs = {
        "user_accounts_checked": account_results.output,
        "user_accounts_quarantine": account_results.quarantine,
        "user_orders_checked": order_results.output,
    }
    return union_feeds(result_dfs, "target_table").select(
        "target_table", "record_id", *failed_rule_names()
    )


def check_tables_by_pattern(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Validate each ``user_*`` catalog table against the rule set of the same name.

    Runs twice to simulate consecutive nightly runs. The second run must skip the result tables written by the first.
    Returns the row count of each result table.
    """
    workspace = workspace or Workspace(spark)
    template = register_shop_tables(workspace, data_dir, quarantine=True)
    for table in ("user_accounts", "user_orders"):
        save_checks(
            spark,
            load_packaged_rules(table),
            template.checks_location,
            workspace.table(table),
        )
    for _ in range(2):
        check_tables(spark, build_user_table_configs(workspace, template))

    result_tables = find_tables(
        spark,
        [
            workspace.table(f"*{suffix}")
            for suffix in (CHECKED_SUFFIX, QUARANTINE_SUFFIX)
        ],
    )
    row_counts = {
        table.rpartition(".")[2]: spark.table(table).agg(count("*").alias("row_count"))
        for table in result_tables
    }
    source_table = regexp_replace(
        "table_name", f"({CHECKED_SUFFIX}|{QUARANTINE_SUFFIX})$", ""
    )
    return union_feeds(row_counts, "table_name").select(
        "table_name", source_table.alias("source_table"), "row_count"
    )


def register_shop_tables(
    workspace: Workspace, data_dir: str, *, quarantine: bool
) -> RunConfig:
    """Register the shop tables in the workspace schema and return a run config template for them."""
    for table in SHOP_TABLES:
        register_table(workspace, data_dir, table)
    overwrite_config = OutputConfig("", mode="overwrite")
    return RunConfig(
        output_config=overwrite_config,
        quarantine_config=overwrite_config if quarantine else None,
        checks_location=workspace.table("rules"),
    )


def build_user_table_configs(
    workspace: Workspace, template: RunConfig
) -> list[RunConfig]:
    """Build a run config for each ``user_*`` table currently in the workspace schema."""
    return configs_for_patterns(
        workspace.spark,
        [workspace.table("user_*")],
        template,
        output_suffix=CHECKED_SUFFIX,
        quarantine_suffix=QUARANTINE_SUFFIX,
    )
