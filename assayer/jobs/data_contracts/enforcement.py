"""Validate tables and feeds against the data contracts in ``resources/data_contracts``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from assayer import (
    ERROR,
    Run,
    apply_checks,
    check_and_save,
    explode_issues,
    load_checks,
    save_checks,
    save_results,
)
from assayer.functions.columns import array_join_or_null
from assayer.governance.data_contracts import check_schema_conformance
from assayer.governance.platform import PROD
from assayer.governance.promotion import merge_rule_set
from assayer.jobs.common import (
    load_packaged_contract,
    read_table,
    build_split_config,
    stored_rows,
    build_batch_input,
)
from assayer.jobs.governance.stored_rules import get_or_create_rule_table
from assayer.jobs.ingest.csv_feeds import read_feed_lines
from assayer.monitoring.reports import count_failures_per_rule
from assayer.operators.feeds import union_all
from assayer.runtime import create_local_df
from assayer.sources.csv_lines import get_valid_records, parse_lines, get_rejected_lines
from assayer.sources.files import write_document
from assayer.sources.workspace import Workspace
from assayer.workflows.expectations import (
    convert_rules,
    enforce_expectations,
    expectations_to_df,
    load_expectations,
    violated,
)

INTAKE_TIME = datetime(2025, 4, 30)


def flower_contract_enforcement(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Parse and split the flower feed using its contract's schema and rules, and return one row per record.

    Also writes the generated rules, skipped expectations and malformed lines to the workspace.
    """
    workspace = workspace or Workspace(spark)
    contract = load_packaged_contract("flowers")
    generated = contract.rules()
    rule_file = workspace.path("flower_rules.yml")
    save_checks(spark, generated.rules, rule_file)
    write_document(spark, workspace.path("skipped_expectations.yml"), generated.skipped)

    schema_ddl = ", ".join(
        f"{name} {data_type.simpleString()}"
        for name, data_type in contract.declared_types().items()
    )
    parsed_df = parse_lines(
        read_feed_lines(spark, data_dir, "flowers"), schema_ddl, allow_nan=False
    )
    bronze_df, _ = workspace.store_all(
        bronze=get_valid_records(parsed_df), unreadable=get_rejected_lines(parsed_df)
    )

    run = Run("flowers")
    checked_df = apply_checks(bronze_df, load_checks(spark, rule_file), run=run)
    saved = save_results(checked_df, build_split_config(workspace, run.name, None), run)
    is_valid = (col("target") == "silver").alias("is_good")
    return stored_rows(saved, sort=True).select(
        "line_id", "species", "errors", is_valid
    )


def users_contract_enforcement(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Split accounts using their contract, and return failure counts per constraint and the total quarantined count."""
    rules = load_packaged_contract("user_accounts").rules().rules
    config = build_split_config(
        workspace or Workspace(spark),
        "user_accounts",
        build_batch_input(data_dir, "user_accounts"),
    )
    quarantine_df = check_and_save(spark, config, rules).quarantine
    return count_failures_per_rule(quarantine_df, rules).select(
        "user_metadata.field",
        col("user_metadata.constraint").alias("constraint_kind"),
        "failed_rows",
        quarantine_df.agg(count("*")).scalar().alias("bad_records"),
    )


def orders_contract_explicit_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed order count and tags for each contract rule. Free-text expectations have a null count."""
    generated = load_packaged_contract("order_policy").rules()
    checked_df = apply_checks(
        read_table(spark, data_dir, "user_orders"), generated.rules
    )
    skipped_df = create_local_df(
        spark,
        generated.skipped,
        "name string, criticality string, user_metadata map<string,string>",
    )
    tag_cols = [
        f"user_metadata.{tag}"
        for tag in ("contract_id", "contract_version", "rule_type", "field")
    ]
    report_df = union_all(
        [
            count_failures_per_rule(checked_df, generated.rules),
            skipped_df.withColumnRenamed("name", "rule_name"),
        ]
    )
    return report_df.select("rule_name", *tag_cols, "criticality", "failed_rows")


def contract_prose_enforcement(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    process_text: bool = True,
    default_criticality: str = ERROR,
) -> DataFrame:
    """Split orders using both the constraints and the free-text expectations in their contract.

    Returns one row per issue with its tags. Contract entries that produce no rule are listed in the workspace.
    """
    workspace = workspace or Workspace(spark)
    generated = load_packaged_contract("order_policy_in_prose").rules(
        default_criticality, process_text=process_text
    )
    write_document(spark, workspace.path("skipped_expectations.yml"), generated.skipped)
    config = build_split_config(
        workspace, "user_orders", build_batch_input(data_dir, "user_orders")
    )
    tags = col("issue.user_metadata")
    return explode_issues(
        check_and_save(spark, config, generated.rules).quarantine
    ).select(
        "record_id",
        col("issue.name").alias("rule_name"),
        *(
            tags[tag].alias(tag)
            for tag in ("rule_type", "field", "contract_id", "contract_version")
        ),
        tags["schema"].alias("schema_name"),
        "criticality",
    )


def contract_expectations(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    as_of: datetime = INTAKE_TIME,
) -> DataFrame:
    """Store the accounts contract's row-level rules as SQL expectations, and load accounts enforcing only those.

    Returns each record's violations and whether it was written to the target.
    Rules that could not be converted are listed in the workspace.
    """
    workspace = workspace or Workspace(spark)
    converted_rules, unconverted_rules = convert_rules(
        load_packaged_contract("account_intake").rules().rules, as_of=as_of
    )
    write_document(spark, workspace.path("unconverted_rules.yml"), unconverted_rules)
    expectations = load_expectations(
        workspace.store("expectations", expectations_to_df(spark, converted_rules))
    )

    accounts_df = read_table(spark, data_dir, "user_accounts")
    enforce_expectations(accounts_df, expectations, workspace.output("accounts"))
    written_df = workspace.read("accounts").select(
        "record_id", lit(True).alias("written")
    )
    report_df = accounts_df.select(
        "record_id", array_join_or_null(violated(expectations)).alias("violated")
    )
    return report_df.join(written_df, "record_id", "left").fillna({"written": False})


def contract_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the orders schema with the schema declared in the export contract."""
    expected_types = load_packaged_contract("order_export").declared_types()
    return check_schema_conformance(
        read_table(spark, data_dir, "user_orders"), expected_types
    )


def contract_rule_merge(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Merge the revised accounts contract's rules into a copy of the prod rule table and return the full table."""
    rule_table = get_or_create_rule_table(
        workspace or Workspace(spark), read_table(spark, data_dir, "rule_history"), PROD
    )
    merged_df = merge_rule_set(
        rule_table,
        "user_accounts",
        load_packaged_contract("user_accounts_revised").rules().rules,
    )
    return merged_df.select(
        "rule_set", "rule_name", "check_function", "criticality", "action"
    )
