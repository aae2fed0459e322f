"""Infer rules from data or natural-language requirements, save them for review, and evaluate them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    from_json,
    get_json_object,
    lit,
    when,
)

from assayer import (
    ProfilerConfig,
    apply_checks,
    check_and_save,
    check_tables,
    load_checks,
    save_checks,
)
from assayer.jobs.batch.shop import register_shop_tables, build_user_table_configs
from assayer.jobs.batch.trips import run_trips_command
from assayer.jobs.common import (
    load_packaged_contract,
    read_table,
    read_tables,
    build_split_config,
    build_batch_input,
    summarize_row_routing,
)
from assayer.monitoring.reports import count_failures_per_rule
from assayer.operators.feeds import union_all, union_feeds
from assayer.profiling.candidates import backtest, infer_rules
from assayer.profiling.keys import find_keys
from assayer.profiling.summary import NUMERIC_KINDS, exact_profile
from assayer.profiling.text_rules import rules_from_text
from assayer.runtime import fixed_inputs, create_local_df, map_concurrently
from assayer.sources.rule_store import RuleTable, rules_to_df
from assayer.sources.workspace import Workspace
from assayer.workflows.profiler import profile_tables
from assayer.workflows.saving import SavedResults

KEYLESS_TABLES = ("schema_snapshots", "landed_csv", "sensor_specs", "user_orders")
BILL_REQUIREMENTS = """
Total bill must be positive and tip must be below total bill.
Party size must be between 1 and 6.
Bill day must be one of 'Thur', 'Fri', 'Sat' or 'Sun'.
Bill id must be unique.
Total bill should be within its usual range.
"""


def profile_candidates(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Infer candidate rules from the ``orders`` profile, save them to the rule table, and return the saved rules."""
    rule_table = RuleTable(spark, (workspace or Workspace(spark)).table("rules"))
    orders_df = read_table(spark, data_dir, "orders")
    profiler_config = ProfilerConfig(range_types=(*NUMERIC_KINDS, "timestamp"))
    save_checks(
        spark, infer_rules(orders_df, profiler_config), rule_table.name, "orders"
    )

    function = col("check_function")
    rule_kind = when(function == "is_not_null", "not_null").when(
        function == "is_not_null_and_not_empty", "not_empty"
    )
    is_timestamp = _get_metadata_tag("column_name").isin(
        [name for name, dtype in orders_df.dtypes if dtype.startswith("timestamp")]
    )
    return rule_table.frame("orders").select(
        _get_metadata_tag("column_name"),
        rule_kind.otherwise(_get_metadata_tag("rule_kind")).alias("rule_kind"),
        *(
            when(~is_timestamp, _limit(bound).cast("double")).alias(f"{bound}_limit")
            for bound in ("min", "max")
        ),
        *(
            when(is_timestamp, _limit(bound).cast("timestamp_ntz")).alias(
                f"{bound}_time"
            )
            for bound in ("min", "max")
        ),
        array_join(
            from_json("arguments", "allowed array<string>")["allowed"], "|"
        ).alias("allowed"),
        "criticality",
        "status",
    )


def maintenance_inferred_rules(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Infer rules for the maintenance records, save them to a file and the rule table, and quarantine invalid rows."""
    workspace = workspace or Workspace(spark)
    profiler_config = ProfilerConfig(
        exclude_columns=["parts_list", "checklist", "inspection"]
    )
    inferred_rules = infer_rules(
        read_table(spark, data_dir, "maintenance_records"), profiler_config
    )

    input_config = build_batch_input(data_dir, "maintenance_records")
    config = build_split_config(
        workspace, "maintenance", input_config, checks_location=workspace.table("rules")
    )
    save_checks(spark, inferred_rules, workspace.path("maintenance_rules.yml"))
    save_checks(spark, inferred_rules, config.checks_location, config.name)

    routing_df = summarize_row_routing(
        check_and_save(spark, config),
        "maintenance_id",
        "is_valid",
        "quarantined",
        sort=True,
    )
    return routing_df.select(
        "maintenance_id",
        "errors",
        "quarantined",
        lit(len(inferred_rules)).alias("rules_applied"),
    )


def trips_end_to_end_workflow(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Run ``e2e`` on all trips, with ranges capped at three standard deviations, and count failed rows per rule."""
    config = run_trips_command(
        workspace or Workspace(spark), data_dir, "e2e", "learned_rules"
    )
    quarantine_df = SavedResults(spark, config).quarantine
    return count_failures_per_rule(
        quarantine_df, load_checks(spark, config.checks_location)
    ).select(
        _get_metadata_tag("column_name"),
        _get_metadata_tag("rule_kind"),
        *(
            _limit(bound).cast("double").alias(f"{bound}_limit")
            for bound in ("min", "max")
        ),
        "failed_rows",
        quarantine_df.agg(count("*")).scalar().alias("quarantined_rows"),
    )


def profile_and_check_by_pattern(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Infer and apply rules for each catalog table matching ``user_*``, returning one row per rule."""
    workspace = workspace or Workspace(spark)
    profiler_config = ProfilerConfig(range_types=NUMERIC_KINDS)
    config_template = replace(
        register_shop_tables(workspace, data_dir, quarantine=False),
        profiler_config=profiler_config,
    )
    configs = build_user_table_configs(workspace, config_template)

    profiles = profile_tables(spark, configs)
    failures_by_table = {
        saved_results.config.name.rpartition(".")[2]: count_failures_per_rule(
            saved_results.output, profile.rules
        )
        for profile, saved_results in zip(profiles, check_tables(spark, configs))
    }
    report_df = union_feeds(failures_by_table, "table_name")
    return report_df.select(
        "table_name",
        _get_metadata_tag("column_name"),
        _get_metadata_tag("rule_kind"),
        "failed_rows",
    )


def candidate_rules_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rules from readings ingested before April 2025 and backtest them on later readings."""
    profiler_config = ProfilerConfig(
        exclude_columns=["measurement_id", "ingest_date"], range_types=NUMERIC_KINDS
    )
    return backtest(
        read_table(spark, data_dir, "sensor_readings"),
        expr("ingest_date < DATE '2025-04-01'"),
        profiler_config,
    )


def primary_key_discovery(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """List the minimal candidate keys of `KEYLESS_TABLES` and propose a uniqueness rule for each primary key."""
    tables = read_tables(spark, data_dir, KEYLESS_TABLES)
    key_searches = dict(
        zip(tables, map_concurrently(spark, find_keys, tables.values()))
    )
    candidate_rules_df = union_all(
        rules_to_df(spark, key_search.uniqueness_rules(), table)
        for table, key_search in key_searches.items()
    )
    RuleTable(spark, (workspace or Workspace(spark)).table("key_rules")).save(
        candidate_rules_df, mode="overwrite"
    )

    records = [
        {
            "table_name": table,
            "key_columns": ",".join(key),
            "key_width": len(key),
            "is_primary": bool(key) and key == key_search.primary_key,
            "reason": key_search.reason,
        }
        for table, key_search in key_searches.items()
        for key in key_search.keys or [()]
    ]
    return create_local_df(
        spark,
        records,
        "table_name string, key_columns string, key_width int, is_primary boolean, reason string",
    )


@fixed_inputs()
def text_rule_generation(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Generate and evaluate candidate rules from `BILL_REQUIREMENTS` and the free text in the bills data contract.

    Returns one row per requirement with its rule and failed row count, or with the status ``not_understood``
    if it could not be parsed.
    """
    bills_df = read_table(spark, data_dir, "dining_bills")
    requirements = [BILL_REQUIREMENTS, *load_packaged_contract("bills").rules().prose]
    generated = rules_from_text(
        requirements,
        bills_df,
        exact_profile(bills_df.select("total_bill", "tip")).collect(),
    )
    save_checks(
        spark,
        generated.rules,
        (workspace or Workspace(spark)).path("proposed_rules.yml"),
    )

    failure_counts_df = count_failures_per_rule(
        apply_checks(bills_df, generated.rules), generated.rules
    ).select(
        _get_metadata_tag("requirement"),
        "status",
        "rule_name",
        "check_function",
        "arguments",
        "row_filter",
        "failed_rows",
    )
    unparsed_requirements = [
        {"requirement": sentence, "status": "not_understood"}
        for sentence in generated.not_understood
    ]
    return union_all(
        [
            failure_counts_df,
            create_local_df(
                spark, unparsed_requirements, "requirement string, status string"
            ),
        ]
    )


def _get_metadata_tag(name: str) -> Column:
    return col(f"user_metadata.{name}")


def _limit(bound: str) -> Column:
    return get_json_object("arguments", f"$.{bound}_limit")
