"""Validate restaurant bills between the bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer import InputConfig, RunConfig, check_and_save
from assayer.jobs.common import (
    load_packaged_rules,
    register_table,
    build_split_config,
    stored_rows,
    build_batch_input,
)
from assayer.plans.results import failed_rule_names
from assayer.sources.workspace import Workspace
from assayer.workflows.layers import refresh_layers

BILL_METRICS = {
    "warning_only_row_count": "count_if(_errors IS NULL AND _warnings IS NOT NULL)",
    "error_bill_total": "coalesce(sum(IF(_errors IS NOT NULL AND abs(total_bill) < double('inf'), total_bill, 0)), 0)",
}


def bills_medallion(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Split weekend bills into silver and quarantine, and return the rows of both.

    Bills with only warnings are written to both tables.
    """
    weekend_input = build_batch_input(
        data_dir, "dining_bills", filter="bill_day IN ('Sun', 'Sat')"
    )
    config = build_split_config(
        workspace or Workspace(spark), "weekend_bills", weekend_input
    )
    saved = check_and_save(spark, config, load_packaged_rules("weekend_bills"))
    return stored_rows(saved).select(
        "target", "bill_id", "total_bill", "tip", "errors", "warnings"
    )


def bills_check_and_save(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Read bills from the catalog and save all rows, including invalid ones, annotated with their issues."""
    workspace = workspace or Workspace(spark)
    source = InputConfig(register_table(workspace, data_dir, "dining_bills"))
    config = RunConfig(
        "bills", source, workspace.output("bills_checked", as_table=True)
    )
    saved = check_and_save(spark, config, load_packaged_rules("bills_completeness"))
    return saved.output.select("bill_id", "bill_day", *failed_rule_names())


def bills_layered_tables(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Refresh the bill views and tables with a strict split, routing each bill to either silver or quarantine."""
    source = build_batch_input(data_dir, "dining_bills")
    config = build_split_config(
        workspace or Workspace(spark), "bills", source, strict_split=True
    )
    saved = refresh_layers(spark, config, load_packaged_rules("bills"))
    return stored_rows(saved).select(
        "target",
        "bill_id",
        "total_bill",
        "tip",
        "bill_day",
        "party_size",
        "errors",
        "warnings",
    )


def bills_summary_metrics(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Split bills, append built-in and custom metrics to the metrics table, and return this run's metrics."""
    workspace = workspace or Workspace(spark)
    config = build_split_config(
        workspace,
        "bills_check",
        build_batch_input(data_dir, "dining_bills"),
        metrics_config=workspace.output("metrics", "append"),
        custom_metrics=BILL_METRICS,
    )
    saved = check_and_save(spark, config, load_packaged_rules("bills_identity"))
    run_metrics_df = workspace.read("metrics").filter(col("run_id") == saved.run.id)
    return run_metrics_df.select("metric_name", "metric_value", "run_name", "run_id")
