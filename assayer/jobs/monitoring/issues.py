"""Drill down from saved results to row-level issues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer import WARN, RunConfig, check_and_save, checks, rule
from assayer.jobs.common import load_packaged_rules, build_batch_input
from assayer.monitoring.reports import load_run_issues, summarize_issues_per_rule
from assayer.runtime import fixed_inputs
from assayer.sources.workspace import Workspace

ORDER_RUNS = {
    "keys": [
        rule(checks.is_not_null, "order_id"),
        rule(checks.is_not_null, "user_id", criticality=WARN),
    ],
    "amounts": [
        rule(checks.is_not_null, "total_amount"),
        rule(
            checks.is_not_less_than,
            "total_amount",
            0,
            name="amount_negative",
            criticality=WARN,
        ),
    ],
}
BATTERY_RULE = rule(
    checks.is_in_range, "battery_level", 0, 100, name="battery_range", criticality=WARN
)


@fixed_inputs()
def run_drilldown(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Execute `ORDER_RUNS` with shared output and metrics tables, then use the metrics to look up each run's issues."""
    workspace = workspace or Workspace(spark)
    output_config = workspace.output("orders_checked", "append")
    metrics_config = workspace.output("metrics", "append")
    run_ids = []
    for run_name, rules in ORDER_RUNS.items():
        config = RunConfig(
            run_name,
            build_batch_input(data_dir, "user_orders"),
            output_config,
            metrics_config=metrics_config,
        )
        run_ids.append(check_and_save(spark, config, rules).run.id)

    issues_df = load_run_issues(
        workspace.read("metrics").filter(col("run_id").isin(run_ids))
    )
    rule_name = col("issue.name").alias("rule_name")
    return issues_df.select(
        "run_name", "record_id", rule_name, "criticality", "run_failed_rows"
    )


def quarantine_report(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Quarantine invalid readings and report daily issues per rule, including the machine with the most issues."""
    quarantine_config = (workspace or Workspace(spark)).output("quarantine")
    config = RunConfig(
        "sensor_readings",
        build_batch_input(data_dir, "sensor_readings"),
        quarantine_config=quarantine_config,
    )
    saved_results = check_and_save(
        spark, config, [*load_packaged_rules("sensor_basics"), BATTERY_RULE]
    )
    report_df = summarize_issues_per_rule(
        saved_results.quarantine,
        period="ingest_date",
        subject="sensor_id",
        culprit="machine_id",
    )
    return report_df.withColumnsRenamed(
        {
            "subjects": "sensors",
            "top_culprit": "top_machine",
            "top_culprit_issues": "top_machine_issues",
        }
    )
