"""Query the rule history and derive rule tables from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from assayer.governance.history import (
    DEFINITION_COLUMNS,
    RULE_KEY,
    get_active_rules,
    get_rule_states,
    get_validity_periods,
    with_validation_problem,
)
from assayer.governance.platform import PROD, TEST
from assayer.jobs.common import build_test_platform, read_table
from assayer.sources.rule_store import RuleTable, export_checks
from assayer.sources.workspace import Workspace

MID_APRIL = datetime(2025, 4, 15)
TRIAL_RULE_SET = "taxi_trips"


def bootstrap_rule_store(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Bootstrap a platform in the workspace, using test rules for `TRIAL_RULE_SET` and prod rules for the rest.

    The trial rule set is also exported to a file for review and must round-trip unchanged. Returns all
    stored rules after rerunning the bootstrap.
    """
    workspace = workspace or Workspace(spark)
    platform = build_test_platform(workspace)
    platform.bootstrap(spark)

    history_df = read_table(spark, data_dir, "rule_history")
    rule_table = RuleTable(spark, platform.rules_table)
    rule_table.save(get_active_rules(history_df, PROD), mode="overwrite")
    rule_table.replace_sets(
        get_active_rules(history_df, TEST, [TRIAL_RULE_SET]), [TRIAL_RULE_SET]
    )
    export_checks(spark, rule_table.name, workspace.path("exports"), TRIAL_RULE_SET)

    platform.bootstrap(spark)
    return rule_table.frame().select(
        "rule_set", "rule_name", "rule_version", *DEFINITION_COLUMNS
    )


def rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each malformed rule definition in the history with its first validation error."""
    validated_df = with_validation_problem(read_table(spark, data_dir, "rule_history"))
    return validated_df.filter(col("problem").isNotNull()).select(
        "change_id", *RULE_KEY, "problem"
    )


def rules_in_force(
    spark: SparkSession, data_dir: str, *, as_of: datetime = MID_APRIL
) -> DataFrame:
    """Return each rule's state and version at a point in time."""
    return get_rule_states(read_table(spark, data_dir, "rule_history"), as_of)


def rule_version_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail with the validity period and end reason of each approved rule version."""
    return get_validity_periods(read_table(spark, data_dir, "rule_history"))
