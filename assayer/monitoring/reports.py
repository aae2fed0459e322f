"""Reports on stored issues, for dashboards and for troubleshooting a run."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, explode, when

from assayer.functions.columns import is_missing, named
from assayer.monitoring.metrics import ERROR_ROWS, WARNING_ROWS
from assayer.operators.aggregates import compute_mode
from assayer.operators.feeds import union_all
from assayer.operators.lookup import join_lookup, join_lookup_unsalted
from assayer.plans.declared import Declaration, require_unique_names
from assayer.plans.results import all_failed_rules, explode_issues
from assayer.plans.rules import ERROR, WARN
from assayer.plans.run import DEFAULT_COLUMNS, ResultColumns
from assayer.sources.config import Dataset
from assayer.sources.readers import read_stored
from assayer.sources.rule_store import rules_to_df


def count_failures_per_rule(
    checked_df: DataFrame,
    checks: Iterable[Declaration],
    columns: ResultColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Return one row per named, declared rule with its ``failed_rows`` count, which is 0 if no rows failed."""
    counts_df = (
        checked_df.select(explode(all_failed_rules(columns)).alias("rule_name"))
        .groupBy("rule_name")
        .count()
    )
    rules_df = rules_to_df(checked_df.sparkSession, require_unique_names(checks)).join(
        counts_df, "rule_name", "left"
    )
    return rules_df.withColumnRenamed("count", "failed_rows").fillna(
        {"failed_rows": 0, "criticality": ERROR}
    )


def summarize_issues_per_rule(
    checked_df: DataFrame,
    period: str,
    subject: str,
    culprit: str,
    columns: ResultColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Count ``issues`` and distinct ``subjects`` per ``period`` and rule, and find the culprit with the most issues.

    ``subject`` and ``culprit`` are columns of ``checked_df``, such as a sensor and its machine.
    Null and empty culprits are excluded from the ranking, and ties resolve to the smallest value.
    """
    group_cols = [period, "rule_name", "criticality"]
    issues_df = explode_issues(checked_df, columns).withColumn(
        "rule_name", col("issue.name")
    )
    totals_df = issues_df.groupBy(*group_cols).agg(
        count("*").alias("issues"), count_distinct(subject).alias("subjects")
    )
    top_culprits_df = compute_mode(
        issues_df.filter(~is_missing(named(culprit))),
        culprit,
        group_cols,
        "top_culprit_issues",
    )
    report_df = join_lookup_unsalted(
        totals_df, top_culprits_df.withColumnRenamed(culprit, "top_culprit"), group_cols
    )
    return report_df.fillna({"top_culprit_issues": 0})


def load_run_issues(
    metrics_df: DataFrame, format: str = "parquet", max_tables: int = 100
) -> DataFrame:
    """Load the issues produced by the runs in ``metrics_df``.

    Filter ``metrics_df`` to the runs of interest first. Each run's rows are read using the location and
    result column names stored with its metrics. Each issue includes its source row, ``run_name``, and
    ``run_failed_rows``: the number of rows in the run that failed with the same criticality.

    Each table adds a scan to the plan, so `ValueError` is raised if more than ``max_tables`` are referenced.
    """
    location_col = coalesce("quarantine_location", "output_location").alias("location")
    tables_df = (
        metrics_df.select(location_col, "error_column_name", "warning_column_name")
        .dropna()
        .distinct()
    )
    tables = tables_df.take(max_tables + 1)
    if not tables:
        raise ValueError("the metrics name no run that saved its rows")
    if len(tables) > max_tables:
        raise ValueError(
            f"the metrics lead to over {max_tables} tables; filter them to fewer runs or raise max_tables"
        )
    issues_df = union_all(
        explode_issues(
            read_stored(metrics_df.sparkSession, Dataset(location, format)),
            ResultColumns(*column_names),
        )
        for location, *column_names in tables
    )

    metric_name = col("metric_name")
    counts_df = (
        metrics_df.filter(metric_name.isin(ERROR_ROWS, WARNING_ROWS))
        .dropDuplicates(["run_id", "batch_no", "metric_name"])
        .groupBy(
            "run_id",
            when(metric_name == ERROR_ROWS, ERROR).otherwise(WARN).alias("criticality"),
        )
        .agg(
            F.max("run_name").alias("run_name"),
            F.sum("metric_value").cast("bigint").alias("run_failed_rows"),
        )
    )
    enriched_df = join_lookup(
        issues_df,
        counts_df,
        {"run_id": col("issue.run_id"), "criticality": col("criticality")},
    )
    return enriched_df.filter(col("run_name").isNotNull())
