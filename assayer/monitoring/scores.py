"""Severity-weighted quality scores for tables, business domains and the whole platform."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    unix_date,
    when,
)

from assayer.monitoring.series import (
    ROW_COUNTS,
    is_complete,
    summarize_runs,
    fraction_of_input,
)
from assayer.operators.feeds import union_all
from assayer.plans.rules import ERROR

UNASSIGNED_DOMAIN = "unassigned"
_LEVELS = {
    "table": ("data_domain", "input_location"),
    "domain": ("data_domain",),
    "overall": (),
}
_WEEK_DAYS = 7


@dataclass(frozen=True)
class Weights:
    """Score penalty weights for rows with errors and rows with warnings."""

    error: float = 1.0
    warning: float = 0.5

    def __post_init__(self) -> None:
        if min(self.error, self.warning) < 0 or self.error + self.warning == 0:
            raise ValueError("weights must not be negative, and not both zero")

    def score(
        self, input_rows: Column, error_rows: Column, warning_rows: Column
    ) -> Column:
        """Return a score from 0 (every row has an error and a warning) to 100 (no failures), or null for no input."""
        penalty = error_rows * float(self.error) + warning_rows * float(self.warning)
        return 100 * (
            1
            - fraction_of_input(penalty, input_rows * float(self.error + self.warning))
        )


DEFAULT_WEIGHTS = Weights()


def table_scores(
    metrics_df: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute daily and rolling 7-calendar-day scores per table, for each day with a complete run."""
    complete_runs_df = summarize_runs(metrics_df).filter(is_complete())
    daily_df = complete_runs_df.groupBy(
        "input_location", col("run_date").alias("score_date")
    ).agg(*_sum_row_counts())
    week_window = (
        Window.partitionBy("input_location")
        .orderBy(unix_date("score_date"))
        .rangeBetween(1 - _WEEK_DAYS, 0)
    )
    return daily_df.select(
        "input_location",
        "score_date",
        "input_rows",
        weights.score(*map(col, ROW_COUNTS)).alias("day_score"),
        weights.score(
            *(F.sum(column).over(week_window) for column in ROW_COUNTS)
        ).alias("week_score"),
    )


def domain_scores(
    metrics_df: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute all-time scores at the table, domain and overall levels.

    Higher levels are scored from summed row counts, so large tables carry more weight than small ones.
    """
    filled_df = metrics_df.fillna({"data_domain": UNASSIGNED_DOMAIN})
    table_totals_df = (
        summarize_runs(filled_df, "data_domain")
        .filter(is_complete())
        .groupBy(*_LEVELS["table"])
        .agg(*_sum_row_counts())
    )
    # Avoid rollup(), which returns no overall row when there are no runs. The levels still share one shuffle.
    levels_df = union_all(
        table_totals_df.groupBy(*keys)
        .agg(count_distinct("input_location").alias("table_count"), *_sum_row_counts())
        .select(lit(level).alias("level"), "*")
        for level, keys in _LEVELS.items()
    )
    return levels_df.withColumn("score", weights.score(*map(col, ROW_COUNTS)))


def audit_scores(
    results_df: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score each rule set by its severity-weighted pass rate, using the per-rule results of an audit.

    Unlike a score from run metrics, this counts a row once for every rule that it fails.
    Skipped rules don't affect the score.
    """
    weight = when(col("criticality") == ERROR, float(weights.error)).otherwise(
        float(weights.warning)
    )
    weighted_failed, weighted_evaluated = (
        F.sum(weight * col(column)) for column in ("failed_rows", "evaluated_rows")
    )
    return results_df.groupBy("rule_set").agg(
        *(
            count_if(col("outcome") == outcome).alias(f"{outcome}_rules")
            for outcome in ("passed", "failed", "skipped")
        ),
        (100 * (1 - fraction_of_input(weighted_failed, weighted_evaluated))).alias(
            "score"
        ),
    )


def _sum_row_counts() -> list[Column]:
    return [coalesce(F.sum(column), lit(0)).alias(column) for column in ROW_COUNTS]
