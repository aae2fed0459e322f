"""Idempotent scheduled checks over date ranges.

Results and metrics are both overwritten by date, never appended, and metrics are computed from
the stored results. Rerunning an interrupted run therefore restores both to a consistent state.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from assayer.functions.columns import literal, named
from assayer.monitoring.metrics import metric_columns
from assayer.plans.annotation import apply_checks
from assayer.plans.declared import Checks
from assayer.plans.run import Run
from assayer.sources.config import RunConfig
from assayer.sources.scratch import single_use
from assayer.sources.writers import overwrite_dynamic_partitions, upsert_by_month
from assayer.workflows.checker import Checker


@dataclass(frozen=True)
class DailyChecks:
    """Checks a table by ``date_column`` and writes results and metrics to separate Parquet folders.

    Date ranges are inclusive; a bound of None leaves that end unbounded.
    """

    checks: Checks
    date_column: str
    results_folder: str
    metrics_folder: str
    identity: Run = field(default_factory=Run)
    ref_dfs: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        config: RunConfig,
        date_column: str,
        as_of: datetime | None = None,
    ) -> DailyChecks:
        """Create an instance from the configured rules, custom checks, reference tables, and output/metrics folders."""
        config.require("output_config", "metrics_config")
        checker = Checker.of(spark, config)
        folders = (config.output_config.location, config.metrics_config.location)
        return cls(
            checker.rules, date_column, *folders, config.new_run(as_of), checker.ref_dfs
        )

    def run(
        self, df: DataFrame, first: date | None = None, last: date | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Check the date range and return the stored results and metrics for all dates."""
        results_df = self.save_results(df, first, last)
        return results_df, self.save_metrics(results_df, first, last)

    def save_results(
        self, df: DataFrame, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Overwrite the annotated rows for the date range. Cross-row rules see only rows in that range."""
        with single_use(df.sparkSession):
            checked_df = apply_checks(
                self._within(df, first, last),
                self.checks,
                ref_dfs=self.ref_dfs,
                run=self.identity,
            )
            return overwrite_dynamic_partitions(
                checked_df, self.results_folder, self.date_column
            )

    def save_metrics(
        self, results_df: DataFrame, first: date | None = None, last: date | None = None
    ) -> DataFrame:
        """Upsert one metrics row per day in the date range."""
        grouped_by_date = self._within(results_df, first, last).groupBy(
            named(self.date_column)
        )
        daily_metrics_df = grouped_by_date.agg(
            *metric_columns(columns=self.identity.columns)
        )
        return upsert_by_month(
            daily_metrics_df, self.metrics_folder, [self.date_column], self.date_column
        )

    def _within(
        self, df: DataFrame, first: date | None, last: date | None
    ) -> DataFrame:
        date_col = named(self.date_column)
        if first is not None:
            df = df.filter(date_col >= literal(first))
        return df if last is None else df.filter(date_col <= literal(last))
