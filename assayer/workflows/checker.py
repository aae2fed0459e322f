"""Bundle a run configuration's rules with their dependencies so that all workflows apply them consistently."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from assayer.checks.base import Check
from assayer.functions.columns import quote, sql_literal
from assayer.plans.annotation import flag_and_annotate
from assayer.plans.declared import Checks, to_rules
from assayer.plans.evaluation import evaluate_table_rules, with_distinct_names
from assayer.plans.rules import CRITICALITIES, Rule
from assayer.plans.run import Run
from assayer.plans.usability import split_by_schema
from assayer.runtime import empty_like
from assayer.sources.config import ConfigError, RunConfig
from assayer.sources.readers import read_input
from assayer.sources.rule_store import load_checks
from assayer.sources.scratch import single_use
from assayer.workflows.saving import SavedResults, save_results

logger = logging.getLogger(__name__)

# Metric name prefix for table-level rules, followed by the rule name. The value is 1 if the rule failed, otherwise 0.
TABLE_RULE_METRIC = "table_rule_failed:"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Checker:
    """Applies ``rules`` to batches or streams, after the business logic in ``transform``."""

    config: RunConfig
    rules: Sequence[Rule]
    ref_dfs: Mapping[str, DataFrame] = field(default_factory=dict)
    transform: Transform | None = None
    on_unusable: str = "raise"

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        config: RunConfig,
        checks: Checks | None = None,
        *,
        transform: Transform | None = None,
        ref_dfs: Mapping[str, DataFrame] | None = None,
        custom_checks: Mapping[str, Check] | None = None,
        on_unusable: str = "raise",
    ) -> Checker:
        """Create a checker by validating the rules and reading the current state of the configured reference tables.

        If ``checks`` is None, the rule set named ``config.name`` is loaded from ``config.checks_location``.
        ``ref_dfs`` and ``custom_checks`` are merged with those in the configuration.
        """
        rules = resolve_rules(spark, config, checks, custom_checks)
        ref_tables = {
            name: read_input(spark, source)
            for name, source in config.reference_tables.items()
        }
        return cls(
            config, rules, {**ref_tables, **(ref_dfs or {})}, transform, on_unusable
        )

    def check(self, df: DataFrame, run: Run) -> DataFrame:
        """Return the transformed rows annotated with their issues."""
        _, checked_df = self._flag_and_annotate(df, run)
        return checked_df

    def save(
        self, batch_df: DataFrame, run: Run, *, quarantine_first: bool = False
    ) -> SavedResults:
        """Check a batch and call `save_results`. Intermediate results are computed once and cleaned up on return."""
        with single_use(batch_df.sparkSession):
            flagged_df, checked_df = self._flag_and_annotate(batch_df, run)
            metrics = {
                **self.config.custom_metrics,
                **self._table_rule_metrics(checked_df, run),
            }
            config = replace(self.config, custom_metrics=metrics)
            return save_results(
                checked_df,
                config,
                run,
                quarantine_first=quarantine_first,
                flagged=flagged_df,
            )

    def _flag_and_annotate(
        self, df: DataFrame, run: Run
    ) -> tuple[DataFrame, DataFrame]:
        transformed_df = self.transform(df) if self.transform else df
        return flag_and_annotate(
            transformed_df, to_rules(self.rules), self.ref_dfs, run, self.on_unusable
        )

    def _table_rule_metrics(self, checked_df: DataFrame, run: Run) -> dict[str, str]:
        """Build a metric per table-level rule, since a failure with no rows in scope produces no row-level issue."""
        if self.config.metrics_config is None:
            return {}
        rules = [
            rule
            for rule in with_distinct_names(self.rules)
            if rule.condition().limits_whole_table
        ]
        if not rules or not (rules := split_by_schema(checked_df, rules)[0]):
            return {}
        metrics = {}
        for rule, empty_input_result in zip(
            rules, evaluate_table_rules(empty_like(checked_df), rules).collect()
        ):
            issues_col = quote(run.columns[CRITICALITIES.index(rule.criticality)])
            has_issue = f"count_if(array_contains({issues_col}.name, {sql_literal(rule.name)})) > 0"
            has_no_rows = f"count_if({rule.filter or 'true'}) = 0"
            metrics[TABLE_RULE_METRIC + rule.name] = (
                f"int({has_issue} OR {empty_input_result.failed} AND {has_no_rows})"
            )
        return metrics


def resolve_rules(
    spark: SparkSession,
    config: RunConfig,
    checks: Checks | None,
    custom_checks: Mapping[str, Check] | None = None,
) -> list[Rule]:
    """Return validated rules from ``checks``, or from the configuration's stored rule set if ``checks`` is None."""
    if checks is None:
        config.require("checks_location")
        checks = load_checks(spark, config.checks_location, config.name)
        if not isinstance(checks, list):
            raise ConfigError(f"{config.checks_location} must hold a list of rules")
        if not checks:
            logger.warning(
                "%s has no rules for '%s', so every row will pass",
                config.checks_location,
                config.name,
            )
    return to_rules(checks, {**config.custom_checks, **(custom_checks or {})})
