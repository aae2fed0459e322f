"""Apply the active rules from the rule history to data in transit and to tables at rest.

A stored rule may be malformed, or its table may have changed since it was defined. Such rules are
skipped and reported, and never prevent the remaining rules from running.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if, struct, when

from assayer.checks.base import find_check
from assayer.governance.history import (
    REQUIRED_ARGUMENTS,
    get_active_rules,
    with_validation_problem,
)
from assayer.monitoring.metrics import row_count_aggregates, save_metrics
from assayer.plans.evaluation import evaluate, fails_any, need_other_rows
from assayer.plans.rules import ERROR, WARN, Rule
from assayer.plans.run import Run
from assayer.plans.usability import UnusableRule, split_by_schema, run_with_usable_rules
from assayer.runtime import (
    DEFAULT_PARALLELISM,
    empty_like,
    create_local_df,
    map_concurrently,
    materialize,
)
from assayer.sources import files
from assayer.sources.config import ConfigError, RunConfig
from assayer.sources.readers import read_input
from assayer.sources.scratch import single_use
from assayer.streaming.checking import requires_foreach_batch, read_stream
from assayer.streaming.sinks import await_all, checkpoint_of, start_foreach_batch
from assayer.workflows.checker import Checker
from assayer.workflows.saving import SavedResults

logger = logging.getLogger(__name__)

_RULE_SCHEMA = "rule_set string, rule_name string, rule_version int, criticality string, skip_reason string"


@dataclass(frozen=True)
class StoredRule:
    """An active rule, with either a runnable ``rule`` or a ``skip_reason``."""

    rule_set: str
    rule_name: str
    rule_version: int
    criticality: str
    rule: Rule | None = None
    skip_reason: str | None = None

    def record(self) -> dict[str, object]:
        return {name: value for name, value in vars(self).items() if name != "rule"}


def load_rules(
    history_df: DataFrame, env: str, rule_sets: Sequence[str]
) -> dict[str, list[StoredRule]]:
    """Load the active rules for each given rule set, sorted by name. Only these sets are collected to the driver."""
    rules_by_set = {rule_set: [] for rule_set in rule_sets}
    for row in sorted(
        with_validation_problem(get_active_rules(history_df, env, rule_sets)).collect(),
        key=lambda row: row.rule_name,
    ):
        if row.problem:
            logger.warning(
                "rule %s of %s is malformed: %s",
                row.rule_name,
                row.rule_set,
                row.problem,
            )
        rule = None if row.problem else _to_rule(row)
        rules_by_set[row.rule_set].append(
            StoredRule(
                row.rule_set,
                row.rule_name,
                row.rule_version,
                row.criticality,
                rule,
                row.problem,
            )
        )
    return rules_by_set


def get_runnable_rules(stored_rules: Iterable[StoredRule]) -> list[Rule]:
    """Return the rules that aren't skipped."""
    return [entry.rule for entry in stored_rules if entry.rule is not None]


def enforce_in_transit(
    spark: SparkSession, history_df: DataFrame, env: str, config: RunConfig
) -> tuple[SavedResults, DataFrame]:
    """Split a batch or stream using the rule set named ``config.name``. Return the saved results and skipped rules.

    Rules are applied optimistically. If that raises, which happens before anything is written, the
    failing rules are isolated and the batch is retried without them. A stream persists the failing
    rules and skips them from that micro-batch on, until the rule definitions or its schema change. It
    also skips cross-row rules, because their results would depend on micro-batch boundaries.
    """
    config.require("input_config", "output_config", "quarantine_config")
    if config.quarantine_config.mode not in ("append", "overwrite"):
        raise ConfigError(
            f"the quarantine of '{config.name}' must have mode append or overwrite"
        )
    stored_rules, run = (
        load_rules(history_df, env, [config.name])[config.name],
        config.new_run(),
    )
    if config.input_config.is_streaming:
        cross_row_rule_names = [
            rule.name
            for rule in get_runnable_rules(stored_rules)
            if need_other_rows([rule])
        ]
        stored_rules = _mark_skipped(
            stored_rules, dict.fromkeys(cross_row_rule_names, "needs other rows")
        )
        saved_results, skip_reasons = _enforce_on_stream(
            read_stream(spark, config), stored_rules, config, run
        )
    else:
        saved_results, skip_reasons = _enforce_on_batch(
            read_input(spark, config.input_config), stored_rules, config, run
        )
    skipped_rules = [
        entry.record()
        for entry in _mark_skipped(stored_rules, skip_reasons)
        if entry.rule is None
    ]
    return saved_results, create_local_df(spark, skipped_rules, _RULE_SCHEMA)


def audit_at_rest(
    spark: SparkSession,
    history_df: DataFrame,
    env: str,
    configs: Sequence[RunConfig],
    max_parallelism: int = DEFAULT_PARALLELISM,
) -> DataFrame:
    """Return each active rule's ``evaluated_rows``, ``failed_rows`` and ``outcome`` (passed, failed or skipped).

    Audited tables are not modified. A single aggregation per table computes all rule counts and run metrics.
    """
    rules_by_set = load_rules(history_df, env, [config.name for config in configs])
    audits = map_concurrently(
        spark,
        lambda config: _audit_table(spark, config, rules_by_set[config.name]),
        configs,
        max_parallelism,
    )
    records = [record for audit in audits for record in audit]
    results_df = create_local_df(
        spark, records, f"{_RULE_SCHEMA}, evaluated_rows long, failed_rows long"
    )
    failed_rows = col("failed_rows")
    return results_df.withColumn(
        "outcome",
        when(failed_rows > 0, "failed")
        .when(failed_rows == 0, "passed")
        .otherwise("skipped"),
    )


def _enforce_on_batch(
    batch_df: DataFrame, stored_rules: Sequence[StoredRule], config: RunConfig, run: Run
) -> tuple[SavedResults, dict[str, str]]:
    input_df = batch_df if config.input_config.limit is None else materialize(batch_df)
    saved_results, unusable_rules = run_with_usable_rules(
        input_df,
        get_runnable_rules(stored_rules),
        lambda rules: Checker(config, rules).save(input_df, run, quarantine_first=True),
    )
    return saved_results, _get_skip_reasons(unusable_rules)


def _enforce_on_stream(
    stream_df: DataFrame,
    stored_rules: Sequence[StoredRule],
    config: RunConfig,
    run: Run,
) -> tuple[SavedResults, dict[str, str]]:
    spark = stream_df.sparkSession
    requires_foreach_batch(spark, [], replace(config, batch_wise=True))
    skip_reasons_path = f"{checkpoint_of(config.output_config)}/skipped_{_compute_fingerprint(stream_df, stored_rules)}.json"
    skip_reasons = _get_skip_reasons(
        split_by_schema(stream_df, get_runnable_rules(stored_rules))[1]
    )
    if files.exists(spark, skip_reasons_path):
        skip_reasons |= files.read_document(spark, skip_reasons_path)

    def process_batch(batch_df: DataFrame, batch_run: Run) -> None:
        if new_skip_reasons := _enforce_on_batch(
            batch_df, _mark_skipped(stored_rules, skip_reasons), config, batch_run
        )[1]:
            skip_reasons.update(new_skip_reasons)
            files.write_document(spark, skip_reasons_path, skip_reasons)

    await_all(
        [start_foreach_batch(stream_df, config.output_config, run, process_batch)]
    )
    return (
        SavedResults(
            spark, config, run, Checker(config, []).check(empty_like(stream_df), run)
        ),
        skip_reasons,
    )


def _audit_table(
    spark: SparkSession, config: RunConfig, stored_rules: Sequence[StoredRule]
) -> list[Mapping[str, object]]:
    df = read_input(spark, config.input_config)

    def compute_counts(rules: list[Rule]) -> tuple[Row, dict[str, Row]]:
        evaluated_df, verdicts = evaluate(df, rules)
        rule_aggregates = [
            struct(
                count_if(verdict.rule.scope).alias("evaluated_rows"),
                count_if(verdict.failed).alias("failed_rows"),
            )
            for verdict in verdicts
        ]
        totals = struct(
            *row_count_aggregates(fails_any(verdicts, ERROR), fails_any(verdicts, WARN))
        )
        metrics, *counts = evaluated_df.agg(totals, *rule_aggregates).first()
        return metrics, {
            rule.name: rule_counts.asDict() for rule, rule_counts in zip(rules, counts)
        }

    with single_use(spark):
        (metrics, counts), unusable_rules = run_with_usable_rules(
            df, get_runnable_rules(stored_rules), compute_counts
        )
    if config.metrics_config:
        save_metrics(spark, metrics.asDict(), config.new_run(), config)
    return [
        {**entry.record(), **counts.get(entry.rule_name, {})}
        for entry in _mark_skipped(stored_rules, _get_skip_reasons(unusable_rules))
    ]


def _to_rule(row: Row) -> Rule:
    """Build a rule from a stored definition. Extra arguments are ignored rather than treated as malformed."""
    stored_arguments = json.loads(row.arguments)
    arguments = {
        name: stored_arguments[name] for name in REQUIRED_ARGUMENTS[row.check_function]
    }
    if row.check_function == "sql_expression":
        arguments["negate"] = stored_arguments.get("negate") is True
    return Rule(
        find_check(row.check_function),
        arguments,
        row.rule_name,
        row.criticality,
        row.row_filter,
    )


def _compute_fingerprint(df: DataFrame, stored_rules: Iterable[StoredRule]) -> str:
    """Hash the schema and runnable rule definitions to detect changes to either."""
    definitions = [
        (rule.name, rule.check.__name__, rule.arguments, rule.filter)
        for rule in get_runnable_rules(stored_rules)
    ]
    return hashlib.sha256(json.dumps([df.dtypes, definitions]).encode()).hexdigest()


def _get_skip_reasons(unusable_rules: Iterable[UnusableRule]) -> dict[str, str]:
    return {rule.name: reason for rule, reason in unusable_rules}


def _mark_skipped(
    stored_rules: Iterable[StoredRule], skip_reasons: Mapping[str, str]
) -> list[StoredRule]:
    return [
        (
            replace(entry, rule=None, skip_reason=skip_reasons[entry.rule_name])
            if entry.rule_name in skip_reasons
            else entry
        )
        for entry in stored_rules
    ]
