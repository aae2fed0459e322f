"""Evaluate each rule to a boolean column, used both to annotate rows and to count failures."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from assayer.checks.base import Condition
from assayer.functions.columns import any_of, helper_name, is_true
from assayer.operators.aggregates import (
    GroupAggregate,
    aggregate_groups,
    build_aggregate_lookups,
)
from assayer.operators.lookup import join_lookups
from assayer.plans.rules import Rule
from assayer.runtime import configure_codegen_method_limit

# At roughly this many rules, whole-stage codegen can produce methods too large for the JVM to compile.
_MANY_RULES_THRESHOLD = 16


@dataclass(frozen=True, eq=False)
class Verdict:
    """The result of evaluating a rule. ``name`` is unique within the run, and ``failed`` is never null."""

    rule: Rule
    condition: Condition
    name: str
    failed: Column


def evaluate(
    df: DataFrame,
    rules: Sequence[Rule],
    ref_dfs: Mapping[str, DataFrame] | None = None,
    as_of: datetime | None = None,
) -> tuple[DataFrame, list[Verdict]]:
    """Return ``df`` with helper columns added, and a `Verdict` per rule that references them.

    Row rules combine into a single projection and trigger no Spark job. Built-in dataset rules compute
    their helper columns from ``df`` itself, and those with the same key share a shuffle, if one is needed.
    """
    if len(rules) >= _MANY_RULES_THRESHOLD:
        configure_codegen_method_limit(df.sparkSession)
    conditions = [rule.condition(as_of) for rule in rules]
    rule_conditions = list(zip(rules, conditions))
    if df.isStreaming and any(condition.needs_other_rows for condition in conditions):
        raise ValueError(
            "rules that look at other rows need a batch; give the stream to check_and_save instead"
        )

    lookups = build_aggregate_lookups(
        df,
        [
            _apply_rule_scope(aggregate, rule)
            for rule, condition in rule_conditions
            for aggregate in condition.aggregates
        ],
    )
    for rule, condition in rule_conditions:
        if condition.lookup is not None:
            lookup = condition.lookup(
                **_resolve_injected_args(condition.lookup, rule, df, ref_dfs)
            )
            lookups.append(lookup if rule.filter is None else lookup.within(rule.scope))
    enriched_df = join_lookups(df, lookups)
    is_input_col = (
        helper_name("is_input")
        if any(condition.adds_rows for condition in conditions)
        else None
    )
    if is_input_col:
        enriched_df = enriched_df.withColumn(is_input_col, lit(True))
    for rule, condition in sorted(rule_conditions, key=lambda pair: pair[1].adds_rows):
        if condition.prepare is not None:
            enriched_df = _prepare_scoped_rows(
                condition.prepare,
                rule,
                enriched_df,
                _resolve_injected_args(condition.prepare, rule, df, ref_dfs),
            )

    flags = {
        helper_name("failed"): _build_failure_condition(rule, condition, is_input_col)
        for rule, condition in rule_conditions
    }
    names = _disambiguate_names(
        rule.name or condition.name for rule, condition in rule_conditions
    )
    results = [
        Verdict(*pair, name, col(flag))
        for pair, name, flag in zip(rule_conditions, names, flags)
    ]
    return enriched_df.withColumns(flags), results


def evaluate_table_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``rule_name``, ``actual`` and ``failed`` for rules that constrain a single table-level aggregate.

    Unlike row-level issues, this also reports failures with no row to annotate, such as an empty table.
    """
    conditions = [rule.condition() for rule in rules]
    if not all(condition.limits_whole_table for condition in conditions):
        raise ValueError("every rule must limit one aggregate, without group_by")
    aggregates = [
        _apply_rule_scope(condition.aggregates[0], rule)
        for rule, condition in zip(rules, conditions)
    ]
    result_structs = [
        struct(
            lit(rule.name or condition.name).alias("rule_name"),
            col(aggregate.output).cast("double").alias("actual"),
            is_true(condition.failed).alias("failed"),
        )
        for rule, condition, aggregate in zip(rules, conditions, aggregates)
    ]
    return aggregate_groups(df, {}, aggregates).select(inline(array(*result_structs)))


def with_distinct_names(rules: Sequence[Rule]) -> list[Rule]:
    """Return the rules with the unique names that will appear in their issues."""
    names = _disambiguate_names(rule.name or rule.condition().name for rule in rules)
    return [replace(rule, name=name) for rule, name in zip(rules, names)]


def need_other_rows(rules: Iterable[Rule]) -> bool:
    """Return whether any rule's result for a row depends on other rows of the same input."""
    return any(rule.condition().needs_other_rows for rule in rules)


def fails_any(results: Iterable[Verdict], criticality: str) -> Column:
    """Return a predicate for rows that fail any rule with this criticality."""
    return any_of(
        result.failed for result in results if result.rule.criticality == criticality
    )


def _apply_rule_scope(aggregate: GroupAggregate, rule: Rule) -> GroupAggregate:
    if rule.filter is None:
        return aggregate
    return replace(
        aggregate,
        scope=(
            rule.scope if aggregate.scope is None else when(rule.scope, aggregate.scope)
        ),
    )


def _resolve_injected_args(
    function: Callable[..., object],
    rule: Rule,
    source_df: DataFrame,
    ref_dfs: Mapping[str, DataFrame] | None,
) -> dict[str, object]:
    available_args = {
        "spark": source_df.sparkSession,
        "ref_dfs": ref_dfs or {},
        "origin": source_df,
        "scope": rule.scope,
    }
    return {
        name: available_args[name]
        for name in inspect.signature(function).parameters
        if name in available_args
    }


def _prepare_scoped_rows(
    prepare: Callable[..., DataFrame],
    rule: Rule,
    df: DataFrame,
    injected_args: Mapping[str, object],
) -> DataFrame:
    if rule.filter is None or "scope" in injected_args:
        return prepare(df, **injected_args)
    return prepare(df.filter(rule.scope), **injected_args).unionByName(
        df.filter(~rule.scope), allowMissingColumns=True
    )


def _build_failure_condition(
    rule: Rule, condition: Condition, is_input_col: str | None
) -> Column:
    failed = condition.failed
    if rule.filter is not None:
        # Guard the condition with the filter so it can't raise on out-of-scope rows.
        failed = when(rule.scope, failed)
    if is_input_col:
        # Rows appended by a comparison are evaluated only by that comparison.
        failed = when(col(is_input_col), failed).otherwise(
            condition.failed if condition.adds_rows else False
        )
    return is_true(failed)


def _disambiguate_names(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to duplicate names: ``x``, ``x_2``, ``x_3``."""
    used_names: dict[str, None] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names[candidate] = None
    return list(used_names)
