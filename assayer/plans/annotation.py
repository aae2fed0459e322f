"""Apply rules to a batch or streaming DataFrame and annotate each row with its issues."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, from_json, lit, when

from assayer.checks.base import Check, Condition
from assayer.functions.columns import any_of, helper_name, named, slugify
from assayer.plans.declared import Checks, to_rules
from assayer.plans.evaluation import Verdict, evaluate
from assayer.plans.results import ISSUE_TYPE, split
from assayer.plans.rules import CRITICALITIES, Rule
from assayer.plans.run import Run
from assayer.plans.usability import split_by_schema

ON_UNUSABLE = ("raise", "skip", "report")


def apply_checks(
    df: DataFrame,
    checks: Checks,
    *,
    ref_dfs: Mapping[str, DataFrame] | None = None,
    custom_checks: Mapping[str, Check] | None = None,
    run: Run | None = None,
    on_unusable: str = "raise",
) -> DataFrame:
    """Return ``df`` with error and warning columns, each an array of issues in rule order or null.

    The result is lazy regardless of input size, so a view of it reflects changes to the input. For a large
    input, the per-key values of dataset rules are measured eagerly to choose a join strategy; see
    `assayer.operators.lookup`.

    Args:
        checks: rule objects, rule declarations or both. Malformed rules raise before any data is read.
        ref_dfs: reference DataFrames, keyed by the names used in the rules.
        custom_checks: unregistered user-defined checks, keyed by name.
        run: result column names, metadata and run identity. Existing columns with those names are replaced.
        on_unusable: how to handle a rule that is incompatible with the schema, such as one on a missing
            column: ``raise``, ``skip`` it, or ``report`` it as an issue on every row.
    """
    _, checked_df = flag_and_annotate(
        df, to_rules(checks, custom_checks), ref_dfs, run or Run(), on_unusable
    )
    return checked_df


def flag_and_annotate(
    df: DataFrame,
    rules: list[Rule],
    ref_dfs: Mapping[str, DataFrame] | None,
    run: Run,
    on_unusable: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the flagged DataFrame and the `apply_checks` result projected from it.

    An issue takes hundreds of bytes, nearly all constant across rows. The flagged DataFrame is the one
    to cache, since it adds only what varies: a flag per rule, measurements and per-row messages.
    """
    df = df.drop(*run.columns)
    now = run.as_of or (None if df.isStreaming else run.started_at)
    evaluated_df, results = evaluate(
        df, _resolve_unusable_rules(df, rules, ref_dfs, on_unusable), ref_dfs, now
    )
    helper_cols = [result.failed for result in results]

    def add_helper_column(value: Column) -> Column:
        name = helper_name("kept")
        helper_cols.append(value.alias(name))
        return col(name)

    def with_message_column(result: Verdict) -> Verdict:
        if not isinstance(result.condition.message, Column):
            return result
        message = add_helper_column(when(result.failed, result.condition.message))
        return replace(result, condition=replace(result.condition, message=message))

    measurements = [
        add_helper_column(when(result.rule.scope, value)).alias(name)
        for result in results
        for name, value in result.condition.reported.items()
    ]
    results = [with_message_column(result) for result in results]
    issue_cols = [
        _build_issues_array(
            [result for result in results if result.rule.criticality == criticality],
            run,
        ).alias(name)
        for criticality, name in zip(CRITICALITIES, run.columns)
    ]
    flagged_df = evaluated_df.select(*map(named, df.columns), *helper_cols)
    return flagged_df, flagged_df.select(
        *map(named, df.columns), *measurements, *issue_cols
    )


def apply_checks_and_split(
    df: DataFrame,
    checks: Checks,
    *,
    run: Run | None = None,
    strict: bool = False,
    **kwargs: Any,
) -> tuple[DataFrame, DataFrame]:
    """Run `apply_checks`, then `split` the result into valid and invalid rows."""
    run = run or Run()
    return split(
        apply_checks(df, checks, run=run, **kwargs), run.columns, strict=strict
    )


def _resolve_unusable_rules(
    df: DataFrame,
    rules: list[Rule],
    ref_dfs: Mapping[str, DataFrame] | None,
    on_unusable: str,
) -> list[Rule]:
    if on_unusable not in ON_UNUSABLE:
        raise ValueError(
            f"on_unusable must be one of {ON_UNUSABLE}, got {on_unusable!r}"
        )
    if on_unusable == "raise":
        return rules
    usable, unusable = split_by_schema(df, rules, ref_dfs)
    if on_unusable == "skip":
        return usable
    placeholder_rules = {
        id(rule): replace(
            rule,
            check=not_evaluated,
            arguments={"columns": rule.columns, "reason": reason},
            filter=None,
        )
        for rule, reason in unusable
    }
    return [placeholder_rules.get(id(rule), rule) for rule in rules]


def not_evaluated(columns: Sequence[str], reason: str) -> Condition:
    """Fail every row, as a placeholder for a rule that is incompatible with the schema."""
    return Condition(
        lit(True),
        f"the rule can't be evaluated: {reason}",
        slugify(*columns, "not_evaluated"),
    )


def _build_issues_array(results: Sequence[Verdict], run: Run) -> Column:
    """Build the issues array for failing rows only, so passing rows (the common case) cost one check of the flags."""
    if not results:
        return lit(None).cast(f"array<{ISSUE_TYPE}>")
    nullable_issues = array(
        *(when(result.failed, _build_issue_struct(result, run)) for result in results)
    )
    return when(
        any_of(result.failed for result in results), array_compact(nullable_issues)
    )


def _build_issue_struct(result: Verdict, run: Run) -> Column:
    """Build the issue from a single literal to allow constant folding; only a per-row message is set afterwards."""
    rule = result.rule
    message = result.condition.message
    fields = {
        "name": result.name,
        "message": None if isinstance(message, Column) else message,
        "columns": rule.columns,
        "filter": rule.filter,
        "function": rule.check.__name__,
        "run_id": run.id,
        "run_time": run.started_at.isoformat(),
        "user_metadata": {**run.user_metadata, **rule.user_metadata},
    }
    issue = from_json(lit(json.dumps(fields, default=str)), ISSUE_TYPE)
    return (
        issue.withField("message", message.cast("string"))
        if isinstance(message, Column)
        else issue
    )
