"""Isolate rules that can't run on a table, so that one bad rule doesn't block the rest."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from assayer.plans.evaluation import evaluate
from assayer.plans.rules import Rule
from assayer.runtime import empty_like

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

# SQLSTATE classes that indicate a rule error: data exceptions, syntax errors and raise_error. Anything
# else, such as a lost executor or an unreadable file, must fail the job instead of disabling a rule.
_RULE_ERROR_SQLSTATE_CLASSES = ("22", "42", "P0")
# An invalid regular expression fails its tasks without a SQLSTATE.
_REGEX_SYNTAX_EXCEPTION = "java.util.regex.PatternSyntaxException"


class UnusableRule(NamedTuple):
    """A rule that can't be evaluated on its table, with the reason."""

    rule: Rule
    reason: str


def split_by_schema(
    df: DataFrame, rules: Sequence[Rule], ref_dfs: Mapping[str, DataFrame] | None = None
) -> tuple[list[Rule], list[UnusableRule]]:
    """Separate usable rules from those with unknown columns, invalid SQL or wrong argument types. Reads no data."""
    empty_df = empty_like(df)
    known_columns = {name.lower() for name in df.columns}
    # Testing the rules that are likely to fail separately avoids most of the bisection.
    suspect_rules = [
        rule
        for rule in rules
        if any(
            name.isidentifier() and name.lower() not in known_columns
            for name in rule.columns
        )
    ]
    unusable = [
        entry
        for group in (suspect_rules, _exclude_rules(rules, suspect_rules))
        for entry in _find_unusable(
            group, lambda subset: _count_failures(empty_df, subset, ref_dfs)
        )
    ]
    return _exclude_rules(rules, [entry.rule for entry in unusable]), unusable


def split_by_trial(
    df: DataFrame, rules: Sequence[Rule], ref_dfs: Mapping[str, DataFrame] | None = None
) -> tuple[list[Rule], list[UnusableRule]]:
    """Apply `split_by_schema`, then do a trial run on ``df`` to exclude rules that raise, e.g. on an invalid cast.

    Takes a single pass if no rule raises.
    """
    compatible_rules, schema_failures = split_by_schema(df, rules, ref_dfs)
    runtime_failures = _find_unusable(
        compatible_rules, lambda subset: _count_failures(df, subset, ref_dfs).first()
    )
    return (
        _exclude_rules(compatible_rules, [entry.rule for entry in runtime_failures]),
        schema_failures + runtime_failures,
    )


def run_with_usable_rules(
    df: DataFrame, rules: Sequence[Rule], action: Callable[[list[Rule]], Result]
) -> tuple[Result, list[UnusableRule]]:
    """Run ``action`` with the usable rules.

    A trial run and retry happen only if it raises a rule error, so a failed action must not persist any output.
    """
    usable, schema_failures = split_by_schema(df, rules)
    try:
        return action(usable), schema_failures
    except (PySparkException, Py4JJavaError) as error:
        if not is_rule_error(error):
            raise
    usable, runtime_failures = split_by_trial(df, usable)
    return action(usable), schema_failures + runtime_failures


def is_rule_error(error: Exception) -> bool:
    """Return whether the error was caused by a rule rather than by the cluster or storage."""
    if isinstance(
        error, (AnalysisException, TypeError, ValueError)
    ) or _REGEX_SYNTAX_EXCEPTION in str(error):
        return True
    return isinstance(error, PySparkException) and (
        error.getSqlState() or ""
    ).startswith(_RULE_ERROR_SQLSTATE_CLASSES)


def _count_failures(
    df: DataFrame, rules: Sequence[Rule], ref_dfs: Mapping[str, DataFrame] | None
) -> DataFrame:
    evaluated_df, results = evaluate(df, rules, ref_dfs)
    return evaluated_df.agg(*(count_if(result.failed) for result in results))


def _exclude_rules(rules: Sequence[Rule], excluded_rules: Sequence[Rule]) -> list[Rule]:
    """Exclude rules by identity, because an equality check would compare their Column arguments."""
    excluded_ids = set(map(id, excluded_rules))
    return [rule for rule in rules if id(rule) not in excluded_ids]


def _find_unusable(
    rules: Sequence[Rule], try_rules: Callable[[Sequence[Rule]], object]
) -> list[UnusableRule]:
    """Try all rules together, then bisect until each failure is isolated to a single rule."""
    if not rules:
        return []
    try:
        try_rules(rules)
    except (PySparkException, Py4JJavaError, TypeError, ValueError) as error:
        if not is_rule_error(error):
            raise
        reason = str(error).strip().partition("\n")[0]
    else:
        return []

    if len(rules) == 1:
        logger.warning(
            "rule %s can't be evaluated: %s",
            rules[0].name or rules[0].check.__name__,
            reason,
        )
        return [UnusableRule(rules[0], reason)]
    middle = len(rules) // 2
    return _find_unusable(rules[:middle], try_rules) + _find_unusable(
        rules[middle:], try_rules
    )
