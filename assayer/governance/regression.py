"""Regression-test rules by injecting known faults into clean rows, so that a weakened rule fails the build."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
)

from assayer.functions.columns import any_of, helper_name, named
from assayer.governance.platform import PROD, validate_environment
from assayer.plans.declared import Checks, to_rules
from assayer.plans.evaluation import evaluate, need_other_rows
from assayer.plans.rules import Rule
from assayer.runtime import create_local_df
from assayer.sources.config import ConfigError

NO_FAULT = "none"


@dataclass(frozen=True)
class RuleTest:
    """A fault injection test: the rule sets to test and the faults that each must detect.

    Attributes:
        baseline: name of the rule set that a row must pass to count as clean.
        faults: for each fault, the SQL expressions that overwrite columns of a clean row.
    """

    rule_sets: Mapping[str, Checks]
    baseline: str
    faults: Mapping[str, Mapping[str, str]]

    def run(self, df: DataFrame, env: str) -> DataFrame:
        """Compute ``tested_rows``, ``caught_rows`` and ``passed`` for each rule set and fault in a single scan.

        A test case passes if the rule set flags every faulty copy or, for `NO_FAULT`, flags no clean rows.
        """
        if validate_environment(env) == PROD:
            raise ConfigError("faults are never planted in the prod environment")
        rule_sets = {name: to_rules(checks) for name, checks in self.rule_sets.items()}
        if any(map(need_other_rows, rule_sets.values())):
            raise ValueError(
                "only row rules can be tested; to other rules the copies would look like duplicates"
            )

        fault_col = helper_name("fault")
        is_dirty_col = helper_name("is_dirty")
        fault_names = [NO_FAULT, *self.faults]
        clean_df = _with_failure_flag(
            df, rule_sets[self.baseline], is_dirty_col
        ).filter(~col(is_dirty_col))
        injected_df = clean_df.withColumn(
            fault_col, explode(lit(fault_names))
        ).withColumns(self._faulty_columns(df, col(fault_col)))

        caught_cols = {name: helper_name("caught") for name in rule_sets}
        for name, rules in rule_sets.items():
            injected_df = _with_failure_flag(injected_df, rules, caught_cols[name])
        caught_by_rule_set = map_from_arrays(
            lit(list(caught_cols)), array(*map(count_if, caught_cols.values()))
        )
        rows_by_fault = injected_df.groupBy(col(fault_col).alias("fault"))
        counts_df = rows_by_fault.agg(
            count("*").alias("tested"), caught_by_rule_set.alias("caught")
        )

        test_cases = [
            {"rule_set": rule_set, "fault": name}
            for rule_set in rule_sets
            for name in fault_names
        ]
        tested_rows = coalesce("tested", lit(0))
        caught_rows = coalesce(col("caught")[col("rule_set")], lit(0))
        passed = caught_rows == when(col("fault") == NO_FAULT, 0).otherwise(tested_rows)
        return (
            create_local_df(
                df.sparkSession, test_cases, "rule_set string, fault string"
            )
            .join(counts_df, "fault", "left")
            .withColumns(
                {
                    "tested_rows": tested_rows,
                    "caught_rows": caught_rows,
                    "passed": passed,
                }
            )
            .select("rule_set", "fault", "tested_rows", "caught_rows", "passed")
        )

    def _faulty_columns(self, df: DataFrame, fault: Column) -> dict[str, Column]:
        replacements = {}
        for name, overrides in self.faults.items():
            for column, expression in overrides.items():
                faulty_value = expr(expression).cast(df.schema[column].dataType)
                replacements[column] = when(fault == name, faulty_value).otherwise(
                    replacements.get(column, named(column))
                )
        return replacements


def _with_failure_flag(
    df: DataFrame, rules: Sequence[Rule], flag_col: str
) -> DataFrame:
    evaluated_df, verdicts = evaluate(df, rules)
    return evaluated_df.withColumn(
        flag_col, any_of(verdict.failed for verdict in verdicts)
    )
