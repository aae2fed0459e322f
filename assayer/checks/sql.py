"""Checks written in Spark SQL. The SQL runs with the job's permissions, so review rule files like code."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from assayer.checks.base import Condition, register_rule, validate_column_list
from assayer.functions.columns import helper_name, slugify, to_column
from assayer.operators.aggregates import GroupAggregate
from assayer.operators.lookup import Lookup

_PLACEHOLDER = re.compile(r"\{\{\s*(\w+)\s*\}\}")

# An aggregate over a whole partition, such as MAX(x) OVER (PARTITION BY k). Quoted text is matched
# first so that its contents aren't mistaken for a window aggregate.
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
# A partition key: any expression with up to two levels of parentheses, ending at a comma or the next window clause.
_INNER_PARENTHESES = rf"\((?:{_QUOTED}|[^()])*+\)"
_PARTITION_KEY = rf"(?:{_QUOTED}|\((?:{_QUOTED}|[^()]|{_INNER_PARENTHESES})*+\)|(?!\b(?i:ORDER|SORT|ROWS|RANGE)\s)[^(),])++"
_WHOLE_PARTITION_WINDOW = re.compile(
    rf"""
    {_QUOTED}
    | \b(?P<function>min|max|sum|avg|mean|count|count_if|stddev\w*|var_\w+|variance|median|bool_and|bool_or)
      \s*\((?P<argument>(?:[^()]|\([^()]*\))+)\)
      \s*OVER\s*\(\s*(?:PARTITION\s+BY\s+(?P<keys>{_PARTITION_KEY}(?:,{_PARTITION_KEY})*))?\s*\)
    """,
    re.IGNORECASE | re.VERBOSE,
)
_ANY_WINDOW = re.compile(r"\bOVER\s*\(", re.IGNORECASE)
_SUBQUERY = re.compile(r"\(\s*(?:SELECT|WITH|FROM)\b", re.IGNORECASE)


@register_rule("row")
def sql_expression(
    expression: str,
    msg: str | None = None,
    name: str | None = None,
    negate: bool = False,
) -> Condition:
    """Fail rows where the SQL condition is false, or true if ``negate`` is set. Null results pass.

    The condition may use window functions. A plain aggregate over a whole partition is rewritten as a
    group-by, so a skewed key doesn't overload one task; ordered windows run as regular Spark windows.
    Both see only the rows that match the rule's filter.
    """
    rewritten_sql, aggregates = _rewrite_windows_as_aggregates(expression)
    predicate, prepare = expr(rewritten_sql), None
    if _ANY_WINDOW.search(re.sub(_QUOTED, "", rewritten_sql)):
        predicate_col = helper_name("holds")
        predicate = col(predicate_col)
        prepare = lambda df: df.withColumn(predicate_col, expr(rewritten_sql))
    return Condition(
        failed=predicate if negate else ~predicate,
        message=msg
        or f"{'forbidden' if negate else 'required'} condition: {expression}",
        name=name or (slugify(expression) if negate else slugify("not", expression)),
        aggregates=aggregates,
        prepare=prepare,
        needs_other_rows=bool(aggregates or prepare),
    )


@register_rule("dataset")
def sql_query(
    query: str,
    merge_columns: Sequence[str] = (),
    condition_column: str = "condition",
    msg: str | None = None,
    name: str | None = None,
    negate: bool = False,
    input_placeholder: str = "input_view",
) -> Condition:
    """Fail rows for which the query's ``condition_column`` is true, or false if ``negate`` is set.

    The query reads the input as ``{{ input_placeholder }}`` and reference data as ``{{ its_name }}``.
    Results are joined to the input on ``merge_columns`` using null-safe equality. Without merge
    columns, one failing result row fails the whole input.
    """
    merge_columns = validate_column_list(
        merge_columns, "merge_columns", may_be_empty=True
    )
    join_keys = {helper_name("key"): to_column(column) for column in merge_columns}
    failed_col = helper_name("failed")

    def build_lookup(
        spark: SparkSession,
        ref_dfs: Mapping[str, DataFrame],
        origin: DataFrame,
        scope: Column,
    ) -> Lookup:
        result_df = run_query(
            spark, query, {**ref_dfs, input_placeholder: origin.filter(scope)}
        )
        predicate = to_column(condition_column)
        failed_keys_df = (
            result_df.filter(~predicate if negate else predicate)
            .groupBy(*(key.alias(alias) for alias, key in join_keys.items()))
            .agg((count("*") > 0).alias(failed_col))
        )
        return Lookup(failed_keys_df, join_keys)

    return Condition(
        failed=col(failed_col),
        message=msg
        or f"the rule's query gave {condition_column} = {str(not negate).lower()}",
        name=name or slugify(*merge_columns, "query", condition_column, "failed"),
        lookup=build_lookup,
        needs_other_rows=True,
    )


def run_query(
    spark: SparkSession, query: str, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Plan a query with its ``{{ name }}`` placeholders bound to temp views of ``inputs``, then drop the views."""
    views = {name: helper_name("view") for name in _PLACEHOLDER.findall(query)}
    if missing_inputs := sorted(views.keys() - inputs.keys()):
        raise ValueError(
            f"the query names {missing_inputs}, but there is only {sorted(inputs)}"
        )
    # Use global temp views because a micro-batch and its reference data belong to different sessions.
    global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
    with ExitStack() as cleanup:
        for name, view in views.items():
            # Dropping a view uncaches its plan; the projection prevents that from uncaching the caller's DataFrame.
            inputs[name].select("*").createGlobalTempView(view)
            cleanup.callback(spark.catalog.dropGlobalTempView, view)
        return spark.sql(
            _PLACEHOLDER.sub(lambda match: f"{global_temp_db}.{views[match[1]]}", query)
        )


def _rewrite_windows_as_aggregates(expression: str) -> tuple[str, list[GroupAggregate]]:
    """Replace whole-partition windows with helper columns; return the SQL and the aggregates that populate them."""
    aggregates = []
    if _SUBQUERY.search(
        expression
    ):  # a window in a subquery operates on a different table
        return expression, aggregates

    def replace_window(match: re.Match) -> str:
        if match["function"] is None:
            return match.group()
        partition_keys = [
            key.strip() for key in re.findall(_PARTITION_KEY, match["keys"] or "")
        ]
        aggregate = GroupAggregate(
            helper_name("window"),
            match["function"].lower(),
            match["argument"].strip(),
            partition_keys,
        )
        aggregates.append(aggregate)
        return aggregate.output

    return _WHOLE_PARTITION_WINDOW.sub(replace_window, expression), aggregates
