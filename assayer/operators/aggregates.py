"""Add per-group aggregates to every row without using an unbounded window.

A window shuffles each group into a single task. Here groups are partially aggregated before the shuffle,
aggregates with the same grouping share one pass, and only the groups of interest are joined back.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    first,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructType

from assayer.functions.columns import (
    ColumnOrName,
    any_of,
    finite_or_null,
    helper_name,
    label,
    to_column,
)
from assayer.operators.feeds import union_all
from assayer.operators.lookup import Lookup
from assayer.operators.quantiles import SKETCH_ACCURACY, exact_percentiles
from assayer.operators.sketches import (
    get_sketch_quantile,
    quantile_sketch,
    aggregate_sketches,
)

# Spark's built-in versions of these keep every distinct value of a group in one task's memory.
_PERCENTILES = {"median", "percentile"}
_MODE = "mode"
_APPROXIMATE_PERCENTILES = {"approx_percentile", "percentile_approx"}
# These don't skip nulls unless ignoreNulls is set.
_FIRST_LAST_FUNCTIONS = {"any_value", "first", "first_value", "last", "last_value"}
# These are deterministic regardless of the order in which rows and partial results are merged.
_ORDER_INDEPENDENT_FUNCTIONS = {
    *_PERCENTILES,
    _MODE,
    "count",
    "count_if",
    "count_distinct",
    "approx_count_distinct",
    "min",
    "max",
}


@dataclass(frozen=True, eq=False)
class GroupAggregate:
    """Specification for applying the Spark aggregate ``function`` to ``column`` per group, aliased as ``output``.

    Only rows where ``scope`` is true are aggregated. ``wanted`` is a filter on ``output``; rows in
    non-matching groups may get null, and the remaining groups are usually few enough to broadcast.
    If ``statistic`` is set, NaN and infinite values are ignored and the result must be numeric. ``as_text``
    names an extra column holding the result as a string, cast once per group rather than once per row.
    """

    output: str
    function: str
    column: ColumnOrName
    group_by: Sequence[ColumnOrName] = ()
    params: Mapping[str, Any] = field(default_factory=dict)
    scope: Column | None = None
    wanted: Column | None = None
    statistic: bool = False
    as_text: str | None = None


def build_aggregate_lookups(
    df: DataFrame, aggregates: Sequence[GroupAggregate]
) -> list[Lookup]:
    """Build one lookup per grouping for joining aggregates back to ``df``. Null keys form their own group."""
    aggs_by_grouping = defaultdict(list)
    for agg in aggregates:
        aggs_by_grouping[frozenset(map(label, agg.group_by))].append(agg)

    lookups = []
    for group_aggs in aggs_by_grouping.values():
        keys = {
            helper_name("group"): to_column(column) for column in group_aggs[0].group_by
        }
        aggregated_df = aggregate_groups(df, keys, group_aggs)
        if all(agg.wanted is not None for agg in group_aggs):
            aggregated_df = aggregated_df.filter(
                any_of(agg.wanted for agg in group_aggs)
            )
        text_cols = {
            agg.as_text: col(agg.output).cast("string")
            for agg in group_aggs
            if agg.as_text
        }
        is_deterministic = all(
            agg.function in _ORDER_INDEPENDENT_FUNCTIONS for agg in group_aggs
        )
        lookup = Lookup(
            aggregated_df.withColumns(text_cols), keys, repeatable=is_deterministic
        )
        is_scoped = all(agg.scope is not None for agg in group_aggs)
        lookups.append(
            lookup.within(any_of(agg.scope for agg in group_aggs))
            if is_scoped
            else lookup
        )
    return lookups


def aggregate_groups(
    df: DataFrame, keys: Mapping[str, Column], aggregates: Sequence[GroupAggregate]
) -> DataFrame:
    """Group by ``keys`` and compute the aggregates. With no keys, return one row even for empty input."""
    aggregated_df = _aggregate(
        _select_aggregate_inputs(df, keys, aggregates), list(keys), aggregates
    )
    _require_numeric_results(aggregated_df.schema, aggregates)
    return aggregated_df


def compute_mode(
    df: DataFrame, column: str, group_by: Sequence[str], count_col: str
) -> DataFrame:
    """Return each group's most frequent non-null ``column`` value and its count. Ties resolve to the smallest value."""
    counts_df = (
        df.filter(col(column).isNotNull())
        .groupBy(*group_by, column)
        .agg(count("*").alias(count_col))
    )
    mode_struct = F.min(
        struct((-col(count_col)).alias("rarity"), col(column).alias("value"))
    )
    return counts_df.groupBy(*group_by).agg(
        mode_struct["value"].alias(column), (-mode_struct["rarity"]).alias(count_col)
    )


def _select_aggregate_inputs(
    df: DataFrame, keys: Mapping[str, Column], aggregates: Sequence[GroupAggregate]
) -> DataFrame:
    """Select the grouping keys and each aggregate's input, aliased to that aggregate's output name."""
    if all(agg.scope is not None for agg in aggregates):
        df = df.filter(any_of(agg.scope for agg in aggregates))

    def build_input_column(agg: GroupAggregate) -> Column:
        column = lit(1) if label(agg.column) == "*" else to_column(agg.column)
        return (column if agg.scope is None else when(agg.scope, column)).alias(
            agg.output
        )

    inputs_df = df.select(
        *(key.alias(name) for name, key in keys.items()),
        *map(build_input_column, aggregates),
    )
    float_cols = {
        name for name, dtype in inputs_df.dtypes if dtype in ("float", "double")
    }
    return inputs_df.withColumns(
        {
            agg.output: finite_or_null(col(agg.output))
            for agg in aggregates
            if agg.statistic and agg.output in float_cols
        }
    )


def _aggregate(
    inputs_df: DataFrame, keys: list[str], aggregates: Sequence[GroupAggregate]
) -> DataFrame:
    result_dfs, native_aggs = [], []
    for agg in aggregates:
        name = agg.output
        if agg.function in _PERCENTILES:
            percentile = 0.5 if agg.function == "median" else agg.params["percentile"]
            result_dfs.append(
                exact_percentiles(inputs_df, col(name), {name: percentile}, keys)
            )
        elif agg.function == _MODE:
            result_dfs.append(
                compute_mode(inputs_df, name, keys, "copies").drop("copies")
            )
        elif agg.function in _APPROXIMATE_PERCENTILES:
            result_dfs.append(_approximate_percentile(inputs_df, keys, agg))
        else:
            native_aggs.append(_build_native_aggregate(agg).alias(name))
    if native_aggs:
        result_dfs.append(inputs_df.groupBy(*keys).agg(*native_aggs))
    if len(result_dfs) == 1:
        return result_dfs[0]
    first_non_null_aggs = [
        first(agg.output, ignorenulls=True).alias(agg.output) for agg in aggregates
    ]
    return union_all(result_dfs).groupBy(*keys).agg(*first_non_null_aggs)


def _approximate_percentile(
    inputs_df: DataFrame, keys: list[str], agg: GroupAggregate
) -> DataFrame:
    """Estimate a percentile with a sketch that supports multi-level merging, unlike Spark's built-in function."""
    name = agg.output
    accuracy = agg.params.get("accuracy", SKETCH_ACCURACY)
    sketches_df = aggregate_sketches(
        inputs_df, keys, {name: quantile_sketch(name, 3 * int(accuracy))}
    )
    return sketches_df.withColumn(
        name, get_sketch_quantile(name, agg.params["percentile"])
    )


def _build_native_aggregate(agg: GroupAggregate) -> Column:
    function, value = agg.function, col(agg.output)
    if function == "count_distinct":
        return count_distinct(value)
    if function in _FIRST_LAST_FUNCTIONS:
        return call_function(function, value, lit(True))
    # Pass the percentile first, regardless of the parameter order in the rule file.
    params = sorted(agg.params.items(), key=lambda param: param[0] != "percentile")
    result = call_function(
        function, value, *(lit(param_value) for _, param_value in params)
    )
    if function in ("skewness", "kurtosis"):
        # Merging partial moments can introduce floating-point noise when the variance is zero.
        return when(F.min(value) < F.max(value), result)
    return result


def _require_numeric_results(
    schema: StructType, aggregates: Sequence[GroupAggregate]
) -> None:
    for agg in aggregates:
        result_type = schema[agg.output].dataType
        if agg.statistic and not isinstance(result_type, NumericType):
            raise ValueError(
                f"aggregate '{agg.function}' of {label(agg.column)} gives "
                f"{result_type.simpleString()}, but a limit can only be compared with a number"
            )
