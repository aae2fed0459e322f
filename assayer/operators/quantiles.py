"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here a sketch
first brackets each target rank with a lower and an upper bound. Values outside the brackets are
then clamped to a bound, which preserves the values at the target ranks, and equal values are counted
before the shuffle. Only the distinct values inside the brackets, about 0.1% of a group per
percentile, are sorted. If that could still be too many, they are materialized and sorted across
tasks or, if the result must stay lazy, the brackets are narrowed with a second sketch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lit,
    try_divide,
    when,
)

from assayer.functions.columns import helper_name, named, sql_literal
from assayer.operators.lookup import join_lookup
from assayer.operators.ordering import with_running_total
from assayer.operators.sketches import Sketch, aggregate_sketches, total
from assayer.runtime import inputs_are_fixed, is_small

SKETCH_ACCURACY = 10_000
# Four times the sketch's maximum rank error. In groups of more than SKETCH_ACCURACY values this also
# covers the two adjacent ranks used for interpolation; smaller groups are not clamped.
_RANK_ERROR_MARGIN = 4 / SKETCH_ACCURACY
# Narrowing divides a bracket into this many steps and keeps five. Each is five times the sketch's maximum rank error.
_STEPS = SKETCH_ACCURACY // 5


def exact_percentiles(
    df: DataFrame,
    value: Column,
    percentiles: Mapping[str, float],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group that has a non-null value, with a column per entry of ``percentiles``.

    A percentile p is interpolated linearly at position p * (n - 1) of the n sorted values.
    """
    if not all(0 <= quantile <= 1 for quantile in percentiles.values()):
        raise ValueError(
            f"percentiles must lie between 0 and 1, got {list(percentiles.values())}"
        )
    keys = [named(name) for name in group_by]
    quantiles = sorted(set(percentiles.values()))
    value_col, bounds_col, freq_col, cum_count_col, count_col = map(
        helper_name, ("number", "edges", "copies", "reached", "count")
    )

    values_df = df.select(*keys, value.cast("double").alias(value_col)).filter(
        col(value_col).isNotNull()
    )
    fits_one_task = is_small(df, share=2 * _RANK_ERROR_MARGIN * len(quantiles))
    brackets_df = _estimate_brackets(
        values_df, group_by, value_col, quantiles, in_teams=not fits_one_task
    ).toDF(*group_by, count_col, bounds_col)
    if not (fits_one_task or inputs_are_fixed()):
        grouped = join_lookup(values_df, brackets_df, group_by).groupBy(
            *keys, count_col
        )
        narrowed_bounds = [
            _narrow_bracket(col(value_col), col(bounds_col), index, quantile)
            for index, quantile in enumerate(quantiles)
        ]
        brackets_df = grouped.agg(concat(*narrowed_bounds).alias(bounds_col))
        fits_one_task = True
    value_counts_df = (
        join_lookup(values_df, brackets_df, group_by)
        .groupBy(
            *keys,
            count_col,
            _clamp_to_brackets(col(value_col), col(bounds_col), len(quantiles)).alias(
                value_col
            ),
        )
        .agg(count("*").alias(freq_col))
    )
    ranked_df = with_running_total(
        value_counts_df,
        [*group_by, count_col],
        value_col,
        freq_col,
        cum_count_col,
        short_groups=fits_one_task,
    )
    return ranked_df.groupBy(*keys).agg(
        *(
            _interpolate(
                col(value_col),
                col(cum_count_col),
                (col(count_col) - 1) * float(quantile),
            ).alias(name)
            for name, quantile in percentiles.items()
        )
    )


def _estimate_brackets(
    values_df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Sequence[float],
    in_teams: bool,
) -> DataFrame:
    """Return each group's count and an array of alternating lower and upper bounds (null for small groups).

    ``in_teams`` enables two-level aggregation. A quantile of the whole group lies between the minimum
    and maximum of that quantile across its merge groups.
    """
    bound_quantiles = [
        min(max(quantile + sign * _RANK_ERROR_MARGIN, 0.0), 1.0)
        for quantile in quantiles
        for sign in (-1, 1)
    ]
    estimates_sql = f"approx_percentile({value_col}, array({', '.join(map(sql_literal, bound_quantiles))}), {SKETCH_ACCURACY})"
    bound_sketches = {
        helper_name("edge"): Sketch(
            f"{estimates_sql}[{index}]", "max({})" if index % 2 else "min({})"
        )
        for index in range(len(bound_quantiles))
    }
    keys = [named(name) for name in group_by]
    count_col = helper_name("count")
    sketches = {count_col: total(), **bound_sketches}
    if in_teams:
        aggregated_df = aggregate_sketches(values_df, group_by, sketches)
    else:
        aggregated_df = values_df.groupBy(*keys).agg(
            *(expr(sketch.build).alias(name) for name, sketch in sketches.items())
        )
    return aggregated_df.select(
        *keys, count_col, when(col(count_col) > SKETCH_ACCURACY, array(*bound_sketches))
    )


def _narrow_bracket(
    value: Column, bounds: Column, index: int, quantile: float
) -> Column:
    """Build an aggregate that tightens one bracket's bounds, using a sketch of only the values inside it."""
    lower = bounds[2 * index]
    upper = bounds[2 * index + 1]
    value_in_bracket = when((value > lower) & (value < upper), value)
    quantile_grid = from_json(
        lit(str([step / _STEPS for step in range(_STEPS + 1)])), "array<double>"
    )
    grid_values = when(
        count(value_in_bracket) > SKETCH_ACCURACY,
        approx_percentile(value_in_bracket, quantile_grid, SKETCH_ACCURACY),
    )
    rank_in_bracket = (count("*") - 1) * float(quantile) - count_if(value <= lower)
    step = floor(
        try_divide(rank_in_bracket * _STEPS, count(value_in_bracket))
    ).try_cast("int")
    narrowed_bounds = coalesce(get(grid_values, step - 2), F.min(lower)), coalesce(
        get(grid_values, step + 3), F.max(upper)
    )
    return when(F.min(lower).isNotNull(), array(*narrowed_bounds))


def _clamp_to_brackets(value: Column, bounds: Column, num_brackets: int) -> Column:
    clamped = when(bounds.isNull(), value)
    for lower_index in range(0, 2 * num_brackets, 2):
        clamped = clamped.when(
            value <= bounds[lower_index + 1], greatest(value, bounds[lower_index])
        )
    return clamped.otherwise(bounds[2 * num_brackets - 1])


def _interpolate(value: Column, cum_count: Column, position: Column) -> Column:
    """Build an aggregate that interpolates the value at ``position`` from each distinct value's cumulative count."""
    lower = F.min(when(cum_count > floor(position), value))
    upper = F.min(when(cum_count > ceil(position), value))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
