"""Checks that compare a table-level or per-group aggregate against a limit."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from assayer.checks.base import Condition, register_rule, validate_column_list
from assayer.functions.columns import ColumnOrName, helper_name, label, slugify
from assayer.operators.aggregates import GroupAggregate

# Aggregates known to return a numeric result and use little memory regardless of group size.
CURATED_AGGREGATES = frozenset("""
    approx_count_distinct approx_percentile avg count count_distinct count_if kurtosis max median min mode
    percentile skewness stddev stddev_pop stddev_samp sum var_pop var_samp variance
    """.split())


class UncuratedAggregateWarning(UserWarning):
    """A rule uses a Spark aggregate outside `CURATED_AGGREGATES`."""


@register_rule("dataset")
def is_aggr_not_greater_than(
    column: ColumnOrName,
    limit: float,
    aggr_type: str = "count",
    group_by: Sequence[ColumnOrName] = (),
    aggr_params: Mapping[str, Any] | None = None,
    decimals: int | None = None,
    report_as: str | None = None,
) -> Condition:
    """Fail all rows of a group, or of the table, if the aggregate of its finite values is above ``limit``.

    ``aggr_type`` is any Spark aggregate with a numeric result, and ``aggr_params`` holds its extra
    arguments, such as ``percentile``. ``column`` may be ``*`` to count rows. If ``decimals`` is set, the
    aggregate is rounded before comparison so floating-point error can't push it over the limit.
    ``report_as`` names an output column for the aggregate value.
    """
    return _build_limit_condition(
        "above",
        column,
        limit,
        aggr_type,
        group_by,
        aggr_params or {},
        decimals,
        report_as,
    )


@register_rule("dataset")
def is_aggr_not_less_than(
    column: ColumnOrName,
    limit: float,
    aggr_type: str = "count",
    group_by: Sequence[ColumnOrName] = (),
    aggr_params: Mapping[str, Any] | None = None,
    decimals: int | None = None,
    report_as: str | None = None,
) -> Condition:
    """Like `is_aggr_not_greater_than`, but for an aggregate below ``limit``."""
    return _build_limit_condition(
        "below",
        column,
        limit,
        aggr_type,
        group_by,
        aggr_params or {},
        decimals,
        report_as,
    )


def _build_limit_condition(
    direction: str,
    column: ColumnOrName,
    limit: float,
    aggr_type: str,
    group_by: Sequence[ColumnOrName],
    params: Mapping[str, Any],
    decimals: int | None,
    report_as: str | None,
) -> Condition:
    function = str(aggr_type).lower()
    group_by = validate_column_list(group_by, "group_by", may_be_empty=True)
    if function in ("percentile", "approx_percentile") and "percentile" not in params:
        raise ValueError(f"aggregate '{function}' needs aggr_params with a percentile")
    if function not in CURATED_AGGREGATES:
        warnings.warn(
            f"'{function}' is not a curated aggregate; it runs as Spark defines it and must give a number",
            UncuratedAggregateWarning,
            stacklevel=3,
        )

    aggr_col = helper_name("aggregate")
    text_col = helper_name("text")
    aggr_value = col(aggr_col)
    compared_value = aggr_value if decimals is None else F.round(aggr_value, decimals)
    failed = compared_value > limit if direction == "above" else compared_value < limit
    group_suffix = f" per {', '.join(map(label, group_by))}" if group_by else ""
    aggr_label = f"{function} of {label(column)}{group_suffix}"
    aggregate = GroupAggregate(
        aggr_col,
        function,
        column,
        group_by,
        params,
        wanted=None if report_as else failed,
        statistic=True,
        as_text=text_col,
    )
    return Condition(
        failed=failed,
        message=concat(
            lit(f"{aggr_label} is "),
            col(text_col),
            lit(f", {direction} the limit {limit}"),
        ),
        name=slugify(aggr_label, direction, "limit"),
        aggregates=[aggregate],
        reported={report_as: aggr_value} if report_as else {},
        needs_other_rows=True,
    )
