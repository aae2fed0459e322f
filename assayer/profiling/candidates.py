"""Suggest data quality rules from a table's statistics.

Candidate rules reflect the observed data, including any quality issues, so they are marked as proposed for manual review.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, count_if, inline, lit, struct, try_divide

from assayer.functions.columns import is_true, quote
from assayer.plans.declared import PROPOSED, declare_rule, to_rules
from assayer.plans.evaluation import evaluate
from assayer.profiling.summary import NUMERIC_KINDS, collect_distinct_values, profile
from assayer.sources.config import ProfilerConfig


def infer_rules(
    df: DataFrame, config: ProfilerConfig | None = None
) -> list[dict[str, Any]]:
    """Profile all rows of ``df`` and suggest rules. Use the profiler workflow to sample rows or get the statistics."""
    config = config or ProfilerConfig()
    df = df.drop(*config.exclude_columns)
    statistics = profile(
        df, extremes=config.range_types, distinct=["text"], quartiles=()
    )
    return suggest_rules(df, statistics.collect(), config)


def suggest_rules(
    df: DataFrame, statistics: Sequence[Row], config: ProfilerConfig
) -> list[dict[str, Any]]:
    """Build ``COLUMN_present``, ``COLUMN_in_range`` and ``COLUMN_in_list`` rule definitions from profile statistics.

    Each rule is tagged with its ``column_name`` and ``rule_kind``. ``df`` is scanned once more to
    collect the distinct values of low-cardinality text columns only.
    """
    # The distinct count may be approximate, so use a looser cutoff to avoid missing eligible columns.
    low_cardinality_columns = [
        stats.column_name
        for stats in statistics
        if stats.kind == "text"
        and 0 < stats.distinct_count <= 2 * config.max_allowed_values
    ]
    distinct_values = collect_distinct_values(df, low_cardinality_columns)
    return [
        declare_rule(
            function,
            {"column": quote(stats.column_name), **arguments},
            name=f"{stats.column_name}_{rule_kind}",
            criticality=config.criticality,
            status=PROPOSED,
            user_metadata={"column_name": stats.column_name, "rule_kind": rule_kind},
        )
        for stats in statistics
        for rule_kind, function, arguments in _generate_candidates(
            stats, distinct_values.get(stats.column_name, []), config
        )
    ]


def backtest(
    df: DataFrame, baseline_filter: Column, config: ProfilerConfig | None = None
) -> DataFrame:
    """Infer rules from the old rows matching ``baseline_filter``, then count failures in both old and new rows.

    Return one row per rule with ``column_name``, ``rule_kind``, ``old_failed``, ``new_failed`` and ``new_failure_rate``.
    """
    is_baseline = is_true(baseline_filter)
    evaluated_df, results = evaluate(
        df, to_rules(infer_rules(df.filter(baseline_filter), config))
    )
    failure_counts = [
        struct(
            *(
                lit(result.rule.user_metadata[tag])
                for tag in ("column_name", "rule_kind")
            ),
            count_if(result.failed & is_baseline),
            count_if(result.failed & ~is_baseline),
        )
        for result in results
    ]
    rule_stats = array(*failure_counts).cast(
        "array<struct<column_name:string,rule_kind:string,old_failed:long,new_failed:long>>"
    )
    totals = evaluated_df.agg(
        rule_stats.alias("rules"), count_if(~is_baseline).alias("new_rows")
    ).select(inline("rules"), "new_rows")
    return totals.withColumn(
        "new_failure_rate", try_divide("new_failed", "new_rows")
    ).drop("new_rows")


def _generate_candidates(
    stats: Row, distinct_values: list[str], config: ProfilerConfig
) -> Iterator[tuple[str, str, dict]]:
    rejects_empty = config.empty_is_missing and stats.kind == "text"
    missing_count = stats.null_count + (stats.empty_count if rejects_empty else 0)
    if stats.row_count and missing_count / stats.row_count <= config.max_missing_share:
        yield "present", (
            "is_not_null_and_not_empty" if rejects_empty else "is_not_null"
        ), {}
    if stats.kind in config.range_types and (
        bounds := _infer_range_bounds(stats, config.sigmas)
    ):
        yield "in_range", "is_in_range", {
            "min_limit": bounds[0],
            "max_limit": bounds[1],
        }
    if 0 < len(distinct_values) <= config.max_allowed_values:
        yield "in_list", "is_in_list", {"allowed": distinct_values}


def _infer_range_bounds(stats: Row, sigmas: float | None) -> tuple[Any, Any] | None:
    """Return the observed min and max, clipping numeric bounds to ``sigmas`` standard deviations from the mean."""
    if stats.lowest is None:
        return None
    if stats.kind not in NUMERIC_KINDS:
        return stats.lowest, stats.highest
    numeric_type = int if stats.kind == "integer" else float
    min_value = numeric_type(stats.lowest)
    max_value = numeric_type(stats.highest)
    if sigmas is None:
        return min_value, max_value
    if stats.stddev is None:
        return None
    if min_value == max_value:
        # Rounding error can shift the mean of a constant column, producing bounds that exclude every value.
        return min_value, max_value
    return max(min_value, stats.mean - sigmas * stats.stddev), min(
        max_value, stats.mean + sigmas * stats.stddev
    )
