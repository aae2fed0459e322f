"""Tests for time series, quality scores and alerts derived from run metrics."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from assayer import InvalidRuleError, apply_checks
from assayer.monitoring.alerts import find_drift, find_spikes, find_volume_anomalies
from assayer.monitoring.reports import count_failures_per_rule
from assayer.monitoring.scores import Weights, domain_scores, table_scores
from assayer.monitoring.series import failure_rates
from assayer.plans.declared import declare_rule
from tests.support import assert_same_rows, column, frame, create_indexed_df

MONDAY = date(2025, 3, 3)


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def make_metrics_df(spark, runs):
    """Build long-format metrics from (table, domain, day offset, input count, error count, warning count) tuples."""
    rows = [
        (
            f"run_{run_index}",
            table,
            domain,
            datetime(2025, 3, 3, 12) + timedelta(day_offset),
            f"{metric}_row_count",
            count,
        )
        for run_index, (table, domain, day_offset, *counts) in enumerate(runs)
        for metric, count in zip(("input", "error", "warning"), counts)
    ]
    run_schema = "run_id string, input_location string, data_domain string, run_time timestamp_ntz"
    return frame(spark, f"{run_schema}, metric_name string, metric_value bigint", rows)


def make_series_df(spark, value_col, values):
    schema = f"input_location string, run_date date, {value_col} double"
    return frame(
        spark,
        schema,
        [("t", day(day_offset), value) for day_offset, value in enumerate(values)],
    )


def test_failure_rates_are_ratios_of_sums_over_deduplicated_complete_runs(spark):
    metrics_df = make_metrics_df(
        spark,
        [
            ("t", None, 0, 10, 5, 0),
            ("t", None, 0, 90, 5, 9),
            ("t", None, 1, 50, None, 0),
        ],
    )
    result_cols = ["run_date", "complete_runs", "incomplete_runs", "error_rate"]

    daily_rates = (
        failure_rates(metrics_df.union(metrics_df)).select(*result_cols).collect()
    )
    assert_same_rows(daily_rates, [(day(0), 2, 0, 0.1), (day(1), 0, 1, None)])
    assert failure_rates(metrics_df, "week").select(*result_cols).collect() == [
        (MONDAY, 2, 1, 0.1)
    ]
    with pytest.raises(ValueError, match="grain"):
        failure_rates(metrics_df, "fortnight")


def test_week_score_uses_rolling_seven_day_window_and_weights(spark):
    metrics_df = make_metrics_df(
        spark,
        [
            ("t", None, 0, 10, 10, 10),
            ("t", None, 6, 10, 0, 10),
            ("t", None, 7, 10, 0, 0),
        ],
    )
    scores_df = table_scores(metrics_df, Weights(error=3, warning=1)).orderBy(
        "score_date"
    )
    assert scores_df.select("day_score", "week_score").collect() == [
        (0, 0),
        (75, 37.5),
        (100, 87.5),
    ]
    with pytest.raises(ValueError, match="weights"):
        Weights(0, 0)


def test_rollup_scores_use_summed_counts_and_always_include_overall_row(spark):
    metrics_df = make_metrics_df(
        spark,
        [
            ("a", "sales", 0, 90, 0, 0),
            ("b", "sales", 0, 10, 10, 10),
            ("b", None, 1, 100, 0, 0),
        ],
    )
    rollup_df = (
        domain_scores(metrics_df)
        .filter("level <> 'table'")
        .select("data_domain", "table_count", "score")
    )
    assert_same_rows(
        rollup_df.collect(),
        [("sales", 2, 90.0), ("unassigned", 1, 100.0), (None, 2, 95.0)],
    )
    assert domain_scores(make_metrics_df(spark, [])).select(
        "level", "score"
    ).collect() == [("overall", None)]


def test_spike_detection_requires_baseline_and_ignores_constant_rate(spark):
    short_series = [0.1] * 6 + [0.9]
    steady_series = [0.1] * 15 + [0.1001, 0.1]
    assert (
        find_spikes(make_series_df(spark, "error_rate", short_series))
        .filter("is_spike")
        .isEmpty()
    )
    assert column(
        find_spikes(make_series_df(spark, "error_rate", steady_series)).filter(
            "is_spike"
        ),
        "run_date",
    ) == [day(15)]


@pytest.mark.parametrize(
    ("last_week", "drift"),
    [
        ([0.1] * 4 + [0.9] * 3, "none"),
        ([0.1] * 3 + [0.9] * 4, "up"),
        ([0.2] * 7, "none"),
        ([0.0] * 7, "down"),
    ],
)
def test_drift_requires_sustained_change(spark, last_week, drift):
    assert column(
        find_drift(make_series_df(spark, "error_rate", [0.1] * 21 + last_week)), "drift"
    ) == [drift]


def test_volume_anomalies_use_same_weekday_baseline(spark):
    baseline_week = [1000] * 5 + [100] * 2
    volumes_df = make_series_df(
        spark,
        "actual_rows",
        baseline_week * 4 + [100, 1050, 1000, 1000, 1000, 1000, 105],
    )
    assert column(
        find_volume_anomalies(volumes_df, day(28)).filter("is_anomaly"), "run_date"
    ) == [day(28), day(33)]
    assert find_volume_anomalies(volumes_df, day(27)).isEmpty()


def test_failure_counts_require_uniquely_named_rules(spark):
    rules = [
        declare_rule("is_not_null", {"column": name}, name=f"{name}_known")
        for name in ("id", "value")
    ]
    checked_df = apply_checks(create_indexed_df(spark, "int", [None, None, 1]), rules)
    counts_df = count_failures_per_rule(checked_df, rules).select(
        "rule_name", "failed_rows"
    )
    assert dict(counts_df.collect()) == {"id_known": 0, "value_known": 2}
    with pytest.raises(InvalidRuleError, match="a name of its own"):
        count_failures_per_rule(
            checked_df, [declare_rule("is_not_null", {"column": "id"})]
        )
