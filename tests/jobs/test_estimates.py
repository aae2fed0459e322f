"""Check that approximation and sampling jobs stay within their error bounds of the exact results."""

from __future__ import annotations

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from assayer.checks.aggregates import UncuratedAggregateWarning
from assayer.jobs.dataset_rules import aggregate_limits
from assayer.jobs.discovery.profiles import (
    approximate_profile,
    repeatable_sample,
    trips_profile_workflow,
)
from tests.brute_force import finite_values, exceeds_limit
from tests.support import assert_same_rows, records, get_sample_dir


def group_rows(rows: list[dict], key: str) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def rank_error(sorted_values: list[float], value: float, quantile: float) -> float:
    """Return the distance from the quantile's target rank to the nearest occurrence of ``value``."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, f"{value} is not one of the values"
    return max(
        min_rank - quantile * len(sorted_values),
        quantile * len(sorted_values) - max_rank,
        0,
    )


def test_latency_approx_percentile_check(spark, odd_dir):
    readings_by_machine = group_rows(records(odd_dir, "sensor_readings"), "machine_id")
    for row in aggregate_limits.latency_approx_percentile_check(
        spark, odd_dir
    ).collect():
        readings = readings_by_machine.pop(row.machine_id)
        latencies = finite_values(readings, "latency_ms")
        assert row.value_count == len(latencies)
        assert (
            rank_error(latencies, row.p99, 0.99) <= len(latencies) / 5000 + 1
            if latencies
            else row.p99 is None
        )
        assert (row.failed, row.flagged_rows) == (
            (True, len(readings)) if exceeds_limit(row.p99, 1500) else (False, 0)
        )
    assert not readings_by_machine


def test_daily_users_approx_check(spark):
    data_dir = get_sample_dir("sf0.1")
    orders_by_day = group_rows(records(data_dir, "user_orders"), "order_on")
    within_tolerance = []
    for row in aggregate_limits.daily_users_approx_check(spark, data_dir).collect():
        orders = orders_by_day.pop(row.order_on)
        user_count = len({order["user_id"] for order in orders} - {None})
        assert abs(row.user_estimate - user_count) <= 0.25 * user_count + 2
        assert (row.order_rows, row.warned, row.flagged_rows) == (
            len(orders),
            True,
            len(orders),
        )
        within_tolerance.append(
            abs(row.user_estimate - user_count) <= 0.05 * user_count + 1
        )
    assert not orders_by_day
    assert statistics.mean(within_tolerance) >= 0.5


def test_any_aggregate_check(spark, odd_dir):
    readings_by_sensor = group_rows(records(odd_dir, "sensor_readings"), "sensor_id")
    with pytest.warns(UncuratedAggregateWarning):
        rows = aggregate_limits.any_aggregate_check(spark, odd_dir).collect()
    for row in rows:
        readings = readings_by_sensor.pop(row.sensor_id)
        assert row.picked_value in (finite_values(readings, "reading_value") or [None])
        assert row.warned == exceeds_limit(row.picked_value, 100)
        assert (row.reading_rows, row.flagged_rows) == (
            len(readings),
            len(readings) * row.warned,
        )
    assert not readings_by_sensor


@pytest.mark.parametrize(
    "sample", [None, "sf0.01"], ids=["awkward rows", "more rows than the sketch holds"]
)
def test_approximate_profile(spark, odd_dir, sample):
    data_dir = get_sample_dir(sample) if sample else odd_dir
    items = records(data_dir, "lineitem")
    rows = approximate_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(items[0])
    for row in rows:
        values = [item[row.column_name] for item in items]
        distinct_count = len(set(values) - {None})
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        assert abs(row.distinct_estimate - distinct_count) <= 0.08 * distinct_count + 2
        numbers = (
            finite_values(items, row.column_name)
            if isinstance(values[0], (int, float))
            else []
        )
        for quantile, value in {0.25: row.p25, 0.5: row.p50, 0.75: row.p75}.items():
            assert (
                rank_error(numbers, value, quantile) <= 0.001 * len(numbers) + 1
                if numbers
                else value is None
            )


@pytest.mark.parametrize(
    "sample", [None, "sf0.1"], ids=["below the limit", "cut by the limit"]
)
def test_trips_profile_workflow(spark, odd_dir, sample):
    data_dir = get_sample_dir(sample) if sample else odd_dir
    trips = {trip["trip_id"]: trip for trip in records(data_dir, "taxi_trips")}
    rows = trips_profile_workflow(spark, data_dir).collect()
    ((sample_size, sample_ids),) = {(row.sample_rows, row.sample_ids) for row in rows}
    sampled_trips = [trips[int(trip_id)] for trip_id in sample_ids.split(",")]

    assert sample_size == len(sampled_trips)
    assert (
        sample_size == 1000
        if sample
        else abs(sample_size - 0.3 * len(trips)) <= 3 * math.sqrt(len(trips))
    )
    for row in rows:
        values = finite_values(sampled_trips, row.column_name)
        assert row.null_count == sum(
            trip[row.column_name] is None for trip in sampled_trips
        )
        assert (row.min_value, row.max_value) == (values[0], values[-1])
        assert row.mean == pytest.approx(statistics.mean(values))


def test_repeatable_sample(spark, odd_dir):
    readings = records(odd_dir, "sensor_readings")
    sample_df = repeatable_sample(spark, odd_dir)
    rows = sample_df.collect()
    sample_ids = {row.measurement_id for row in rows}

    sampled_readings = [
        reading for reading in readings if reading["measurement_id"] in sample_ids
    ]
    assert_same_rows(
        rows,
        [[reading[name] for name in sample_df.columns] for reading in sampled_readings],
    )
    for group in [
        readings,
        *group_rows(readings, "ingest_date").values(),
        *group_rows(readings, "sensor_id").values(),
    ]:
        ids = {reading["measurement_id"] for reading in group}
        assert (
            abs(len(ids & sample_ids) - 0.3 * len(ids)) <= 3 * math.sqrt(len(ids)) + 1
        )
