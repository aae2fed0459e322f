"""Detect spikes, drift and volume anomalies in daily time series. Windows assume one row per table per day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    greatest,
    lit,
    median,
    size,
    sort_array,
    weekday,
    when,
)

from assayer.monitoring.series import TABLE_DAY_KEYS


def find_spikes(
    rates: DataFrame, baseline_days: int = 14, min_days: int = 7, sigmas: float = 3.0
) -> DataFrame:
    """Flag days whose ``error_rate`` is more than ``sigmas`` standard deviations above the preceding days' mean.

    The baseline is a trailing window, so later data never changes a flag. Days with fewer than
    ``min_days`` days of history have no baseline and are not flagged.
    """
    baseline_window = _daily_window().rowsBetween(-baseline_days, -1)
    day_count, min_rate, max_rate, mean, stddev = (
        aggregate("error_rate").over(baseline_window)
        for aggregate in (count, F.min, F.max, avg, F.stddev)
    )
    # Floating-point error in the mean of a constant series could otherwise flag an unchanged rate as a spike.
    is_constant = min_rate == max_rate
    limits_df = rates.withColumns(
        {
            "baseline_mean": when(
                day_count >= min_days, when(is_constant, min_rate).otherwise(mean)
            ),
            "upper_limit": when(
                day_count >= min_days,
                when(is_constant, min_rate).otherwise(mean + sigmas * stddev),
            ),
        }
    )
    return limits_df.withColumn(
        "is_spike", coalesce(col("error_rate") > col("upper_limit"), lit(False))
    )


def find_drift(
    rates: DataFrame, recent_days: int = 7, earlier_days: int = 21, factor: float = 2.0
) -> DataFrame:
    """Flag ``up`` or ``down`` drift when the recent and earlier median ``error_rate`` differ by over ``factor`` times.

    Medians are robust to single-day outliers. Days without a full history are excluded.
    """
    recent_window = _daily_window().rowsBetween(1 - recent_days, 0)
    earlier_window = _daily_window().rowsBetween(
        1 - recent_days - earlier_days, -recent_days
    )
    history_df = rates.select(
        *TABLE_DAY_KEYS,
        sort_array(collect_list("error_rate").over(recent_window)).alias("recent"),
        sort_array(collect_list("error_rate").over(earlier_window)).alias("earlier"),
    )
    recent_rate = _median_of_sorted(col("recent"), recent_days)
    earlier_rate = _median_of_sorted(col("earlier"), earlier_days)
    drift = when(recent_rate > factor * earlier_rate, "up").when(
        earlier_rate > factor * recent_rate, "down"
    )
    return history_df.filter(size("earlier") == earlier_days).select(
        *TABLE_DAY_KEYS,
        recent_rate.alias("recent_rate"),
        earlier_rate.alias("earlier_rate"),
        drift.otherwise("none").alias("drift"),
    )


def find_volume_anomalies(
    volumes: DataFrame,
    train_before: date,
    min_training_days: int = 28,
    factor: float = 2.0,
) -> DataFrame:
    """Flag days on or after ``train_before`` whose ``actual_rows`` differs from expected by over ``factor`` times.

    The expected volume is the table's median for that weekday before ``train_before``, falling back to its
    overall training median for an unseen weekday. Tables with fewer than ``min_training_days`` are excluded.
    """
    is_training = col("run_date") < lit(train_before)
    training_volume = when(is_training, col("actual_rows"))
    table_window = Window.partitionBy("input_location")
    weekday_window = Window.partitionBy("input_location", weekday("run_date"))
    baseline_df = volumes.withColumns(
        {
            "training_days": count(training_volume).over(table_window),
            "overall": median(training_volume).over(table_window),
        }
    ).withColumn(
        "expected_rows",
        greatest(
            coalesce(median(training_volume).over(weekday_window), "overall"), lit(0.0)
        ),
    )

    actual = col("actual_rows")
    expected = col("expected_rows")
    return baseline_df.filter(
        ~is_training & (col("training_days") >= min_training_days)
    ).select(
        *TABLE_DAY_KEYS,
        actual,
        expected,
        ((actual > expected * factor) | (actual < expected / factor)).alias(
            "is_anomaly"
        ),
    )


def _daily_window() -> WindowSpec:
    return Window.partitionBy("input_location").orderBy("run_date")


def _median_of_sorted(sorted_values: Column, length: int) -> Column:
    return (get(sorted_values, (length - 1) // 2) + get(sorted_values, length // 2)) / 2
