"""Aggregate the long-format metrics table into per-run summaries and daily time series.

Metrics are always aggregated first, so a table checked every few seconds contributes no more rows
to downstream window functions than one checked daily.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, trunc, when

from assayer.functions.columns import all_of
from assayer.monitoring.metrics import ERROR_ROWS, INPUT_ROWS, WARNING_ROWS

TABLE_DAY_KEYS = ("input_location", "run_date")
GRAINS = ("day", "week", "month", "quarter", "year")
# Maps each row count column of the run summary to its source metric.
ROW_COUNTS = {
    "input_rows": INPUT_ROWS,
    "error_rows": ERROR_ROWS,
    "warning_rows": WARNING_ROWS,
}


def summarize_runs(metrics_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Pivot metrics to one row per run with ``run_date`` and the `ROW_COUNTS` columns. Missing metrics are null.

    Duplicate metrics are counted once. ``extra_keys`` are additional grouping columns that identify a run.
    """
    name = col("metric_name")
    value = col("metric_value").cast("bigint")
    count_aggs = [
        F.max(when(name == metric, value)).alias(column)
        for column, metric in ROW_COUNTS.items()
    ]
    runs_df = metrics_df.groupBy(
        "run_id", "input_location", "run_time", *extra_keys
    ).agg(*count_aggs)
    return runs_df.withColumn("run_date", col("run_time").cast("date"))


def is_complete() -> Column:
    """Return a condition that is true for runs that reported all three row counts."""
    return all_of(col(column).isNotNull() for column in ROW_COUNTS)


def fraction_of_input(row_count: Column, input_rows: Column) -> Column:
    """Return ``row_count / input_rows``, or null if there were no input rows."""
    return when(input_rows > 0, row_count / input_rows)


def failure_rates(metrics_df: DataFrame, grain: str = "day") -> DataFrame:
    """Compute error and warning rates per table and period from summed row counts.

    ``grain`` must be one of `GRAINS`, and ``run_date`` is the first day of the period.
    Incomplete runs are counted but excluded from the sums.
    """
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, got {grain!r}")
    period_start = col("run_date") if grain == "day" else trunc("run_date", grain)
    is_complete_run = is_complete()
    totals_df = (
        summarize_runs(metrics_df)
        .groupBy("input_location", period_start.alias("run_date"))
        .agg(
            count_if(is_complete_run).alias("complete_runs"),
            count_if(~is_complete_run).alias("incomplete_runs"),
            *(
                F.sum(when(is_complete_run, col(column)).otherwise(0)).alias(column)
                for column in ROW_COUNTS
            ),
        )
    )
    return totals_df.withColumns(
        {
            f"{severity}_rate": fraction_of_input(
                col(f"{severity}_rows"), col("input_rows")
            )
            for severity in ("error", "warning")
        }
    )


def daily_error_rates(metrics_df: DataFrame) -> DataFrame:
    """Compute ``error_rate`` per table and day, over runs with non-empty input and a reported error count."""
    eligible_runs_df = summarize_runs(metrics_df).filter(
        (col("input_rows") > 0) & col("error_rows").isNotNull()
    )
    return eligible_runs_df.groupBy(*TABLE_DAY_KEYS).agg(
        (F.sum("error_rows") / F.sum("input_rows")).alias("error_rate")
    )


def daily_volumes(metrics_df: DataFrame) -> DataFrame:
    """Compute ``actual_rows`` per table and day as the sum of all reported input row counts."""
    input_counts_df = metrics_df.filter(
        (col("metric_name") == INPUT_ROWS) & col("metric_value").isNotNull()
    )
    return (
        summarize_runs(input_counts_df)
        .groupBy(*TABLE_DAY_KEYS)
        .agg(F.sum("input_rows").alias("actual_rows"))
    )
