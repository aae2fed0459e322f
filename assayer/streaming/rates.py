"""Compute hourly failure rates by event time for a stream with late data, duplicates and incorrect timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from assayer.functions.columns import named
from assayer.functions.times import days_late, hour_start, as_utc_timestamp
from assayer.plans.results import has_errors
from assayer.plans.run import DEFAULT_COLUMNS, ResultColumns, Run
from assayer.runtime import empty_like
from assayer.sources.config import OutputConfig
from assayer.sources.readers import read_stored
from assayer.sources.writers import update_series
from assayer.streaming.deliveries import union_with_running_counts, is_new_key
from assayer.streaming.sinks import start_foreach_batch


@dataclass(frozen=True)
class HourlyRates:
    """Aggregates hourly failure rates from a stream of checked rows arriving in ``arrival_date`` order.

    Attributes:
        key: the deduplication key column; duplicate deliveries are counted once.
        event_time: the timezone-naive timestamp column, from the producer's clock.
        max_days_late: the allowed lateness; rows that exceed it, or arrive before their event date, are excluded.
    """

    key: str
    event_time: str
    arrival_date: str
    group_by: Sequence[str] = ()
    max_days_late: int = 2
    columns: ResultColumns = DEFAULT_COLUMNS

    def start(self, checked_df: DataFrame, output: OutputConfig) -> StreamingQuery:
        """Start a query that maintains the rates, including incomplete hours, in a day-partitioned Parquet dataset.

        The only state is one count per delivery, which is evicted once no more duplicates can arrive.
        Out-of-range timestamps are filtered before the watermark, so producer clock skew can't make
        other rows late. Each hour records the last batch merged into it, so replays are idempotent.
        """
        on_time_df = self._timely(checked_df)
        watermarked_df = on_time_df.withWatermark(
            "instant", f"{self.max_days_late + 1} days"
        )
        deliveries_df = union_with_running_counts(
            on_time_df, ["delivery", "instant"], watermarked_df
        )

        def merge_batch(batch_df: DataFrame, run: Run) -> None:
            deduplicated_df = (
                batch_df.groupBy("key")
                .agg(when(is_new_key(), F.max("row")).alias("row"))
                .dropna(subset="row")
            )
            update_series(
                self._rates(deduplicated_df.select("row.*"), run.id),
                output.location,
                "hour_start",
                "day",
                self._sum,
            )

        return start_foreach_batch(
            deliveries_df,
            output,
            Run("hourly_rates"),
            merge_batch,
            output_mode="update",
        )

    def stored(self, checked_df: DataFrame, output: OutputConfig) -> DataFrame:
        """Read the output of `start`: ``row_count``, ``failed_rows`` and ``failure_rate`` per ``hour_start`` and group."""
        schema = (
            self._rates(self._timely(empty_like(checked_df)), "")
            .drop("last_batch")
            .schema
        )
        return read_stored(checked_df.sparkSession, output, schema).select(
            *map(named, schema.names)
        )

    def _timely(self, checked_df: DataFrame) -> DataFrame:
        event_time = named(self.event_time)
        return checked_df.filter(
            days_late(event_time, named(self.arrival_date)).between(
                0, self.max_days_late
            )
        ).select(
            has_errors(self.columns).alias("failed"),
            named(self.key).alias("delivery"),
            as_utc_timestamp(event_time).alias("instant"),
            hour_start(event_time).alias("hour_start"),
            *map(named, self.group_by),
        )

    def _rates(self, deliveries_df: DataFrame, batch_run_id: str) -> DataFrame:
        return self._per_hour(
            deliveries_df, count("*"), count_if("failed"), lit(batch_run_id)
        )

    def _sum(self, existing_df: DataFrame, added: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("is_added", lit(False)).unionByName(
            added.withColumn("is_added", lit(True))
        )
        is_replay = F.min("last_batch") == F.max("last_batch")
        totals = (
            when(is_replay, F.max(name)).otherwise(F.sum(name))
            for name in ("row_count", "failed_rows")
        )
        return self._per_hour(combined_df, *totals, max_by("last_batch", "is_added"))

    def _per_hour(
        self, df: DataFrame, rows: Column, failed: Column, last_batch: Column
    ) -> DataFrame:
        return df.groupBy("hour_start", *map(named, self.group_by)).agg(
            rows.alias("row_count"),
            failed.alias("failed_rows"),
            (failed / rows).alias("failure_rate"),
            last_batch.alias("last_batch"),
        )
