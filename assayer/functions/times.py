"""Time arithmetic on zone-less timestamps that doesn't depend on the session's time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    hour,
    lit,
    make_dt_interval,
    timestamp_seconds,
    typeof,
    when,
)

# Matches the names of the types that hold a time, as opposed to text that spells one.
TEMPORAL_TYPE_PATTERN = "^(date|timestamp)"


def is_temporal_type(value: Column) -> Column:
    """Whether the value has a date or timestamp type. The test folds away."""
    return typeof(value).rlike(TEMPORAL_TYPE_PATTERN)


def as_utc(time: datetime | str) -> datetime:
    """A time or its ISO text with a zone, which is UTC unless it has one."""
    time = datetime.fromisoformat(time) if isinstance(time, str) else time
    return time if time.tzinfo else time.replace(tzinfo=UTC)


def as_utc_timestamp(time: Column) -> Column:
    """A time as a ``timestamp``, the type that watermarks require. Dates and zone-less times are read as UTC."""
    since_epoch = time.try_cast("timestamp_ntz") - lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    from_wall_clock = timestamp_seconds(since_epoch.try_cast("decimal(18,6)"))
    return when(typeof(time) == "timestamp", time.try_cast("timestamp")).otherwise(
        from_wall_clock
    )


def hour_start(wall_clock: Column) -> Column:
    """The start of the clock hour. ``date_trunc`` would shift times that the session's zone skips."""
    return wall_clock.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(wall_clock)
    )


def days_late(event_time: Column, arrival_date: Column) -> Column:
    """Calendar days from an event to its arrival; negative if its clock runs ahead."""
    return datediff(arrival_date, event_time.cast("date"))
