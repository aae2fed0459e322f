"""Row-level checks that validate a single column value.

Nulls pass all but the two null checks. Bounds are inclusive, NaN is greater than any number and
strings are compared exactly. Messages omit the value: it is already in the row, it may be PII,
and a constant message is cheap to build and store.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    lit,
    rlike,
    timestamp_micros,
    unix_micros,
    when,
)

from assayer.checks.base import Condition, register_rule
from assayer.functions.columns import (
    ColumnOrName,
    any_of,
    is_missing,
    label,
    literal,
    slugify,
    to_column,
)
from assayer.functions.formats import (
    DATE_FORMAT,
    TIMESTAMP_FORMAT,
    matches_datetime_format,
    parse_timestamp,
)
from assayer.functions.times import as_utc, is_temporal_type, as_utc_timestamp

_MAX_VALUES_IN_MESSAGE = 10


@register_rule("row")
def is_not_null(column: ColumnOrName) -> Condition:
    """Fail null values."""
    return Condition(
        to_column(column).isNull(),
        f"{label(column)} is null",
        slugify(column, "is_null"),
    )


@register_rule("row")
def is_not_null_and_not_empty(column: ColumnOrName) -> Condition:
    """Fail nulls and empty strings. Whitespace-only strings pass."""
    message = f"{label(column)} is null or empty"
    return Condition(
        is_missing(to_column(column)), message, slugify(column, "is_null_or_empty")
    )


@register_rule("row")
def is_in_list(column: ColumnOrName, allowed: Collection[Any]) -> Condition:
    """Fail values that are not in ``allowed``."""
    if not isinstance(allowed, (list, tuple, set, frozenset)):
        raise ValueError(f"allowed must be a list of values, got {allowed!r}")
    # A null in the list would make SQL IN return null for every unlisted value, letting it pass.
    allowed_values = [entry for entry in allowed if entry is not None]
    allowed_summary = (
        allowed_values
        if len(allowed_values) <= _MAX_VALUES_IN_MESSAGE
        else f"the {len(allowed_values)} allowed values"
    )
    value = to_column(column)
    failed = value.isNotNull() & ~value.isin(*map(literal, allowed_values))
    return Condition(
        failed,
        f"{label(column)} is not one of {allowed_summary}",
        slugify(column, "not_in_list"),
    )


@register_rule("row")
def is_in_range(column: ColumnOrName, min_limit: Any, max_limit: Any) -> Condition:
    """Fail values below ``min_limit`` or above ``max_limit``. Each limit is a literal or a Column."""
    value = to_column(column)
    failed = (value < literal(min_limit)) | (value > literal(max_limit))
    message = f"{label(column)} is outside {label(min_limit)} to {label(max_limit)}"
    return Condition(failed, message, slugify(column, "not_in_range"))


@register_rule("row")
def is_not_less_than(column: ColumnOrName, limit: Any) -> Condition:
    """Fail values below ``limit``."""
    message = f"{label(column)} is below {label(limit)}"
    return Condition(
        to_column(column) < literal(limit), message, slugify(column, "less_than_limit")
    )


@register_rule("row")
def is_not_greater_than(column: ColumnOrName, limit: Any) -> Condition:
    """Fail values above ``limit``."""
    message = f"{label(column)} is above {label(limit)}"
    return Condition(
        to_column(column) > literal(limit),
        message,
        slugify(column, "greater_than_limit"),
    )


@register_rule("row")
def regex_match(column: ColumnOrName, regex: str) -> Condition:
    r"""Fail values that contain no match for the Java regex. Anchor it with ``\A`` and ``\z`` for a full match."""
    message = f"{label(column)} doesn't match {regex}"
    return Condition(
        ~rlike(to_column(column), lit(regex)),
        message,
        slugify(column, "not_matching_regex"),
    )


@register_rule("row")
def length_bounds(
    column: ColumnOrName, min_length: int | None = None, max_length: int | None = None
) -> Condition:
    """Fail strings with fewer code points than ``min_length`` or more than ``max_length``."""
    length = F.length(to_column(column))
    violations = {}
    if min_length is not None:
        violations[f"shorter than {min_length}"] = length < min_length
    if max_length is not None:
        violations[f"longer than {max_length}"] = length > max_length
    if not violations:
        raise ValueError("give min_length, max_length or both")
    message = f"{label(column)} is {' or '.join(violations)} characters"
    return Condition(
        any_of(violations.values()), message, slugify(column, "bad_length")
    )


@register_rule("row")
def is_not_in_future(
    column: ColumnOrName,
    offset: int = 0,
    now: datetime | str | None = None,
    format: str | None = None,
) -> Condition:
    """Fail timestamps more than ``offset`` seconds after ``now``; naive timestamps are treated as UTC.

    ``now`` defaults to the run's ``as_of`` time, falling back to the start of the run or micro-batch.
    If ``format`` is set, strings are parsed strictly in that format, and unparseable values pass.
    """
    value = to_column(column)
    timestamp = as_utc_timestamp(value)
    if format is not None:
        timestamp = when(is_temporal_type(value), timestamp).otherwise(
            parse_timestamp(value.cast("string"), format)
        )
    reference_time = current_timestamp() if now is None else lit(as_utc(now))
    failed = timestamp > timestamp_micros(
        unix_micros(reference_time) + int(offset * 1_000_000)
    )
    message = f"{label(column)} lies more than {offset} seconds in the future"
    return Condition(failed, message, slugify(column, "in_future"))


@register_rule("row")
def is_valid_date(column: ColumnOrName, format: str = DATE_FORMAT) -> Condition:
    """Fail strings that aren't valid dates in exactly this format. Values of a date or timestamp type pass."""
    message = f"{label(column)} is not a date in the layout {format}"
    return Condition(
        _violates_datetime_format(to_column(column), format),
        message,
        slugify(column, "invalid_date"),
    )


@register_rule("row")
def is_valid_timestamp(
    column: ColumnOrName, format: str = TIMESTAMP_FORMAT
) -> Condition:
    """Fail strings that aren't valid timestamps in exactly this format. Values of a date or timestamp type pass."""
    message = f"{label(column)} is not a timestamp in the layout {format}"
    return Condition(
        _violates_datetime_format(to_column(column), format),
        message,
        slugify(column, "invalid_timestamp"),
    )


def _violates_datetime_format(value: Column, datetime_format: str) -> Column:
    return ~is_temporal_type(value) & ~matches_datetime_format(
        value.cast("string"), datetime_format
    )
