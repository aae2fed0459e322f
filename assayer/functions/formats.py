"""Strict parsers for numbers, dates and timestamps stored as strings.

Spark's casts accept padding, exponents and short years. That is too lenient for a quality check, so
every parser validates the exact format first. Malformed input returns null and never raises an error.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, try_to_timestamp, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Numeric formats expected in source feeds: no plus sign, exponent, thousands separator or padding.
INTEGER_PATTERN = r"-?[0-9]{1,18}"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"

# Regexes for the fixed-width tokens of a datetime format. Year 0000 is invalid.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    **dict.fromkeys(["yy", "MM", "dd", "HH", "hh", "mm", "ss"], "[0-9]{2}"),
    "[": "(?:",
    "]": ")?",
}
_ZONE_LETTERS = "VzOXxZ"
_FORMAT_TOKEN = re.compile(r"'[^']*'|([A-Za-z])\1*|.")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches; unlike ``$``, this doesn't allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def datetime_format_to_regex(datetime_format: str) -> str:
    """Convert a datetime format to an anchored regex that checks syntax only, not whether the datetime is valid."""
    pattern = "".join(
        _format_token_to_regex(token.group())
        for token in _FORMAT_TOKEN.finditer(datetime_format)
    )
    return rf"\A(?:{pattern})\z"


def matches_datetime_format(text: Column, datetime_format: str) -> Column:
    """Check whether the string is a valid datetime in exactly this format; return null for null input."""
    matches_format = text.rlike(datetime_format_to_regex(datetime_format))
    return when(
        matches_format, try_to_timestamp(text, lit(datetime_format)).isNotNull()
    ).otherwise(matches_format)


def get_zoned_format(datetime_format: str) -> tuple[str, str]:
    """Return the input suffix and format needed to parse a string as UTC, unless the format has a time zone."""
    has_zone = any(
        token.group()[0] in _ZONE_LETTERS
        for token in _FORMAT_TOKEN.finditer(datetime_format)
    )
    return ("", datetime_format) if has_zone else ("|Z", f"{datetime_format}|X")


def parse_timestamp(text: Column, datetime_format: str) -> Column:
    """Parse a timestamp in exactly this format, independent of the session time zone; return null if malformed."""
    suffix, zoned_format = get_zoned_format(datetime_format)
    parsed = try_to_timestamp(concat(text, lit(suffix)), lit(zoned_format))
    return when(text.rlike(datetime_format_to_regex(datetime_format)), parsed)


def try_parse_string(
    text: Column, data_type: DataType, *, allow_nan: bool = True
) -> Column:
    """Parse a string as ``data_type``, returning null on failure. Digits beyond a decimal's scale are truncated."""
    if isinstance(data_type, IntegralType):
        text = when(is_full_match(text, INTEGER_PATTERN), text)
    elif isinstance(data_type, DecimalType):
        truncated = regexp_extract(
            text, rf"{INTEGER_PATTERN}(?:\.[0-9]{{0,{data_type.scale}}})?", 0
        )
        text = when(is_full_match(text, DECIMAL_PATTERN), truncated)
    elif isinstance(data_type, FractionalType):
        text = when(
            is_full_match(
                text, f"{DECIMAL_PATTERN}|NaN" if allow_nan else DECIMAL_PATTERN
            ),
            text,
        )
    elif isinstance(data_type, DateType):
        text = when(matches_datetime_format(text, DATE_FORMAT), text)
    elif isinstance(data_type, (TimestampType, TimestampNTZType)):
        text = when(matches_datetime_format(text, TIMESTAMP_FORMAT), text)
    return text.try_cast(data_type)


def _format_token_to_regex(token: str) -> str:
    if token in _FORMAT_TOKEN_PATTERNS:
        return _FORMAT_TOKEN_PATTERNS[token]
    # Month names, time zones, fractions and quoted literals vary in width, so Spark's parser validates them.
    return ".*" if token[0].isalpha() or token[0] == "'" else re.escape(token)
