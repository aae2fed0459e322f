"""Phone, social security, IP and card numbers as people write them, as JVM expressions over whole texts.

A written number is a run of digit groups with one space, dot or hyphen between them. It may begin
with a plus, and a group may stand in brackets. Each is judged whole and never by its parts, so that
a lot or serial number isn't taken for the phone number that happens to lie inside it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    split,
    transform,
    translate,
    when,
    zip_with,
)

from assayer.functions.formats import is_full_match
from assayer.functions.pii import (
    CREDIT_CARD,
    EMAIL_ADDRESS,
    IP_ADDRESS,
    PHONE_NUMBER,
    passes_luhn,
)

US_SSN = "US_SSN"
CONFIDENCE_BY_ENTITY_TYPE = {
    PHONE_NUMBER.entity_type: PHONE_NUMBER.confidence,
    US_SSN: 0.85,
    IP_ADDRESS.entity_type: IP_ADDRESS.confidence,
    CREDIT_CARD.entity_type: CREDIT_CARD.confidence,
}

_DIGIT_GROUP = r"(?:\([0-9]++\)|[0-9]++)"
_NUMBER = rf"\+?{_DIGIT_GROUP}(?:[ .-]{_DIGIT_GROUP})*+"
# Every number of one of the types holds a match of this; most texts don't, and skip the costly search.
_PREFILTER_PATTERN = r"[0-9][0-9 .()-]{5}"
_NATIONAL_PHONE = (
    r"(?:\([0-9]{3}\) |[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|[0-9]{3}-[0-9]{4}"
)
_SSN_PATTERN = "[0-9]{3}-[0-9]{2}-[0-9]{4}"


def detect_number_types(text: Column) -> Column:
    """The type of each personal number outside email addresses, from left to right; empty for null."""
    types = array_compact(
        transform(_extract_numbers(EMAIL_ADDRESS.mask(text)), _classify_number)
    )
    return when(text.rlike(_PREFILTER_PATTERN), types).otherwise(array())


def mask_numbers(text: Column) -> Column:
    """The text with each personal number replaced by ``<ITS_TYPE>``. Mask email addresses first."""
    kept = transform(
        _extract_numbers(text),
        lambda each: coalesce(concat(lit("<"), _classify_number(each), lit(">")), each),
    )
    pieces = zip_with(
        split(text, _NUMBER), kept, lambda gap, number: concat_ws("", gap, number)
    )
    return when(text.rlike(_PREFILTER_PATTERN), array_join(pieces, "")).otherwise(text)


def _extract_numbers(text: Column) -> Column:
    return regexp_extract_all(text, lit(_NUMBER), 0)


def _classify_number(number: Column) -> Column:
    """The first type that the whole number fits, or null."""
    digits = translate(number, "+() .-", "")
    is_international = number.startswith("+") & length(digits).between(8, 15)
    is_card = (
        length(digits).between(13, 19)
        & is_full_match(number, "[0-9 -]+")
        & passes_luhn(digits)
    )
    return (
        when(
            is_international | is_full_match(number, _NATIONAL_PHONE),
            PHONE_NUMBER.entity_type,
        )
        .when(is_full_match(number, _SSN_PATTERN), US_SSN)
        .when(is_full_match(number, IP_ADDRESS.pattern), IP_ADDRESS.entity_type)
        .when(is_card, CREDIT_CARD.entity_type)
    )
