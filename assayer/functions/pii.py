"""Pattern recognizers for personal data, as JVM expressions over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat_ws,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    translate,
    when,
    zip_with,
)

DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class Recognizer:
    """Finds one kind of personal data by a Java regular expression.

    ``confidence`` says how rarely other text looks the same. Every match holds the substring
    ``needle`` and a match of the simpler expression ``probe``; most texts lack one of the two, and
    skip the costly search. ``verify`` can reject matches, as a checksum does.
    """

    entity_type: str
    pattern: str
    confidence: float
    needle: str = ""
    probe: str | None = None
    verify: Callable[[Column], Column] | None = None

    def candidates(self, text: Column) -> Column:
        """The pattern's matches from left to right, before verification; empty for null."""
        found = regexp_extract_all(text, lit(self.pattern), 0)
        return when(self._may_occur_in(text), found).otherwise(array())

    def matches(self, text: Column) -> Column:
        """The verified matches from left to right; empty for null."""
        candidates = self.candidates(text)
        return F.filter(candidates, self.verify) if self.verify else candidates

    def count(self, text: Column) -> Column:
        """The number of verified matches; 0 for null."""
        return size(self.matches(text))

    def occurs_in(self, text: Column) -> Column:
        """Whether there is a match; stops at the first one where no verification is needed."""
        if self.verify:
            return self.count(text) > 0
        return self._may_occur_in(text) & text.rlike(self.pattern)

    def mask(self, text: Column) -> Column:
        """The text with every verified match replaced by ``<ENTITY_TYPE>``."""
        placeholder = f"<{self.entity_type}>"
        if self.verify:
            kept = transform(
                self.candidates(text),
                lambda m: when(self.verify(m), placeholder).otherwise(m),
            )
            pieces = zip_with(
                split(text, self.pattern), kept, lambda gap, m: concat_ws("", gap, m)
            )
            masked = array_join(pieces, "")
        else:
            masked = regexp_replace(text, self.pattern, placeholder)
        return when(self._may_occur_in(text), masked).otherwise(text)

    def _may_occur_in(self, text: Column) -> Column:
        has_needle = text.contains(self.needle)
        return has_needle & text.rlike(self.probe) if self.probe else has_needle


def passes_luhn(digits: Column) -> Column:
    """The card checksum: every second digit from the right is doubled, and all digits sum to a multiple of ten."""

    def weight(digit: Column, place: Column) -> Column:
        doubled_digit_sum = translate(digit, "0123456789", "0246813579")
        return when(place % 2 == 1, doubled_digit_sum).otherwise(digit).cast("int")

    weights = transform(split(reverse(digits), ""), weight)
    return aggregate(weights, lit(0), lambda total, value: total + value) % 10 == 0


def _with_digit_boundaries(pattern: str) -> str:
    return f"(?<![0-9]){pattern}(?![0-9])"


_EMAIL_LOCAL_PART_CHAR = "[a-zA-Z0-9._%+-]"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"

# A match is tried only where a run of mailbox characters begins or the last match ended. That
# finds the same addresses as trying everywhere, but in linear time on very long runs.
EMAIL_ADDRESS = Recognizer(
    "EMAIL_ADDRESS",
    rf"(?:\G|(?<!{_EMAIL_LOCAL_PART_CHAR})){_EMAIL_LOCAL_PART_CHAR}++@[a-zA-Z0-9.-]+\.[a-zA-Z]{{2,}}",
    confidence=1.0,
    needle="@",
)
PHONE_NUMBER = Recognizer(
    "PHONE_NUMBER",
    _with_digit_boundaries(r"(?:\+1 )?(?:\([0-9]{3}\) )?[0-9]{3}-[0-9]{4}"),
    confidence=0.75,
    needle="-",
    probe="-[0-9]{4}",
)
IP_ADDRESS = Recognizer(
    "IP_ADDRESS",
    _with_digit_boundaries(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
    confidence=0.6,
    probe=r"\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]",
)
CREDIT_CARD = Recognizer(
    "CREDIT_CARD",
    _with_digit_boundaries("[0-9]{16}"),
    confidence=0.9,
    probe="[0-9][0-9]{15}",
    verify=passes_luhn,
)

RECOGNIZERS = {
    known.entity_type: known
    for known in (EMAIL_ADDRESS, PHONE_NUMBER, IP_ADDRESS, CREDIT_CARD)
}


def select_recognizers(
    entities: Iterable[str | Recognizer] | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> list[Recognizer]:
    """The recognizers for ``entities`` (by default all built-in ones) whose confidence reaches ``threshold``."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"threshold must lie between 0 and 1, got {threshold}")
    chosen = []
    for entity in RECOGNIZERS if entities is None else entities:
        if isinstance(entity, str) and entity not in RECOGNIZERS:
            raise ValueError(
                f"no pattern recognizes {entity!r}; built in are {', '.join(RECOGNIZERS)}"
            )
        chosen.append(RECOGNIZERS[entity] if isinstance(entity, str) else entity)
    return [recognizer for recognizer in chosen if recognizer.confidence >= threshold]
