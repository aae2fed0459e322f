"""The identity and settings of a check run, recorded in its issues and metrics."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple


class ResultColumns(NamedTuple):
    """The names of the two columns that hold a row's issues."""

    errors: str = "_errors"
    warnings: str = "_warnings"


DEFAULT_COLUMNS = ResultColumns()


@dataclass(frozen=True)
class Run:
    """A single execution of rules against a dataset.

    Attributes:
        user_metadata: added to every issue; rule-level metadata takes precedence.
        as_of: overrides ``started_at`` as the current time for checks. Set it to make a backfill reproducible.
        batch_no: the micro-batch ID, if the run processes one batch of a stream.
    """

    name: str = "quality_check"
    columns: ResultColumns = DEFAULT_COLUMNS
    user_metadata: Mapping[str, str] = field(default_factory=dict)
    as_of: datetime | None = None
    batch_no: int | None = None
    id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
