"""Rule objects: a check with its arguments, a criticality, and an optional name, filter and metadata."""

from __future__ import annotations

import inspect
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from assayer.checks.base import Check, Condition
from assayer.functions.columns import ColumnOrName, is_true, label, slugify

ERROR = "error"
WARN = "warn"
CRITICALITIES = (ERROR, WARN)


class InvalidRuleError(ValueError):
    """Raised when a rule definition is malformed, regardless of the input data."""


@dataclass(frozen=True)
class Rule:
    """A configured check. Rows that don't match the SQL ``filter`` pass and are excluded from its aggregates."""

    check: Check
    arguments: Mapping[str, Any] = field(default_factory=dict)
    name: str | None = None
    criticality: str = ERROR
    filter: str | None = None
    user_metadata: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.criticality not in CRITICALITIES:
            raise InvalidRuleError(
                f"criticality must be 'error' or 'warn', got {self.criticality!r}"
            )
        _bind_arguments(self.check, (), self.arguments)

    @property
    def columns(self) -> list[str]:
        """The rule's target columns, as strings."""
        if "column" in self.arguments:
            return [label(self.arguments["column"])]
        return [
            label(column)
            for column in self.arguments.get(
                "columns", self.arguments.get("merge_columns", ())
            )
        ]

    @property
    def scope(self) -> Column:
        """A predicate for the rows that the rule applies to."""
        return lit(True) if self.filter is None else is_true(expr(self.filter))

    @property
    def reads_clock(self) -> bool:
        """Whether the check has a ``now`` parameter that the rule leaves unset for the run to supply."""
        return (
            "now" in inspect.signature(self.check).parameters
            and "now" not in self.arguments
        )

    def condition(self, as_of: datetime | None = None) -> Condition:
        """Call the check to build its condition, passing ``as_of`` as ``now`` if `reads_clock` is true."""
        time_kwargs = {"now": as_of} if as_of is not None and self.reads_clock else {}
        match self.check(**self.arguments, **time_kwargs):
            case Condition() as condition:
                return condition
            case (Condition() as condition, prepare):
                return replace(condition, prepare=prepare, needs_other_rows=True)
        raise InvalidRuleError(
            f"{self.check.__name__} must return make_condition(...), alone or with a function"
        )


def rule(
    check: Check,
    *args: Any,
    name: str | None = None,
    criticality: str = ERROR,
    filter: str | None = None,
    user_metadata: Mapping[str, str] | None = None,
    **kwargs: Any,
) -> Rule:
    """Create a rule that calls ``check`` with ``args`` and ``kwargs``, e.g. ``rule(is_in_range, "age", 18, 120)``."""
    return Rule(
        check,
        _bind_arguments(check, args, kwargs),
        name,
        criticality,
        filter,
        user_metadata or {},
    )


def for_each_column(
    columns: Iterable[ColumnOrName],
    check: Check,
    *args: Any,
    name: str | None = None,
    **kwargs: Any,
) -> list[Rule]:
    """Create a `rule` per column, passing it as the check's first argument. ``name`` may contain ``{column}``."""
    return [
        rule(check, column, *args, name=format_rule_name(name, column), **kwargs)
        for column in columns
    ]


def format_rule_name(template: str | None, column: Any) -> str | None:
    """Fill the ``{column}`` placeholder of a rule name."""
    return template and template.replace("{column}", slugify(column))


def _bind_arguments(
    check: Check, args: tuple, kwargs: Mapping[str, Any]
) -> dict[str, Any]:
    """Return all arguments keyed by parameter name. Raises if they don't match the check's signature."""
    signature = inspect.signature(check)
    try:
        signature.bind(*args, **kwargs)
    except TypeError as error:
        raise InvalidRuleError(f"{check.__name__}: {error}") from error
    return {**dict(zip(signature.parameters, args)), **kwargs}
