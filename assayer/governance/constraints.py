"""Map the property constraints of a data contract to the checks that enforce them."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import Any, NamedTuple

from assayer.functions.columns import sql_literal

_TIME_OF_DAY_LETTERS = re.compile("[Hhms]")
_DATE_LAYOUT = re.compile("yy.*MM|MM.*yy")
_TRAILING_DOLLAR_ANCHOR = re.compile(r"(?<!\\)((?:\\\\)*)\$\Z")

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_HOST_LABEL = "[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
# Regexes for the named string formats in the data contract standard.
_STRING_FORMAT_PATTERNS = {
    "email": r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}",
    "hostname": rf"{_HOST_LABEL}(?:\.{_HOST_LABEL})*+",
    "ipv4": rf"{_OCTET}(?:\.{_OCTET}){{3}}",
    "uri": r"[a-zA-Z][a-zA-Z0-9+.-]*:\S*",
    "uuid": r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
}


class Constraint(NamedTuple):
    """A constraint kind with its check function and arguments. ``function`` is None if it can't be enforced."""

    kind: str
    function: str | None
    arguments: Any


def extract_constraints(
    column: str, property_spec: Mapping[str, Any]
) -> Iterator[Constraint]:
    """Yield all constraints on a property, including unsupported ones. ``column`` is the property's SQL expression."""
    options, column_args = dict(property_spec.get("logicalTypeOptions") or {}), {
        "column": column
    }
    if property_spec.get("required") or property_spec.get("primaryKey"):
        yield Constraint("required", "is_not_null", column_args)
    if property_spec.get("unique"):
        yield Constraint("unique", "is_unique", {"columns": [column]})
    if "pattern" in options:
        # In a contract, $ matches only at the end of the string; in Java it also matches before a trailing newline.
        pattern = _TRAILING_DOLLAR_ANCHOR.sub(r"\1\\z", options.pop("pattern"))
        yield Constraint("pattern", "regex_match", {**column_args, "regex": pattern})
    yield from _bounds(column, options)
    if "multipleOf" in options:
        # Cast to decimal because 0.3 is not a multiple of 0.1 in floating-point arithmetic.
        divisor = sql_literal(options.pop("multipleOf"))
        decimal_operands = [
            f"try_cast({operand} AS decimal(38, 15))" for operand in (column, divisor)
        ]
        yield _build_sql_constraint(
            "multiple_of", f"{column} IS NULL OR {' % '.join(decimal_operands)} <=> 0"
        )
    if length_limits := _pop_options(
        options, min_length="minLength", max_length="maxLength"
    ):
        yield Constraint("length", "length_bounds", {**column_args, **length_limits})
    if "format" in options:
        yield _build_format_constraint(
            column, options.pop("format"), property_spec.get("logicalType")
        )
    if size_limits := _pop_options(options, **{">=": "minItems", "<=": "maxItems"}):
        yield _build_sql_constraint(
            "items",
            " AND ".join(
                f"array_size({column}) {op} {size:d}"
                for op, size in size_limits.items()
            ),
        )
    if options.pop("uniqueItems", False):
        yield _build_sql_constraint(
            "unique_items",
            f"array_size({column}) = array_size(array_distinct({column}))",
        )

    options |= {
        key: property_spec[key]
        for key in ("relationships", "enum")
        if property_spec.get(key)
    }
    if (items := property_spec.get("items")) and items.keys() - {
        "logicalType",
        "physicalType",
        "name",
        "description",
    }:
        options["each_item"] = items
    yield from (Constraint(key, None, value) for key, value in options.items())


def _bounds(column: str, options: dict[str, Any]) -> Iterator[Constraint]:
    """Yield range constraints. An exclusive bound is a number, or ``true`` to make the minimum or maximum exclusive."""
    limits = _pop_options(options, **{">=": "minimum", "<=": "maximum"})
    for strict_op, exclusive_bound in _pop_options(
        options, **{">": "exclusiveMinimum", "<": "exclusiveMaximum"}
    ).items():
        if not isinstance(exclusive_bound, bool):
            limits[strict_op] = exclusive_bound
        elif exclusive_bound and f"{strict_op}=" in limits:
            limits[strict_op] = limits.pop(f"{strict_op}=")
        elif exclusive_bound:
            yield Constraint("exclusive_bound", None, "there is no bound to exclude")

    directions = {op[0] for op in limits}
    kind = (
        "range"
        if len(directions) == 2
        else "minimum" if ">" in directions else "maximum"
    )
    if limits.keys() & {">", "<"}:
        yield _build_sql_constraint(
            kind,
            " AND ".join(
                f"{column} {op} {sql_literal(limit)}" for op, limit in limits.items()
            ),
        )
    elif len(limits) == 2:
        yield Constraint(
            kind,
            "is_in_range",
            {"column": column, "min_limit": limits[">="], "max_limit": limits["<="]},
        )
    elif limits:
        function = "is_not_less_than" if ">" in directions else "is_not_greater_than"
        yield Constraint(
            kind, function, {"column": column, "limit": limits.popitem()[1]}
        )


def _build_format_constraint(
    column: str, format_spec: str, logical_type: str | None
) -> Constraint:
    if format_spec in _STRING_FORMAT_PATTERNS:
        return Constraint(
            "format",
            "regex_match",
            {"column": column, "regex": rf"\A{_STRING_FORMAT_PATTERNS[format_spec]}\z"},
        )
    if logical_type in ("date", "timestamp") or _DATE_LAYOUT.search(format_spec):
        function = (
            "is_valid_timestamp"
            if _TIME_OF_DAY_LETTERS.search(format_spec)
            else "is_valid_date"
        )
        return Constraint("format", function, {"column": column, "format": format_spec})
    return Constraint("format", None, format_spec)


def _build_sql_constraint(kind: str, condition: str) -> Constraint:
    return Constraint(kind, "sql_expression", {"expression": condition})


def _pop_options(options: dict[str, Any], **keys: str) -> dict[str, Any]:
    """Pop the requested options, where present, and return their values keyed by keyword argument name."""
    return {name: options.pop(key) for name, key in keys.items() if key in options}
