"""Rules declared as data, the form in which they are written, reviewed and stored::

    - name: "{column}_missing"          # optional
      criticality: warn                 # optional: error (the default) or warn
      filter: total_bill > 0            # optional
      user_metadata: {owner: finance}   # optional
      check:
        function: is_not_null
        for_each_column: [tip, bill_day]   # optional
        arguments: {}

Other keys, such as the ``status`` and ``version`` that the rule store keeps, don't affect a run.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from assayer.checks.base import Check, find_check
from assayer.plans.rules import ERROR, InvalidRuleError, Rule, format_rule_name

Declaration = Mapping[str, Any]
Checks = Iterable[Rule | Declaration]

# Where a rule stands in review.
PROPOSED = "proposed"
REJECTED = "rejected"
APPROVED = "approved"
DEPRECATED = "deprecated"


@dataclass(frozen=True)
class ValidationStatus:
    """The outcome of `validate_checks`: the well-formed rules, and a message for each of the others."""

    rules: list[Rule]
    errors: list[str]

    @property
    def has_errors(self) -> bool:
        return bool(self.errors)


def validate_checks(
    checks: Checks, custom_checks: Mapping[str, Check] | None = None
) -> ValidationStatus:
    """Find the malformed rules. This needs neither data nor a session."""
    rules, errors = [], []
    for number, entry in enumerate(checks, start=1):
        try:
            rules += (
                [entry]
                if isinstance(entry, Rule)
                else [
                    _to_rule(each, custom_checks) for each in expand_declaration(entry)
                ]
            )
        except InvalidRuleError as error:
            name = entry.get("name") if isinstance(entry, Mapping) else None
            errors.append(f"rule {name or number}: {error}")
    return ValidationStatus(rules, errors)


def to_rules(
    checks: Checks, custom_checks: Mapping[str, Check] | None = None
) -> list[Rule]:
    """Rule objects for any mix of objects and declarations. Raises one error that lists every malformed rule."""
    status = validate_checks(checks, custom_checks)
    if status.has_errors:
        raise InvalidRuleError("; ".join(status.errors))
    return status.rules


def declare_rule(
    function: str | None,
    arguments: Any,
    *,
    name: str | None = None,
    criticality: str | None = ERROR,
    filter: str | None = None,
    user_metadata: Mapping[str, str] | None = None,
    status: str | None = None,
    version: int | None = None,
) -> dict[str, Any]:
    """Write a declaration, leaving out what isn't set."""
    declaration = {
        "name": name,
        "criticality": criticality,
        "status": status,
        "version": version,
        "filter": filter,
        "check": {"function": function, "arguments": arguments},
        "user_metadata": dict(user_metadata) if user_metadata else None,
    }
    return {key: value for key, value in declaration.items() if value is not None}


def expand_declaration(declaration: Declaration) -> list[Declaration]:
    """Write out ``for_each_column``. An entry that is itself a list becomes the ``columns`` argument."""
    if not isinstance(declaration, Mapping):
        raise InvalidRuleError(f"a rule must be a mapping, got {declaration!r}")
    check = _get_typed_setting(declaration, "check", Mapping)
    if check is None:
        raise InvalidRuleError("check is missing")
    columns = _get_typed_setting(check, "for_each_column", list)
    if columns is None:
        return [declaration]
    if not columns:
        raise InvalidRuleError("for_each_column is empty")

    def for_column(column: Any) -> Declaration:
        arguments = {"columns" if isinstance(column, list) else "column": column}
        arguments.update(_get_typed_setting(check, "arguments", Mapping) or {})
        name = format_rule_name(_get_typed_setting(declaration, "name", str), column)
        return {
            **declaration,
            "name": name,
            "check": {"function": check.get("function"), "arguments": arguments},
        }

    return [for_column(column) for column in columns]


def require_unique_names(checks: Iterable[Declaration]) -> list[Declaration]:
    """The rules, written out by `expand`. Raises unless each has a name of its own to be told apart by."""
    declarations = [
        single for declaration in checks for single in expand_declaration(declaration)
    ]
    names = [declaration.get("name") for declaration in declarations]
    if None in names or len(set(names)) < len(names):
        raise InvalidRuleError(f"each rule needs a name of its own, got {names}")
    return declarations


def _to_rule(
    declaration: Declaration, custom_checks: Mapping[str, Check] | None
) -> Rule:
    function = _get_typed_setting(declaration["check"], "function", str)
    check = find_check(function, custom_checks)
    if check is None:
        raise InvalidRuleError(f"unknown check function {function!r}")
    arguments = _get_typed_setting(declaration["check"], "arguments", Mapping) or {}
    criticality = _get_typed_setting(declaration, "criticality", str)
    return Rule(
        check=check,
        arguments={key: value for key, value in arguments.items() if value is not None},
        name=_get_typed_setting(declaration, "name", str),
        criticality=ERROR if criticality is None else criticality,
        filter=_get_typed_setting(declaration, "filter", str),
        user_metadata=_get_typed_setting(declaration, "user_metadata", Mapping) or {},
    )


def _get_typed_setting(settings: Mapping[str, Any], key: str, expected: type) -> Any:
    value = settings.get(key)
    if value is not None and not isinstance(value, expected):
        raise InvalidRuleError(
            f"{key} must be a {expected.__name__.lower()}, got {value!r}"
        )
    return value
