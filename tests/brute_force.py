"""Brute-force Python reference implementations for results that can't be expressed in SQL."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import duckdb

from tests.support import records

PATTERNS = {
    "EMAIL_ADDRESS": re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"),
    "PHONE_NUMBER": re.compile(
        r"(?<![0-9])(\+1 )?(\([0-9]{3}\) )?[0-9]{3}-[0-9]{4}(?![0-9])"
    ),
    "IP_ADDRESS": re.compile(r"(?<![0-9])[0-9]{1,3}(\.[0-9]{1,3}){3}(?![0-9])"),
    "CREDIT_CARD": re.compile(r"(?<![0-9])[0-9]{16}(?![0-9])"),
}


def finite_values(rows: Iterable[dict], column: str) -> list[float]:
    """Return a column's sorted values, excluding null, NaN and infinities."""
    return sorted(float(row[column]) for row in rows if is_finite(row[column]))


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def exceeds_limit(value: float | None, limit: float) -> bool:
    """Return whether ``value`` exceeds ``limit``. Always false for null and true for NaN."""
    return value is not None and (math.isnan(value) or value > limit)


def is_below_limit(value: float | None, limit: float) -> bool:
    return value is not None and value < limit


def join_names(names: Iterable[str]) -> str | None:
    return ",".join(names) or None


def find_pii(text: str | None, entity_type: str) -> Iterator[re.Match]:
    """Yield valid PII matches from left to right. After a false positive, resume one character past its start."""
    position = 0
    while text and (match := PATTERNS[entity_type].search(text, position)):
        is_valid = _is_valid_entity(entity_type, match.group())
        if is_valid:
            yield match
        position = match.end() if is_valid else match.start() + 1


def parse_zone(payload: str | None) -> tuple[int | None, str | None]:
    """Parse a JSON meter payload into ``(zone, None)``, or ``(None, error_name)`` for the first error found."""
    if not payload:
        return None, "payload_missing"
    try:
        document = json.loads(payload, parse_constant=int)
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return None, "payload_unreadable"
    zone = document.get("zone")
    if zone is None:
        return None, "zone_missing"
    return (
        (zone, None)
        if type(zone) is int and -(2**63) <= zone < 2**63
        else (None, "zone_not_integer")
    )


class StoredRules:
    """A table's active rules, resolved from the rule history, with per-row scope and failure flags."""

    def __init__(
        self, data_dir: str, db: duckdb.DuckDBPyConnection, table: str, env: str
    ) -> None:
        self.db = db
        self.table = table
        self.rows = records(data_dir, table)
        changes = sorted(
            records(data_dir, "rule_history"),
            key=lambda row: (row["changed_at"], row["change_id"]),
        )
        latest_rules = {
            change["rule_name"]: {
                **change,
                "criticality": _criticality_or_default(change["criticality"]),
            }
            for change in changes
            if (change["env"], change["rule_set"]) == (env, table)
            and change["status"] in ("approved", "deprecated")
        }
        self.rules = {
            name: rule
            for name, rule in sorted(latest_rules.items())
            if rule["status"] == "approved"
        }
        self.scopes, self.failures = {}, {}
        for name, rule in self.rules.items():
            try:
                scope = [
                    bool(result)
                    for result in self._condition(rule["row_filter"] or "true")
                ]
                self.failures[name], self.scopes[name] = (
                    self._failures(rule, scope),
                    scope,
                )
            except (duckdb.Error, KeyError, TypeError, ValueError, AttributeError):
                continue  # Skip invalid rules without recording results.

    def failed(self, row_index: int, criticality: str) -> list[str]:
        """Return the sorted names of the rules with the given criticality that the row fails."""
        failed_rules = [
            name
            for name, failure_flags in self.failures.items()
            if failure_flags[row_index]
        ]
        return [
            name
            for name in failed_rules
            if self.rules[name]["criticality"] == criticality
        ]

    def _condition(self, sql: str) -> list[bool | None]:
        return [
            value
            for (value,) in self.db.sql(f"SELECT ({sql}) FROM {self.table}").fetchall()
        ]

    def _failures(self, rule: dict, scope: list[bool]) -> list[bool]:
        if rule["criticality"] not in ("error", "warn"):
            raise ValueError(rule["criticality"])
        args = {
            name: value
            for name, value in json.loads(rule["arguments"]).items()
            if value is not None
        }
        if rule["check_function"] == "sql_expression":
            failure_flags = [
                result is (args.get("negate") is True)
                for result in self._condition(args["expression"])
            ]
        elif rule["check_function"] == "is_unique":
            keys = [tuple(row[name] for name in args["columns"]) for row in self.rows]
            key_counts = Counter(key for key, in_scope in zip(keys, scope) if in_scope)
            failure_flags = [None not in key and key_counts[key] > 1 for key in keys]
        else:
            failure_flags = [
                _fails_check(rule["check_function"], row[args["column"]], args)
                for row in self.rows
            ]
        return [in_scope and failed for in_scope, failed in zip(scope, failure_flags)]


def _criticality_or_default(criticality: str | None) -> str:
    return "error" if criticality is None else criticality


def _fails_check(check_function: str, value: object, args: dict) -> bool:
    match check_function:
        case "is_not_null":
            return value is None
        case "is_not_null_and_not_empty":
            return value in (None, "")
        case "is_in_list":
            return value is not None and value not in args["allowed"]
        case "is_in_range":
            return is_below_limit(value, args["min_limit"]) | exceeds_limit(
                value, args["max_limit"]
            )
        case "is_not_less_than":
            return is_below_limit(value, args["limit"])
        case "is_not_greater_than":
            return exceeds_limit(value, args["limit"])
        case "regex_match":
            return value is not None and not re.search(args["regex"], value)
    raise ValueError(check_function)


def _is_valid_entity(entity_type: str, text: str) -> bool:
    if entity_type == "IP_ADDRESS":
        return all(int(octet) <= 255 for octet in text.split("."))
    if entity_type == "CREDIT_CARD":
        return (
            sum(
                sum(divmod(int(digit) * (1 + index % 2), 10))
                for index, digit in enumerate(text[::-1])
            )
            % 10
            == 0
        )
    return True
