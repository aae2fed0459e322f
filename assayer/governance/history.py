"""Append-only history of rule changes, with point-in-time queries of rule state.

A rule is identified by `RULE_KEY`. Its changes are ordered by ``changed_at``, then ``change_id``.
Approvals and deprecations are decisions; a rule is active if its latest decision is an approval.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, max_by, struct, when

from assayer.functions.columns import all_of, any_of, helper_name, literal
from assayer.functions.json_text import has_member, with_json_members
from assayer.governance.platform import validate_environment
from assayer.operators.ordering import with_lead_values
from assayer.plans.declared import (
    APPROVED,
    DEPRECATED,
    PROPOSED,
    REJECTED,
    Declaration,
    to_rules,
)
from assayer.plans.rules import CRITICALITIES, ERROR
from assayer.runtime import create_local_df
from assayer.sources.config import OutputConfig
from assayer.sources.readers import read_if_stored, read_stored
from assayer.sources.rule_store import rules_to_df
from assayer.sources.writers import write

RULE_KEY = ("env", "rule_set", "rule_name")
CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")
DEFINITION_COLUMNS = ("criticality", "check_function", "arguments", "row_filter")
HISTORY_SCHEMA = (
    "change_id bigint, env string, rule_set string, rule_name string, rule_version int, status string, "
    "criticality string, check_function string, arguments string, row_filter string, changed_at timestamp_ntz"
)

# Check functions allowed in governed rules, mapped to their required arguments.
REQUIRED_ARGUMENTS = {
    "is_not_null": ("column",),
    "is_not_null_and_not_empty": ("column",),
    "is_in_list": ("column", "allowed"),
    "is_in_range": ("column", "min_limit", "max_limit"),
    "is_not_less_than": ("column", "limit"),
    "is_not_greater_than": ("column", "limit"),
    "regex_match": ("column", "regex"),
    "sql_expression": ("expression",),
    "is_unique": ("columns",),
}


def get_rule_states(history_df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return each rule's ``state`` (active, deprecated or unapproved), latest decision and any pending version."""
    change = struct("status", "rule_version", "changed_at")
    sort_key = struct(*CHANGE_ORDER_COLUMNS)
    changes_by_rule = _filter_as_of(history_df, as_of).groupBy(*RULE_KEY)
    latest_df = changes_by_rule.agg(
        max_by(change, when(_is_decision(), sort_key)).alias("decision"),
        max_by(change, sort_key).alias("latest"),
    )
    decision_status = col("decision.status")
    return latest_df.select(
        *RULE_KEY,
        when(decision_status == APPROVED, "active")
        .otherwise(coalesce(decision_status, lit("unapproved")))
        .alias("state"),
        "decision.rule_version",
        col("decision.changed_at").alias("decided_at"),
        when(col("latest.status") == PROPOSED, col("latest.rule_version")).alias(
            "pending_version"
        ),
    )


def get_active_rules(
    history_df: DataFrame,
    env: str,
    rule_sets: Iterable[str] | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the version and definition of each active rule in ``env``. A null criticality defaults to error."""
    decisions_df = _filter_as_of(history_df, as_of).filter(
        _is_decision() & (col("env") == validate_environment(env))
    )
    if rule_sets is not None:
        decisions_df = decisions_df.filter(col("rule_set").isin(list(rule_sets)))
    latest_decision = max_by(
        struct("rule_version", "status", *DEFINITION_COLUMNS),
        struct(*CHANGE_ORDER_COLUMNS),
    )
    return (
        decisions_df.groupBy("rule_set", "rule_name")
        .agg(latest_decision.alias("decision"))
        .select("rule_set", "rule_name", "decision.*")
        .filter(col("status") == APPROVED)
        .fillna({"criticality": ERROR})
    )


def get_validity_periods(history_df: DataFrame) -> DataFrame:
    """Return each approval's ``valid_from``, ``valid_to`` and ``ended_by``; the last two are null while it is active."""
    decisions_df = history_df.filter(_is_decision()).select(
        *RULE_KEY, *CHANGE_ORDER_COLUMNS, "rule_version", "status"
    )
    periods_df = with_lead_values(
        decisions_df,
        RULE_KEY,
        CHANGE_ORDER_COLUMNS,
        {"valid_to": "changed_at", "next_status": "status"},
    )
    ended_by = when(col("next_status") == APPROVED, "superseded").otherwise(
        col("next_status")
    )
    return periods_df.filter(col("status") == APPROVED).select(
        "change_id",
        *RULE_KEY,
        "rule_version",
        col("changed_at").alias("valid_from"),
        "valid_to",
        ended_by.alias("ended_by"),
    )


def with_validation_problem(definitions_df: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each stored definition's first validation error, or null if it is valid.

    Possible errors are bad_criticality, unknown_function, bad_arguments and missing_argument.
    """
    check_function = col("check_function")
    members_col = helper_name("members")
    argument_names = sorted(
        {name for required in REQUIRED_ARGUMENTS.values() for name in required}
    )
    is_missing_argument = any_of(
        (check_function == check_name)
        & ~all_of(has_member(col(members_col), name) for name in required)
        for check_name, required in REQUIRED_ARGUMENTS.items()
    )
    problem = (
        when(~col("criticality").isin(*CRITICALITIES), "bad_criticality")
        .when(
            check_function.isNull() | ~check_function.isin(*REQUIRED_ARGUMENTS),
            "unknown_function",
        )
        .when(col(members_col).isNull(), "bad_arguments")
        .when(is_missing_argument, "missing_argument")
    )
    parsed_df = with_json_members(
        definitions_df, members_col, col("arguments"), argument_names
    )
    return parsed_df.withColumn("problem", problem).drop(members_col)


class RuleHistory:
    """Records rule reviews by appending to a history table or directory. Not safe for concurrent writers."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.table = OutputConfig(location, mode="append")

    def frame(self, *, must_exist: bool = False) -> DataFrame:
        """Read all recorded changes. Set ``must_exist`` so a mistyped location isn't treated as an empty history."""
        return (read_stored if must_exist else read_if_stored)(
            self.spark, self.table, HISTORY_SCHEMA
        )

    def propose(
        self,
        env: str,
        rule_set: str,
        rule: Declaration,
        timestamp: datetime | None = None,
    ) -> int:
        """Submit a new version of a named rule for review and return its version number."""
        parsed_rules = to_rules([rule])
        if (
            len(parsed_rules) != 1
            or not parsed_rules[0].name
            or parsed_rules[0].check.__name__ not in REQUIRED_ARGUMENTS
        ):
            raise ValueError(
                f"propose one named rule that uses one of {', '.join(REQUIRED_ARGUMENTS)}"
            )
        version = (
            self._changes(env, rule_set, parsed_rules[0].name)
            .agg(F.max("rule_version"))
            .first()[0]
            or 0
        ) + 1
        definition = rules_to_df(self.spark, [rule], rule_set).first()
        self._append(
            definition, timestamp, env=env, rule_version=version, status=PROPOSED
        )
        return version

    def approve(
        self, env: str, rule_set: str, rule_name: str, timestamp: datetime | None = None
    ) -> None:
        """Approve the pending proposal, making it the active version."""
        self._append(
            self._last(self._changes(env, rule_set, rule_name), PROPOSED),
            timestamp,
            status=APPROVED,
        )

    def reject(
        self, env: str, rule_set: str, rule_name: str, timestamp: datetime | None = None
    ) -> None:
        """Reject the pending proposal, leaving the active version unchanged."""
        self._append(
            self._last(self._changes(env, rule_set, rule_name), PROPOSED),
            timestamp,
            status=REJECTED,
        )

    def deprecate(
        self, env: str, rule_set: str, rule_name: str, timestamp: datetime | None = None
    ) -> None:
        """Deactivate the rule."""
        decisions_df = self._changes(env, rule_set, rule_name).filter(_is_decision())
        self._append(self._last(decisions_df, APPROVED), timestamp, status=DEPRECATED)

    def _changes(self, env: str, rule_set: str, rule_name: str) -> DataFrame:
        key = (validate_environment(env), rule_set, rule_name)
        return self.frame().filter(
            all_of(col(name) == value for name, value in zip(RULE_KEY, key))
        )

    @staticmethod
    def _last(changes_df: DataFrame, expected_status: str) -> Row:
        latest_change = changes_df.orderBy(*map(desc, CHANGE_ORDER_COLUMNS)).first()
        if latest_change is None or latest_change.status != expected_status:
            raise ValueError(f"the rule is not {expected_status}")
        return latest_change

    def _append(
        self, base_row: Row, timestamp: datetime | None, **overrides: object
    ) -> None:
        change_id = (self.frame().agg(F.max("change_id")).first()[0] or 0) + 1
        changed_at = (timestamp or datetime.now(UTC).replace(tzinfo=None)).isoformat()
        change = {
            **base_row.asDict(),
            **overrides,
            "change_id": change_id,
            "changed_at": changed_at,
        }
        write(create_local_df(self.spark, [change], HISTORY_SCHEMA), self.table)


def _is_decision() -> Column:
    return col("status").isin(APPROVED, DEPRECATED)


def _filter_as_of(history_df: DataFrame, as_of: datetime | None) -> DataFrame:
    return (
        history_df
        if as_of is None
        else history_df.filter(col("changed_at") <= literal(as_of))
    )
