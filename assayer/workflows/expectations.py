"""Convert rules to expectations: named SQL conditions with a keep, drop or fail action on violation.

The conditions are plain SQL with no dependency on this library, so they can be stored and passed
to any tool that enforces constraints.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, count_if, expr, when

from assayer.functions.columns import all_of, is_true, label, sql_literal
from assayer.functions.formats import (
    DATE_FORMAT,
    TIMESTAMP_FORMAT,
    datetime_format_to_regex,
    get_zoned_format,
)
from assayer.functions.times import TEMPORAL_TYPE_PATTERN, as_utc
from assayer.plans.declared import Checks, to_rules
from assayer.plans.evaluation import with_distinct_names
from assayer.plans.rules import ERROR, Rule
from assayer.runtime import create_local_df
from assayer.sources.config import OutputConfig
from assayer.sources.writers import store

KEEP, DROP, FAIL = ACTIONS = ("keep", "drop", "fail")


class ExpectationFailed(RuntimeError):
    """Raised when rows violate an expectation whose action is ``fail``."""


@dataclass(frozen=True)
class Expectation:
    """A SQL condition that each row must satisfy, and the action to take on violation."""

    name: str
    condition: str
    action: str = KEEP

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"action must be one of {ACTIONS}, got {self.action!r}")

    @property
    def holds(self) -> Column:
        return is_true(expr(self.condition))


class Conversion(NamedTuple):
    """The converted expectations, and the reason each remaining rule was skipped, keyed by rule name."""

    expectations: list[Expectation]
    left_out: dict[str, str]


def convert_rules(
    checks: Checks,
    actions: Mapping[str, str] | None = None,
    as_of: datetime | None = None,
) -> Conversion:
    """Convert each supported built-in row-level rule to an expectation that rejects the same rows.

    The action defaults to ``drop`` for errors and ``keep`` for warnings; ``actions`` overrides it by rule name.
    ``as_of`` pins the current time in the conditions; otherwise they use ``current_timestamp()`` when enforced.
    """
    result = Conversion([], {})
    for rule in with_distinct_names(to_rules(checks)):
        if not rule.condition().is_row_rule:
            result.left_out[rule.name] = "it needs other rows or tables"
        elif any(
            isinstance(value, Column)
            for name, value in rule.arguments.items()
            if name != "column"
        ):
            result.left_out[rule.name] = (
                "a limit is a Column, whose SQL text is unknown"
            )
        elif (failure_expr := _failure_sql(rule, as_of)) is None:
            result.left_out[rule.name] = (
                f"{rule.check.__name__} has no form as a SQL condition"
            )
        else:
            failure_expr = (
                failure_expr
                if rule.filter is None
                else f"CASE WHEN {rule.filter} THEN {failure_expr} END"
            )
            action = (actions or {}).get(
                rule.name, DROP if rule.criticality == ERROR else KEEP
            )
            result.expectations.append(
                Expectation(rule.name, f"({failure_expr}) IS NOT TRUE", action)
            )
    return result


def to_expectations(
    checks: Checks, actions: Mapping[str, str] | None = None, **settings: Any
) -> list[Expectation]:
    """Convert all rules with `convert_rules`, raising ValueError if any cannot be converted."""
    expectations, skipped_rules = convert_rules(checks, actions, **settings)
    if skipped_rules:
        raise ValueError(f"some rules can't become expectations: {skipped_rules}")
    return expectations


def expectations_to_df(
    spark: SparkSession, expectations: Sequence[Expectation]
) -> DataFrame:
    """Convert expectations to a DataFrame for storage."""
    return create_local_df(
        spark, map(asdict, expectations), "name string, condition string, action string"
    )


def load_expectations(df: DataFrame) -> list[Expectation]:
    """Load expectations, sorted by name, from the stored output of `expectations_to_df`."""
    return [
        Expectation(*row)
        for row in sorted(df.select("name", "condition", "action").collect())
    ]


def violated(expectations: Sequence[Expectation]) -> Column:
    """Return an array column with the names of the expectations each row violates, in the order given."""
    return array_compact(
        array(*(when(~exp.holds, exp.name) for exp in expectations))
    ).cast("array<string>")


def enforce_expectations(
    df: DataFrame, expectations: Sequence[Expectation], target: OutputConfig
) -> DataFrame:
    """Write the rows that satisfy every ``drop`` expectation, and return per-expectation counts over all rows.

    Raises `ExpectationFailed` before anything is written if a row violates a ``fail`` expectation.
    """
    row_count, *pass_counts = df.agg(
        F.count("*"), *(count_if(exp.holds) for exp in expectations)
    ).first()
    counts = [
        {
            "expectation": exp.name,
            "action": exp.action,
            "passed_rows": pass_count,
            "violated_rows": row_count - pass_count,
        }
        for exp, pass_count in zip(expectations, pass_counts)
    ]
    fatal_violations = {
        count["expectation"]: count["violated_rows"]
        for count in counts
        if count["action"] == FAIL
    }
    if any(fatal_violations.values()):
        raise ExpectationFailed(
            f"nothing was written; violating rows: {fatal_violations}"
        )

    written_df = store(
        df.filter(all_of(exp.holds for exp in expectations if exp.action == DROP)),
        target,
    )
    report_df = create_local_df(
        df.sparkSession,
        counts,
        "expectation string, action string, passed_rows bigint, violated_rows bigint",
    )
    return report_df.withColumn("written_rows", written_df.agg(F.count("*")).scalar())


def _failure_sql(rule: Rule, as_of: datetime | None) -> str | None:
    args = rule.arguments
    col_sql = f"({label(args.get('column'))})"
    match rule.check.__name__:
        case "is_not_null":
            return f"{col_sql} IS NULL"
        case "is_not_null_and_not_empty":
            return f"{col_sql} IS NULL OR string({col_sql}) = ''"
        case "is_in_list":
            allowed = ", ".join(
                sql_literal(value) for value in args["allowed"] if value is not None
            )
            return (
                f"{col_sql} NOT IN ({allowed})" if allowed else f"{col_sql} IS NOT NULL"
            )
        case "is_in_range":
            return f"{col_sql} NOT BETWEEN {sql_literal(args['min_limit'])} AND {sql_literal(args['max_limit'])}"
        case "is_not_less_than":
            return f"{col_sql} < {sql_literal(args['limit'])}"
        case "is_not_greater_than":
            return f"{col_sql} > {sql_literal(args['limit'])}"
        case "regex_match":
            return f"{col_sql} NOT RLIKE {sql_literal(args['regex'])}"
        case "sql_expression":
            return (
                args["expression"]
                if args.get("negate")
                else f"NOT ({args['expression']})"
            )
        case "length_bounds":
            bounds = {"<": args.get("min_length"), ">": args.get("max_length")}
            return " OR ".join(
                f"length{col_sql} {op} {limit:d}"
                for op, limit in bounds.items()
                if limit is not None
            )
        case "is_valid_date":
            return _invalid_timestamp_sql(col_sql, args.get("format", DATE_FORMAT))
        case "is_valid_timestamp":
            return _invalid_timestamp_sql(col_sql, args.get("format", TIMESTAMP_FORMAT))
        case "is_not_in_future":
            now = args.get("now") or as_of
            now_sql = (
                "current_timestamp()"
                if now is None
                else f"TIMESTAMP '{as_utc(now).isoformat()}'"
            )
            cutoff_sql = f"timestamp_micros(unix_micros({now_sql}) + {int(args.get('offset', 0) * 1_000_000)})"
            return f"{_to_timestamp_sql(col_sql, args.get('format'))} > {cutoff_sql}"
    return None


def _invalid_timestamp_sql(col_sql: str, datetime_format: str) -> str:
    is_non_temporal = f"typeof{col_sql} NOT RLIKE '{TEMPORAL_TYPE_PATTERN}'"
    return f"{col_sql} IS NOT NULL AND {is_non_temporal} AND {_parse_timestamp_sql(col_sql, datetime_format)} IS NULL"


def _to_timestamp_sql(col_sql: str, datetime_format: str | None) -> str:
    ntz_as_utc_sql = (
        f"try_cast(string(try_cast({col_sql} AS timestamp_ntz)) || 'Z' AS timestamp)"
    )
    cast_sql = f"IF(typeof{col_sql} = 'timestamp', try_cast({col_sql} AS timestamp), {ntz_as_utc_sql})"
    if datetime_format is None:
        return cast_sql
    return f"IF(typeof{col_sql} RLIKE '{TEMPORAL_TYPE_PATTERN}', {cast_sql}, {_parse_timestamp_sql(col_sql, datetime_format)})"


def _parse_timestamp_sql(col_sql: str, datetime_format: str) -> str:
    regex, zone_suffix, zoned_format = map(
        sql_literal,
        (datetime_format_to_regex(datetime_format), *get_zoned_format(datetime_format)),
    )
    return f"IF(string{col_sql} RLIKE {regex}, try_to_timestamp(string{col_sql} || {zone_suffix}, {zoned_format}), NULL)"
