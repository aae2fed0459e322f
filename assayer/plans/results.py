"""Split checked DataFrames into valid and invalid rows, and extract their issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    explode,
    inline,
    lit,
    sort_array,
    struct,
)

from assayer.functions.columns import named
from assayer.plans.rules import CRITICALITIES
from assayer.plans.run import DEFAULT_COLUMNS, ResultColumns

ISSUE_TYPE = (
    "struct<name:string,message:string,columns:array<string>,filter:string,function:string,"
    "run_id:string,run_time:timestamp,user_metadata:map<string,string>>"
)


def has_errors(columns: ResultColumns = DEFAULT_COLUMNS) -> Column:
    """Return a predicate for rows that failed an error rule."""
    return named(columns.errors).isNotNull()


def has_warnings(columns: ResultColumns = DEFAULT_COLUMNS) -> Column:
    """Return a predicate for rows that failed a warning rule."""
    return named(columns.warnings).isNotNull()


def has_issues(columns: ResultColumns = DEFAULT_COLUMNS) -> Column:
    """Return a predicate for rows that failed any rule."""
    return has_errors(columns) | has_warnings(columns)


def get_valid(
    checked_df: DataFrame,
    columns: ResultColumns = DEFAULT_COLUMNS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return rows without errors, dropping the result columns. ``strict`` also excludes rows with warnings."""
    return checked_df.filter(
        ~(has_issues(columns) if strict else has_errors(columns))
    ).drop(*columns)


def get_invalid(
    checked_df: DataFrame, columns: ResultColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Return rows with any error or warning, keeping the result columns."""
    return checked_df.filter(has_issues(columns))


def split(
    checked_df: DataFrame,
    columns: ResultColumns = DEFAULT_COLUMNS,
    *,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return the valid and invalid rows. A row with only warnings appears in both, unless ``strict`` is set."""
    return get_valid(checked_df, columns, strict=strict), get_invalid(
        checked_df, columns
    )


def explode_issues(
    checked_df: DataFrame, columns: ResultColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Return one row per issue, with the input columns, ``criticality``, ``result_column`` and the ``issue`` struct."""
    criticality_structs = [
        struct(
            lit(criticality).alias("criticality"),
            lit(name).alias("result_column"),
            named(name).alias("issue"),
        )
        for criticality, name in zip(CRITICALITIES, columns)
    ]
    by_criticality_df = (
        get_invalid(checked_df, columns)
        .select("*", inline(array(*criticality_structs)))
        .drop(*columns)
    )
    return by_criticality_df.withColumn("issue", explode("issue"))


def failed_rule_names(
    columns: ResultColumns = DEFAULT_COLUMNS, *, sort: bool = False
) -> list[Column]:
    """Return ``errors`` and ``warnings`` columns of comma-separated failed rule names, or null if none failed.

    Names are in rule order unless ``sort`` is set.
    """
    name_arrays = [named(column)["name"] for column in columns]
    return [
        array_join(sort_array(rule_names) if sort else rule_names, ",").alias(alias)
        for rule_names, alias in zip(name_arrays, ResultColumns._fields)
    ]


def all_failed_rules(columns: ResultColumns = DEFAULT_COLUMNS) -> Column:
    """Return an array of a row's failed rule names, errors first; empty if none failed."""
    return concat(*(coalesce(named(column)["name"], array()) for column in columns))
