"""Find stored rules that are incompatible with their tables, using schema snapshots instead of reading the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    lower,
    regexp_count,
    sequence,
)

from assayer.functions.formats import is_full_match
from assayer.operators.lookup import join_lookup

_FIELD_PATH = r"\w+(?:\.\w+)*"


def find_rules_on_missing_columns(
    rules_df: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Return one row per rule and target ``column_name`` that is missing from the table's latest snapshot.

    ``last_seen_at`` is the time of the last snapshot containing the column, or null if there is none.
    Rule sets are matched to tables by name, and those without snapshots are skipped. As in Spark, column
    names are case-insensitive. Expression targets are only validated when the rule is applied.
    """
    arguments = from_json("arguments", "column string, columns array<string>")
    targets_df = rules_df.select(
        "rule_set", "rule_name", "criticality", arguments.alias("given")
    ).withColumn(
        "column_name",
        explode(array_distinct(coalesce("given.columns", array("given.column")))),
    )
    column_refs_df = targets_df.drop("given").filter(
        is_full_match(col("column_name"), _FIELD_PATH)
    )

    join_keys = {"table_name": col("rule_set")}
    latest_snapshots_df = snapshots_df.groupBy("table_name").agg(
        F.max("captured_at").alias("latest_at")
    )
    joined_df = join_lookup(column_refs_df, latest_snapshots_df, join_keys)
    joined_df = join_lookup(
        joined_df,
        _get_last_seen_times(snapshots_df),
        {**join_keys, "path": lower("column_name")},
        origin=column_refs_df,
    )
    is_missing = col("latest_at").isNotNull() & ~col("last_seen_at").eqNullSafe(
        col("latest_at")
    )
    return joined_df.filter(is_missing).drop("latest_at")


def _get_last_seen_times(snapshots_df: DataFrame) -> DataFrame:
    """Return the last snapshot time per table and lowercase ``path``. A struct is present if any of its fields is."""
    depths_df = snapshots_df.withColumn(
        "depth", explode(sequence(lit(0), regexp_count("field_path", lit(r"\."))))
    )
    path = expr("lower(substring_index(field_path, '.', depth + 1))")
    return depths_df.groupBy("table_name", path.alias("path")).agg(
        F.max("captured_at").alias("last_seen_at")
    )
