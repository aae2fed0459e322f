"""Find and count referential integrity violations between tables.

Instead of a join, both sides are counted per key in one aggregation, which reduces a hot key to one
row per task before the shuffle. An anti join on distinct keys is not enough, because the optimizer may
push the join below the deduplication.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from assayer.functions.columns import named
from assayer.operators.feeds import union_all


class ForeignKey(NamedTuple):
    """A foreign key from a child table column to a parent table column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


def orphan_keys(child_keys_df: DataFrame, parent_keys_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``child_keys_df`` missing from ``parent_keys_df``, matching columns by position."""
    return (
        _count_rows_per_key(child_keys_df, parent_keys_df)
        .filter(col("parents") == 0)
        .drop("children", "parents")
    )


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Iterable[ForeignKey]
) -> DataFrame:
    """Return one row per foreign key with counts of child rows, null keys, orphans and unreferenced parent rows."""
    return union_all(
        _audit_foreign_key(tables[fk.child_table], tables[fk.parent_table], fk)
        for fk in foreign_keys
    )


def _count_rows_per_key(
    child_keys_df: DataFrame, parent_keys_df: DataFrame
) -> DataFrame:
    return (
        child_keys_df.select("*", lit(True).alias("is_child"))
        .union(parent_keys_df.select("*", lit(False)))
        .groupBy(*map(named, child_keys_df.columns))
        .agg(
            count_if("is_child").alias("children"),
            count_if(~col("is_child")).alias("parents"),
        )
    )


def _audit_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, fk: ForeignKey
) -> DataFrame:
    key_counts_df = _count_rows_per_key(
        child_df.select(named(fk.child_column).alias("key")),
        parent_df.select(named(fk.parent_column)),
    )
    key = col("key")
    child_count = col("children")
    parent_count = col("parents")
    is_orphan = key.isNotNull() & (parent_count == 0)

    def sum_or_zero(row_count: Column) -> Column:
        return coalesce(F.sum(row_count), lit(0))

    return key_counts_df.agg(
        lit(fk.child_column).alias("child_column"),
        lit(fk.parent_table).alias("parent_table"),
        sum_or_zero(child_count).alias("child_rows"),
        sum_or_zero(when(key.isNull(), child_count)).alias("null_keys"),
        sum_or_zero(when(is_orphan, child_count)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        sum_or_zero(when(key.isNull() | (child_count == 0), parent_count)).alias(
            "unused_parents"
        ),
    )
