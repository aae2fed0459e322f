"""Snapshot table schemas over time and classify schema drift.

A snapshot table has one row per ``table_name``, ``captured_at`` and ``field_path``, with the
field's ``data_type``, ``is_nullable`` and ``field_no``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when
from pyspark.sql.types import StructField, StructType

from assayer.functions.columns import any_of, is_true
from assayer.operators.lookup import join_lookup
from assayer.operators.ordering import with_lead_values
from assayer.runtime import create_local_df

SNAPSHOT_SCHEMA = (
    "table_name string, captured_at timestamp_ntz, field_path string, data_type string, "
    "is_nullable boolean, field_no int"
)
UNCHANGED = "unchanged"

_SNAPSHOT_KEY = ["table_name", "captured_at"]
# Ordered from narrowest to widest: each type can represent every value of the preceding types.
_WIDENING_ORDERS = (["tinyint", "smallint", "int", "bigint"], ["float", "double"])
_BREAKING_CHANGE_KINDS = ("dropped", "narrowed", "retyped")


def capture_schema_snapshot(
    spark: SparkSession, tables: Mapping[str, DataFrame], captured_at: datetime
) -> DataFrame:
    """Snapshot the tables' schemas, flattening struct fields to dotted paths. Reads no data."""
    records = [
        {
            "table_name": name,
            "captured_at": captured_at.isoformat(),
            "field_path": path,
            "data_type": field.dataType.simpleString(),
            "is_nullable": field.nullable,
            "field_no": position,
        }
        for name, df in tables.items()
        for position, (path, field) in enumerate(_iter_leaf_fields(df.schema), start=1)
    ]
    return create_local_df(spark, records, SNAPSHOT_SCHEMA)


def schema_changes(snapshots_df: DataFrame) -> DataFrame:
    """Return one row per field changed since its table's previous snapshot, with ``change_kind`` and ``is_breaking``.

    Old and new fields are joined on table, snapshot and path, which avoids skew from tables with many
    fields or snapshots. A rename is reported as one drop and one add.
    """
    snapshot_keys_df = snapshots_df.select(*_SNAPSHOT_KEY).distinct()
    next_snapshot_df = with_lead_values(
        snapshot_keys_df, ["table_name"], ["captured_at"], {"next_at": "captured_at"}
    )
    first_snapshot_df = snapshot_keys_df.groupBy("table_name").agg(
        F.min("captured_at").alias("first_at")
    )

    def prepare_join_side(prefix: str, df: DataFrame, timestamp_col: str) -> DataFrame:
        prefixed_columns = [
            col(column).alias(f"{prefix}_{column}")
            for column in ("data_type", "is_nullable")
        ]
        return df.select(
            "table_name",
            col(timestamp_col).alias("captured_at"),
            "field_path",
            *prefixed_columns,
        )

    old_df = prepare_join_side(
        "old",
        join_lookup(snapshots_df, next_snapshot_df, _SNAPSHOT_KEY).dropna(
            subset="next_at"
        ),
        "next_at",
    )
    new_df = prepare_join_side(
        "new",
        join_lookup(snapshots_df, first_snapshot_df, ["table_name"]).filter(
            "captured_at > first_at"
        ),
        "captured_at",
    )
    joined_df = old_df.join(new_df, [*_SNAPSHOT_KEY, "field_path"], "full")

    old_type = col("old_data_type")
    new_type = col("new_data_type")
    became_nullable = is_true(col("new_is_nullable") & ~col("old_is_nullable"))
    change_kind = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .when(_is_wider(new_type, old_type), "widened")
        .when(_is_wider(old_type, new_type), "narrowed")
        .when(old_type != new_type, "retyped")
        .when(became_nullable, "now_nullable")
        .when(col("old_is_nullable") != col("new_is_nullable"), "now_required")
    )
    return joined_df.select(
        *_SNAPSHOT_KEY,
        "field_path",
        change_kind.alias("change_kind"),
        old_type.alias("old_type"),
        new_type.alias("new_type"),
        (change_kind.isin(*_BREAKING_CHANGE_KINDS) | became_nullable).alias(
            "is_breaking"
        ),
    ).filter(col("change_kind").isNotNull())


def tables_to_reprofile(snapshots_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the tables whose latest snapshot appears in ``changes_df``, flagging those with a breaking change."""
    latest_df = snapshots_df.groupBy("table_name").agg(
        F.max("captured_at").alias("captured_at")
    )
    return (
        changes_df.groupBy(*_SNAPSHOT_KEY)
        .agg(bool_or("is_breaking").alias("is_breaking"))
        .join(latest_df, _SNAPSHOT_KEY)
    )


def compare_with_latest(snapshots_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Compare each table in ``current_df``, a fresh `capture_schema_snapshot` result, with its latest snapshot.

    Returns one row per field in either schema, with ``change_kind``: added, dropped, type_changed or
    unchanged. Field order and nullability are ignored because file formats don't preserve them reliably.
    """
    recorded_df = snapshots_df.join(current_df, "table_name", "left_semi")
    latest_df = recorded_df.groupBy("table_name").agg(
        F.max("captured_at").alias("captured_at")
    )
    join_keys = ["table_name", "field_path"]
    old_df = recorded_df.join(latest_df, _SNAPSHOT_KEY, "left_semi").select(
        *join_keys, col("data_type").alias("old_type")
    )
    new_df = current_df.select(*join_keys, col("data_type").alias("new_type"))
    change_kind = (
        when(col("old_type").isNull(), "added")
        .when(col("new_type").isNull(), "dropped")
        .when(col("old_type") != col("new_type"), "type_changed")
        .otherwise(UNCHANGED)
    )
    return old_df.join(new_df, join_keys, "full").withColumn("change_kind", change_kind)


def _is_wider(wide_type: Column, narrow_type: Column) -> Column:
    return any_of(
        (narrow_type == type_name) & wide_type.isin(order[index + 1 :])
        for order in _WIDENING_ORDERS
        for index, type_name in enumerate(order[:-1])
    )


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, StructField]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{prefix}{field.name}.")
        else:
            yield prefix + field.name, field
