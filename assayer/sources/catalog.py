"""Create and discover catalog tables, and evolve their schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from assayer.functions.columns import quote


def ensure_parent_schema(spark: SparkSession, table: str) -> None:
    """Create the parent schema of a qualified table name if it does not exist."""
    if schema := table.rpartition(".")[0]:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")


def ensure_table(
    spark: SparkSession,
    table: str,
    columns: str,
    *,
    format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Create an empty table from the DDL string ``columns``. An existing table is left unchanged."""
    ensure_parent_schema(spark, table)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING {format} {partition_clause}"
    )


def get_table_location(spark: SparkSession, table: str, format: str) -> str:
    """Return the table's storage location. Raise ValueError if it is partitioned or uses a different format."""
    details = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    }
    if (
        details.get("Provider", "").lower() != format.lower()
        or "# Partition Information" in details
    ):
        raise ValueError(
            f"{table} is not an unpartitioned {format} table; configure its format and partitions"
        )
    return details["Location"]


def add_missing_columns(spark: SparkSession, table: str, schema: StructType) -> None:
    """Add the columns of ``schema`` that are missing from an existing table. They are null for existing rows."""
    if not spark.catalog.tableExists(table):
        return
    if new_fields := find_new_fields(spark.table(table).schema, schema):
        spark.sql(
            f"ALTER TABLE {table} ADD COLUMNS ({StructType(new_fields).toNullable().toDDL()})"
        )


def find_new_fields(
    existing_schema: StructType, new_schema: StructType
) -> list[StructField]:
    """Return the top-level fields of ``new_schema`` missing from ``existing_schema``, ignoring case as Spark does."""
    existing_names = {name.lower() for name in existing_schema.names}
    return [field for field in new_schema if field.name.lower() not in existing_names]


def find_tables(
    spark: SparkSession, patterns: Iterable[str], exclude_patterns: Iterable[str] = ()
) -> list[str]:
    """Return the qualified names of tables matching glob patterns such as ``shop.user_*`` or ``lake.*.orders``.

    Unqualified patterns search the current schema. Exclude patterns can match the qualified or unqualified name.
    """
    exclusions = list(exclude_patterns)
    matched_tables = set()
    for pattern in patterns:
        schema_pattern, _, table_pattern = pattern.rpartition(".")
        for schema in _find_schemas(
            spark, schema_pattern or spark.catalog.currentDatabase()
        ):
            for row in spark.sql(f"SHOW TABLES IN {schema}").collect():
                qualified_name = f"{schema}.{row.tableName}"
                is_excluded = _matches_any_pattern(
                    qualified_name, exclusions
                ) or _matches_any_pattern(row.tableName, exclusions)
                if (
                    not row.isTemporary
                    and _matches_any_pattern(row.tableName, [table_pattern])
                    and not is_excluded
                ):
                    matched_tables.add(qualified_name)
    return sorted(matched_tables)


def _find_schemas(spark: SparkSession, pattern: str) -> list[str]:
    catalog, dot, schema_pattern = pattern.rpartition(".")
    schema_rows = spark.sql(
        f"SHOW SCHEMAS IN {catalog}" if catalog else "SHOW SCHEMAS"
    ).collect()
    return [
        f"{catalog}{dot}{row[0]}"
        for row in schema_rows
        if _matches_any_pattern(row[0], [schema_pattern])
    ]


def _matches_any_pattern(name: str, patterns: Iterable[str]) -> bool:
    return any(fnmatchcase(name.lower(), pattern.lower()) for pattern in patterns)
