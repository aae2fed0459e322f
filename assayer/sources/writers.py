"""Batch writers, including idempotent writes that make an interrupted job safe to rerun."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from assayer.functions.columns import all_of, literal, named, quote, sql_literal
from assayer.runtime import materialize
from assayer.sources import files
from assayer.sources.catalog import (
    ensure_parent_schema,
    ensure_table,
    get_table_location,
    add_missing_columns,
)
from assayer.sources.config import OutputConfig
from assayer.sources.readers import read_stored
from assayer.sources.scratch import ScratchDirectory, single_use

# Match Spark's partition directory naming: these characters are percent-encoded, and null uses a placeholder.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionValue = str | int | date | None


def write(df: DataFrame, output: OutputConfig) -> None:
    """Write to a table or directory in the configured format and mode."""
    writer = (
        _apply_rebalance_hint(df, output)
        .write.format(output.format)
        .mode(output.mode)
        .options(**output.options)
    )
    if output.partition_by:
        writer = writer.partitionBy(*output.partition_by)
    if output.is_table:
        prepare_table(df, output)
        writer.saveAsTable(output.location)
    else:
        writer.save(output.location)


def store(df: DataFrame, output: OutputConfig) -> DataFrame:
    """Write ``df`` and read back the full contents of the table or directory."""
    write(df, output)
    return read_stored(df.sparkSession, output, df.schema)


def prepare_table(df: DataFrame, output: OutputConfig) -> None:
    """Ensure the table's catalog schema exists, and add new columns from ``df`` if ``mergeSchema`` is enabled."""
    ensure_parent_schema(df.sparkSession, output.location)
    if str(output.options.get("mergeSchema")).lower() == "true":
        add_missing_columns(df.sparkSession, output.location, df.schema)


def append_file_if_absent(df: DataFrame, output: OutputConfig, file_stem: str) -> None:
    """Append a small DataFrame to an unpartitioned plain-file dataset as a single file, unless that file exists.

    Doesn't read existing rows or list the target directory, so the cost is independent of table size.
    """
    spark = df.sparkSession
    directory = output.location
    if output.is_table:
        ensure_table(
            spark, output.location, df.schema.toNullable().toDDL(), format=output.format
        )
        directory = get_table_location(spark, output.location, output.format)
    target_path = f"{directory}/{_escape_path_name(file_stem)}.{output.format}"
    if files.exists(spark, target_path):
        return
    with ScratchDirectory(spark, parent=directory) as staging:
        write(df.coalesce(1), replace(output, location=staging.path("rows")))
        files.move(
            spark, files.find(spark, staging.path("rows"), prefix="part-"), target_path
        )
    if output.is_table:
        spark.catalog.refreshTable(output.location)


def overwrite_partition(
    df: DataFrame, output: OutputConfig, partition: Mapping[str, PartitionValue]
) -> None:
    """Overwrite only the given partition. ``df`` may be empty and must not contain the columns in ``partition``."""
    df = _apply_rebalance_hint(df, output)
    if not output.is_table:
        writer = (
            df.write.format(output.format)
            .options(**output.options)
            .partitionBy(*output.partition_by)
        )
        writer.save(_build_partition_path(output.location, partition), mode="overwrite")
        return
    spark = df.sparkSession
    schema_ddl = (
        df.withColumns({name: literal(value) for name, value in partition.items()})
        .schema.toNullable()
        .toDDL()
    )
    ensure_table(
        spark,
        output.location,
        schema_ddl,
        format=output.format,
        partition_by=[*partition, *output.partition_by],
    )
    prepare_table(df, output)
    partition_spec = ", ".join(
        f"{quote(name)} = {sql_literal(value)}" for name, value in partition.items()
    )
    target = f"{output.location} PARTITION ({partition_spec})"
    spark.sql(
        f"INSERT OVERWRITE {target} BY NAME SELECT * FROM {{rows}}", rows=df.select("*")
    )


def overwrite_dynamic_partitions(
    df: DataFrame, path: str, partition_column: str
) -> DataFrame:
    """Overwrite only the Parquet partitions present in ``df``, and return the full dataset."""
    return store(df, _dynamic_overwrite_config(path, partition_column))


def upsert_by_month(
    df: DataFrame, path: str, keys: Sequence[str], date_column: str
) -> DataFrame:
    """Upsert rows by key into a month-partitioned Parquet time series, and return the full series.

    ``keys`` must include ``date_column``.
    """

    def upsert(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        join_condition = all_of(
            existing_df[key].eqNullSafe(incoming_df[key]) for key in keys
        )
        return existing_df.join(incoming_df, join_condition, "left_anti").unionByName(
            incoming_df
        )

    update_series(df, path, date_column, "month", upsert)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(named, df.columns))
    )


def update_series(
    df: DataFrame,
    path: str,
    date_column: str,
    grain: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the affected partitions of a Parquet time series with ``merge(existing_df, df)``.

    The dataset is partitioned by the ``day`` or ``month`` of ``date_column``. Other partitions aren't read or listed.
    """
    spark = df.sparkSession
    partition_column = f"{grain}_start"
    date_expr = named(date_column).cast("date")
    period_start = date_expr if grain == "day" else trunc(date_expr, grain)
    with single_use(spark):
        if files.exists(spark, path):
            df = materialize(df)
            affected_paths = [
                _build_partition_path(path, {partition_column: row[0]})
                for row in df.select(period_start).distinct().collect()
            ]
            if existing_paths := [p for p in affected_paths if files.exists(spark, p)]:
                df = merge(spark.read.schema(df.schema).parquet(*existing_paths), df)
        write(
            df.withColumn(partition_column, period_start).hint(
                "rebalance", partition_column
            ),
            _dynamic_overwrite_config(path, partition_column),
        )


def _dynamic_overwrite_config(path: str, partition_column: str) -> OutputConfig:
    return OutputConfig(
        path,
        mode="overwrite",
        options={"partitionOverwriteMode": "dynamic"},
        partition_by=[partition_column],
    )


def _build_partition_path(
    base_path: str, partition: Mapping[str, PartitionValue]
) -> str:
    path_values = {
        name: _NULL_PARTITION if value in (None, "") else str(value)
        for name, value in partition.items()
    }
    return "/".join(
        [
            base_path,
            *(
                f"{_escape_path_name(name)}={_escape_path_name(value)}"
                for name, value in path_values.items()
            ),
        ]
    )


def _escape_path_name(name: str) -> str:
    return _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)


def _apply_rebalance_hint(df: DataFrame, output: OutputConfig) -> DataFrame:
    return (
        df.hint("rebalance", *map(named, output.partition_by))
        if output.rebalance
        else df
    )
