"""Shared job helpers for reading input tables, loading packaged resources and building reports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from importlib import resources
from typing import Any

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from assayer.governance.data_contracts import DataContract
from assayer.governance.platform import ENV_SETTING, TEST, Platform
from assayer.operators.feeds import union_feeds
from assayer.plans.results import failed_rule_names
from assayer.runtime import map_concurrently
from assayer.sources import files
from assayer.sources.config import InputConfig, RunConfig
from assayer.sources.readers import read_input
from assayer.sources.workspace import Workspace
from assayer.workflows.saving import SavedResults

# Extraction timestamp of the input tables. Jobs use it as the current time so that reruns are deterministic.
AS_OF = datetime(2025, 5, 1)


def build_batch_input(data_dir: str, table: str, **kwargs: Any) -> InputConfig:
    """Build a batch input config for a table in ``data_dir``."""
    return InputConfig(f"{data_dir}/{table}.parquet", **kwargs)


def build_stream_input(data_dir: str, table: str) -> InputConfig:
    """Build a streaming input config for a table in ``data_dir``.

    The braces make the path a glob. Unlike a plain streaming source path, a glob can refer to a single file.
    """
    return InputConfig(f"{data_dir}/{{{table}.parquet}}", is_streaming=True)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a full table from ``data_dir``."""
    return read_input(spark, build_batch_input(data_dir, table))


def read_tables(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read tables concurrently and return the DataFrames keyed by table name."""
    names = list(tables)
    return dict(
        zip(
            names,
            map_concurrently(
                spark, lambda table: read_table(spark, data_dir, table), names
            ),
        )
    )


def register_table(workspace: Workspace, data_dir: str, table: str) -> str:
    """Register a table from ``data_dir`` as an external table in the workspace schema and return its name."""
    spark = workspace.spark
    name = workspace.table(table)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(
            name,
            files.qualify_path(spark, build_batch_input(data_dir, table).location),
            "parquet",
        )
    return name


def read_resource_text(path: str) -> str:
    """Read a packaged text file, given its path relative to ``resources``."""
    return (
        resources.files(__package__)
        .joinpath(f"resources/{path}")
        .read_text(encoding="utf-8")
    )


def load_packaged_rules(name: str) -> list[dict[str, Any]]:
    """Load the rule definitions from ``resources/rules/NAME.yml``."""
    return yaml.safe_load(read_resource_text(f"rules/{name}.yml"))


def load_packaged_contract(name: str) -> DataContract:
    """Load the data contract from ``resources/data_contracts/NAME.yml``."""
    return DataContract(
        yaml.safe_load(read_resource_text(f"data_contracts/{name}.yml"))
    )


def deploy_resource(workspace: Workspace, path: str) -> str:
    """Copy a packaged file to the same relative path in the workspace and return the destination path."""
    files.write_text(workspace.spark, workspace.path(path), read_resource_text(path))
    return workspace.path(path)


def build_test_platform(workspace: Workspace) -> Platform:
    """Build a test environment with its rules, metrics and quarantine tables in the workspace schema."""
    settings = {ENV_SETTING: TEST}
    for table in ("rules", "metrics", "quarantine"):
        settings |= {
            f"ASSAYER_{table.upper()}_SCHEMA": workspace.schema,
            f"ASSAYER_{table.upper()}_TABLE": table,
        }
    return Platform.from_settings(settings)


def build_split_config(
    workspace: Workspace, name: str, source: InputConfig | None, **kwargs: Any
) -> RunConfig:
    """Build a run config that overwrites the workspace's ``silver`` and ``quarantine`` directories."""
    return RunConfig(
        name,
        source,
        workspace.output("silver"),
        workspace.output("quarantine"),
        **kwargs,
    )


def build_stream_config(
    workspace: Workspace,
    name: str,
    source: InputConfig | None,
    *,
    as_tables: bool = False,
) -> RunConfig:
    """Build a run config that appends to the workspace's ``silver`` and ``quarantine`` sinks.

    Each sink has its own checkpoint.
    """
    sinks = [
        workspace.stream_output(sink, as_table=as_tables)
        for sink in ("silver", "quarantine")
    ]
    return RunConfig(name, source, *sinks)


def stored_rows(
    saved: SavedResults, output_name: str = "silver", *, sort: bool = False
) -> DataFrame:
    """The rows of output and quarantine together, with their ``target`` and the names of their failed rules."""
    combined_df = union_feeds(
        {output_name: saved.output, "quarantine": saved.quarantine}, "target"
    )
    return combined_df.select("*", *failed_rule_names(sort=sort))


def summarize_row_routing(
    saved: SavedResults,
    key: str,
    in_output_col: str,
    in_quarantine_col: str,
    *,
    sort: bool = False,
) -> DataFrame:
    """Return each record's failed rules and flags for its presence in output and quarantine. ``key`` must be unique."""
    output_df = saved.output.select(key, lit(True).alias(in_output_col))
    quarantine_df = saved.quarantine.select(
        key, *failed_rule_names(sort=sort), lit(True).alias(in_quarantine_col)
    )
    joined_df = output_df.join(quarantine_df, key, "full").fillna(
        False, [in_output_col, in_quarantine_col]
    )
    return joined_df.select(key, "errors", "warnings", in_output_col, in_quarantine_col)
