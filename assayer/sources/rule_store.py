"""Store rule declarations in YAML or JSON files, or in a catalog table holding multiple rule sets."""

from __future__ import annotations

import json
import threading
import zlib
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, crc32

from assayer.plans.declared import (
    DEPRECATED,
    REJECTED,
    Declaration,
    declare_rule,
    expand_declaration,
)
from assayer.runtime import create_local_df, materialize
from assayer.sources.catalog import ensure_table
from assayer.sources.config import OutputConfig
from assayer.sources.files import (
    DOCUMENT_SUFFIXES,
    exists,
    read_document,
    write_document,
)
from assayer.sources.writers import overwrite_partition, write

DEFAULT_RULE_SET = "default"

RULE_COLUMNS = {
    "rule_set": "string",
    "position": "int",
    "rule_name": "string",
    "rule_version": "int",
    "status": "string",
    "criticality": "string",
    "check_function": "string",
    "arguments": "string",
    "row_filter": "string",
    "user_metadata": "map<string,string>",
}
_RULE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RULE_COLUMNS.items()
)

_SHARD_COLUMN = "shard"
_NUM_SHARDS = 16
# File-based tables aren't transactional, so serialize writes within this application.
_write_lock = threading.Lock()


class RuleTable:
    """A catalog table of rule sets, partitioned by a hash of the rule set name.

    Loading or overwriting a rule set touches one partition. Unlike with one partition per rule set,
    the file count doesn't grow with the number of rule sets.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name

    def create(self) -> None:
        """Create the table if it doesn't exist."""
        ensure_table(
            self.spark,
            self.name,
            f"{_RULE_SCHEMA}, {_SHARD_COLUMN} int",
            partition_by=[_SHARD_COLUMN],
        )

    def frame(self, rule_set: str | None = None) -> DataFrame:
        """Return the rules as a DataFrame, optionally filtered to one rule set."""
        rules_df = self.spark.table(self.name)
        if rule_set is not None:
            rules_df = rules_df.filter(
                (col(_SHARD_COLUMN) == _compute_shard(rule_set))
                & (col("rule_set") == rule_set)
            )
        return rules_df.drop(_SHARD_COLUMN)

    def save(self, rules_df: DataFrame, mode: str = "append") -> None:
        """Append rules from any number of rule sets, or replace the whole table in ``overwrite`` mode."""
        output = OutputConfig(self.name, mode=mode, partition_by=[_SHARD_COLUMN])
        with _write_lock:
            write(_with_shard_column(rules_df).hint("rebalance", _SHARD_COLUMN), output)

    def replace_sets(self, rules_df: DataFrame, rule_sets: Iterable[str]) -> None:
        """Overwrite only the given rule sets. Any that have no rows in ``rules_df`` are cleared."""
        names = list(rule_sets)
        shards = sorted({_compute_shard(name) for name in names})
        if not shards:
            return
        is_replaced = col("rule_set").isin(names)
        with _write_lock:
            self.create()
            unchanged_df = self.spark.table(self.name).filter(
                col(_SHARD_COLUMN).isin(shards) & ~is_replaced
            )
            merged_df = materialize(
                unchanged_df.unionByName(
                    _with_shard_column(rules_df).filter(is_replaced)
                ).hint("rebalance", _SHARD_COLUMN)
            )
            for shard in shards:
                shard_df = merged_df.filter(col(_SHARD_COLUMN) == shard).drop(
                    _SHARD_COLUMN
                )
                overwrite_partition(
                    shard_df, OutputConfig(self.name), {_SHARD_COLUMN: shard}
                )


def save_checks(
    spark: SparkSession,
    checks: Iterable[Declaration],
    location: str,
    rule_set: str = DEFAULT_RULE_SET,
    mode: str = "overwrite",
) -> None:
    """Overwrite or append to one rule set. ``location`` is a rule table, a file, or a directory of rule files."""
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', got {mode!r}")
    if path := _get_rule_file_path(location, rule_set):
        existing_checks = (
            load_checks(spark, path, with_retired=True)
            if mode == "append" and exists(spark, path)
            else []
        )
        write_document(spark, path, [*existing_checks, *checks])
        return
    table = RuleTable(spark, location)
    rules_df = rules_to_df(spark, checks, rule_set)
    if mode == "overwrite":
        table.replace_sets(rules_df, [rule_set])
    else:
        table.create()
        table.save(
            rules_df.withColumn(
                "position", col("position") + table.frame(rule_set).count()
            )
        )


def load_checks(
    spark: SparkSession,
    location: str,
    rule_set: str = DEFAULT_RULE_SET,
    *,
    with_retired: bool = False,
) -> list[dict[str, Any]]:
    """Load a rule set's declarations in the order they were saved.

    Rejected and deprecated rules must not run, so they are excluded unless ``with_retired`` is set.
    """
    if path := _get_rule_file_path(location, rule_set):
        checks = read_document(spark, path) or []
    else:
        rows = RuleTable(spark, location).frame(rule_set).collect()
        checks = list(
            map(
                _to_declaration,
                sorted(rows, key=lambda row: (row.position or 0, row.rule_name or "")),
            )
        )
    if with_retired or not isinstance(checks, list):
        return checks
    return [
        check
        for check in checks
        if not (
            isinstance(check, Mapping) and check.get("status") in (REJECTED, DEPRECATED)
        )
    ]


def export_checks(
    spark: SparkSession, table: str, target: str, rule_set: str = DEFAULT_RULE_SET
) -> None:
    """Export a rule set from a rule table to a file or directory, and verify that it round-trips unchanged."""
    checks = load_checks(spark, table, rule_set, with_retired=True)
    save_checks(spark, checks, target, rule_set)
    exported_checks = load_checks(spark, target, rule_set, with_retired=True)
    # Compare as JSON strings, because a limit can be NaN and NaN != NaN.
    if json.dumps(exported_checks, sort_keys=True) != json.dumps(
        checks, sort_keys=True
    ):
        raise OSError(f"rule set {rule_set} reads back differently from {target}")


def rules_to_df(
    spark: SparkSession, checks: Iterable[Declaration], rule_set: str = DEFAULT_RULE_SET
) -> DataFrame:
    """Convert declarations to a `RULE_COLUMNS` DataFrame, with one row per rule and column, and arguments as JSON."""
    declarations = [
        expanded
        for declaration in checks
        for expanded in expand_declaration(declaration)
    ]
    records = [
        {
            "rule_set": rule_set,
            "position": position,
            "rule_name": declaration.get("name"),
            "rule_version": declaration.get("version"),
            "status": declaration.get("status"),
            "criticality": declaration.get("criticality"),
            "check_function": declaration["check"].get("function"),
            "arguments": _serialize_arguments(
                declaration["check"].get("arguments", {})
            ),
            "row_filter": declaration.get("filter"),
            "user_metadata": declaration.get("user_metadata"),
        }
        for position, declaration in enumerate(declarations)
    ]
    return create_local_df(spark, records, _RULE_SCHEMA)


def select_rule_columns(rules_df: DataFrame) -> DataFrame:
    """Select and cast `RULE_COLUMNS`, filling missing columns with null."""
    source_exprs = {
        name: name if name in rules_df.columns else "NULL" for name in RULE_COLUMNS
    }
    return rules_df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {data_type}) AS {name}"
            for name, data_type in RULE_COLUMNS.items()
        )
    )


def _to_declaration(row: Row) -> dict[str, Any]:
    return declare_rule(
        row.check_function,
        _deserialize_arguments(row.arguments),
        name=row.rule_name,
        criticality=row.criticality,
        filter=row.row_filter,
        user_metadata=row.user_metadata,
        status=row.status,
        version=row.rule_version,
    )


def _serialize_arguments(arguments: Any) -> str | None:
    return (
        arguments
        if arguments is None or isinstance(arguments, str)
        else json.dumps(arguments, default=str)
    )


def _deserialize_arguments(text: str | None) -> Any:
    """Parse a JSON object. Any other text is returned as is, so exports preserve it and validation reports it."""
    try:
        arguments = json.loads(text)
    except (TypeError, ValueError):
        return text
    return arguments if isinstance(arguments, dict) else text


def _get_rule_file_path(location: str, rule_set: str) -> str | None:
    if location.endswith(DOCUMENT_SUFFIXES):
        return location
    return f"{location.rstrip('/')}/{rule_set}.yml" if "/" in location else None


def _compute_shard(rule_set: str) -> int:
    return zlib.crc32(rule_set.encode()) % _NUM_SHARDS


def _with_shard_column(rules_df: DataFrame) -> DataFrame:
    """Select the rule columns and add the shard column, which must match `_compute_shard`."""
    return select_rule_columns(rules_df).withColumn(
        _SHARD_COLUMN, (crc32("rule_set") % _NUM_SHARDS).cast("int")
    )
