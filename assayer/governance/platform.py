"""Deployment environment settings and the shared tables that a deployment requires."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from assayer.functions.columns import named
from assayer.monitoring.metrics import METRICS_SCHEMA
from assayer.operators.feeds import union_all
from assayer.plans.results import ISSUE_TYPE, get_invalid
from assayer.plans.run import Run
from assayer.sources.catalog import ensure_table
from assayer.sources.config import ConfigError, OutputConfig
from assayer.sources.rule_store import RuleTable
from assayer.sources.writers import store

DEV, TEST, PROD = ENVIRONMENTS = ("dev", "test", "prod")

ENV_SETTING = "ASSAYER_ENV"
CATALOG_SETTING = "ASSAYER_CATALOG"
_TABLE_SETTINGS = [
    (f"ASSAYER_{area}_SCHEMA", f"ASSAYER_{area}_TABLE")
    for area in ("RULES", "METRICS", "QUARANTINE")
]

# Rows are serialized as JSON so that the shared quarantine table can hold any source schema.
_QUARANTINE_SCHEMA = f"run_id string, input_location string, record string, _errors array<{ISSUE_TYPE}>, _warnings array<{ISSUE_TYPE}>"


def validate_environment(env: str | None) -> str:
    """Return ``env`` if it is dev, test or prod; otherwise raise `ConfigError`."""
    if env not in ENVIRONMENTS:
        raise ConfigError(
            f"the environment must be one of {', '.join(ENVIRONMENTS)}, got {env!r}"
        )
    return env


@dataclass(frozen=True)
class Platform:
    """A deployment environment and the qualified names of its rules, metrics and quarantine tables."""

    env: str
    rules_table: str
    metrics_table: str
    quarantine_table: str

    @classmethod
    def from_settings(cls, settings: Mapping[str, str] = os.environ) -> Platform:
        """Build a platform from ``ASSAYER_ENV``, each table's schema and name, and the optional ``ASSAYER_CATALOG``."""
        required = [ENV_SETTING, *(name for pair in _TABLE_SETTINGS for name in pair)]
        if missing := [name for name in required if not settings.get(name)]:
            raise ConfigError(f"missing environment settings: {', '.join(missing)}")
        catalog_prefix = (
            f"{settings[CATALOG_SETTING]}." if settings.get(CATALOG_SETTING) else ""
        )
        table_names = [
            f"{catalog_prefix}{settings[schema_key]}.{settings[table_key]}"
            for schema_key, table_key in _TABLE_SETTINGS
        ]
        return cls(validate_environment(settings[ENV_SETTING]), *table_names)

    def bootstrap(self, spark: SparkSession) -> None:
        """Create any missing schemas and tables, leaving existing ones unchanged."""
        RuleTable(spark, self.rules_table).create()
        ensure_table(spark, self.metrics_table, METRICS_SCHEMA)
        ensure_table(spark, self.quarantine_table, _QUARANTINE_SCHEMA)

    def quarantine(
        self, checked_by_location: Mapping[str, DataFrame], run: Run
    ) -> DataFrame:
        """Append each checked input's invalid rows to the shared quarantine table and return this run's rows."""
        quarantine_df = union_all(
            _to_quarantine_records(df, location, run)
            for location, df in checked_by_location.items()
        )
        return store(quarantine_df, OutputConfig(self.quarantine_table)).filter(
            col("run_id") == run.id
        )


def _to_quarantine_records(
    checked_df: DataFrame, input_location: str, run: Run
) -> DataFrame:
    record = struct(
        *(named(name) for name in checked_df.columns if name not in run.columns)
    )
    return get_invalid(checked_df, run.columns).select(
        lit(run.id).alias("run_id"),
        lit(input_location).alias("input_location"),
        to_json(record, {"ignoreNullFields": "false"}).alias("record"),
        named(run.columns.errors).alias("_errors"),
        named(run.columns.warnings).alias("_warnings"),
    )
