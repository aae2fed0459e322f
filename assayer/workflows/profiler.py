"""Profile configured inputs, and save their statistics and rule candidates for review."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from assayer.operators.sampling import sample_rows
from assayer.profiling.candidates import suggest_rules
from assayer.profiling.keys import find_keys
from assayer.profiling.summary import exact_profile, profile
from assayer.runtime import DEFAULT_PARALLELISM, map_concurrently, materialize
from assayer.sources.config import InputConfig, OutputConfig, ProfilerConfig, RunConfig
from assayer.sources.files import write_document
from assayer.sources.readers import read_input
from assayer.sources.rule_store import save_checks
from assayer.sources.writers import store


@dataclass(frozen=True)
class ProfilerResult:
    """Per-column statistics and the rules suggested from them."""

    statistics: list[Row]
    rules: list[dict[str, Any]]


def profile_and_save(spark: SparkSession, config: RunConfig) -> ProfilerResult:
    """Profile the input or a sample, write the statistics file, and overwrite the rule set with the suggested rules."""
    config.require("input_config", "checks_location")
    options = config.profiler_config
    df = read_input(spark, config.input_config)

    sample_df = _materialize_sample(df, options).drop(*options.exclude_columns)
    statistics = profile(sample_df).collect()
    rules = suggest_rules(sample_df, statistics, options)
    if options.detect_primary_keys:
        rules += find_keys(
            df.drop(*options.exclude_columns), narrowest_only=True
        ).uniqueness_rules()

    if options.summary_stats_file:
        write_document(
            spark,
            options.summary_stats_file,
            {row.column_name: row.asDict() for row in statistics},
        )
    save_checks(spark, rules, config.checks_location, config.name)
    return ProfilerResult(statistics, rules)


def profile_tables(
    spark: SparkSession,
    configs: Sequence[RunConfig],
    max_parallelism: int = DEFAULT_PARALLELISM,
) -> list[ProfilerResult]:
    """Run `profile_and_save` for each configuration, at most ``max_parallelism`` at a time."""
    for config in configs:
        config.require("input_config", "checks_location")
    return map_concurrently(
        spark, lambda config: profile_and_save(spark, config), configs, max_parallelism
    )


def store_profile(
    spark: SparkSession,
    source: InputConfig,
    target: OutputConfig,
    *,
    exact: bool = False,
) -> DataFrame:
    """Profile the full input, write the result to the ``target`` table, and return that table."""
    df = read_input(spark, source)
    return store(
        with_profile_metadata(
            exact_profile(df) if exact else profile(df), source.location
        ),
        target,
    )


def with_profile_metadata(profile_df: DataFrame, table_name: str) -> DataFrame:
    """Add the table name and profiling timestamp so that multiple profiles can be stored in one table."""
    return profile_df.select(
        lit(table_name).alias("table_name"),
        current_timestamp().alias("profiled_at"),
        "*",
    )


def _materialize_sample(df: DataFrame, options: ProfilerConfig) -> DataFrame:
    """Materialize the sample, if configured, so that statistics and allowed values come from the same rows."""
    if options.limit is None and options.sample_fraction in (None, 1):
        return df
    sample_df = sample_rows(
        df,
        options.sample_fraction,
        options.limit,
        keys=options.sample_keys,
        seed=options.sample_seed,
    )
    if options.sample_location:
        return store(
            sample_df, OutputConfig(options.sample_location, mode=options.sample_mode)
        )
    return materialize(sample_df)
