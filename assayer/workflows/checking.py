"""Read, check and save in one call, for a single table, a list of tables, or all tables matching a wildcard."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from assayer.checks.base import Check
from assayer.plans.declared import Checks
from assayer.plans.run import Run
from assayer.runtime import DEFAULT_PARALLELISM, map_concurrently, materialize
from assayer.sources.catalog import find_tables
from assayer.sources.config import InputConfig, OutputConfig, RunConfig
from assayer.sources.readers import read_input
from assayer.streaming.checking import read_stream, start_checks
from assayer.streaming.sinks import await_all
from assayer.workflows.checker import Checker, resolve_rules
from assayer.workflows.saving import SavedResults, get_sinks

OUTPUT_SUFFIX = "_dq_output"
QUARANTINE_SUFFIX = "_dq_quarantine"


def check_and_save(
    spark: SparkSession,
    config: RunConfig,
    checks: Checks | None = None,
    *,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    ref_dfs: Mapping[str, DataFrame] | None = None,
    custom_checks: Mapping[str, Check] | None = None,
    run: Run | None = None,
    on_unusable: str = "raise",
) -> SavedResults:
    """Check the configured batch or stream, and write its output, quarantine and metrics.

    If ``checks`` is None, the rule set named ``config.name`` is loaded from ``config.checks_location``.
    ``transform`` applies business logic before the checks and must be stateless for streaming input.
    Settings and rules are validated before any data is read. For a stream, the call blocks until
    the queries terminate; with the default trigger, that is once all available input is processed.
    """
    config.require("input_config")
    get_sinks(config)
    settings = {
        "transform": transform,
        "ref_dfs": ref_dfs,
        "custom_checks": custom_checks,
        "on_unusable": on_unusable,
    }
    checker = Checker.of(spark, config, checks, **settings)
    run = run or config.new_run()

    if config.input_config.is_streaming:
        queries, saved_results = start_checks(read_stream(spark, config), checker, run)
        await_all(queries)
        return saved_results
    df = read_input(spark, config.input_config)
    if config.input_config.limit is not None:
        df = materialize(
            df
        )  # limit is non-deterministic, so the sinks could otherwise see different rows
    return checker.save(df, run)


def check_tables(
    spark: SparkSession,
    configs: Sequence[RunConfig],
    max_parallelism: int = DEFAULT_PARALLELISM,
    *,
    custom_checks: Mapping[str, Check] | None = None,
    as_of: datetime | None = None,
) -> list[SavedResults]:
    """Run `check_and_save` for each configuration with its stored rules, at most ``max_parallelism`` at a time.

    All configurations and rule sets are validated first, so an invalid one fails the call before anything is written.
    """
    for config in configs:
        config.require("input_config", "output_config")
        get_sinks(config)
    rule_sets = map_concurrently(
        spark,
        lambda config: resolve_rules(spark, config, None, custom_checks),
        configs,
        max_parallelism,
    )

    def check_table(index: int) -> SavedResults:
        return check_and_save(
            spark, configs[index], rule_sets[index], run=configs[index].new_run(as_of)
        )

    return map_concurrently(spark, check_table, range(len(configs)), max_parallelism)


def configs_for_patterns(
    spark: SparkSession,
    patterns: Iterable[str],
    template: RunConfig,
    *,
    exclude_patterns: Iterable[str] = (),
    output_suffix: str = OUTPUT_SUFFIX,
    quarantine_suffix: str = QUARANTINE_SUFFIX,
) -> list[RunConfig]:
    """Build a configuration named after each matching catalog table, for use with `check_tables` or profiling.

    Formats, modes and the checks location come from ``template``; sink locations are set to the table
    name plus a suffix. A quarantine is configured only if the template has one. Tables ending in
    either suffix are results of earlier runs and are always excluded.
    """
    input_config = template.input_config or InputConfig("")
    output_config = template.output_config or OutputConfig("")
    quarantine_config = template.quarantine_config
    exclusions = [*exclude_patterns, f"*{output_suffix}", f"*{quarantine_suffix}"]
    return [
        replace(
            template,
            name=table,
            input_config=replace(input_config, location=table),
            output_config=replace(output_config, location=table + output_suffix),
            quarantine_config=quarantine_config
            and replace(quarantine_config, location=table + quarantine_suffix),
        )
        for table in find_tables(spark, patterns, exclusions)
    ]
