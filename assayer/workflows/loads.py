"""Scheduled checks by load ID, such as an ingestion batch ID, that are safe to interrupt and rerun."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from typing import Any

from pyspark.sql import SparkSession

from assayer.functions.columns import literal, named
from assayer.plans.declared import Checks
from assayer.plans.run import Run
from assayer.runtime import empty_like
from assayer.sources.config import OutputConfig, RunConfig
from assayer.sources.readers import dataset_exists, read_input, read_stored
from assayer.sources.writers import overwrite_partition
from assayer.workflows.checker import Checker
from assayer.workflows.saving import SavedResults, select_sink_rows, get_sinks


def check_and_save_loads(
    spark: SparkSession,
    config: RunConfig,
    load_column: str,
    load_ids: Collection[Any],
    checks: Checks | None = None,
    *,
    run: Run | None = None,
    **settings: Any,
) -> SavedResults:
    """Check the input rows whose ``load_column`` is in ``load_ids``, leaving the results of other loads unchanged.

    Output and quarantine are partitioned by load, regardless of their configured write mode. Existing
    partitions for these loads are truncated first. Cross-row rules see only rows from these loads.
    ``checks`` and ``settings`` are passed to `Checker.of`.
    """

    def partition_by_load(sink: OutputConfig | None) -> OutputConfig | None:
        return sink and replace(sink, mode="append", partition_by=[load_column])

    config.require("input_config")
    config = replace(config, output_config=partition_by_load(config.output_config))
    config = replace(
        config, quarantine_config=partition_by_load(config.quarantine_config)
    )
    checker = Checker.of(spark, config, checks, **settings)
    run = run or config.new_run()
    load_filter = named(load_column).isin(*map(literal, load_ids))
    input_df = read_input(spark, config.input_config).filter(load_filter)

    schema_df = checker.check(empty_like(input_df), run)
    for sink in get_sinks(config):
        if dataset_exists(spark, sink):
            empty_df = select_sink_rows(sink, schema_df, config, run)
            existing_df = read_stored(spark, sink, empty_df.schema).filter(load_filter)
            for (load_id,) in (
                existing_df.select(named(load_column)).distinct().collect()
            ):
                overwrite_partition(
                    empty_df.drop(load_column),
                    replace(sink, partition_by=()),
                    {load_column: load_id},
                )
    return checker.save(input_df, run)
