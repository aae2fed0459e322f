"""Apply rules to a stream and route its rows as a batch run would."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assayer.plans.evaluation import need_other_rows
from assayer.plans.rules import Rule
from assayer.plans.run import Run
from assayer.runtime import empty_like
from assayer.sources.config import ConfigError, RunConfig
from assayer.sources.readers import read_input
from assayer.streaming.sinks import (
    checkpoint_of,
    get_or_create_stream_setting,
    validate_streaming_sinks,
    start_foreach_batch,
    start_sink,
)
from assayer.workflows.checker import Checker
from assayer.workflows.saving import SavedResults, select_sink_rows, get_sinks


def read_stream(spark: SparkSession, config: RunConfig) -> DataFrame:
    """Read the configured stream. By default, an inferred schema is saved in the first sink's checkpoint directory."""
    schema_location = (
        config.input_config.schema_location
        or f"{checkpoint_of(get_sinks(config)[0])}/source_schema.json"
    )
    return read_input(
        spark, replace(config.input_config, schema_location=schema_location)
    )


def start_checks(
    stream_df: DataFrame, checker: Checker, run: Run
) -> tuple[list[StreamingQuery], SavedResults]:
    """Start the queries that check a stream and write to the checker's configured sinks.

    With only row rules, each sink has its own query and checkpoint. With dataset rules, rules that use
    the current time, metrics or ``batch_wise``, one ``foreachBatch`` query uses the first sink's checkpoint.
    It processes each micro-batch as a batch DataFrame, which rules can aggregate and joins can sample.
    The two modes use different sink layouts, so a stream keeps the mode it first started with.
    """
    spark = stream_df.sparkSession
    config = checker.config
    sinks = get_sinks(checker.config)
    if requires_foreach_batch(spark, checker.rules, config):
        # Plan against an empty DataFrame so that incompatible rules fail here rather than inside the query.
        checked_df = checker.check(empty_like(stream_df), run)
        queries = [start_foreach_batch(stream_df, sinks[0], run, checker.save)]
    else:
        validate_streaming_sinks(*sinks)
        checked_df = checker.check(stream_df, run)
        queries = [
            start_sink(select_sink_rows(sink, checked_df, config, run), sink)
            for sink in sinks
        ]
    return queries, SavedResults(spark, config, run, checked_df)


def requires_foreach_batch(
    spark: SparkSession, rules: Sequence[Rule], config: RunConfig
) -> bool:
    """Return whether to use ``foreachBatch``. Raises if it is required but the stream first started without it."""
    required = (
        config.batch_wise or config.metrics_config is not None or need_other_rows(rules)
    )
    # Separate queries would each evaluate the current time, so a row near the cutoff could miss both sinks.
    preferred = any(
        rule.reads_clock or not rule.condition().is_row_rule for rule in rules
    )
    use_foreach_batch = get_or_create_stream_setting(
        spark, get_sinks(config)[0], "batch_wise", lambda: required or preferred
    )
    if required and not use_foreach_batch:
        raise ConfigError(
            f"stream '{config.name}' didn't begin batch-wise; give it new sinks and checkpoints"
        )
    return use_foreach_batch
