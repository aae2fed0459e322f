"""Deduplicate a stream by key, routing duplicates to the quarantine instead of dropping them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, when
from pyspark.sql.streaming import StreamingQuery

from assayer.checks.base import Condition
from assayer.functions.columns import all_of, helper_name, named, slugify
from assayer.operators.lookup import join_lookup
from assayer.plans.annotation import apply_checks
from assayer.plans.rules import rule
from assayer.plans.run import Run
from assayer.runtime import empty_like, materialize
from assayer.sources.config import RunConfig
from assayer.sources.scratch import single_use
from assayer.streaming.deliveries import union_with_running_counts, is_new_key
from assayer.streaming.sinks import start_foreach_batch
from assayer.workflows.saving import SavedResults, save_results

# Sentinel row ID for keys first seen in an earlier micro-batch.
_EARLIER_BATCH_POSITION = -1


def start_deduplication(
    stream_df: DataFrame, keys: Sequence[str], config: RunConfig, run: Run | None = None
) -> tuple[StreamingQuery, SavedResults]:
    """Write the first row per key to the output and quarantine its duplicates. Keys containing a null always pass.

    Seen keys are kept in Spark's state store and never expire, so duplicates are detected however
    late they arrive, and the cost per micro-batch does not grow with the age of the stream.
    """
    config.require("output_config", "quarantine_config")
    run = run or config.new_run()

    def process_batch(batch_df: DataFrame, batch_run: Run) -> None:
        with single_use(batch_df.sparkSession):
            save_results(_flag_duplicates(batch_df, keys, batch_run), config, batch_run)

    schema_df = apply_checks(empty_like(stream_df), [], run=run)
    query = start_foreach_batch(
        union_with_running_counts(stream_df, keys),
        config.output_config,
        run,
        process_batch,
        output_mode="update",
    )
    return query, SavedResults(stream_df.sparkSession, config, run, schema_df)


def _flag_duplicates(batch_df: DataFrame, keys: Sequence[str], run: Run) -> DataFrame:
    """Add an error to each row whose key was already seen in this or an earlier micro-batch.

    The first row per key is found by aggregation, which avoids shuffling all of a key's duplicates
    into one task. Only duplicated keys are joined back to the rows.
    """
    row_id_col = helper_name("number")
    first_id_col = helper_name("first")
    indexed_df = materialize(
        batch_df.withColumn(row_id_col, monotonically_increasing_id())
    )
    is_data_row = col("row").isNotNull()
    first_id = when(is_new_key(), F.min(when(is_data_row, col(row_id_col)))).otherwise(
        _EARLIER_BATCH_POSITION
    )
    duplicate_keys_df = (
        indexed_df.groupBy("key")
        .agg(when(F.max("so_far") > 1, first_id).alias(first_id_col))
        .dropna(subset=first_id_col)
    )
    joined_df = join_lookup(
        indexed_df.filter(is_data_row), duplicate_keys_df, ["key"], null_matches=False
    ).select("row.*", row_id_col, first_id_col)
    uniqueness_rule = rule(is_first_delivery, keys, col(row_id_col) > col(first_id_col))
    return apply_checks(joined_df, [uniqueness_rule], run=run).drop(
        row_id_col, first_id_col
    )


def is_first_delivery(columns: Sequence[str], is_repeat: Column) -> Condition:
    """Fail rows flagged as duplicates, unless any key column is null."""
    failed = all_of(named(name).isNotNull() for name in columns) & is_repeat
    return Condition(
        failed,
        f"this {', '.join(columns)} was delivered before",
        slugify(*columns, "redelivered"),
    )
