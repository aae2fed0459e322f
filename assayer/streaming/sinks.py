"""Start streaming sinks and write micro-batches idempotently."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from assayer.plans.run import Run
from assayer.sources import files
from assayer.sources.config import ConfigError, OutputConfig
from assayer.sources.writers import prepare_table, overwrite_partition

# Partition columns for sinks written with foreachBatch: the micro-batch's date and run id.
BATCH_COLUMNS = ("batch_run_date", "batch_run_id")

_CHECKPOINT_OPTION = "checkpointLocation"
# Spark sets this local property to the query id, which is checkpointed and stable across restarts.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start_sink(stream_df: DataFrame, output: OutputConfig) -> StreamingQuery:
    """Append a stream to a directory or table using Spark's built-in exactly-once sink."""
    writer = (
        _create_stream_writer(stream_df, output)
        .format(output.format)
        .options(**output.options)
    )
    if output.partition_by:
        writer = writer.partitionBy(*output.partition_by)
    if not output.is_table:
        return writer.start(output.location)
    prepare_table(stream_df, output)
    return writer.toTable(output.location)


def start_foreach_batch(
    stream_df: DataFrame,
    output: OutputConfig,
    run: Run,
    batch_handler: Callable[[DataFrame, Run], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``batch_handler`` for each micro-batch, using the trigger and checkpoint from ``output``.

    Each micro-batch is a separate run. Its run id and timestamp are stable across replays, and the id
    is unique across checkpoints, so `write_batch` can use them for exactly-once writes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        started_at = _get_batch_timestamp(batch_df.sparkSession, output, batch_id)
        batch_handler(
            batch_df,
            replace(
                run,
                id=f"{query_id}-{batch_id}",
                batch_no=batch_id,
                started_at=started_at,
            ),
        )

    return (
        _create_stream_writer(stream_df, output)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def write_batch(batch_df: DataFrame, output: OutputConfig, run: Run) -> None:
    """Write a micro-batch to its (date, run id) partition, overwriting the output of any earlier attempt."""
    overwrite_partition(
        batch_df, output, dict(zip(BATCH_COLUMNS, (run.started_at.date(), run.id)))
    )


def checkpoint_of(output: OutputConfig) -> str:
    """Return a streaming sink's checkpoint location. Raises if none is configured."""
    if not output.options.get(_CHECKPOINT_OPTION):
        raise ConfigError(
            f"the streaming sink {output.location} lacks the option {_CHECKPOINT_OPTION}"
        )
    return output.options[_CHECKPOINT_OPTION]


def get_or_create_stream_setting(
    spark: SparkSession,
    output: OutputConfig,
    name: str,
    default_factory: Callable[[], Any],
) -> Any:
    """Return a setting fixed for the stream's lifetime, saving it in the checkpoint directory on first start."""
    setting_path = f"{checkpoint_of(output)}/{name}.json"
    if files.exists(spark, setting_path):
        return files.read_document(spark, setting_path)
    value = default_factory()
    files.write_document(spark, setting_path, value)
    return value


def validate_streaming_sinks(*outputs: OutputConfig) -> None:
    """Raise unless every sink uses append mode and has a unique checkpoint location."""
    if len(set(map(checkpoint_of, outputs))) < len(outputs):
        raise ConfigError("two streaming sinks can't share a checkpoint")
    for output in outputs:
        if output.mode != "append":
            raise ConfigError(
                f"the streaming sink {output.location} must have mode append, not {output.mode}"
            )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _get_batch_timestamp(
    spark: SparkSession, output: OutputConfig, batch_id: int
) -> datetime:
    """Return when a micro-batch was first planned. Spark stores this in the offset log, after the version line."""
    metadata = files.read_text(
        spark, f"{checkpoint_of(output)}/offsets/{batch_id}"
    ).splitlines()[1]
    return datetime.fromtimestamp(json.loads(metadata)["batchTimestampMs"] / 1000, UTC)


def _create_stream_writer(
    stream_df: DataFrame, output: OutputConfig
) -> DataStreamWriter:
    validate_streaming_sinks(output)
    return stream_df.writeStream.trigger(**output.trigger).option(
        _CHECKPOINT_OPTION, checkpoint_of(output)
    )
