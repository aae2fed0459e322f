"""Spark session utilities for shared storage, size estimation and concurrent actions."""

from __future__ import annotations

import json
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, from_json, lit, octet_length
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from assayer.functions.columns import named

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_SETTING = "spark.checkpoint.dir"
# Data up to this size on disk is a fraction of a typical task's input, so key skew is not a concern.
SMALL_DATA_SETTING = "spark.assayer.smallDataBytes"
# Maximum size of a broadcast lookup table, in measured, uncompressed bytes.
BROADCAST_SETTING = "spark.assayer.broadcastBytes"
DEFAULT_PARALLELISM = 4

_MEBIBYTE = 1024 * 1024
_DEFAULT_BYTES = {SMALL_DATA_SETTING: 16 * _MEBIBYTE, BROADCAST_SETTING: 32 * _MEBIBYTE}
_ROW_GROUP_BYTES = 128 * _MEBIBYTE
_MIN_BYTES_PER_TASK = 64 * 1024
_FIELD_BYTES = 8
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)

_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
_JIT_METHOD_LIMIT_BYTES = 8000

_SHUFFLE_JOIN_PATTERN = re.compile("SortMergeJoin|ShuffledHashJoin")

# The function that materializes intermediate results inside `fixed_inputs`; None outside it.
_materializer: ContextVar[Callable[[DataFrame], DataFrame] | None] = ContextVar(
    "store", default=None
)


def get_session(app_name: str = "assayer") -> SparkSession:
    """Return the active session, or create one with a UTC session time zone and the Spark UI disabled."""
    settings = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    )


def configure_codegen_method_limit(spark: SparkSession) -> None:
    """Limit generated methods to a size that HotSpot will JIT-compile, unless a limit is already configured.

    This does not affect results, but large rule sets run about ten times slower without it.
    """
    if spark.conf.get(_METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(_METHOD_LIMIT_SETTING, _JIT_METHOD_LIMIT_BYTES)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="assayer-"))
    return sc.getCheckpointDir()


@contextmanager
def fixed_inputs(
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[None]:
    """Declare that inputs will not change while DataFrames built in this context are in use.

    Works as a context manager or decorator and does not affect results. It only allows large
    intermediate results to be materialized once and reused, via ``store`` or by checkpointing (the default).
    """
    token = _materializer.set(store or _checkpoint)
    try:
        yield
    finally:
        _materializer.reset(token)


def inputs_are_fixed() -> bool:
    """Return whether a `fixed_inputs` context is active."""
    return _materializer.get() is not None


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory, so later reads return the same rows even after executor loss."""
    return (_materializer.get() or _checkpoint)(df)


def materialize_if_inputs_fixed(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame when inside `fixed_inputs`; otherwise leave it lazy."""
    return materialize(df) if inputs_are_fixed() else df


def is_small(df: DataFrame, share: float = 1.0) -> bool:
    """Return whether the batch ``df``, or the fraction ``share`` of it, easily fits in one task. Triggers no job."""
    return (
        _estimate_size_bytes(df)
        <= _get_byte_limit(df.sparkSession, SMALL_DATA_SETTING) / share
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of bytes one task may hold in memory, as measured by `measure_size_bytes`."""
    return _get_byte_limit(spark, BROADCAST_SETTING)


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the approximate in-memory size of ``df``. This requires a full scan, so `materialize` it first."""
    row_bytes = lit(_FIELD_BYTES * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES):
            row_bytes += coalesce(
                octet_length(named(field.name).cast("string")), lit(0)
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input with few files across the available cores before expensive per-row work.

    Other inputs already have enough splits and are returned unchanged.
    """
    if df.isStreaming:
        return df
    size_bytes = _estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions)
        if size_bytes <= _ROW_GROUP_BYTES
        and num_partitions > max(len(df.inputFiles()), 1)
        else df
    )


def estimate_input_splits(df: DataFrame) -> int:
    """Estimate the number of input splits for ``df``. The result is very large if the input size is unknown."""
    return sum(_get_input_sizes(df)) // _ROW_GROUP_BYTES + 1


def has_large_shuffle_join(df: DataFrame) -> bool:
    """Return whether the batch ``df`` has a shuffle join and an input over the small-data limit. Triggers no job."""
    is_large = max(_get_input_sizes(df)) > _get_byte_limit(
        df.sparkSession, SMALL_DATA_SETTING
    )
    return is_large and bool(
        _SHUFFLE_JOIN_PATTERN.search(df._jdf.queryExecution().sparkPlan().toString())
    )


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few records, such as rules or metrics, without Python workers."""
    parsed_record = from_json(col("record"), schema, {"mode": "FAILFAST"})
    records_json = json.dumps([json.dumps(record, default=str) for record in records])
    json_df = spark.range(1, numPartitions=1).select(
        explode(from_json(lit(records_json), "array<string>")).alias("record")
    )
    return json_df.select(parsed_record.alias("record")).select("record.*")


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the columns of a batch or streaming ``df``, for planning without data."""
    return (
        df.sparkSession.range(0)
        .select(lit(None).cast(df.schema.toNullable()).alias("row"))
        .select("row.*")
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return the results in input order."""
    with ThreadPoolExecutor(max_parallelism) as pool:
        # Each wrapper gets its own copy of the local properties, because Spark mutates them while a query runs.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def _checkpoint(df: DataFrame) -> DataFrame:
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the larger of the optimizer's size estimates for ``df`` and its inputs. PySpark has no API for these.

    Unknown sizes are reported as very large. Input size is considered because a narrow projection
    can look small while containing many rows.
    """
    return max(
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()),
        sum(_get_input_sizes(df)),
    )


def _get_input_sizes(df: DataFrame) -> list[int]:
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    ]


def _get_byte_limit(spark: SparkSession, config_key: str) -> int:
    return int(spark.conf.get(config_key, str(_DEFAULT_BYTES[config_key])))
