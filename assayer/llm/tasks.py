"""Utilities for running NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import gc
import io
import re
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from assayer.sources import files
from assayer.sources.scratch import ScratchDirectory

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)

BATCH_BYTES = 4 * 1024 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_READ_AHEAD_BYTES = 1024 * 1024
_PACKAGE_NAME = __name__.partition(".")[0]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_module_files(
            resources.files(_PACKAGE_NAME), _PACKAGE_NAME
        ):
            archive.writestr(name, source.read_bytes())
    location = ScratchDirectory(spark).path(f"{_PACKAGE_NAME}-{uuid.uuid4().hex}.zip")
    files.write_bytes(spark, location, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, location))
    _prepared_contexts.add(spark.sparkContext)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` with one Arrow array per argument, in batches of a few megabytes."""
    prepare_workers(spark)
    is_first_batch = True

    def apply(*columns: pa.Array) -> pa.Array:
        # Workers are reused and would otherwise retain models and buffers from earlier stages.
        nonlocal is_first_batch
        if is_first_batch:
            is_first_batch = False
            gc.collect()
            pa.default_memory_pool().release_unused()
        return func(*columns)

    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func`` in batches of a few megabytes."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def slice_batch(batch: Batch, sizes: np.ndarray, limit: int) -> Iterator[Batch]:
    """Split a batch into consecutive slices whose row ``sizes``, excluding the first, sum to less than ``limit``."""
    _, starts, lengths = np.unique(
        np.cumsum(sizes) // limit, return_index=True, return_counts=True
    )
    return map(batch.slice, starts, lengths)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings or binaries, and their start offsets plus the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_uint64_windows(data: np.ndarray | bytes) -> np.ndarray:
    """Return the eight bytes at each offset, including the end offset, as a zero-padded little-endian integer."""
    return np.ndarray(len(data) + 1, "<u8", bytes(data) + bytes(8), strides=(1,)).copy()


def unpack_int_lists(packed: list[bytes]) -> pa.ListArray:
    """Decode each buffer of packed 32-bit integers into an Arrow list."""
    offsets = lengths_to_offsets([len(buffer) // 4 for buffer in packed])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.frombuffer(b"".join(packed), np.int32)
    )


def create_output_dir(spark: SparkSession, location: str) -> str:
    """Create a task output directory and return its qualified path. Raise rather than overwrite if it exists."""
    if files.exists(spark, location):
        raise FileExistsError(f"{location} exists already")
    files.ensure_directory(spark, location)
    return files.qualify_path(spark, location)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so task failures and retries are safe."""
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_READ_AHEAD_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


class RangeReader:
    """Reads byte ranges of a file within a task, using read-ahead to serve adjacent ranges with one request."""

    def __init__(self, location: str) -> None:
        filesystem, path = _resolve_filesystem(location)
        self._file = filesystem.open_input_file(path)
        self._start, self._block = 0, b""
        self.size = self._file.size()

    def read(self, offset: int, length: int) -> bytes:
        """Read ``length`` bytes starting at ``offset``, returning fewer only at the end of the file."""
        end = min(offset + length, self.size)
        if offset >= end:
            return b""
        if offset < self._start or end > self._start + len(self._block):
            fetch_size = min(max(length, _READ_AHEAD_BYTES), self.size - offset)
            self._start, self._block = offset, self._file.read_at(fetch_size, offset)
        return self._block[offset - self._start : end - self._start]

    def close(self) -> None:
        self._file.close()


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow filesystem and path."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:(//)?", "", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def _iter_module_files(
    folder: Traversable, name: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{name}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{name}/{entry.name}", entry
