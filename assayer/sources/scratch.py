"""Temporary datasets on shared storage."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from assayer.runtime import fixed_inputs, get_shared_dir
from assayer.sources import files


class ScratchDirectory:
    """A temporary directory for intermediate results that must survive executor loss.

    Created lazily under ``parent`` (default: the session's shared directory), with a name that
    Spark readers ignore. Deleted on application exit, or earlier when a ``with`` block exits.
    The class names and creates the directory itself, so cleanup can't delete unrelated data.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self._spark, self._parent = spark, parent
        self._root: str | None = None

    def path(self, name: str) -> str:
        if self._root is None:
            self._root = f"{self._parent or get_shared_dir(self._spark)}/_scratch-{uuid.uuid4().hex}"
            file_system, root_path = files.resolve_hadoop_path(self._spark, self._root)
            file_system.mkdirs(root_path)
            file_system.deleteOnExit(root_path)
        return f"{self._root}/{name}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet in a new subdirectory and read it back."""
        output_path = self.path(uuid.uuid4().hex)
        df.write.parquet(output_path)
        return df.sparkSession.read.schema(df.schema).parquet(output_path)

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._root is not None:
            file_system, root_path = files.resolve_hadoop_path(self._spark, self._root)
            file_system.delete(root_path, True)
            file_system.cancelDeleteOnExit(root_path)


@contextmanager
def single_use(spark: SparkSession) -> Iterator[None]:
    """Apply `fixed_inputs` and delete intermediate results on exit. Don't use the block's DataFrames afterwards."""
    with ScratchDirectory(spark) as scratch, fixed_inputs(scratch.store):
        yield
