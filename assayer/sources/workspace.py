"""A directory on shared storage and a dedicated catalog schema for all of a job's output."""

from __future__ import annotations

import hashlib
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from assayer.functions.columns import sql_literal
from assayer.runtime import map_concurrently, get_shared_dir
from assayer.sources.config import OutputConfig
from assayer.sources.writers import store


class Workspace:
    """Provides a job's paths and table names. ``root`` defaults to a new path under the session's shared directory.

    Reuse a workspace to refresh or resume a job's previous output.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            root or f"{get_shared_dir(spark)}/assayer/{uuid.uuid4().hex}"
        ).rstrip("/")

    @cached_property
    def schema(self) -> str:
        """The catalog schema for this workspace's tables, created on first access."""
        name = f"assayer_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {sql_literal(self.path('tables'))}"
        )
        return name

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def output(
        self, name: str, mode: str = "overwrite", *, as_table: bool = False
    ) -> OutputConfig:
        """Return the output config for a Parquet directory or catalog table."""
        return OutputConfig(
            self.table(name) if as_table else self.path(name), mode=mode
        )

    def stream_output(
        self, name: str, *, as_table: bool = False, **options: str
    ) -> OutputConfig:
        """Return the output config for an append-mode streaming sink with its own checkpoint."""
        options = {"checkpointLocation": self.path(f"checkpoints/{name}"), **options}
        return OutputConfig(
            self.table(name) if as_table else self.path(name), options=options
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the directory ``name`` with ``df`` and read it back."""
        return store(df, self.output(name))

    def store_all(self, **dfs: DataFrame) -> list[DataFrame]:
        """Call `store` on multiple DataFrames concurrently, using each keyword as the directory name."""
        return map_concurrently(
            self.spark, lambda name: self.store(name, dfs[name]), dfs
        )

    def read(self, name: str) -> DataFrame:
        """Read the Parquet directory ``name``."""
        return self.spark.read.parquet(self.path(name))
