"""Read a configured input as a batch or as a stream."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from assayer.runtime import create_local_df
from assayer.sources import files
from assayer.sources.catalog import find_new_fields
from assayer.sources.config import Dataset, InputConfig

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def read_input(spark: SparkSession, config: InputConfig) -> DataFrame:
    """Read a table, view or path, applying the configured filter and limit."""
    reader = (spark.readStream if config.is_streaming else spark.read).options(
        **config.options
    )
    if config.is_table:
        df = reader.table(config.location)
    else:
        needs_schema = config.is_streaming and config.is_plain_files
        schema = config.schema or (
            evolve_stream_schema(spark, config) if needs_schema else None
        )
        df = reader.load(config.location, format=config.format, schema=schema)
    if config.filter is not None:
        df = df.filter(config.filter)
    return df if config.limit is None else df.limit(config.limit)


def read_stored(
    spark: SparkSession, dataset: Dataset, schema: StructType | str | None = None
) -> DataFrame:
    """Read a sink's current contents. With ``schema``, a directory with no data files reads as empty."""
    if dataset.is_table:
        spark.catalog.refreshTable(dataset.location)
        return spark.table(dataset.location)
    schema = schema if dataset.is_plain_files else None
    return spark.read.load(
        dataset.location, format=dataset.format, schema=schema, **dataset.options
    )


def read_if_stored(spark: SparkSession, dataset: Dataset, schema: str) -> DataFrame:
    """Read the dataset with `read_stored`, or return an empty DataFrame if it doesn't exist."""
    return (
        read_stored(spark, dataset, schema)
        if dataset_exists(spark, dataset)
        else create_local_df(spark, [], schema)
    )


def dataset_exists(spark: SparkSession, dataset: Dataset) -> bool:
    """Return whether the table or directory exists."""
    return (
        spark.catalog.tableExists(dataset.location)
        if dataset.is_table
        else files.exists(spark, dataset.location)
    )


def evolve_stream_schema(spark: SparkSession, config: InputConfig) -> StructType:
    """Return a file stream's schema: the saved columns, followed by any new columns found in the files.

    Saved columns keep their position and type, even if the files that contained them are deleted.
    Inspected files are tracked in a manifest so that schema inference doesn't read them again.
    """
    saved_schema, inspected_uris, manifest_path = (
        StructType(),
        set(),
        f"{config.schema_location}.inspected",
    )
    if config.schema_location is None:
        return _infer_schema(spark, config, [config.location])
    if files.exists(spark, config.schema_location):
        saved_schema = StructType.fromJson(
            files.read_document(spark, config.schema_location)
        )
        inspected_uris = (
            set(files.read_text(spark, manifest_path).split())
            if files.exists(spark, manifest_path)
            else set()
        )

    input_uris = spark.read.load(
        config.location, format="binaryFile", **config.options
    ).inputFiles()
    new_paths = [
        _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri))
        for uri in input_uris
        if uri not in inspected_uris
    ]
    if saved_schema.fields and not new_paths:
        return saved_schema
    inferred_schema = _infer_schema(
        spark, config, new_paths if saved_schema.fields else [config.location]
    )
    schema = StructType(
        [*saved_schema, *find_new_fields(saved_schema, inferred_schema)]
    )
    if schema != saved_schema:
        files.write_document(spark, config.schema_location, schema.jsonValue())
    files.write_text(spark, manifest_path, "\n".join(input_uris))
    return schema


def _infer_schema(
    spark: SparkSession, config: InputConfig, paths: list[str]
) -> StructType:
    return spark.read.load(
        paths, format=config.format, **{"mergeSchema": "true", **config.options}
    ).schema
