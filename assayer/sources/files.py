"""Read and write small files, such as rules and configs, on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

import yaml
from pyspark.sql import SparkSession

DOCUMENT_SUFFIXES = (".yml", ".yaml", ".json")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a UTF-8 file into a string."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        raise FileNotFoundError(f"there is no file {location}")
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a UTF-8 file, creating parent directories if needed."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write bytes to a file, creating parent directories if needed."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, True)) as stream:
        stream.write(content)


def ensure_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they don't exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def find(spark: SparkSession, directory: str, prefix: str) -> str:
    """Return the path of the only file whose name starts with ``prefix``. Intended for small directories."""
    file_system, path = resolve_hadoop_path(spark, directory)
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    (name,) = (name for name in names if name.startswith(prefix))
    return f"{directory}/{name}"


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within the same file system."""
    file_system, path = resolve_hadoop_path(spark, source)
    if not file_system.rename(path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"{source} could not be moved to {target}")


def read_document(spark: SparkSession, location: str) -> Any:
    """Parse a file as JSON or YAML, based on its extension."""
    text = read_text(spark, location)
    return json.loads(text) if location.endswith(".json") else yaml.safe_load(text)


def write_document(spark: SparkSession, location: str, content: Any) -> None:
    """Write Python values as JSON or YAML. Dates and decimals serialize to the same strings in both formats."""
    text = json.dumps(content, indent=2, ensure_ascii=False, default=str) + "\n"
    if not location.endswith(".json"):
        text = yaml.safe_dump(json.loads(text), sort_keys=False)
    write_text(spark, location, text)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    file_system = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    # Use the raw file system for local files, since manually edited files would fail Hadoop's checksum verification.
    return (
        file_system.getRawFileSystem()
        if file_system.getScheme() == "file"
        else file_system
    ), path
