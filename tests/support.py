"""Helpers for building small inputs, reading the sample tables, and comparing rows in any order."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from assayer import apply_checks
from assayer.plans.results import failed_rule_names

NAN, INF = float("nan"), float("inf")


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples. Uses Arrow so that Spark has size statistics for it."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_indexed_df(
    spark: SparkSession, data_type: str, values: Iterable
) -> DataFrame:
    """Create a DataFrame with a ``value`` column and each value's index as ``id``."""
    return frame(spark, f"id int, value {data_type}", enumerate(values))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def records(data_dir: str, table: str) -> list[dict]:
    """Read all rows of a Parquet table in ``data_dir`` without using Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return sorted(
        (row[0] for row in df.select(name).collect()),
        key=lambda value: (value is not None, value),
    )


def get_sample_dir(name: str) -> str:
    """Return the path to a directory of sample tables under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB must not use them to optimize queries.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
        )
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_errors_by_key(
    df: DataFrame, key: str, checks: Iterable, **options: object
) -> dict:
    """Apply the checks and map the ``key`` of each row with errors to its failed rule names."""
    checked_df = apply_checks(df, checks, **options).select(key, *failed_rule_names())
    return {row[key]: row.errors for row in checked_df.collect() if row.errors}


def get_failing_ids(df: DataFrame, *checks: object, **options: object) -> list:
    """Apply the checks and return the sorted ``id`` values of rows with errors."""
    rows = (
        apply_checks(df, checks, **options)
        .where("_errors IS NOT NULL")
        .select("id")
        .collect()
    )
    return sorted(row.id for row in rows)


def plan_of(df: DataFrame) -> str:
    """Return the physical plan as text. This is the final AQE plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return (
        non_float_key,
        [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ],
        repr(row),
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isnan(got)
            and math.isnan(wanted)
            or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
        )
    return type(got) is type(wanted) and got == wanted
