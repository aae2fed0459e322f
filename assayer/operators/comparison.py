"""Compare two datasets by key in a single shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    create_map,
    first,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from assayer.functions.columns import any_of, named

CHANGES_TYPE = "map<string,map<string,string>>"


def diff_by_key(
    source_df: DataFrame,
    ref_df: DataFrame,
    keys: Mapping[str, tuple[Column, Column]],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key found in either dataset, with ``source_rows``, ``ref_rows`` and ``changed``.

    ``keys`` maps each output key column to its source and reference expressions. Keys and values use
    null-safe equality. If each side has exactly one row and they differ, ``changed`` maps each differing
    column in ``compare_cols`` to its ``source`` and ``ref`` values as strings; otherwise it is null.
    Both sides are partially aggregated by key before the shuffle, so duplicate keys never cause
    row fan-out.
    """
    source_keys = [key.alias(name) for name, (key, _) in keys.items()]
    ref_keys = [key.alias(name) for name, (_, key) in keys.items()]
    paired_df = (
        source_df.select(
            *source_keys, _to_comparable_struct(source_df, compare_cols).alias("source")
        )
        .unionByName(
            ref_df.select(
                *ref_keys, _to_comparable_struct(ref_df, compare_cols).alias("ref")
            ),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(
            count("source").alias("source_rows"),
            count("ref").alias("ref_rows"),
            first("source", ignorenulls=True).alias("source"),
            first("ref", ignorenulls=True).alias("ref"),
        )
    )
    is_one_to_one = (col("source_rows") == 1) & (col("ref_rows") == 1)
    changed = when(is_one_to_one, _changes(col("source"), col("ref"), compare_cols))
    return paired_df.select(*keys, "source_rows", "ref_rows", changed.alias("changed"))


def _to_comparable_struct(df: DataFrame, compare_cols: Sequence[str]) -> Column:
    """Pack ``compare_cols`` into a struct. Spark can't compare maps, so they are converted to sorted entry arrays."""
    dtypes = [dtype for _, dtype in df.select(*map(named, compare_cols)).dtypes]
    map_cols = {
        name for name, dtype in zip(compare_cols, dtypes) if dtype.startswith("map<")
    }
    return struct(
        *(
            (
                sort_array(map_entries(named(name)))
                if name in map_cols
                else named(name)
            ).alias(name)
            for name in compare_cols
        )
    )


def _changes(source: Column, ref: Column, compare_cols: Sequence[str]) -> Column:
    if not compare_cols:
        return lit(None).cast(CHANGES_TYPE)
    is_changed = {name: ~source[name].eqNullSafe(ref[name]) for name in compare_cols}

    def build_change_entry(name: str) -> Column:
        # Use a map rather than a struct because to_json drops null struct fields.
        value_map = create_map(
            lit("source"),
            source[name].cast("string"),
            lit("ref"),
            ref[name].cast("string"),
        )
        return when(is_changed[name], struct(lit(name), value_map))

    return when(
        any_of(is_changed.values()),
        map_from_entries(array_compact(array(*map(build_change_entry, compare_cols)))),
    )
