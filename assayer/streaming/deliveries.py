"""Detect duplicate keys in a stream using a single state store, without skew from hot keys.

Spark's streaming deduplication shuffles all duplicates of a key to one task, whereas a streaming count
aggregates them map-side first. The state is therefore a count per key, unioned with the unshuffled
input rows. A key is new if its running count equals its count in the current micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from assayer.functions.columns import named


def union_with_running_counts(
    stream_df: DataFrame, keys: Sequence[str], count_source_df: DataFrame | None = None
) -> DataFrame:
    """Union the input (``key``, ``row``) with the running count (``so_far``) of each key in the micro-batch.

    Requires update output mode. ``count_source_df`` overrides the stream to count, e.g. with a watermark to expire keys.
    Evaluating a micro-batch updates the state, so evaluate each one exactly once.
    """
    key_columns = [named(name) for name in keys]
    key = struct(
        *(
            column.alias(f"part_{index}", metadata={})
            for index, column in enumerate(key_columns)
        )
    ).alias("key")
    counts_df = (
        (stream_df if count_source_df is None else count_source_df)
        .groupBy(*key_columns)
        .agg(count("*").alias("_so_far"))
    )
    keyed_df = stream_df.select(key, struct("*").alias("row"))
    return keyed_df.unionByName(
        counts_df.select(key, col("_so_far").alias("so_far")), allowMissingColumns=True
    )


def is_new_key() -> Column:
    """Return a per-key aggregate over `union_with_running_counts` output that is true if no earlier batch had the key."""
    return count("row") == F.max("so_far")
