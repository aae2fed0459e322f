"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from assayer.functions.columns import helper_name, named
from assayer.operators.salting import get_shuffle_partitions
from assayer.runtime import get_broadcast_limit, measure_size_bytes
from assayer.sources.scratch import ScratchDirectory

_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 100_000


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(named(column).cast("string"), lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key from the id and text hash, to distinguish documents even with null or duplicate ids."""
    return struct(
        named(id_column).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table in the shared scratch directory, kept for the lifetime of the application."""
    return ScratchDirectory(df.sparkSession).store(df)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a `stored` table if it fits the broadcast limit. Otherwise a join will shuffle it."""
    return (
        broadcast(table)
        if measure_size_bytes(table) <= get_broadcast_limit(table.sparkSession)
        else table
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    origin: DataFrame | None = None,
) -> DataFrame:
    """Join narrow ``rows`` with a ``lookup`` that has one row per key, salting hot keys to avoid skew.

    Keys are counted in ``origin`` (default: ``rows``), which should be cheap to read again. A hot key must
    account for more than 1/10,000 of the rows, which bounds the size of the broadcast hot-key table.
    """
    origin = rows if origin is None else origin
    row_count = origin.count()
    if row_count <= _ROWS_PER_SALT:
        return rows.join(lookup, list(keys), how)

    num_salts_col = helper_name("ways")
    salt_col = helper_name("salt")
    required_salts = ceil(count("*") / max(_ROWS_PER_SALT, row_count / _MAX_HOT_KEYS))
    hot_keys = broadcast(
        stored(
            origin.groupBy(*keys)
            .agg(required_salts.alias(num_salts_col))
            .filter(col(num_salts_col) > 1)
        )
    )
    num_salts = coalesce(num_salts_col, lit(1))
    left = rows.join(hot_keys, list(keys), "left").withColumn(
        salt_col, pmod(xxhash64(*map(named, rows.columns)), num_salts)
    )
    right = lookup.join(hot_keys, list(keys), "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        left.drop(num_salts_col)
        .join(right.drop(num_salts_col), [*keys, salt_col], how)
        .drop(salt_col)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    name: str,
    amount: Column,
    draw: Column,
    group_by: Sequence[str] = (),
    tier: Column | None = None,
) -> DataFrame:
    """Add column ``name`` with the sum of ``amount`` over the group's preceding rows, ordered by ``tier``, then ``draw``.

    ``draw`` is a 64-bit hash. Its leading bits split each group into evenly sized buckets that are summed
    separately, so a task processes one bucket of a group or one total per bucket. ``df`` is read twice.
    """
    bucket_col = helper_name("stretch")
    offset_col = helper_name("carried")
    leading_bits = shiftright(
        draw, 62 - get_shuffle_partitions(df.sparkSession).bit_length()
    )
    group_key = struct(lit(0).alias(bucket_col), *map(named, group_by))
    bucket_order = struct(
        (lit(0) if tier is None else tier).alias("tier"), leading_bits.alias("bits")
    )
    bucketed = df.withColumn(
        bucket_col, struct(group_key.alias("group"), bucket_order.alias("place"))
    )

    def sum_preceding(values: Column, partition_by: str, order_by: Column) -> Column:
        window = (
            Window.partitionBy(partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(values).over(window), lit(0))

    totals = bucketed.groupBy(bucket_col).agg(F.sum(amount).alias(offset_col))
    offsets = totals.withColumn(
        offset_col,
        sum_preceding(
            col(offset_col), f"{bucket_col}.group", col(f"{bucket_col}.place")
        ),
    )
    joined = bucketed.withColumn(name, sum_preceding(amount, bucket_col, draw)).join(
        offsets, bucket_col
    )
    return joined.withColumn(name, named(name) + col(offset_col)).drop(
        bucket_col, offset_col
    )


def filter_documents(docs: DataFrame, key: Column, flags: DataFrame) -> DataFrame:
    """Filter ``docs`` by the per-row ``kept`` flag in ``flags``, matching ``key`` to its ``document`` column.

    Among rows that share a key, at most one is kept: the one whose JSON representation sorts first.
    """
    key_col = helper_name("document")
    row_col = helper_name("row")
    flags_by_key = flags.groupBy(col("document").alias(key_col)).agg(
        bool_or("kept").alias("any_kept"), bool_and("kept").alias("all_kept")
    )
    keys_with_drops = stored(flags_by_key.filter(~col("all_kept")))
    retained_docs = docs.join(
        broadcast_if_small(keys_with_drops.select(key_col)),
        key == col(key_col),
        "left_anti",
    )
    duplicate_keys = keys_with_drops.filter("any_kept").select(key_col)
    if duplicate_keys.isEmpty():
        return retained_docs
    keyed_docs = docs.select(key.alias(key_col), struct("*").alias(row_col))
    duplicate_groups = keyed_docs.join(
        broadcast_if_small(duplicate_keys), key_col
    ).groupBy(key_col)
    return retained_docs.union(
        duplicate_groups.agg(min_by(row_col, to_json(row_col)).alias(row_col)).select(
            f"{row_col}.*"
        )
    )
