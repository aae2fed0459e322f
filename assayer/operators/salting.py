"""A salted shuffle join that handles skew by spreading each hot key's rows over as many tasks as needed.

A row's salt is 0 unless its key is hot. For hot keys, the salt is derived from the input partition
ID, and the key's lookup row is replicated for every salt. Unlike a random or content-based salt,
this is guaranteed to be deterministic across task retries.

Joins on hierarchical keys, such as order and order line, share one shuffle of the rows. The shortest
key determines the partition. If it is hot, the next longer key selects one of its salts, and so on,
so a lookup row is replicated only if its own key is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from assayer.functions.columns import all_of, helper_name
from assayer.runtime import materialize

# With this many keys salted, no unsalted key holds more than about 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 10_000
_SAMPLED_SHARE = 0.01


class KeyedJoin(NamedTuple):
    """A join with ``lookup`` on the condition ``same_key``, using the join hint ``strategy``.

    ``keys`` maps the lookup's join key columns to expressions over the left side.
    """

    lookup: DataFrame
    keys: Mapping[str, Column]
    same_key: Column
    strategy: str


def salted_left_join(
    left_df: DataFrame, joins: Sequence[KeyedJoin], source_df: DataFrame
) -> DataFrame:
    """Left-join ``left_df`` with each of ``joins``, salting the hot keys detected in ``source_df``.

    Each join's keys must be a prefix of the next join's keys, with the same data types.
    """
    *prefix_joins, last_join = joins
    num_partitions = get_shuffle_partitions(left_df.sparkSession)
    # Equal values are only guaranteed equal hashes if they have the same type and no collation.
    key_schema = (
        left_df.select(*last_join.keys.values())
        .union(last_join.lookup.select(*last_join.keys))
        .schema
    )
    is_hashable = " collate " not in key_schema.simpleString()
    if prefix_joins and not is_hashable:
        return salted_left_join(
            salted_left_join(left_df, prefix_joins, source_df), [last_join], source_df
        )

    def cast_keys(keys: Iterable[Column]) -> list[Column]:
        return [key.cast(field.dataType) for key, field in zip(keys, key_schema)]

    left_keys = cast_keys(last_join.keys.values())
    key_lengths = sorted({len(join.keys) for join in joins})
    hot_key_cols = [helper_name("hot_key") for _ in left_keys]
    salt_count_cols = {length: helper_name("salts") for length in key_lengths}
    hot_keys_by_length = {
        length: broadcast(
            _find_hot_keys(
                source_df.select(*left_keys[:length]).toDF(*hot_key_cols[:length]),
                salt_count_cols[length],
            )
        )
        for length in key_lengths
    }

    def apply_salt(
        df: DataFrame,
        join_keys: Sequence[Column],
        salt_col: str,
        salt_fn: Callable[[Column], Column],
    ) -> DataFrame:
        ways, levels = lit(num_partitions), []
        for length in key_lengths[: key_lengths.index(len(join_keys)) + 1]:
            is_hot = all_of(
                key.eqNullSafe(col(hot_key_col))
                for key, hot_key_col in zip(join_keys[:length], hot_key_cols)
            )
            df = df.join(hot_keys_by_length[length], is_hot, "left").drop(*hot_key_cols)
            levels.append((F.hash(*join_keys[:length]).cast("bigint"), ways))
            # Cap the salt count at the prefix key's, so two replicas of a lookup row never share a partition.
            ways = least(coalesce(salt_count_cols[length], lit(1)), ways)
        df = df.withColumn(salt_col, salt_fn(ways))
        if not is_hashable:
            return df.drop(*salt_count_cols.values())
        partition_id = col(salt_col)
        for key_hash, num_buckets in reversed(levels):
            # Adding the salt to the key's hash fills partitions round-robin; hashing both would cause collisions.
            partition_id = pmod(key_hash + partition_id, num_buckets)
        return (
            df.withColumn(salt_col, partition_id.cast("int"))
            .drop(*salt_count_cols.values())
            .repartitionById(num_partitions, salt_col)
        )

    left_salt_col = helper_name("salt")
    lookup_salt_col = helper_name("salt")
    left_df = apply_salt(
        left_df, left_keys, left_salt_col, lambda ways: spark_partition_id() % ways
    )
    for lookup_df, keys, join_condition, strategy in joins:
        right_df = apply_salt(
            lookup_df, cast_keys(map(col, keys)), lookup_salt_col, _explode_salts
        ).hint(strategy)
        left_df = left_df.join(
            right_df,
            join_condition & (col(left_salt_col) == col(lookup_salt_col)),
            "left",
        ).drop(lookup_salt_col)
    return left_df.drop(left_salt_col)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _explode_salts(ways: Column) -> Column:
    return explode_outer(sequence(lit(0), ways - 1))


def _find_hot_keys(keys_df: DataFrame, salt_count_col: str) -> DataFrame:
    """Return the most frequent keys, with the number of salts each needs in ``salt_count_col``.

    Sampling affects only the partitioning, never the join result.
    """
    return materialize(
        keys_df.sample(_SAMPLED_SHARE, seed=0)
        .groupBy(*keys_df.columns)
        .agg(ceil(count("*") / (_SAMPLED_SHARE * _ROWS_PER_SALT)).alias(salt_count_col))
        .filter(col(salt_count_col) > 1)
        .orderBy(desc(salt_count_col))
        .limit(_MAX_HOT_KEYS)
    )
