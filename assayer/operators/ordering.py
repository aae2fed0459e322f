"""Row numbers, lead values and running totals that avoid putting a whole table or hot key in one window partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from assayer.functions.columns import (
    ColumnOrName,
    all_of,
    helper_name,
    named,
    quote,
    to_column,
)
from assayer.operators.lookup import join_lookup_unsalted
from assayer.runtime import is_small, materialize

# Number of low bits in which monotonically_increasing_id() stores the row's offset within its partition.
_ROW_OFFSET_BITS = 33


def with_row_ids(
    df: DataFrame, order_by: Sequence[ColumnOrName], id_column: str = "row_id"
) -> DataFrame:
    """Add consecutive row IDs starting at 1. Tied rows get distinct, consecutive IDs.

    A row's ID is its position in its sorted range partition plus the row counts of all preceding partitions.
    """
    position_col = helper_name("position")
    sorted_df = _range_partition_and_sort(df, order_by, position_col)
    row_offset = col(position_col).bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)

    partition_sizes = dict(
        sorted_df.groupBy(_extract_partition_id(position_col)).count().collect()
    )  # one row per partition
    first_ids = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    first_id = from_json(lit(str(list(first_ids))), "array<bigint>")[
        _extract_partition_id(position_col)
    ]
    return sorted_df.select((first_id + row_offset).alias(id_column), "*").drop(
        position_col
    )


def build_dimension(df: DataFrame, columns: Sequence[str], id_column: str) -> DataFrame:
    """Return the distinct combinations of ``columns`` with surrogate keys from 1, in ascending order with nulls first."""
    quoted_cols = [quote(name) for name in columns]
    return with_row_ids(df.select(*quoted_cols).distinct(), quoted_cols, id_column)


def with_lead_values(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add values from the next row of the same group, like ``lead``; ``columns`` maps new names to source columns.

    Large inputs are assigned row IDs once and self-joined on them, so large groups don't cause skew.
    """
    keys = [named(name) for name in group_by]
    order_cols = [named(name) for name in order_by]
    if is_small(df):
        window = Window.partitionBy(*keys).orderBy(*order_cols)
        return df.withColumns(
            {
                name: lead(named(source_col)).over(window)
                for name, source_col in columns.items()
            }
        )

    row_id_col = helper_name("number")
    prev_id_col = helper_name("previous")
    next_keys = {helper_name("key"): key for key in keys}
    numbered_df = with_row_ids(df, [*keys, *order_cols], row_id_col)
    lead_df = numbered_df.select(
        (col(row_id_col) - 1).alias(prev_id_col),
        *(key.alias(name) for name, key in next_keys.items()),
        *(named(source_col).alias(name) for name, source_col in columns.items()),
    )
    is_same_group = all_of(key.eqNullSafe(col(name)) for name, key in next_keys.items())
    joined_df = numbered_df.join(
        lead_df, (col(row_id_col) == col(prev_id_col)) & is_same_group, "left"
    )
    return joined_df.drop(row_id_col, prev_id_col, *next_keys)


def with_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    amount_col: str,
    total_col: str,
    *,
    short_groups: bool = False,
) -> DataFrame:
    """Add ``total_col``, the cumulative sum of ``amount_col`` within each group, including the current row.

    Set ``short_groups`` to use a plain window when groups are known to be small. Otherwise each range
    partition is summed separately, and groups that span partitions carry their totals forward.
    """
    keys = [named(name) for name in group_by]
    if short_groups:
        return df.withColumn(total_col, _running_sum(amount_col, keys, order_by))

    position_col, partition_id_col, carryover_col = map(
        helper_name, ("position", "range", "carried")
    )
    sorted_df = _range_partition_and_sort(
        df, [*keys, named(order_by)], position_col
    ).withColumn(partition_id_col, _extract_partition_id(position_col))
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(partition_id_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        sorted_df.groupBy(*keys, partition_id_col)
        .agg(F.sum(named(amount_col)).alias(carryover_col))
        .withColumn(carryover_col, F.sum(carryover_col).over(preceding_window))
        .dropna(subset=carryover_col)
    )
    # Only a partition's first group can start in an earlier one, so there is at most one row per partition to broadcast.
    joined_df = join_lookup_unsalted(
        sorted_df, broadcast(carryover_df), [*group_by, partition_id_col]
    )
    running_total = _running_sum(
        amount_col, [*keys, col(partition_id_col)], position_col
    ) + coalesce(carryover_col, lit(0))
    return joined_df.withColumn(total_col, running_total).drop(
        position_col, partition_id_col, carryover_col
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName], position_col: str
) -> DataFrame:
    """Sort and materialize ``df``, adding ``position_col``, which encodes each row's partition ID and offset.

    Ties are broken by input partition ID. This spreads heavily duplicated sort keys over many partitions,
    and ensures a retried task sends each row to the same partition regardless of read order.
    """
    input_partition_col = helper_name("source")
    return materialize(
        df.withColumn(input_partition_col, spark_partition_id())
        .orderBy(*map(to_column, order_by), input_partition_col)
        .withColumn(position_col, monotonically_increasing_id())
        .drop(input_partition_col)
    )


def _extract_partition_id(position_col: str) -> Column:
    return shiftright(position_col, _ROW_OFFSET_BITS).cast("int")


def _running_sum(
    amount_col: str, partition_by: Sequence[Column], order_by: str
) -> Column:
    cumulative_window = (
        Window.partitionBy(*partition_by)
        .orderBy(named(order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(named(amount_col)).over(cumulative_window)
