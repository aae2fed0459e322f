"""Two-level aggregation of mergeable sketches, to avoid sending every split's sketch to one task.

Spark merges all partial aggregates of a group in one task, which can mean gigabytes for large
sketches of a large table. Here the n input splits are assigned round-robin to about sqrt(n) merge
groups. The first level merges sketches within each merge group, and the second merges those results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    expr,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

from assayer.functions.columns import helper_name, named, quote
from assayer.runtime import estimate_input_splits, is_small

_MAX_MERGE_GROUPS = 4096
_KLL_SIZES = range(8, 65_536)


class Sketch(NamedTuple):
    """A pair of SQL aggregates: ``build`` aggregates rows, and ``merge`` combines the partial results at ``{}``."""

    build: str
    merge: str


def total(aggregate: str = "count(*)") -> Sketch:
    """Return a count that is merged by summing the partial counts."""
    return Sketch(aggregate, "coalesce(sum({}), 0)")


def distinct_sketch(hash_expr: str) -> Sketch:
    """Return an HLL sketch of the distinct values of a ``bigint`` expression, for ``hll_sketch_estimate``."""
    return Sketch(f"hll_sketch_agg({hash_expr})", "hll_union_agg({})")


def quantile_sketch(value_expr: str, size: int) -> Sketch:
    """Return a KLL sketch for `get_sketch_quantile`.

    It is exact for up to ``size`` values, with a rank error of about 3 / ``size`` beyond that.
    """
    size = min(max(size, _KLL_SIZES[0]), _KLL_SIZES[-1])
    return Sketch(
        f"kll_sketch_agg_double(double({value_expr}), {size})",
        f"kll_merge_agg_double({{}}, {size})",
    )


def get_sketch_quantile(sketch_col: str, quantiles: float | Sequence[float]) -> Column:
    """Return the value at a quantile, or an array for a sequence of quantiles; null if the sketch is empty."""
    ranks = lit(
        [*map(float, quantiles)]
        if isinstance(quantiles, Sequence)
        else float(quantiles)
    )
    return when(
        kll_sketch_get_n_double(sketch_col) > 0,
        kll_sketch_get_quantile_double(sketch_col, ranks),
    )


def aggregate_sketches(
    df: DataFrame, group_by: Sequence[str], sketches: Mapping[str, Sketch]
) -> DataFrame:
    """Return one row per group with the named sketches, without reducing scan parallelism."""
    keys = [named(name) for name in group_by]
    build_exprs = [
        expr(f"{sketch.build} AS {quote(name)}") for name, sketch in sketches.items()
    ]
    if is_small(df):
        return df.groupBy(*keys).agg(*build_exprs)
    merge_group_col = helper_name("team")
    num_merge_groups = min(isqrt(estimate_input_splits(df)) + 1, _MAX_MERGE_GROUPS)
    partial_df = (
        df.withColumn(merge_group_col, spark_partition_id() % num_merge_groups)
        .groupBy(*keys, merge_group_col)
        .agg(*build_exprs)
    )
    merge_exprs = [
        expr(f"{sketch.merge.format(quote(name))} AS {quote(name)}")
        for name, sketch in sketches.items()
    ]
    return partial_df.groupBy(*keys).agg(*merge_exprs)
