"""Union feeds whose schemas have renamed, reordered or missing columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicate rows."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_feeds(
    feeds: Mapping[str, DataFrame],
    feed_name_col: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union named feeds, recording each row's source feed in ``feed_name_col``.

    ``column_mapping`` maps feed-specific column names to their canonical names.
    """
    return union_all(
        feed_df.withColumnsRenamed(dict(column_mapping or {})).select(
            lit(name).alias(feed_name_col), "*"
        )
        for name, feed_df in feeds.items()
    )
