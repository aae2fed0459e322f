"""Key uniqueness and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from assayer.checks.base import (
    Condition,
    ReferenceData,
    pair_key_columns,
    register_rule,
    validate_column_list,
)
from assayer.functions.columns import (
    ColumnOrName,
    all_of,
    helper_name,
    label,
    slugify,
    to_column,
)
from assayer.operators.aggregates import GroupAggregate
from assayer.operators.integrity import orphan_keys
from assayer.operators.lookup import Lookup
from assayer.runtime import is_small


@register_rule("dataset")
def is_unique(
    columns: Sequence[ColumnOrName], report_as: str | None = None
) -> Condition:
    """Fail all rows with a duplicate key, including the first occurrence. Keys containing a null pass.

    ``report_as`` names an output column for the row count per key.
    """
    columns = validate_column_list(columns, "columns")
    key_not_null = _all_not_null(columns)
    count_col = helper_name("copies")
    is_duplicate = col(count_col) > 1
    return Condition(
        failed=is_duplicate,
        message=f"another row has the same {_format_column_names(columns)}",
        name=slugify(*columns, "is_not_unique"),
        aggregates=[
            GroupAggregate(
                count_col,
                "count",
                "*",
                columns,
                scope=key_not_null,
                wanted=is_duplicate,
            )
        ],
        reported=(
            {report_as: when(key_not_null, coalesce(col(count_col), lit(1)))}
            if report_as
            else {}
        ),
        needs_other_rows=True,
    )


@register_rule("dataset")
def foreign_key(
    columns: Sequence[ColumnOrName],
    ref_columns: Sequence[ColumnOrName],
    ref_df_name: str | None = None,
    ref_table: str | None = None,
) -> Condition:
    """Fail rows whose key is missing from the reference data. Keys containing a null pass.

    Key columns are paired by position. The reference data is a named DataFrame passed to the run, or a table.
    """
    key_pairs = {
        helper_name("key"): pair for pair in pair_key_columns(columns, ref_columns)
    }
    reference = ReferenceData(ref_df_name, ref_table)
    join_keys = {name: to_column(column) for name, (column, _) in key_pairs.items()}
    orphan_col = helper_name("unknown")

    def build_lookup(
        spark: SparkSession,
        ref_dfs: Mapping[str, DataFrame],
        origin: DataFrame,
        scope: Column,
    ) -> Lookup:
        ref_df = reference.load(spark, ref_dfs)
        ref_keys_df = ref_df.select(
            *(
                to_column(ref_col).alias(name)
                for name, (_, ref_col) in key_pairs.items()
            )
        )
        if origin.isStreaming or is_small(ref_df):
            lookup_df = ref_keys_df.distinct().withColumn(orphan_col, lit(False))
            return Lookup(
                lookup_df, join_keys, null_matches=False, defaults={orphan_col: True}
            )
        # Shuffle only the keys. Orphan keys are usually few, so joining them back avoids shuffling the wide rows.
        source_keys_df = origin.filter(scope).select(
            *(key.alias(name) for name, key in join_keys.items())
        )
        return Lookup(
            orphan_keys(source_keys_df, ref_keys_df).withColumn(orphan_col, lit(True)),
            join_keys,
            null_matches=False,
        )

    return Condition(
        failed=_all_not_null(columns) & col(orphan_col),
        message=f"{_format_column_names(columns)} not found in {ref_df_name or ref_table}",
        name=slugify(*columns, "not_in", ref_df_name or ref_table),
        lookup=build_lookup,
    )


def _all_not_null(columns: Sequence[ColumnOrName]) -> Column:
    return all_of(to_column(column).isNotNull() for column in columns)


def _format_column_names(columns: Sequence[ColumnOrName]) -> str:
    return ", ".join(map(label, columns))
