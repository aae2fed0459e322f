"""Compare a dataset against a reference version and parse the resulting diff messages."""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    from_json,
    struct,
    to_json,
    transform,
    when,
)

from assayer.checks.base import (
    Condition,
    ReferenceData,
    pair_key_columns,
    register_rule,
    validate_column_list,
)
from assayer.functions.columns import helper_name, label, named, slugify, to_column
from assayer.operators.comparison import CHANGES_TYPE, diff_by_key
from assayer.operators.lookup import join_lookup
from assayer.runtime import materialize_if_inputs_fixed

DIFF_TYPE = f"struct<row_missing:boolean,row_extra:boolean,changed:{CHANGES_TYPE},source_rows:bigint,ref_rows:bigint>"


class UnmatchedColumnsWarning(UserWarning):
    """A column exists on only one side of a comparison and is skipped."""


@register_rule("dataset")
def compare_datasets(
    columns: Sequence[str],
    ref_columns: Sequence[str],
    ref_df_name: str | None = None,
    ref_table: str | None = None,
    check_missing_records: bool = False,
    exclude_columns: Sequence[str] = (),
) -> Condition:
    """Fail rows that the reference data lacks, holds with other values, or can't be paired with.

    Rows pair by ``columns`` and ``ref_columns``, null matching null. All other columns that both
    sides have are compared, except ``exclude_columns``; names match as they do in Spark. Any other
    column is named in an `UnmatchedColumnsWarning`. The message is a JSON object with
    ``row_missing``, ``row_extra``, ``changed`` and each side's row count for the key; a count above
    one means that the pairing is ambiguous. With ``check_missing_records``, each key that only the
    reference data has is appended as a row with nothing but that key and this issue.
    """
    key_pairs = pair_key_columns(columns, ref_columns)
    excluded = validate_column_list(
        exclude_columns, "exclude_columns", may_be_empty=True
    )
    reference = ReferenceData(ref_df_name, ref_table)
    join_keys = {
        helper_name("key"): (to_column(column), to_column(ref_col))
        for column, ref_col in key_pairs
    }
    source_keys = {name: key for name, (key, _) in join_keys.items()}
    message_col = helper_name("difference")

    def prepare(
        df: DataFrame,
        spark: SparkSession,
        ref_dfs: Mapping[str, DataFrame],
        origin: DataFrame,
        scope: Column,
    ) -> DataFrame:
        ref_df = reference.load(spark, ref_dfs)
        diff_df = diff_by_key(
            origin.filter(scope),
            ref_df,
            join_keys,
            _get_common_columns(origin, ref_df, [*columns, *ref_columns, *excluded]),
        )
        mismatches_df = diff_df.filter(_has_diff()).select(
            *join_keys,
            _build_diff_message().alias(message_col),
            (col("source_rows") == 0).alias("is_missing"),
        )
        if check_missing_records:
            mismatches_df = materialize_if_inputs_fixed(
                mismatches_df
            )  # read twice below

        joined_df = join_lookup(
            df,
            mismatches_df.filter("NOT is_missing").drop("is_missing"),
            source_keys,
            origin=origin,
        )
        if not check_missing_records:
            return joined_df
        missing_df = mismatches_df.filter("is_missing").drop("is_missing")
        key_names = origin.select(*source_keys.values()).columns
        return joined_df.unionByName(
            missing_df.toDF(*key_names, message_col), allowMissingColumns=True
        )

    return Condition(
        failed=col(message_col).isNotNull(),
        message=col(message_col),
        name=slugify("differs_from", ref_df_name or ref_table),
        prepare=prepare,
        needs_other_rows=True,
        adds_rows=check_missing_records,
    )


def compare_by_key(
    source: DataFrame,
    ref: DataFrame,
    columns: Sequence[str],
    ref_columns: Sequence[str],
    *,
    check_missing_records: bool = False,
    exclude_columns: Sequence[str] = (),
) -> DataFrame:
    """Compare like `compare_datasets`, returning one row per key with ``source_rows``, ``ref_rows`` and ``changed``.

    No join back to the source is needed, so each side is read and shuffled once. See also `has_same_rows`.
    """
    key_pairs = [
        (to_column(column), to_column(ref_col))
        for column, ref_col in pair_key_columns(columns, ref_columns)
    ]
    join_keys = dict(
        zip(source.select(*(column for column, _ in key_pairs)).columns, key_pairs)
    )
    diff_df = diff_by_key(
        source,
        ref,
        join_keys,
        _get_common_columns(source, ref, [*columns, *ref_columns, *exclude_columns]),
    )
    return diff_df if check_missing_records else diff_df.filter(col("source_rows") > 0)


def has_same_rows() -> Condition:
    """Fail keys that differ in the output of `compare_by_key`, with the same message as `compare_datasets`."""
    return Condition(_has_diff(), _build_diff_message(), "differs_from_reference")


def parse_diffs(
    checked_df: DataFrame, result_columns: Iterable[str] = ("_errors", "_warnings")
) -> DataFrame:
    """Parse each issue's message into a ``dataset_diffs`` struct field, which is null for non-comparison checks."""

    def with_diff(issue: Column) -> Column:
        is_comparison = issue["function"].isin(
            compare_datasets.__name__, has_same_rows.__name__
        )
        return issue.withField(
            "dataset_diffs", when(is_comparison, from_json(issue["message"], DIFF_TYPE))
        )

    return checked_df.withColumns(
        {name: transform(named(name), with_diff) for name in result_columns}
    )


def _get_common_columns(
    source: DataFrame, ref: DataFrame, exclude_columns: Sequence[str]
) -> list[str]:
    """Return the source column names that also exist in ``ref``, except ``exclude_columns``."""
    normalize = (
        str
        if source.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"
        else str.lower
    )
    excluded = {normalize(label(name).strip("`")) for name in exclude_columns}
    source_cols, ref_cols = (
        {
            normalize(name): name
            for name in df.columns
            if normalize(name) not in excluded
        }
        for df in (source, ref)
    )
    if unmatched := sorted(
        (source_cols | ref_cols)[name] for name in source_cols.keys() ^ ref_cols.keys()
    ):
        message = f"only one side has the columns {unmatched}; list them in exclude_columns if that is intended"
        warnings.warn(message, UnmatchedColumnsWarning, stacklevel=3)
    return [name for normalized, name in source_cols.items() if normalized in ref_cols]


def _has_diff() -> Column:
    return (
        (col("source_rows") != 1) | (col("ref_rows") != 1) | col("changed").isNotNull()
    )


def _build_diff_message() -> Column:
    return to_json(
        struct(
            (col("source_rows") == 0).alias("row_missing"),
            (col("ref_rows") == 0).alias("row_extra"),
            coalesce("changed", create_map().cast(CHANGES_TYPE)).alias("changed"),
            "source_rows",
            "ref_rows",
        )
    )
