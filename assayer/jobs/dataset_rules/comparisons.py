"""Compare a table with another version of itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, get, lit, map_keys, sort_array, when

from assayer import Run, apply_checks, checks, get_invalid, rule, save_results
from assayer.checks.comparison import compare_by_key, has_same_rows, parse_diffs
from assayer.functions.columns import array_join_or_null, quote
from assayer.jobs.common import read_tables, build_split_config
from assayer.plans.results import has_errors
from assayer.profiling.keys import find_keys
from assayer.runtime import fixed_inputs
from assayer.sources.workspace import Workspace

ORDER_KEY = ["order_id", "user_id"]
MIGRATION_COMPARISON_ARGS = {
    "columns": ORDER_KEY,
    "ref_columns": ["order_id_ref", "user_id_ref"],
    "exclude_columns": ["record_id", "load_batch"],
}
NUMERIC_COLUMNS = ["total_amount", "item_count", "discount_percentage"]


def compare_datasets(
    spark: SparkSession,
    data_dir: str,
    *,
    check_missing_records: bool = True,
    with_errors: bool = False,
) -> DataFrame:
    """Reconcile source and migrated orders, returning the comparison status of each key on either side.

    ``with_errors`` includes the ``_errors`` column, whose messages contain the diff as JSON.
    """
    order_dfs = read_tables(
        spark, data_dir, ["user_orders", "migrated_orders"]
    ).values()
    comparison_df = compare_by_key(
        *order_dfs,
        **MIGRATION_COMPARISON_ARGS,
        check_missing_records=check_missing_records,
    )
    source_rows = col("source_rows")
    ref_rows = col("ref_rows")
    status = (
        when(~has_errors(), "same")
        .when(ref_rows == 0, "row_extra")
        .when(source_rows == 0, "row_missing")
        .when(source_rows + ref_rows > 2, "ambiguous")
        .otherwise("changed")
    )
    report_columns = [
        *ORDER_KEY,
        source_rows,
        ref_rows,
        status.alias("status"),
        _format_changed_columns(col("changed")),
    ]
    return apply_checks(comparison_df, [rule(has_same_rows)]).select(
        *report_columns, *(["_errors"] if with_errors else [])
    )


@fixed_inputs()
def dataset_diff_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each value changed by the order migration, with separate columns for numeric and text values."""
    tables = read_tables(spark, data_dir, ["user_orders", "migrated_orders"])
    comparison_rule = rule(
        checks.compare_datasets,
        **MIGRATION_COMPARISON_ARGS,
        ref_df_name="migrated_orders",
    )
    diffs_df = parse_diffs(
        get_invalid(
            apply_checks(tables["user_orders"], [comparison_rule], ref_dfs=tables)
        )
    )
    changes_df = diffs_df.select(
        "record_id", explode(_get_row_diff()["changed"]).alias("column_name", "sides")
    )
    is_numeric = col("column_name").isin(NUMERIC_COLUMNS)
    sides = ("source", "ref")
    return changes_df.select(
        "record_id",
        "column_name",
        *(
            when(is_numeric, col("sides")[side].cast("double")).alias(f"{side}_number")
            for side in sides
        ),
        *(
            when(~is_numeric, col("sides")[side]).alias(f"{side}_text")
            for side in sides
        ),
    )


@fixed_inputs()
def quarantine_changed_customers(
    customers: DataFrame, other_version: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Infer the primary key of ``customers`` and quarantine the rows that differ from ``other_version``."""
    workspace = workspace or Workspace(customers.sparkSession)
    key_search = find_keys(customers, narrowest_only=True)
    if not key_search.keys:
        raise ValueError(f"the customers can't be paired: {key_search.reason}")
    join_keys = [quote(name) for name in key_search.primary_key]

    run = Run("customer")
    comparison_rule = rule(
        checks.compare_datasets, join_keys, join_keys, ref_df_name="other_version"
    )
    checked_df = apply_checks(
        customers, [comparison_rule], ref_dfs={"other_version": other_version}, run=run
    )
    saved_results = save_results(
        checked_df, build_split_config(workspace, run.name, None), run
    )

    name_diff = _get_row_diff()["changed"]["c_name"]
    return parse_diffs(saved_results.quarantine).select(
        "c_custkey",
        lit(",".join(key_search.primary_key)).alias("key_columns"),
        _format_changed_columns(_get_row_diff()["changed"]),
        "c_name",
        when(name_diff.isNull(), col("c_name"))
        .otherwise(name_diff["ref"])
        .alias("ref_c_name"),
    )


def _get_row_diff() -> Column:
    """Return the row's parsed diff, or null if it passed. Assumes the comparison is the only rule applied."""
    return get("_errors", 0)["dataset_diffs"]


def _format_changed_columns(column_diffs: Column) -> Column:
    return array_join_or_null(sort_array(map_keys(column_diffs))).alias(
        "changed_columns"
    )
