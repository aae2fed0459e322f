"""Tests for dataset-level checks. Most run at every scale because the query plan differs for each."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get

from assayer import WARN, apply_checks, checks, make_condition, rule
from assayer.checks.aggregates import UncuratedAggregateWarning
from assayer.checks.comparison import (
    UnmatchedColumnsWarning,
    compare_by_key,
    has_same_rows,
    parse_diffs,
)
from assayer.plans.evaluation import evaluate_table_rules
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    get_errors_by_key,
    get_failing_ids,
    frame,
    create_indexed_df,
    plan_of,
)


@pytest.fixture
def readings(spark):
    rows = [
        (1, "a", 4.0),
        (2, "b", 1.0),
        (3, "b", 110.0),
        (4, None, 120.0),
        (5, None, None),
        (6, "c", None),
    ]
    return frame(spark, "id int, sensor string, value double", rows)


@pytest.fixture
def limits(spark):
    return {
        "limits": frame(
            spark,
            "sensor string, most int",
            [("a", 5), ("b", 100), ("b", 200), (None, 1)],
        )
    }


def make_aggregate_limit_rule(limit, aggr_type, **options):
    return rule(checks.is_aggr_not_greater_than, "value", limit, aggr_type, **options)


def test_is_unique_flags_all_duplicates_unless_key_contains_null(spark, every_scale):
    df = frame(
        spark,
        "id int, a int, b string",
        [(1, 1, ""), (2, 1, ""), (3, 1, None), (4, 1, None), (5, 2, "")],
    )
    checked_df = apply_checks(
        df, [rule(checks.is_unique, ["a", "b"], report_as="copies")]
    )
    rows = checked_df.select("id", "copies", col("_errors").isNotNull()).collect()
    assert_same_rows(
        rows,
        [(1, 2, True), (2, 2, True), (3, None, False), (4, None, False), (5, 1, False)],
    )


def test_filtered_out_rows_are_not_flagged_or_aggregated(spark):
    df = create_indexed_df(spark, "int", [7, 7, 8, 8, 8])
    assert get_failing_ids(
        df, rule(checks.is_unique, ["value"], filter="id NOT IN (0, 4)")
    ) == [2, 3]
    assert (
        get_failing_ids(df, make_aggregate_limit_rule(7, "max", filter="id < 2")) == []
    )


def test_foreign_key_allows_nulls_and_does_not_duplicate_rows(spark, every_scale):
    df = frame(
        spark,
        "id int, a int, b int",
        [(1, 1, 1), (2, 1, 2), (3, 9, None), (4, None, None)],
    )
    ref_dfs = {
        "parents": frame(
            spark, "x bigint, y bigint", [(1, 1), (1, 1), (None, 2), (2, None)]
        )
    }
    rules = [
        rule(checks.foreign_key, ["a"], ["x"], "parents", name="single"),
        rule(checks.foreign_key, ["a", "b"], ["x", "y"], "parents", name="composite"),
    ]
    checked_df = apply_checks(df, rules, ref_dfs=ref_dfs).select("id", "_errors.name")
    assert_same_rows(
        checked_df.collect(),
        [(1, None), (2, ["composite"]), (3, ["single"]), (4, None)],
    )


def test_foreign_key_accepts_reference_table(readings, limits):
    limits["limits"].createOrReplaceTempView("registered_limits")
    assert get_failing_ids(
        readings,
        rule(checks.foreign_key, ["sensor"], ["sensor"], ref_table="registered_limits"),
    ) == [6]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ([["sensor"], ["sensor"]], "exactly one of"),
        ([["sensor"], ["sensor"], "absent"], "was not passed"),
        ([["sensor", "id"], ["sensor"], "limits"], "can't be paired"),
        (["sensor", "sensor", "limits"], "must be a list"),
    ],
)
def test_foreign_key_rejects_invalid_arguments(readings, limits, arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        apply_checks(readings, [rule(checks.foreign_key, *arguments)], ref_dfs=limits)


def test_aggregate_limit_flags_entire_groups_including_null_group(
    readings, every_scale
):
    rules = [
        make_aggregate_limit_rule(50, "avg", group_by=["sensor"], name="mean"),
        rule(checks.is_aggr_not_less_than, "*", 7, name="few"),
    ]
    assert get_errors_by_key(readings, "id", rules) == {
        1: "few",
        **dict.fromkeys([2, 3, 4, 5], "mean,few"),
        6: "few",
    }


def test_aggregates_use_finite_values_only(spark):
    expected = {
        "count": 5,
        "count_distinct": 3,
        "approx_count_distinct": 3,
        "sum": 15,
        "max": 9,
        "median": 2,
        "mode": 1,
        "variance": 11.5,
        "stddev": 11.5**0.5,
        "skewness": 39.6 / 9.2**1.5,
        "kurtosis": 266 / 9.2**2 - 3,
        "percentile": 6.2,
        "approx_percentile": 9,
    }
    params = {
        "percentile": {"percentile": 0.9},
        "approx_percentile": {"accuracy": 100, "percentile": 0.9},
    }
    rules = [
        make_aggregate_limit_rule(0, name, aggr_params=params.get(name), report_as=name)
        for name in expected
    ]
    checked_df = apply_checks(
        create_indexed_df(spark, "double", [2, 1, 2, 1, 9, None, NAN, INF, -INF]), rules
    )
    assert checked_df.select(*expected).first().asDict() == pytest.approx(expected)


def test_aggregate_limit_message_includes_actual_value(readings):
    checked_df = apply_checks(
        readings.filter("sensor = 'b'"),
        [make_aggregate_limit_rule(100, "max", group_by=["sensor"])],
    )
    assert (
        checked_df.first()["_errors"][0].message
        == "max of value per sensor is 110.0, above the limit 100"
    )


def test_uncurated_aggregates_warn_and_must_be_numeric(readings):
    with pytest.warns(UncuratedAggregateWarning):
        assert get_failing_ids(
            readings, make_aggregate_limit_rule(115, "any_value", group_by=["sensor"])
        ) == [4, 5]
        with pytest.raises(
            ValueError,
            match="array<double>, but a limit can only be compared with a number",
        ):
            apply_checks(readings, [make_aggregate_limit_rule(1, "collect_list")])


def test_table_rules_are_evaluated_on_empty_table(readings):
    not_empty_rule = rule(checks.is_aggr_not_less_than, "*", 1, name="not_empty")
    assert_same_rows(
        evaluate_table_rules(readings.filter("id < 0"), [not_empty_rule]).collect(),
        [("not_empty", 0.0, True)],
    )


def test_unbounded_window_is_planned_without_window_operator(readings, every_scale):
    max_value_rule = rule(
        checks.sql_expression,
        "MAX(value) OVER (PARTITION BY sensor) > 100",
        negate=True,
    )
    assert get_failing_ids(readings, max_value_rule) == [2, 3, 4, 5]
    assert "Window" not in plan_of(apply_checks(readings, [max_value_rule]))


@pytest.mark.parametrize(
    "expression",
    [
        "count(*) over () = 6 AND value >= avg(abs(value)) OVER (PARTITION BY sensor)",
        "sensor <> 'max(value) over ()' AND count(value) OVER (PARTITION BY sensor) > 0",
        "sum(value) OVER (PARTITION BY id % 2) < 115",
        "value < lag(value) OVER (PARTITION BY sensor ORDER BY id)",
        "id IN (SELECT max(id) OVER () FROM range(3))",
    ],
)
def test_window_expressions_match_sql_semantics(readings, expression):
    expected = sorted(
        row.id
        for row in readings.withColumn("holds", expr(expression))
        .filter("NOT holds")
        .collect()
    )
    assert expected
    assert (
        get_failing_ids(readings, rule(checks.sql_expression, expression)) == expected
    )


def test_sql_query_flags_rows_by_merge_columns(spark, readings, limits, every_scale):
    query = "SELECT sensor, value > coalesce(most, 50) AS high FROM {{ rows }} LEFT JOIN {{limits}} USING (sensor)"
    query_rule = rule(
        checks.sql_query, query, ["sensor"], "high", input_placeholder="rows"
    )
    assert get_failing_ids(readings, query_rule, ref_dfs=limits) == [2, 3, 4, 5]
    assert not [
        view
        for view in spark.catalog.listTables("global_temp")
        if view.name.startswith("_view")
    ]


def test_sql_query_without_merge_columns_applies_to_all_rows(readings):
    query = "SELECT count(DISTINCT sensor) < 1 AS condition FROM {{ input_view }}"
    assert get_failing_ids(readings, rule(checks.sql_query, query)) == []
    assert (
        len(get_failing_ids(readings, rule(checks.sql_query, query, negate=True))) == 6
    )
    with pytest.raises(ValueError, match="the query names"):
        apply_checks(
            readings, [rule(checks.sql_query, "SELECT * FROM {{ elsewhere }}")]
        )


def group_peak_at_most(limit):
    """Check each sensor's maximum, as a user-defined dataset check unaware of filters and the library's joins."""
    max_col = f"peak_{limit}"

    def join_group_max(df):
        return df.join(
            df.groupBy("sensor").agg(F.max("value").alias(max_col)), "sensor", "left"
        )

    return (
        make_condition(col(max_col) > limit, "the group's peak is too high", max_col),
        join_group_max,
    )


def test_custom_dataset_checks_respect_filters_and_drop_temporary_columns(readings):
    rules = [
        rule(group_peak_at_most, 100),
        rule(group_peak_at_most, 3, filter="id < 3"),
    ]
    assert get_errors_by_key(readings, "id", rules) == {
        1: "peak_3",
        2: "peak_100",
        3: "peak_100",
    }
    assert apply_checks(readings, rules).columns == [
        *readings.columns,
        "_errors",
        "_warnings",
    ]


@pytest.fixture
def versions(spark):
    source_rows = [
        (1, NAN, "x"),
        (None, 1.0, "x"),
        (3, None, "x"),
        (4, 1.0, "x"),
        (5, 1.0, "x"),
        (5, 1.0, "x"),
    ]
    ref_rows = [
        (1, NAN, "y"),
        (None, 2.0, "y"),
        (3, 0.0, "y"),
        (5, 1.0, "y"),
        (6, 1.0, "y"),
    ]
    ref_df = frame(spark, "key int, value double, batch string", ref_rows)
    return frame(spark, "id int, value double, batch string", source_rows), {
        "earlier": ref_df
    }


def make_comparison_rule(**options):
    return rule(
        checks.compare_datasets,
        ["id"],
        ["key"],
        "earlier",
        exclude_columns=["batch"],
        **options,
    )


def test_comparison_reports_changed_extra_missing_and_duplicate_rows(
    versions, every_scale
):
    df, ref_dfs = versions
    checked_df = parse_diffs(
        apply_checks(
            df, [make_comparison_rule(check_missing_records=True)], ref_dfs=ref_dfs
        )
    )
    diffs = checked_df.select("id", get("_errors", 0)["dataset_diffs"]).collect()

    assert len(diffs) == 7
    assert dict(diffs) == {
        1: None,
        None: (False, False, {"value": {"source": "1.0", "ref": "2.0"}}, 1, 1),
        3: (False, False, {"value": {"source": None, "ref": "0.0"}}, 1, 1),
        4: (False, True, {}, 1, 0),
        5: (False, False, {}, 2, 1),
        6: (True, False, {}, 0, 1),
    }


def test_missing_rows_are_opt_in_and_skipped_by_other_rules(versions):
    df, ref_dfs = versions
    assert (
        apply_checks(df, [make_comparison_rule()], ref_dfs=ref_dfs).count()
        == df.count()
    )

    rules = [
        rule(checks.is_not_null, "batch", criticality=WARN),
        make_comparison_rule(check_missing_records=True),
    ]
    (missing_row,) = apply_checks(df, rules, ref_dfs=ref_dfs).filter("id = 6").collect()
    assert json.loads(missing_row["_errors"][0].message)["row_missing"]
    assert missing_row["_warnings"] is None


def test_comparison_ignores_map_entry_order(spark):
    df = create_indexed_df(spark, "map<string,int>", [{"a": 1, "b": 2}, {"a": 1}])
    ref_df = create_indexed_df(spark, "map<string,int>", [{"b": 2, "a": 1}, {"a": 2}])
    assert get_failing_ids(
        df,
        rule(checks.compare_datasets, ["id"], ["id"], "earlier"),
        ref_dfs={"earlier": ref_df},
    ) == [1]


@pytest.mark.parametrize(
    ("window", "is_grouped"),
    [
        ("max(v) OVER (PARTITION BY k)", True),
        ("max(v) OVER (PARTITION BY lower(k))", True),
        ("max(v) over (partition by substr(trim(k), 1, 1), k || ',)')", True),
        ("max(v) OVER (PARTITION BY lower(k) ORDER BY id)", False),
        ("lag(v) OVER (ORDER BY id)", False),
    ],
)
def test_filtered_out_rows_are_excluded_from_windows(spark, window, is_grouped):
    df = frame(
        spark, "id int, k string, v int", [(0, "a", 500), (1, "a", 1), (2, "a", 1)]
    )
    filtered_rule = rule(checks.sql_expression, f"{window} <= 100", filter="id > 0")
    assert get_failing_ids(df, filtered_rule) == []
    assert 1 in get_failing_ids(df, replace(filtered_rule, filter=None))
    assert ("Window" not in plan_of(apply_checks(df, [filtered_rule]))) == is_grouped


def test_key_expressions_do_not_raise_on_filtered_out_rows(
    spark, workspace, every_scale
):
    df = workspace.store(
        "texts", create_indexed_df(spark, "string", ["1", "7", "7", "x"])
    )
    key_exprs = ["cast(value as int)"]
    rules = [
        rule(
            checks.foreign_key,
            key_exprs,
            ["id"],
            "parents",
            filter="id < 3",
            name="unknown",
        ),
        rule(checks.is_unique, key_exprs, filter="id < 3", name="repeated"),
    ]
    assert get_errors_by_key(
        df, "id", rules, ref_dfs={"parents": spark.range(3)}
    ) == dict.fromkeys([1, 2], "unknown,repeated")


def test_comparison_ignores_column_name_case_and_warns_on_unmatched_columns(spark):
    source_df = frame(
        spark,
        "id int, Amount int, Note string, loaded int",
        [(0, 5, "", 1), (1, 5, "", 1)],
    )
    ref_df = frame(spark, "ID int, amount int, tax int", [(0, 6, 0), (1, 5, 0)])
    comparison_rule = rule(
        checks.compare_datasets, ["id"], ["id"], "ref", exclude_columns=["LOADED"]
    )
    with pytest.warns(UnmatchedColumnsWarning, match=r"\['Note', 'tax'\]"):
        assert get_failing_ids(source_df, comparison_rule, ref_dfs={"ref": ref_df}) == [
            0
        ]


def test_compare_by_key_matches_row_level_comparison_messages(spark):
    source_df = create_indexed_df(spark, "int", [1, 2, 3])
    ref_df = frame(spark, "id int, value int", [(0, 1), (1, 9), (5, 5)])
    options = {"columns": ["id"], "ref_columns": ["id"], "check_missing_records": True}
    by_row_df = apply_checks(
        source_df,
        [rule(checks.compare_datasets, ref_df_name="ref", **options)],
        ref_dfs={"ref": ref_df},
    )
    by_key_df = apply_checks(
        compare_by_key(source_df, ref_df, **options), [rule(has_same_rows)]
    )
    assert_same_rows(
        *(
            checked_df.select("id", "_errors.message").collect()
            for checked_df in (by_key_df, by_row_df)
        )
    )
