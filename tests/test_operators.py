"""Tests for the distributed operators, compared with results computed in plain Python."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, upper

from assayer.operators.aggregates import compute_mode
from assayer.operators.feeds import union_feeds
from assayer.operators.integrity import ForeignKey, audit_foreign_keys
from assayer.operators.lookup import Lookup, join_lookup, join_lookups
from assayer.operators.ordering import (
    build_dimension,
    with_lead_values,
    with_row_ids,
    with_running_total,
)
from assayer.operators.quantiles import SKETCH_ACCURACY, exact_percentiles
from assayer.operators.sampling import sample_rows
from tests.support import (
    NAN,
    assert_same_rows,
    column,
    frame,
    create_indexed_df,
    settings,
)

# Disable AQE coalescing so small test data stays in many partitions and groups span partition boundaries.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def steps(spark):
    """Yield randomly ordered rows in three groups, one with a null key and one much larger than the others."""
    rows = [
        (group, step)
        for group, size in {None: 5, "long": 90, "short": 1}.items()
        for step in range(size)
    ]
    random.Random(1).shuffle(rows)
    with settings(spark, NO_COALESCE_CONF):
        yield frame(spark, "name string, step int", rows)


def test_join_lookup_matches_null_and_nan_and_keeps_unmatched_rows(spark, every_scale):
    df = create_indexed_df(spark, "double", [1.0, 1.0, None, NAN, -0.0, 5.0])
    lookup_df = frame(
        spark,
        "value double, word string",
        [(1.0, "one"), (None, "null"), (NAN, "nan"), (0.0, "zero")],
    )
    joined_df = join_lookup(df, lookup_df, ["value"])

    assert joined_df.columns == ["id", "value", "word"]
    assert [row.word for row in sorted(joined_df.collect())] == [
        "one",
        "one",
        "null",
        "nan",
        "zero",
        None,
    ]


@pytest.mark.parametrize("other_type", ["bigint", "decimal(20,2)", "double", "string"])
def test_join_lookup_matches_equal_keys_of_different_types(
    spark, every_scale, other_type
):
    df = create_indexed_df(spark, "int", range(20))
    lookup_df = df.select(col("value").cast(other_type), col("id").alias("found"))
    assert join_lookup(df, lookup_df, ["value"]).filter("id = found").count() == 20


def test_join_lookup_respects_key_collation(spark, every_scale):
    df = create_indexed_df(spark, "string", "abcdefghij").withColumn(
        "value", collate("value", "UTF8_LCASE")
    )
    lookup_df = df.select(upper("value").alias("value"), col("id").alias("found"))
    assert column(join_lookup(df, lookup_df, ["value"]), "found") == list(range(10))


@pytest.mark.parametrize(
    "last_part", ["cast(id % 5 AS int)", "collate(string(id % 5), 'UTF8_LCASE')"]
)
def test_join_lookups_handles_nested_and_overlapping_join_keys(
    spark, every_scale, last_part
):
    df = spark.range(40).selectExpr(
        "id", "nullif(id % 3, 0) AS z", "nullif(id % 2, 0) AS b", f"{last_part} AS a"
    )
    keys_by_period = {
        30: "abz",
        3: "z",
        15: "za",
        6: "bz",
    }  # Each join key repeats every `period` rows
    lookups = [
        Lookup(
            df.groupBy(*key_cols).agg(F.min("id").alias(f"first_{period}")),
            {name: col(name) for name in key_cols},
        )
        for period, key_cols in keys_by_period.items()
    ]
    joined_df = join_lookups(df, lookups)
    first_id_cols = [f"first_{period}" for period in keys_by_period]
    assert sorted(joined_df.columns) == sorted([*df.columns, *first_id_cols])
    expected = [(n, *(n % period for period in keys_by_period)) for n in range(40)]
    assert_same_rows(joined_df.select("id", *first_id_cols).collect(), expected)


def test_join_lookup_handles_empty_lookup(spark, every_scale):
    joined_df = join_lookup(
        create_indexed_df(spark, "int", [1]),
        frame(spark, "value int, word string", []),
        ["value"],
    )
    assert_same_rows(joined_df.collect(), [(0, 1, None)])


def test_row_ids_are_consecutive_and_follow_sort_order(steps):
    rows = sorted(with_row_ids(steps, ["name"]).collect())
    assert [row.row_id for row in rows] == list(range(1, 97))
    assert [row.name for row in rows] == [None] * 5 + ["long"] * 90 + ["short"]
    assert with_row_ids(steps.filter("step < 0"), ["name"]).isEmpty()


def test_build_dimension_assigns_surrogate_keys_to_distinct_values(steps):
    assert sorted(build_dimension(steps, ["name"], "key").collect()) == [
        (1, None),
        (2, "long"),
        (3, "short"),
    ]


def test_lead_values_cross_partitions_but_not_groups(steps, every_scale):
    groups = {None: range(5), "long": range(90), "short": range(1)}
    expected = [
        (name, *pair)
        for name, values in groups.items()
        for pair in pairwise([*values, None])
    ]
    assert_same_rows(
        with_lead_values(steps, ["name"], ["step"], {"following": "step"}).collect(),
        expected,
    )


@pytest.mark.parametrize("short_groups", [True, False])
def test_running_totals_accumulate_across_partition_boundaries(steps, short_groups):
    groups = {None: range(5), "long": range(90), "short": range(1)}
    expected = [
        (name, *pair)
        for name, values in groups.items()
        for pair in zip(values, accumulate(values))
    ]
    totals_df = with_running_total(
        steps, ["name"], "step", "step", "total", short_groups=short_groups
    )
    assert_same_rows(totals_df.collect(), expected)


def test_percentiles_are_exact_for_groups_larger_than_sketch_accuracy(
    spark, every_scale
):
    rng = np.random.default_rng(1)
    size = 4 * SKETCH_ACCURACY
    groups = {
        "skewed": rng.lognormal(size=size + 1),
        "tied": rng.integers(0, 4, size).astype(float),
        "two halves": np.repeat([1.0, 3.0], size // 2),
        None: np.array([1.0, 2.0, 10.0]),
        "single": np.array([7.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("empty", None)]
    percentiles = {
        "least": 0,
        "median": 0.5,
        "near_median": 0.5003,
        "p95": 0.95,
        "most": 1,
    }

    result_df = exact_percentiles(
        frame(spark, "name string, value double", rows),
        col("value"),
        percentiles,
        ["name"],
    )

    expected = {
        name: pytest.approx(np.quantile(values, [*percentiles.values()]), rel=1e-12)
        for name, values in groups.items()
    }
    assert {name: values for name, *values in result_df.collect()} == expected


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    df = create_indexed_df(spark, "string", ["b", "b", "a", "a", "c", None, None, None])
    assert compute_mode(df, "value", [], "copies").collect() == [("a", 2)]


def test_foreign_key_audit_counts_orphans_null_keys_and_unused_parents(spark):
    tables = {
        "child": create_indexed_df(spark, "int", [1, 1, 8, 8, 9, None]),
        "parent": create_indexed_df(spark, "int", [1, 2, 2, None]),
    }
    (row,) = audit_foreign_keys(
        tables, [ForeignKey("child", "value", "parent", "value")]
    ).collect()
    assert (
        row.child_rows,
        row.null_keys,
        row.orphan_rows,
        row.orphan_keys,
        row.unused_parents,
    ) == (6, 1, 3, 2, 3)


def test_sampling_by_key_is_independent_of_partitioning(spark):
    df = spark.range(2000)
    sampled_ids = column(sample_rows(df, 0.3, keys=["id"]), "id")

    assert 500 < len(sampled_ids) < 700
    assert column(sample_rows(df.repartition(3), 0.3, keys=["id"]), "id") == sampled_ids
    assert column(sample_rows(df, 0.3, keys=["id"], seed=7), "id") != sampled_ids


def test_row_limit_does_not_bias_sample(spark):
    sampled_ids = column(sample_rows(spark.range(100_000), 0.5, 200), "id")
    assert len(sampled_ids) == 200
    assert 40_000 < np.mean(sampled_ids) < 60_000


def test_union_feeds_matches_columns_by_name_and_keeps_duplicates(spark):
    feeds = {
        "old": frame(spark, "key int, a int", [(1, 2), (1, 2)]),
        "new": frame(spark, "b int, id int", [(3, 1)]),
    }
    rows = (
        union_feeds(feeds, "feed", {"key": "id"})
        .select("feed", "id", "a", "b")
        .collect()
    )
    assert_same_rows(
        rows, [("old", 1, 2, None), ("old", 1, 2, None), ("new", 1, None, 3)]
    )
