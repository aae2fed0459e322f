"""Tests for scalability: efficient query plans, skew handling and storage that survives executor loss."""

from __future__ import annotations

import re
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    input_file_name,
    lit,
    shiftrightunsigned,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from assayer import (
    InputConfig,
    RunConfig,
    apply_checks,
    check_and_save,
    checks,
    get_invalid,
    get_valid,
    rule,
)
from assayer.jobs.batch.line_items import lineitem_row_checks, lineitem_rule_failures
from assayer.jobs.common import build_split_config
from assayer.jobs.custom_checks import not_before_parent
from assayer.jobs.dataset_rules.comparisons import compare_datasets
from assayer.operators.integrity import orphan_keys
from assayer.operators.ordering import with_row_ids
from assayer.operators.quantiles import exact_percentiles
from assayer.operators.sampling import DEFAULT_SEED, sample_rows
from assayer.profiling.anomaly import train
from assayer.profiling.summary import profile
from assayer.runtime import (
    SHARED_DIR_SETTING,
    SMALL_DATA_SETTING,
    fixed_inputs,
    is_small,
    materialize,
    measure_size_bytes,
    get_shared_dir,
)
from assayer.workflows import saving
from tests.conftest import SCALES
from tests.support import column, create_indexed_df, plan_of, get_sample_dir, settings

NUM_ROWS = 600_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows have key 0 and all other keys are unique.

    AQE and automatic broadcast joins are disabled so that Spark does not mitigate the skew itself.
    """
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield spark.range(NUM_ROWS, numPartitions=24).withColumn("key", key)


@pytest.fixture
def writes(monkeypatch):
    """Capture the optimized plan and sink for each write of checked rows, keyed by output directory name."""
    captured_writes, original_write = {}, saving.write

    def capture_and_write(df, sink):
        captured_writes[Path(sink.location).name] = SimpleNamespace(
            plan=df._jdf.queryExecution().optimizedPlan(), sink=sink
        )
        original_write(df, sink)

    monkeypatch.setattr(saving, "write", capture_and_write)
    return captured_writes


def largest_partition_fraction(df) -> float:
    return (
        df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count") / F.sum("count"))
        .first()[0]
    )


def test_row_rules_use_single_scan_without_shuffle_or_python_udfs(spark):
    plan = plan_of(lineitem_row_checks(spark, get_sample_dir("sf0.001")))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_report_prunes_columns_not_used_by_rules(spark):
    plan = plan_of(lineitem_rule_failures(spark, get_sample_dir("sf0.001")))
    assert "ReadSchema: struct<l_quantity:double,l_discount:double>" in plan


def test_get_valid_pushes_down_filter_without_building_issues(spark):
    lineitem_df = spark.read.parquet(f"{get_sample_dir('sf0.001')}/lineitem.parquet")
    plan = plan_of(
        get_valid(apply_checks(lineitem_df, [rule(checks.is_not_null, "l_partkey")]))
    )
    assert "PushedFilters: [IsNotNull(l_partkey)]" in plan
    assert "l_partkey is null" not in plan


def test_large_input_is_not_shuffled_when_few_keys_fail(spark, skewed):
    rules = [
        rule(checks.is_unique, ["key"]),
        rule(checks.foreign_key, ["key"], ["id"], "parents"),
        rule(checks.is_aggr_not_greater_than, "id", 0, "median", group_by=["key = 0"]),
    ]
    with settings(spark, SCALES["broadcast"]), fixed_inputs():
        checked_df = apply_checks(
            skewed, rules, ref_dfs={"parents": spark.range(1, NUM_ROWS)}
        )
        assert "Exchange hashpartitioning" not in plan_of(checked_df)
        assert dict(checked_df.groupBy(size("_errors")).count().collect()) == {
            3: NUM_ROWS // 3,
            1: 2 * NUM_ROWS // 3,
        }


def test_hot_key_is_spread_across_partitions_when_broadcast_is_disabled(spark, skewed):
    with settings(spark, SCALES["shuffled"]), fixed_inputs():
        lazy_df = apply_checks(
            skewed, [rule(checks.is_unique, ["key"], report_as="n")]
        ).drop("_errors")
    checked_df = materialize(lazy_df)
    assert (
        len(re.findall(r"\bExchange", plan_of(lazy_df))) == 2
    )  # Each side of the join is shuffled once
    assert largest_partition_fraction(skewed.repartition("key")) > 0.4
    assert largest_partition_fraction(checked_df) < 0.2
    assert dict(checked_df.groupBy("n").count().collect()) == {
        NUM_ROWS // 3: NUM_ROWS // 3,
        1: 2 * NUM_ROWS // 3,
    }


@pytest.mark.parametrize(("scale", "most"), [("broadcast", 1 / 24), ("shuffled", 0.2)])
def test_lazy_result_preserves_partitioning_or_spreads_hot_key(
    spark, skewed, scale, most
):
    with settings(spark, SCALES[scale]):
        checked_df = apply_checks(
            skewed, [rule(checks.is_unique, ["key"], report_as="n")]
        ).drop("_errors")
    assert largest_partition_fraction(materialize(checked_df)) <= most


@pytest.mark.parametrize("scale", ["broadcast", "shuffled"])
def test_hot_key_in_stream_is_spread_across_partitions(spark, workspace, skewed, scale):
    workspace.store("in", skewed)
    config = RunConfig(
        "hot",
        InputConfig(workspace.path("in"), is_streaming=True),
        workspace.stream_output("out"),
    )
    with settings(spark, SCALES[scale]):
        foreign_key_rule = rule(checks.foreign_key, ["key"], ["id"], "parents")
        saved = check_and_save(
            spark,
            config,
            [foreign_key_rule],
            ref_dfs={"parents": spark.range(1, NUM_ROWS)},
        )
    assert saved.output.dropna(subset="_errors").count() == NUM_ROWS // 3
    assert (
        max(column(saved.output.groupBy(input_file_name()).count(), "count"))
        < 0.2 * NUM_ROWS
    )


def test_with_row_ids_spreads_tied_keys_across_partitions(skewed):
    numbered_df = with_row_ids(skewed.select("key"), ["key"])
    assert largest_partition_fraction(numbered_df) < 0.2
    assert numbered_df.agg(count_distinct("row_id"), F.max("row_id")).first() == (
        NUM_ROWS,
        NUM_ROWS,
    )


def test_orphan_keys_shuffles_once_after_partial_aggregation(spark, skewed):
    plan = plan_of(orphan_keys(skewed.select("key"), spark.range(10)))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")


def test_rules_with_the_same_grouping_share_one_aggregation(spark):
    rules = [
        rule(checks.is_aggr_not_greater_than, "id", 1, name, group_by=["value"])
        for name in ("max", "count")
    ]
    assert (
        plan_of(apply_checks(create_indexed_df(spark, "int", [1, 2]), rules)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_sketches_are_built_per_partition_and_merged_in_two_levels(spark):
    large_df = spark.range(10**12, numPartitions=100_000)
    for plan in map(plan_of, (profile(large_df), train(large_df, ["id"]).parameters)):
        assert "Coalesce" not in plan
        assert re.search(
            r"(?s)kll_merge_agg_double.*Exchange hashpartitioning\(_team.*kll_sketch_agg_double",
            plan,
        )


def test_two_level_sketch_merge_stays_within_error_bounds(spark, skewed):
    with settings(spark, SCALES["broadcast"]):
        id_stats = profile(skewed.select("id")).first()
        assert profile(skewed.filter("id < 0").withColumn("text", lit(""))).count() == 3
    assert id_stats.distinct_count == pytest.approx(NUM_ROWS, rel=0.05)
    assert [id_stats.p25, id_stats.p50, id_stats.p75] == pytest.approx(
        [NUM_ROWS / 4, NUM_ROWS / 2, NUM_ROWS * 3 / 4], abs=NUM_ROWS / 1000
    )


def test_lazy_percentile_of_large_group_is_exact(spark):
    row_count = 16_000_000
    with settings(spark, SCALES["broadcast"]):
        result_df = exact_percentiles(
            spark.range(row_count), col("id") * 7919 % row_count, {"p": 0.3}
        )
        assert "ExistingRDD" not in plan_of(result_df)
        assert result_df.first().p == pytest.approx(0.3 * (row_count - 1), abs=1e-6)


@pytest.mark.parametrize("key", ["id", "id % 7"])
def test_sample_with_limit_prefilters_and_returns_lowest_hashes(spark, skewed, key):
    df = skewed.selectExpr(f"{key} AS key")
    expected_df = df.orderBy(
        shiftrightunsigned(xxhash64(lit(DEFAULT_SEED), "key"), 1)
    ).limit(100)
    sample_df = sample_rows(df, limit=100, keys=["key"])
    assert column(sample_df, "key") == column(expected_df, "key")
    assert key != "id" or "< 4.0E-4)" in plan_of(sample_df)


def test_rules_on_same_key_share_one_join_cached_for_both_sinks(
    spark, workspace, monkeypatch
):
    plans, original_write = [], saving.write

    def capture_and_write(df, sink):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        original_write(df, sink)

    monkeypatch.setattr(saving, "write", capture_and_write)
    workspace.store("in", spark.range(90).withColumn("key", col("id") % 9))
    config = build_split_config(workspace, "shared", InputConfig(workspace.path("in")))
    rules = [
        rule(checks.foreign_key, ["key"], ["id"], "parents"),
        rule(not_before_parent, "id", "key", "parents", "id", "first_id"),
        rule(checks.is_aggr_not_greater_than, "id", 88, "max", group_by=["key"]),
    ]
    parents_df = spark.range(1, 9).withColumn("first_id", lit(20))
    with settings(spark, SCALES["shuffled"]):
        saved = check_and_save(spark, config, rules, ref_dfs={"parents": parents_df})

    assert column(saved.output, "id") == [
        n for n in range(20, 90) if n % 9 not in (0, 8)
    ]
    assert len(plans) == 2
    for sink_plan, _, cached_plan in (
        plan.partition("InMemoryRelation") for plan in plans
    ):
        assert (
            "Join" not in sink_plan
            and cached_plan.partition("== Initial Plan ==")[0].count("SortMergeJoin")
            == 1
        )


@pytest.mark.parametrize(
    ("line", "copies"), [("id DIV 6", 2), ("id % 2", NUM_ROWS // 6)]
)
def test_nested_keys_share_one_input_shuffle_that_spreads_hot_key(
    spark, skewed, line, copies
):
    rules = [
        rule(checks.is_unique, ["line", "key"], report_as="copies"),
        rule(checks.is_unique, ["key"], "n"),
    ]
    with settings(spark, SCALES["shuffled"]), fixed_inputs():
        lazy_df = apply_checks(skewed.withColumn("line", expr(line)), rules).drop(
            "_errors"
        )
    assert (
        len(re.findall(r"(?m)^\W*Exchange", plan_of(lazy_df))) == 3
    )  # One shuffle each for the input and both lookups
    checked_df = materialize(lazy_df)
    assert largest_partition_fraction(checked_df) < 0.2
    assert dict(checked_df.groupBy("n").count().collect()) == {
        NUM_ROWS // 3: NUM_ROWS // 3,
        1: 2 * NUM_ROWS // 3,
    }
    assert dict(checked_df.groupBy("copies").count().collect()) == {
        copies: NUM_ROWS // 3,
        1: 2 * NUM_ROWS // 3,
    }


def test_sinks_share_cached_flags_and_write_full_issue_details(
    spark, workspace, writes
):
    input_df = workspace.store("in", spark.range(20).withColumn("key", col("id") % 9))
    config = build_split_config(workspace, "narrow", InputConfig(workspace.path("in")))
    rules = [
        rule(
            checks.is_aggr_not_greater_than,
            "id",
            17,
            "max",
            group_by=["key"],
            report_as="highest",
        )
    ]
    with settings(spark, SCALES["shuffled"]):
        saved = check_and_save(spark, config, rules)

    for write in (writes["silver"], writes["quarantine"]):
        cached_relation = write.plan.collectLeaves().head()
        assert (
            cached_relation.nodeName() == "InMemoryRelation"
            and "run_id" not in cached_relation.schema().toDDL()
        )
    assert dict(saved.quarantine.select("id", "highest").collect()) == {
        0: 18,
        9: 18,
        18: 18,
        1: 19,
        10: 19,
        19: 19,
    }
    assert sorted(saved.quarantine.collect()) == sorted(
        get_invalid(apply_checks(input_df, rules, run=saved.run)).collect()
    )


@pytest.mark.parametrize(
    ("keys", "layout", "is_rebalanced"),
    [
        (60, {}, False),
        (99, {}, True),
        (60, {"rebalance": True}, True),
        (60, {"partition_by": ["half"]}, True),
    ],
)
def test_large_quarantine_skips_rebalance_when_already_shuffled(
    spark, workspace, writes, keys, layout, is_rebalanced
):
    workspace.store(
        "in", spark.range(100).selectExpr("id", f"id % {keys} AS key", "id % 2 AS half")
    )
    config = build_split_config(workspace, "layout", InputConfig(workspace.path("in")))
    config = replace(
        config, quarantine_config=replace(config.quarantine_config, **layout)
    )
    with settings(spark, SCALES["shuffled"]):
        saved = check_and_save(spark, config, [rule(checks.is_unique, ["key"])])

    assert writes["quarantine"].sink.rebalance is is_rebalanced
    assert column(saved.quarantine, "id") == [*range(100 - keys), *range(keys, 100)]
    assert column(saved.output, "id") == list(range(100 - keys, keys))


def test_comparison_report_scans_and_shuffles_each_side_once(spark):
    with settings(spark, SCALES["shuffled"]):
        plan = plan_of(compare_datasets(spark, get_sample_dir("sf0.001")))
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("Join"),
        plan.count("to_json"),
    ) == (2, 1, 0, 0)


def test_narrow_projection_of_large_table_is_not_considered_small(spark):
    path = Path(get_sample_dir("sf0.001")) / "lineitem.parquet"
    keys_df = spark.read.parquet(str(path)).select("l_orderkey")
    with settings(spark, {SMALL_DATA_SETTING: path.stat().st_size // 2}):
        assert not is_small(keys_df)
        assert is_small(keys_df, share=0.1)


def test_measure_size_bytes_accounts_for_string_length(spark):
    assert (
        measure_size_bytes(create_indexed_df(spark, "string", ["x" * 1_000_000, None]))
        > 1_000_000
    )
    assert measure_size_bytes(create_indexed_df(spark, "int", [])) == 0


def test_materialize_checkpoints_to_session_shared_dir(spark):
    shared_dir = Path(spark.conf.get(SHARED_DIR_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    materialize(spark.range(3))
    assert len(set(shared_dir.glob("*/rdd-*")) - existing_checkpoints) == 1


def test_get_shared_dir_raises_when_unset_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_DIR_SETTING):
        get_shared_dir(cluster_session)
