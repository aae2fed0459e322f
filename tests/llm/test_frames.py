"""Tests for the shared DataFrame helpers: correctness and handling of skewed keys."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)

from assayer.llm import frames
from assayer.llm.components import connected_components
from tests.support import frame, plan_of, settings

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "_ROWS_PER_SALT", 100)
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    lookup_df = spark.range(20_000).select(
        col("id").alias("key"), (col("id") + 1).alias("value")
    )
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined = (
            frames.join_salted(skewed_df, lookup_df, ["key"])
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row.id for row in joined) == list(range(30_000))
    assert all(
        row.value == (row.key + 1 if row.key < 20_000 else None) for row in joined
    )
    assert max(Counter(row.task for row in joined).values()) < 0.2 * len(joined)


def test_broadcasts_only_tables_within_size_limit(spark, every_scale):
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        plan = plan_of(
            spark.range(9).join(
                frames.broadcast_if_small(frames.stored(spark.range(3))), "id"
            )
        )
    assert ("BroadcastHashJoin" in plan) == (every_scale != "shuffled")


def test_prefix_sum_is_ordered_by_tier_and_draw_within_each_group(spark):
    df = frame(
        spark, "id int, name string", [(n, [None, "a", "a"][n % 3]) for n in range(600)]
    )
    df = df.withColumns({"draw": xxhash64("id"), "tier": col("id") % 2})
    rows = frames.with_exclusive_prefix_sum(
        df, "before", col("id"), col("draw"), ["name"], col("tier")
    ).collect()
    running_totals = Counter()
    for row in sorted(rows, key=lambda row: (row.tier, row.draw)):
        assert row.before == running_totals[row.name]
        running_totals[row.name] += row.id
    assert len(rows) == 600


def test_connected_components_of_chain_star_and_pairs(spark):
    components = [range(60), range(100, 400), range(500, 502), range(-2, 0)]
    edges = [
        *zip(components[0], components[0][1:]),
        *((node, 100) for node in components[1]),
        (501, 500),
        (500, 501),
        (-1, -2),
    ]
    random.Random(1).shuffle(edges)
    labels_df = connected_components(frame(spark, "left bigint, right bigint", edges))
    actual = labels_df.groupBy("label").agg(sort_array(collect_list("node"))).collect()
    assert sorted(nodes for _, nodes in actual) == sorted(map(list, components))
