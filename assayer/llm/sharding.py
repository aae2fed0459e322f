"""Sharding that co-locates linked documents by balanced label propagation, using only DataFrame functions.

Based on Ugander and Backstrom, 2013. Linked documents are initially distributed evenly by hash. Each
round counts every document's neighbours per shard and proposes moves that would cut fewer links. The
bytes moving between each pair of shards are capped by quotas that respect shard capacity, and the
moves with the highest gain are applied. Unlinked documents can go to any shard, so they are assigned
last to balance the shard sizes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from assayer.functions.columns import helper_name, named
from assayer.llm.frames import join_salted, stored, with_exclusive_prefix_sum
from assayer.runtime import create_local_df

# Loads and quotas are computed on the driver from one value per pair of shards, so the shard count is capped.
MAX_SHARDS = 1024
_MAX_TRIM_ITERATIONS = 200

Route = tuple[int, int]


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int,
    *,
    slack: float = 0.0,
    max_rounds: int = 10,
    id_column: str = "doc_id",
    size_column: str = "size",
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the row's consecutive zero-based index within its shard.

    ``docs`` is read several times and materialised once, so pass ids and sizes rather than texts. Shard
    sizes are equal to within ``slack`` plus a few documents; a linked group that is too large for one
    shard is split. Null or negative sizes count as 0. Linked rows that share an id move together, but
    each gets its own slot. Self-links and links to null or unknown ids are ignored.

    Args:
        links: pairs of ids in ``left`` and ``right``. Direction and duplicates are ignored.
        slack: the fraction by which a shard may exceed the mean size in order to cut fewer links.
        max_rounds: the maximum number of label propagation rounds.
    """
    if not 1 <= shards <= MAX_SHARDS or slack < 0:
        raise ValueError(
            f"shards must be from 1 to {MAX_SHARDS}, and slack not negative"
        )
    node = named(id_column)
    size = greatest(named(size_column).cast("bigint"), lit(0))
    sizes = docs.select(node.alias("node"), size.alias("size"))
    total_size = sizes.agg(F.sum("size")).first()[0] or 0
    labels = _propagate_labels(
        sizes, links, shards, (1 + slack) * total_size / shards, max_rounds
    )

    node_col = helper_name("node")
    sort_hash = xxhash64(node, size)
    node_shards = labels.select(col("node").alias(node_col), "shard")
    rows = stored(
        docs.drop("shard")
        .join(node_shards, node == col(node_col), "left")
        .drop(node_col)
    )
    unlinked = _fill_shards(
        rows.filter(col("shard").isNull()),
        size,
        sort_hash,
        _compute_fill_amounts(_compute_shard_loads(labels, shards), total_size),
    )
    sharded = stored(rows.filter(col("shard").isNotNull()).unionByName(unlinked))
    return with_exclusive_prefix_sum(
        sharded, "slot", lit(1), xxhash64(sort_hash), ["shard"]
    )


def build_star_links(
    docs: DataFrame, group_column: str, id_column: str = "doc_id"
) -> DataFrame:
    """Link each document to the smallest id in its group, with one link per member. Null groups produce no links."""
    members = docs.select(
        named(group_column).alias("group"), named(id_column).alias("left")
    ).dropna()
    hubs = members.groupBy("group").agg(
        F.min("left").alias("right"), F.count("*").alias("members")
    )
    linked = join_salted(
        members, stored(hubs.filter(col("members") > 1)), ["group"], "inner"
    )
    return linked.filter(col("left") != col("right")).select("left", "right")


def _propagate_labels(
    sizes: DataFrame, links: DataFrame, shards: int, capacity: float, max_rounds: int
) -> DataFrame:
    """Run label propagation and return each linked ``node`` with its ``size``, ``degree`` and final ``shard``."""
    directions = [
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in permutations(["left", "right"])
    ]
    edges = stored(
        links.filter(col("left") != col("right"))
        .select(inline(array(*directions)))
        .distinct()
    )
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    nodes = stored(
        sizes.groupBy("node").agg(F.sum("size").alias("size")).join(degrees, "node")
    )
    mean_load = (nodes.agg(F.sum("size")).first()[0] or 0) / shards
    labels = stored(
        _fill_shards(nodes, col("size"), xxhash64("node"), [mean_load] * shards)
    )

    for round_no in range(max_rounds):
        moves = _select_moves_within_quota(
            stored(_propose_moves(edges, labels)),
            _compute_shard_loads(labels, shards),
            capacity,
            round_no,
        )
        if moves.isEmpty():
            break
        labels_with_moves = labels.join(moves.select("node", "target"), "node", "left")
        labels = stored(
            labels_with_moves.withColumn("shard", coalesce("target", "shard")).drop(
                "target"
            )
        )
    return labels


def _propose_moves(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the nodes with more neighbours in a ``target`` shard than in their own, with the difference as ``gain``.

    A node only moves towards a neighbour that ranks higher by degree and id, so two neighbours never just swap shards.
    """
    rank = struct("degree", "node")
    neighbours = labels.select(
        col("node").alias("neighbour"), col("shard").alias("target"), rank.alias("rank")
    )
    votes = (
        join_salted(edges, neighbours, ["neighbour"], "inner")
        .groupBy("node", "target")
        .agg(F.count("*").alias("votes"), F.max("rank").alias("leader"))
    )
    votes_by_node = votes.join(labels, "node").groupBy("node", "size", "shard")
    best_targets = votes_by_node.agg(
        F.max(when(col("leader") > rank, struct("votes", "leader", "target"))).alias(
            "best"
        ),
        F.max(when(col("target") == col("shard"), col("votes")).otherwise(0)).alias(
            "at_home"
        ),
    )
    gain = col("best.votes") - col("at_home")
    return best_targets.filter(gain > 0).select(
        "node", "size", "shard", "best.target", gain.alias("gain")
    )


def _select_moves_within_quota(
    moves: DataFrame, loads: Sequence[int], capacity: float, seed: int
) -> DataFrame:
    """Select the proposed moves that fit their route's quota, prioritising the highest gain."""
    routes = (
        moves.groupBy("shard", "target").agg(F.sum("size"), F.min("size")).collect()
    )
    requested = {(shard, target): size for shard, target, size, _ in routes}
    quotas = _compute_route_quotas(requested, loads, capacity)
    if quotas == requested:
        return moves
    if all(quotas[shard, target] < min_size for shard, target, _, min_size in routes):
        return moves.limit(0)

    records = (
        {"shard": shard, "target": target, "quota": quota}
        for (shard, target), quota in quotas.items()
    )
    quotas_df = broadcast(
        create_local_df(
            moves.sparkSession, records, "shard int, target int, quota double"
        )
    )
    sort_hash = xxhash64("node", lit(seed))
    ranked = with_exclusive_prefix_sum(
        moves, "ahead", col("size"), sort_hash, ["shard", "target"], tier=-col("gain")
    )
    return stored(
        ranked.join(quotas_df, ["shard", "target"]).filter(
            col("ahead") + col("size") <= col("quota")
        )
    )


def _compute_route_quotas(
    requested: Mapping[Route, int], loads: Sequence[int], capacity: float
) -> dict[Route, float]:
    """Compute each route's quota, limiting a shard's inflow to its free capacity plus its outflow.

    Reducing one shard's inflow reduces others' outflow, so this iterates. If it doesn't converge, it falls
    back to equal-sized swaps between each pair of shards.
    """
    quotas = dict(requested)
    for _ in range(_MAX_TRIM_ITERATIONS):
        inflow, headroom = Counter(), Counter(
            {shard: capacity - load for shard, load in enumerate(loads)}
        )
        for (shard, target), quota in quotas.items():
            inflow[target] += quota
            headroom[shard] += quota
        available = {shard: max(size, 0) for shard, size in headroom.items()}
        scale_factors = {
            shard: available[shard] / size
            for shard, size in inflow.items()
            if size >= available[shard] + 1
        }
        if not scale_factors:
            return quotas
        quotas = {
            (shard, target): quota * scale_factors.get(target, 1)
            for (shard, target), quota in quotas.items()
        }
    return {
        (shard, target): min(size, requested.get((target, shard), 0))
        for (shard, target), size in requested.items()
    }


def _compute_shard_loads(labels: DataFrame, shards: int) -> list[int]:
    loads = dict(labels.groupBy("shard").agg(F.sum("size")).collect())
    return [loads.get(shard, 0) for shard in range(shards)]


def _compute_fill_amounts(loads: Sequence[int], total_size: int) -> list[float]:
    """Return the amount to add to each shard to reach ``total_size`` overall, equalising the least loaded shards."""
    unassigned_size = total_size - sum(loads)
    target_load = min(
        (unassigned_size + cumulative_load) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), 1)
    )
    return [max(target_load - load, 0) for load in loads]


def _fill_shards(
    df: DataFrame, size: Column, sort_hash: Column, capacities: Sequence[float]
) -> DataFrame:
    """Set ``shard`` by filling shards to their ``capacities`` in order, assigning each row by its midpoint offset."""
    offset_col = helper_name("before")
    midpoint = col(offset_col) + size / 2
    boundaries = list(accumulate(capacities))

    def binary_search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        mid = (low + high) // 2
        return when(midpoint < boundaries[mid], binary_search(low, mid)).otherwise(
            binary_search(mid + 1, high)
        )

    return (
        with_exclusive_prefix_sum(df, offset_col, size, sort_hash)
        .withColumn("shard", binary_search(0, len(capacities) - 1))
        .drop(offset_col)
    )
