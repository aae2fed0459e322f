"""Connected components by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from assayer.llm.frames import join_salted, stored


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` in the ``left`` or ``right`` column of the edges, with its component ``label``.

    Each iteration labels every node with its lowest-ranked neighbour under a new pseudo-random ordering,
    then merges nodes with the same label. The graph shrinks by a constant factor each time, so even
    a long path converges in O(log n) iterations. Each iteration's results are materialized.
    """
    label_history = []
    edges_df = stored(edges_df.select("left", "right"))
    while not edges_df.isEmpty():
        label_history.append(
            stored(_label_by_min_neighbour(edges_df, seed=len(label_history)))
        )
        edges_df = stored(_contract_edges(edges_df, label_history[-1]))

    labels_df = label_history.pop() if label_history else edges_df.toDF("node", "label")
    for prev_labels_df in reversed(label_history):
        joined_df = join_salted(
            prev_labels_df, labels_df.toDF("label", "final"), ["label"]
        )
        labels_df = stored(
            joined_df.select("node", coalesce("final", "label").alias("label"))
        )
    return labels_df


def _label_by_min_neighbour(edges_df: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(xxhash64(side, lit(seed)).alias("draw"), col(side).alias("node"))
        for side in ("left", "right")
    ]
    candidates_df = edges_df.select(
        explode(array("left", "right")).alias("node"),
        least(*ranked_endpoints).alias("offer"),
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("label"))


def _contract_edges(edges_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its label, dropping self-loops and duplicate edges."""
    relabelled_df = edges_df
    for side in ("left", "right"):
        relabelled_df = join_salted(
            relabelled_df,
            labels_df.toDF(side, f"{side}_label"),
            [side],
            "inner",
            origin=edges_df,
        )
    label_columns = "left_label", "right_label"
    cross_edges_df = relabelled_df.filter(col("left_label") != col("right_label"))
    return cross_edges_df.select(
        least(*label_columns).alias("left"), greatest(*label_columns).alias("right")
    ).distinct()
