"""Tests for balanced label propagation: even shard sizes, a small edge cut and contiguous slots."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from pyspark.sql.functions import lit

from assayer.llm.jobs import balanced_shards
from assayer.llm.sharding import assign_shards, build_star_links
from tests.llm.corpus import encode_utf8, with_conflicting_columns
from tests.support import assert_same_rows, frame, records, get_sample_dir

LINKS_SCHEMA = "left bigint, right bigint"


def get_shard_sizes(rows: list, num_shards: int) -> list[int]:
    """Return each shard's size, asserting that every row is assigned to a shard and that slots are contiguous."""
    rows_by_shard = [
        [row for row in rows if row.shard == shard] for shard in range(num_shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard
    )
    return [sum(max(row.size or 0, 0) for row in shard) for shard in rows_by_shard]


def test_job_balances_bytes_and_colocates_identical_texts(spark):
    texts = {
        row["doc_id"]: encode_utf8(row["text"])
        for row in records(get_sample_dir("sf0.01"), "documents")
    }
    rows = balanced_shards(spark, get_sample_dir("sf0.01")).collect()

    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    shard_sizes = get_shard_sizes(rows, 8)
    assert all(
        abs(size - sum(shard_sizes) / 8) <= max(row.size for row in rows)
        for size in shard_sizes
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_splits_oversized_group_and_colocates_small_groups(spark):
    rows = [
        (n, 10 + n % 7, 0 if n < 1000 else n // 2 if n < 1200 else None)
        for n in range(3000)
    ]
    docs = frame(spark, "doc_id bigint, size int, family int", rows)
    assignments = assign_shards(docs, build_star_links(docs, "family"), 8).collect()

    shard_sizes = get_shard_sizes(assignments, 8)
    shards_by_family = defaultdict(set)
    assert max(shard_sizes) - min(shard_sizes) <= 0.02 * max(shard_sizes)
    for row in assignments:
        shards_by_family[row.family].add(row.shard)
    assert sum(len(shards_by_family[family]) == 1 for family in range(500, 600)) >= 85


def test_label_propagation_colocates_communities_within_capacity(spark):
    rng = random.Random(1)
    edges = [
        (n, n // 20 * 20 + rng.randrange(20)) for n in range(800) for _ in range(5)
    ]
    docs = frame(spark, "doc_id bigint, size int", [(n, 1) for n in range(800)])
    assignments = assign_shards(
        docs, frame(spark, LINKS_SCHEMA, edges), 4, slack=0.1, max_rounds=5
    ).collect()

    shard_by_id = {row.doc_id: row.shard for row in assignments}
    assert max(get_shard_sizes(assignments, 4)) <= 1.1 * 200 + 3
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) < 0.2 * len(
        edges
    )  # Random assignment cuts 71%


def test_handles_null_duplicate_and_invalid_rows_and_edges(spark):
    rows = [
        (None, 5),
        (None, 5),
        (1, None),
        (2, -4),
        (3, 6),
        (3, 6),
        (4, 1),
        *((n, 3) for n in range(10, 40)),
    ]
    docs = with_conflicting_columns(
        frame(spark, "doc_id bigint, size int", rows)
    ).withColumn("shard", lit("replaced"))
    edges_df = frame(
        spark, LINKS_SCHEMA, [(3, 4), (4, 3), (3, 4), (1, 1), (None, 2), (2, 999)]
    )
    assignments = assign_shards(docs, edges_df, 3).collect()

    assert_same_rows(
        [(row.doc_id, row.size, row.node) for row in assignments],
        [(*row, "mine") for row in rows],
    )
    assert max(get_shard_sizes(assignments, 3)) <= 113 / 3 + 5
    assert len({row.shard for row in assignments if row.doc_id in (3, 4)}) == 1


def test_handles_empty_input(spark):
    assert (
        assign_shards(
            frame(spark, "doc_id bigint, size int", []),
            frame(spark, LINKS_SCHEMA, []),
            8,
        ).collect()
        == []
    )
