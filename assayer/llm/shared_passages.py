"""Find the passages of a corpus whose anchor occurs more than once. Only these can contain duplicate windows.

There is roughly one passage per twenty bytes. One row per passage would be larger than the text itself,
so each batch packs its passages into one binary value per anchor bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from assayer.llm.anchors import (
    find_passages,
    get_long_anchor_size,
    get_short_anchor_size,
)
from assayer.llm.frames import stored
from assayer.llm.tasks import flatten_bytes, map_batches

# Anchor hashes are truncated to this many bits. Collisions add work but do not affect correctness.
_ANCHOR_BITS = 48
_FIELDS = ("doc", "place", "anchor")
_RECORD_BYTES = 8 * len(_FIELDS)
# Set in the anchor of a passage that is already known to be shared.
_OVERFLOW_FLAG = 1 << _ANCHOR_BITS
_SAMPLED_SHARE = 0.02
_PASSAGES_PER_SALT = 500
_MAX_HOT_ANCHORS = 100_000


def find_shared_passages(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """Return ``doc`` and ``place`` (``origin`` plus offset in ``text``) of the passages that share a long anchor.

    A task loads one of the ``buckets`` at a time. To avoid skew, each batch sends at most two passages
    per anchor to that anchor's bucket and distributes the rest round-robin across all buckets.
    """
    packed = map_batches(
        texts,
        partial(_pack_anchor_records, width, buckets),
        "bucket bigint, records binary",
    )
    return packed.groupBy("bucket").applyInArrow(
        _filter_shared_anchors, "doc bigint, place bigint"
    )


def find_hot_anchors(texts: DataFrame, width: int, corpus_bytes: int) -> DataFrame:
    """Return the most frequent short anchors as ``key``, with the number of ``salts`` each one needs.

    Frequencies are estimated from a sample, which only affects partitioning, never the deduplication result.
    """
    sample = texts.sample(_SAMPLED_SHARE, seed=0)
    counts = map_batches(
        sample, partial(_count_anchors, width), "key bigint, uses bigint"
    )
    estimated_passages = 2 * corpus_bytes / (width - get_short_anchor_size(width) + 2)
    samples_per_salt = _SAMPLED_SHARE * max(
        _PASSAGES_PER_SALT, estimated_passages / _MAX_HOT_ANCHORS
    )
    salt_counts = counts.groupBy("key").agg(
        ceil(F.sum("uses") / samples_per_salt).alias("salts")
    )
    return stored(salt_counts.filter(col("salts") > 1).limit(2 * _MAX_HOT_ANCHORS))


def _count_anchors(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = find_passages(
            *flatten_bytes(batch["text"]), width, get_short_anchor_size(width)
        )
        yield pa.record_batch(
            list(np.unique(passages.anchor, return_counts=True)), ["key", "uses"]
        )


def _pack_anchor_records(
    width: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack passage records by bucket, transposed into byte planes so their zeros compress well in the shuffle."""
    for batch in batches:
        passages = find_passages(
            *flatten_bytes(batch["text"]), width, get_long_anchor_size(width)
        )
        doc_ids = batch["doc"].to_numpy()[passages.row]
        positions = batch["origin"].to_numpy()[passages.row] + passages.start
        anchors = (passages.anchor >> 8) % _OVERFLOW_FLAG
        bucket_ids = (
            anchors + np.cumsum(passages.is_surplus) * passages.is_surplus
        ) % buckets
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(buckets)), kind="stable"
        )
        records = np.column_stack(
            [doc_ids, positions, anchors + _OVERFLOW_FLAG * passages.is_surplus]
        ).take(order, 0)

        bucket_starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
        byte_planes = [
            part.view(np.uint8).T.tobytes()
            for part in np.split(records, bucket_starts)[1:]
        ]
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[bucket_starts]],
                "records": pa.array(byte_planes, pa.binary()),
            }
        )


def _filter_shared_anchors(bucket: pa.Table) -> pa.Table:
    byte_planes = (
        np.frombuffer(part, np.uint8).reshape(_RECORD_BYTES, -1)
        for part in bucket["records"].to_pylist()
    )
    records = np.frombuffer(
        b"".join(part.T.tobytes() for part in byte_planes), np.int64
    ).reshape(-1, len(_FIELDS))
    doc_ids, positions, anchors = records.T
    order = np.argsort(anchors)
    duplicate_indices = np.flatnonzero(np.diff(anchors[order]) == 0)
    is_shared = anchors >= _OVERFLOW_FLAG
    is_shared[order[duplicate_indices]] = is_shared[order[duplicate_indices + 1]] = True
    return pa.table({"doc": doc_ids[is_shared], "place": positions[is_shared]})
