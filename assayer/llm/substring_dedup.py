"""Exact substring deduplication with per-shard suffix arrays and a cross-shard merge.

Comparing all pairs of shards would take quadratic time, so the text is sharded by content:

1. Texts are split into passages, whose windows of ``min_bytes`` share an anchor. Identical windows
   always have the same anchor, so passages whose anchor is unique in the corpus are skipped.
2. The remaining passages are combined into chunks, which are partitioned and sorted by their smallest
   anchor (salted if it is hot) and split into fixed-size shards. A shard's suffix array and LCP array
   identify its groups of identical windows. All but the earliest in each group are duplicates.
3. The remaining windows are sharded and searched again, this time by passage, so that identical windows
   land in the same shard unless their anchor is salted or lies on a shard boundary.
4. Each shard emits the windows of those anchors as a sorted run. The runs are hash-partitioned by
   content and merged using binary search.

Hashes are only used for partitioning. Equality is always checked on the actual bytes.
Every step that splits text reads its rows in a total order, so task retries produce the same splits.

Between steps, a window is addressed by ``doc``, the id, and ``place``. The low bits of ``place`` hold the offset
in the text, and the high bits the number of earlier rows with the same id. Addresses sort in corpus order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    pmod,
    row_number,
    shiftleft,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from assayer.functions.columns import named
from assayer.llm.anchors import get_long_anchor_size
from assayer.llm.frames import text_or_empty
from assayer.llm.shared_passages import find_hot_anchors, find_shared_passages
from assayer.llm.suffix_arrays import MAX_TEXT_BYTES, merge_sorted_runs
from assayer.llm.tasks import make_arrow_udf, flatten_bytes, map_batches, slice_batch
from assayer.llm.text_shards import (
    SENTINEL_BYTES,
    CHUNK_SCHEMA,
    TextShard,
    extract_window_bytes,
    find_passages_in_runs,
    build_chunk_batch,
)
from assayer.operators.salting import get_shuffle_partitions

_OFFSET_BITS = 32
_WINDOW_RANGE_SCHEMA = "doc bigint, place bigint, windows bigint"
# Content-defined chunking: about one anchor in N starts a chunk, so duplicates split alike. The length limit is soft.
_PASSAGES_PER_STRETCH, _LONGEST_STRETCH = 13, 2048
# Maximum amount of text per hash bucket, since a task loads a whole bucket into memory.
_BYTES_PER_BUCKET = 8 * 1024 * 1024
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    shard_bytes: int = 2**17,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_bytes``, ``removed`` spans and ``kept`` bytes for each input row.

    Texts are read as UTF-8. A byte is removed if it lies in a substring of ``min_bytes`` that also starts
    earlier, either in a document with a smaller id or in the same document, overlaps included. Substrings
    never cross documents and are matched against the original input. A span is a maximal removed range from
    ``start`` to ``end`` (exclusive). It may split a multi-byte character, which is why ``kept`` is binary.

    Null ids sort first, and rows with the same id are ordered by text, so a duplicate row is treated
    like any other duplicate. Texts shorter than ``min_bytes`` are left unchanged.
    """
    if not (
        0 < min_bytes <= MAX_TEXT_BYTES // 8 and 0 < shard_bytes <= MAX_TEXT_BYTES // 2
    ):
        raise ValueError(
            "min_bytes must be from 1 byte to under 256 KiB, and shard_bytes to under 1 MiB"
        )
    spark = docs.sparkSession
    doc_id = named(id_column).cast("bigint")
    normalized = docs.select(
        doc_id.alias("id"),
        coalesce(doc_id, lit(-(2**63))).alias("doc"),
        text_or_empty(text_column).cast("binary").alias("text"),
    )
    # The texts are shuffled once here. All three downstream uses reuse this shuffle.
    row_index = (
        row_number()
        .over(Window.partitionBy("doc").orderBy("id", "text"))
        .cast("bigint")
        - 1
    )
    texts = normalized.withColumn("origin", shiftleft(row_index, _OFFSET_BITS))

    corpus_bytes = normalized.agg(F.sum(length("text"))).first()[0] or 0
    num_buckets = max(
        corpus_bytes // _BYTES_PER_BUCKET, 4 * get_shuffle_partitions(spark)
    )
    search = partial(
        _shard_and_search,
        hot=find_hot_anchors(normalized, min_bytes, corpus_bytes),
        width=min_bytes,
        size=shard_bytes,
    )
    passages = search(
        _find_candidate_chunks(texts, min_bytes, num_buckets), is_last=False
    )
    repeats = _merged(search(passages, is_last=True), num_buckets)

    repeats_by_doc = repeats.groupBy("doc").agg(
        collect_list(struct("place", "windows")).alias("repeats")
    )
    remove_spans_udf = make_arrow_udf(
        spark,
        partial(_remove_spans, min_bytes),
        "removed array<struct<start int, end int>>, kept binary",
    )
    cleaned = texts.join(repeats_by_doc, "doc", "left").withColumn(
        "cut", remove_spans_udf("text", "origin", "repeats")
    )
    return cleaned.select(
        col("id").alias(id_column),
        length("text").cast("bigint").alias("n_bytes"),
        "cut.*",
    )


def _find_candidate_chunks(texts: DataFrame, width: int, num_buckets: int) -> DataFrame:
    """Return chunks covering the passages whose anchor occurs more than once."""
    shared_by_doc = (
        find_shared_passages(texts, width, num_buckets)
        .groupBy("doc")
        .agg(collect_list("place").alias("shared"))
    )
    return map_batches(
        texts.join(shared_by_doc.hint("merge"), "doc"),
        partial(_extract_chunks, width),
        CHUNK_SCHEMA,
    )


def _shard_and_search(
    found: DataFrame, *, hot: DataFrame, width: int, size: int, is_last: bool
) -> DataFrame:
    """Shard candidates by key and search each shard of ``size`` bytes. Known duplicates pass through any partition."""
    address_hash = xxhash64("doc", "place")
    salt = when(col("bytes").isNull(), address_hash).otherwise(
        pmod(address_hash, "salts")
    )
    partitioned = found.join(broadcast(hot), "key", "left").repartition(
        get_shuffle_partitions(found.sparkSession), "key", salt
    )
    salted_keys = np.sort(hot.toArrow()["key"].to_numpy()) if is_last else None
    ordered = partitioned.drop("salts").sortWithinPartitions("key", "doc", "place")
    return map_batches(
        ordered, partial(_search_shards, width, size, salted_keys), CHUNK_SCHEMA
    )


def _merged(found: DataFrame, num_slices: int) -> DataFrame:
    """Return all duplicates: those already known, plus sorted-run windows that occur earlier in another shard."""
    slice_hash = when(col("bytes").isNull(), xxhash64("doc", "place")).otherwise(
        xxhash64("bytes")
    )
    sliced = found.withColumns(
        {"slice": pmod(slice_hash, num_slices), "task": spark_partition_id()}
    )
    return sliced.groupBy("slice").applyInArrow(_merge_slice, _WINDOW_RANGE_SCHEMA)


def _extract_chunks(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    max_windows = width - get_long_anchor_size(width) + 1
    for batch in batches:
        (data, bounds), origins = (
            flatten_bytes(batch["text"]),
            batch["origin"].to_numpy(),
        )
        rows = pc.list_parent_indices(batch["shared"]).to_numpy()
        offsets = batch["shared"].flatten().to_numpy() - origins[rows]
        shared_starts = np.sort((bounds[rows] + offsets)[offsets >> _OFFSET_BITS == 0])
        last_windows = (
            bounds[np.searchsorted(bounds, shared_starts, side="right")] - width
        )
        run_starts, run_ends = _merge_spans(
            shared_starts,
            np.minimum(shared_starts + max_windows, last_windows + 1),
            apart_at=bounds,
        )

        passages = find_passages_in_runs(data, run_starts, run_ends - run_starts, width)
        is_forced_split = (passages.start == 0) | (
            np.diff(passages.start // _LONGEST_STRETCH, prepend=0) != 0
        )
        split_indices = np.flatnonzero(
            is_forced_split | (passages.anchor % _PASSAGES_PER_STRETCH == 0)
        )
        starts = (run_starts[passages.row] + passages.start)[split_indices]
        window_counts = np.add.reduceat(passages.windows, split_indices)
        rows = np.searchsorted(bounds, starts, side="right") - 1
        addresses = batch["doc"].take(rows), origins[rows] + starts - bounds[rows]
        keys = np.minimum.reduceat(passages.anchor, split_indices)
        yield build_chunk_batch(
            keys,
            *addresses,
            window_counts,
            extract_window_bytes(data, starts, window_counts, width),
        )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, apart_at: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, given sorted starts and ends. Spans stay separate at ``apart_at``."""
    is_span_start = np.ones(len(starts) + 1, bool)
    is_span_start[1:-1] = starts[1:] > ends[:-1]
    is_span_start[np.searchsorted(starts, apart_at)] = True
    return starts[is_span_start[:-1]], ends[is_span_start[1:]]


def _search_shards(
    width: int,
    shard_bytes: int,
    salted: np.ndarray | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's duplicates, then its remaining passages, or its boundary run if ``salted`` keys are given."""
    first_ranks = count(step=1 << _OFFSET_BITS)
    for batch in batches:
        yield batch.filter(batch["bytes"].is_null())
        candidates = batch.drop_null()
        sizes = pc.binary_length(candidates["bytes"]).to_numpy() + SENTINEL_BYTES
        for chunks in slice_batch(candidates, sizes, shard_bytes):
            shard = TextShard(chunks, width)
            yield shard.repeats()
            yield (
                shard.passages()
                if salted is None
                else shard.border_run(next(first_ranks), salted)
            )


def _merge_slice(found: pa.Table) -> pa.Table:
    repeats = found.filter(found["bytes"].is_null())
    candidates = found.drop_null().sort_by(
        [("task", "ascending"), ("key", "ascending")]
    )
    if len(candidates):
        data, bounds = flatten_bytes(candidates["bytes"].combine_chunks())
        doc_ids, positions, task_ids, ranks = (
            candidates[name].to_numpy() for name in ("doc", "place", "task", "key")
        )
        corpus_ranks = np.argsort(np.lexsort([positions, doc_ids]))
        run_starts = (
            np.flatnonzero(np.diff(task_ids) | np.diff(ranks >> _OFFSET_BITS)) + 1
        )
        runs = zip(
            np.split(data.view(f"S{bounds[1]}"), run_starts),
            np.split(corpus_ranks, run_starts),
        )
        _, earliest_ranks = merge_sorted_runs(list(runs))
        repeats = pa.concat_tables(
            [repeats, candidates.filter(~np.isin(corpus_ranks, earliest_ranks))]
        )
    return repeats.select(["doc", "place", "windows"])


def _remove_spans(
    width: int, texts: pa.Array, origins: pa.Array, repeats: pa.Array
) -> pa.Array:
    kept = texts.to_pylist()
    removed = [[]] * len(texts)
    for row in np.flatnonzero(repeats.is_valid()):
        positions, window_counts = (
            field.to_numpy() for field in repeats[row].values.flatten()
        )
        offsets = positions - origins[row].as_py()
        is_in_row = offsets >> _OFFSET_BITS == 0
        if is_in_row.any():
            spans = _merge_spans(
                np.sort(offsets[is_in_row]),
                np.sort(offsets[is_in_row] + window_counts[is_in_row] + width - 1),
            )
            starts, ends = (bounds.tolist() for bounds in spans)
            removed[row] = list(zip(starts, ends))
            kept[row] = b"".join(
                kept[row][end:start] for end, start in zip([0, *ends], [*starts, None])
            )
    columns = [pa.array(removed, pa.list_(_SPAN_TYPE)), pa.array(kept, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["removed", "kept"])
