"""Find duplicate windows in a task-sized shard of corpus text using a suffix array.

Shards consume and produce chunks. A chunk is a run of ``windows`` consecutive windows starting at the
address ``doc`` and ``place``. A candidate chunk carries their ``bytes`` and a sort ``key``. Once a chunk
is known to duplicate earlier text, its ``bytes`` is null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from assayer.llm.anchors import Passages, find_passages, get_short_anchor_size
from assayer.llm.suffix_arrays import build_lcp_array, build_suffix_array
from assayer.llm.tasks import flatten_bytes

CHUNK_SCHEMA = "key bigint, doc bigint, place bigint, windows bigint, bytes binary"
# Each chunk in a shard ends with a unique sentinel: its index in octal, using bytes that never occur in UTF-8.
SENTINEL_BYTES = 6
_ZERO_DIGIT = 0xF8


class TextShard:
    """Candidate chunks concatenated in corpus order, with the first occurrence of each distinct window."""

    def __init__(self, candidate_chunks: pa.RecordBatch, width: int) -> None:
        ordered = candidate_chunks.sort_by(
            [("doc", "ascending"), ("place", "ascending")]
        )
        self._keys, self._docs, self._places, window_counts = (
            column.to_numpy() for column in ordered.columns[:4]
        )
        self._text, self._bounds = _concat_with_sentinels(ordered["bytes"])
        self._width = width
        lengths = np.column_stack(
            [window_counts, np.diff(self._bounds) - window_counts]
        ).ravel()
        self._is_window = np.repeat(np.tile([True, False], len(window_counts)), lengths)

        suffix_array = build_suffix_array(self._text)
        groups = np.cumsum(
            build_lcp_array(self._text, suffix_array) < width, dtype=np.int32
        )
        window_ranks = np.flatnonzero(self._is_window[suffix_array])
        self._earliest = np.minimum.reduceat(
            suffix_array[window_ranks],
            np.flatnonzero(np.diff(groups[window_ranks], prepend=-1)),
        )
        self._is_earliest = np.zeros_like(self._is_window)
        self._is_earliest[self._earliest] = True

    def repeats(self) -> pa.RecordBatch:
        """Return the windows that duplicate an earlier window in this shard."""
        starts, counts = _find_true_runs(self._is_window & ~self._is_earliest)
        return self._pieces(
            np.zeros_like(starts), starts, counts, pa.nulls(len(starts), pa.binary())
        )

    def passages(self) -> pa.RecordBatch:
        """Return the first-occurrence windows, split into passages and keyed by anchor."""
        starts, counts = _find_true_runs(self._is_earliest)
        passages = find_passages_in_runs(self._text, starts, counts, self._width)
        starts = starts[passages.row] + passages.start
        content = extract_window_bytes(
            self._text, starts, passages.windows, self._width
        )
        return self._pieces(passages.anchor, starts, passages.windows, content)

    def border_run(self, first_rank: int, salted_keys: np.ndarray) -> pa.RecordBatch:
        """Return one row per first-occurrence window whose key may also be in other shards, ranked in suffix order.

        Those keys are the shard's minimum and maximum, plus ``salted_keys``, which must be sorted in ascending order.
        """
        is_salted = np.searchsorted(salted_keys, self._keys) < np.searchsorted(
            salted_keys, self._keys, side="right"
        )
        is_boundary = (
            is_salted
            | (self._keys == self._keys.min())
            | (self._keys == self._keys.max())
        )
        starts = self._earliest[
            np.repeat(is_boundary, np.diff(self._bounds))[self._earliest]
        ]
        content = _to_binary_array(sliding_window_view(self._text, self._width)[starts])
        return self._pieces(
            first_rank + np.arange(len(starts)), starts, np.ones_like(starts), content
        )

    def _pieces(
        self,
        keys: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
        content: pa.Array,
    ) -> pa.RecordBatch:
        rows = np.searchsorted(self._bounds, starts, side="right") - 1
        return build_chunk_batch(
            keys,
            self._docs[rows],
            self._places[rows] + starts - self._bounds[rows],
            window_counts,
            content,
        )


def build_chunk_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """Build a record batch with the columns of `CHUNK_SCHEMA`."""
    return pa.record_batch(
        list(columns), [field.split()[0] for field in CHUNK_SCHEMA.split(",")]
    )


def extract_window_bytes(
    data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, width: int
) -> pa.Array:
    """Return the bytes covered by each run of windows."""
    content = data.tobytes()
    ends = starts + window_counts + width - 1
    return pa.array(
        [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def find_passages_in_runs(
    data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, width: int
) -> Passages:
    """Split each run of windows into passages using short anchors."""
    return find_passages(
        *flatten_bytes(extract_window_bytes(data, starts, window_counts, width)),
        width,
        get_short_anchor_size(width),
    )


def _concat_with_sentinels(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated contents and their offsets. Each ends with a unique sentinel that terminates matches."""
    digits = np.arange(len(contents))[:, None] >> 3 * np.arange(SENTINEL_BYTES) & 7
    sentinels = _to_binary_array((digits + _ZERO_DIGIT).astype(np.uint8))
    return flatten_bytes(
        pc.binary_join_element_wise(contents.cast(pa.binary()), sentinels, b"")
    )


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of True values."""
    starts, stops = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    return starts, stops - starts


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    count, width = matrix.shape
    return pa.Array.from_buffers(
        pa.binary(width), count, [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())
