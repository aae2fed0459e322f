"""Split texts into passages at content-defined anchors, so that identical byte windows can be grouped together.

A window's anchor is the minimum hash of its fixed-length substrings (winnowing: Schleimer,
Wilkerson and Aiken, 2003). Identical windows have the same anchor regardless of position, and adjacent
windows usually share an anchor. A passage is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from assayer.llm.tasks import to_uint64_windows

_WINDOWS_PER_BATCH = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Passages(NamedTuple):
    """Parallel arrays with one entry per passage. Every window of every text belongs to exactly one passage."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    is_surplus: np.ndarray


def get_long_anchor_size(width: int) -> int:
    """Return an anchor size in bytes that covers much of a window, so anchors rarely repeat unless windows do."""
    return 1 << max(2 * width // 3, 1).bit_length() - 1


def get_short_anchor_size(width: int) -> int:
    """Return an anchor size in bytes that yields fewer passages, so less overlapping text is copied."""
    return max(get_long_anchor_size(width) // 2, 1)


def find_passages(
    data: np.ndarray, offsets: np.ndarray, width: int, anchor_bytes: int
) -> Passages:
    """Split the texts in ``data``, delimited by ``offsets``, into passages.

    A passage contains at most ``width - anchor_bytes + 1`` windows, the number of anchor candidates per window.
    ``is_surplus`` is set if two earlier passages in this call have the same anchor, making it a known duplicate.
    """
    text_starts = offsets[:-1]
    window_stops = np.maximum(offsets[1:] - width + 1, text_starts)
    change_offsets, anchors = _find_anchor_changes(data, width, anchor_bytes)
    split_points = np.sort(np.concatenate([change_offsets, text_starts, window_stops]))
    starts = split_points[:-1]
    window_counts = np.diff(split_points)
    rows = np.searchsorted(text_starts, starts, side="right") - 1
    is_valid = (window_counts > 0) & (starts < window_stops[rows])
    rows = rows[is_valid]
    starts = starts[is_valid]
    window_counts = window_counts[is_valid]
    anchors = anchors[np.searchsorted(change_offsets, starts, side="right") - 1]

    # Packing indices into the low bits is much faster than argsort. High-bit collisions only leave passages unmarked.
    index_mask = (1 << len(anchors).bit_length()) - 1
    anchor_order = (
        np.sort(anchors.view(np.int64) & ~index_mask | np.arange(len(anchors)))
        & index_mask
    )
    is_duplicate = np.diff(anchors[anchor_order]) == 0
    is_surplus = np.zeros(len(anchors), bool)
    is_surplus[anchor_order[2:]] = is_duplicate[1:] & is_duplicate[:-1]

    # Periodic text repeats the same anchor every few bytes. Merge those passages to limit the passage count.
    merge_with_prev = np.zeros(len(anchors), bool)
    max_windows = width - anchor_bytes + 1
    in_same_block = (
        starts[:-1] // max_windows == (starts + window_counts - 1)[1:] // max_windows
    )
    merge_with_prev[1:] = (
        is_surplus[:-1] & (np.diff(anchors) == 0) & (np.diff(rows) == 0) & in_same_block
    )
    group_starts = np.flatnonzero(~merge_with_prev)
    rows = rows[group_starts]
    window_counts = np.add.reduceat(window_counts, group_starts)
    return Passages(
        rows,
        starts[group_starts] - text_starts[rows],
        window_counts,
        anchors[group_starts].view(np.int64),
        is_surplus[group_starts],
    )


def _find_anchor_changes(
    data: np.ndarray, width: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor position changes, and the corresponding anchor hashes."""
    change_offsets = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, len(data) - width + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_substrings(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + width - 1],
            anchor_bytes,
        )
        anchor_positions = _sliding_argmin(hashes, width - anchor_bytes + 1)
        change_indices = np.concatenate(
            [[0], np.flatnonzero(anchor_positions[1:] != anchor_positions[:-1]) + 1]
        )
        change_offsets.append(batch_start + change_indices)
        anchors.append(hashes[anchor_positions[change_indices]])
    return np.concatenate(change_offsets), np.concatenate(anchors)


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes. ``length`` must be a power of two."""
    hashed_bytes = min(length, 8)
    hashes = _mix_bits(
        to_uint64_windows(data)[: len(data) - hashed_bytes + 1]
        << np.uint64(64 - 8 * hashed_bytes)
    )
    while hashed_bytes < length:
        hashes = _mix_bits(
            hashes[:-hashed_bytes] * _HASH_MULTIPLIER + hashes[hashed_bytes:]
        )
        hashed_bytes *= 2
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(29)
    values *= _HASH_MULTIPLIER
    return values


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash per sliding window, comparing high bits only. Ties use the lowest index."""
    index_mask = np.uint64((1 << (_WINDOWS_PER_BATCH + window_size).bit_length()) - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size = current_size + step
    return (minima & index_mask).view(np.int64)
