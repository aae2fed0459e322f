"""Vectorized NumPy routines for suffix arrays, LCP arrays and sorted-run merges on a single text shard."""

from __future__ import annotations

import numpy as np

from assayer.llm.tasks import to_uint64_windows

# A sort key packs two ranks and a position into 63 bits.
MAX_TEXT_BYTES = 2**21 - 1

Run = tuple[np.ndarray, np.ndarray]


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of the suffixes in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are first grouped by as many leading symbols as fit in a key. Each pass then sorts the groups
    that are still tied by the rank of the suffix ``depth`` bytes ahead, which doubles the depth.
    A suffix in a singleton group has its final rank, so later passes skip it.
    """
    size = len(text)
    if size > MAX_TEXT_BYTES:
        raise ValueError(f"a shard holds at most {MAX_TEXT_BYTES} bytes")
    bits = size.bit_length()
    keys, depth = _pack_prefix_keys(text, 63 - bits)
    ranks = np.zeros(size + 1, np.int32)
    positions = np.arange(1, size + 1, dtype=np.int32)
    suffixes = np.arange(size)
    while len(suffixes):
        keys <<= bits
        keys |= suffixes
        keys.sort()
        suffixes = keys & (1 << bits) - 1
        keys >>= bits
        is_group_start = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        groups = np.maximum.accumulate(positions * is_group_start[:-1])
        ranks[suffixes] = groups

        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = groups[tied].astype(np.int64)
        keys <<= bits
        keys |= ranks[min(depth, size) :].take(suffixes, mode="clip")
        depth *= 2
    suffix_array = np.empty(size + 1, np.int64)
    suffix_array[ranks] = np.arange(size + 1)
    return suffix_array[1:]


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor (Kasai et al., 2001).

    In text order, a suffix's match ends no earlier than the previous suffix's. If both sides of a match
    simply advance by one byte, it ends at the same position, so only the irreducible values are computed.
    """
    size = len(text)
    previous = np.full(size, size)
    previous[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (np.diff(previous) == 1) & (
        text[:-1] == text.take(previous[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _compute_match_lengths(
        text, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def merge_sorted_runs(runs: list[Run]) -> Run:
    """Merge (keys, values) runs with distinct ascending keys, keeping the smallest value for each key.

    Runs are merged pairwise, using binary search to find each key's insertion point.
    """
    while len(runs) > 1:
        runs = [*map(_merge_pair, runs[::2], runs[1::2]), *runs[len(runs) // 2 * 2 :]]
    return runs[0]


def _merge_pair(first: Run, second: Run) -> Run:
    (keys, values), (other_keys, other_values) = first, second
    positions = np.searchsorted(keys, other_keys)
    is_match = keys.take(positions, mode="clip") == other_keys
    values = values.copy()
    values[positions[is_match]] = np.minimum(
        values[positions[is_match]], other_values[is_match]
    )
    is_new = ~is_match
    return np.insert(keys, positions[is_new], other_keys[is_new]), np.insert(
        values, positions[is_new], other_values[is_new]
    )


def _pack_prefix_keys(text: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Return each suffix's prefix packed into an integer, and the prefix length. Zero encodes the end of the text."""
    codes = np.cumsum(np.bincount(text, minlength=256) > 0)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    symbols = codes[text]
    keys = np.zeros(len(text), np.int64)
    depth = key_bits // symbol_bits
    for offset in range(depth):
        keys <<= symbol_bits
        keys[: len(symbols[offset:])] |= symbols[offset:]
    return keys, depth


def _compute_match_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each pair of suffixes, comparing eight bytes at a time."""
    words = to_uint64_windows(text)
    max_lengths = len(text) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    offset = 0
    while len(active_pairs):
        difference = (
            words[offset:][left[active_pairs]] ^ words[offset:][right[active_pairs]]
        )
        equal_bits = np.bitwise_count(~difference & (difference - np.uint64(1)))
        lengths[active_pairs] += equal_bits >> 3
        offset += 8
        active_pairs = active_pairs[
            (difference == 0) & (max_lengths[active_pairs] > offset)
        ]
    return np.minimum(lengths, max_lengths)
