"""Document fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash over a seven-byte window marks a chunk boundary wherever it falls below a
threshold, on average once per block size. Each chunk is hashed to one character. An edit therefore
changes only the characters of the affected chunks, and the edit distance between two signatures
estimates how much their texts differ.

The fingerprint format is ``BLOCK_SIZE:SIGNATURE:COARSE_SIGNATURE``. The second signature uses twice
the block size, so that texts of somewhat different lengths still have one block size in common.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    greatest,
    length,
    levenshtein,
    lit,
    shiftright,
    split,
    try_multiply,
    when,
)
from xxhash import xxh3_64_intdigest

from assayer.llm.frames import text_or_empty
from assayer.llm.tasks import make_arrow_udf, to_uint64_windows

# The Base64 alphabet.
_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_ROLLING_WINDOW_BYTES = 7
_CHUNK_BYTES = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FEWEST_CHUNKS = 32
_USUAL_CHUNKS = 64
_MOST_CHUNKS = 256
# The block size is 2**level.
_FINEST_LEVEL, _COARSEST_LEVEL = 1, 60


def with_fingerprint(
    docs: DataFrame, text_column: str = "text", output: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint column that depends only on the text. All rows are preserved, including duplicates.

    The chunks cover the whole text: longer texts get a larger block size rather than a truncated
    signature. An empty text has empty signatures.
    """
    fingerprint_udf = make_arrow_udf(docs.sparkSession, _compute_fingerprints, "string")
    return docs.withColumn(
        output, fingerprint_udf(text_or_empty(text_column).cast("binary"))
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the highest normalised Levenshtein similarity (0 to 1) across the fingerprints' common block sizes.

    The result is 1 for equal fingerprints, 0 if they share no block size, and null if either is null or malformed.
    """
    scores = [
        when(
            size == other_size, _levenshtein_similarity(signature, other_signature)
        ).when(size != other_size, 0.0)
        for size, signature in _parse_signatures(first)
        for other_size, other_signature in _parse_signatures(second)
    ]
    return greatest(*scores)


def fingerprint_bytes(text: bytes) -> str:
    """Fingerprint one text for comparison with stored fingerprints. Rolling hashes are computed 64 KiB at a time."""
    rolling_hashes = lru_cache(maxsize=1)(partial(_compute_rolling_hashes, text))

    def iter_chunk_ends(level: int) -> Iterator[np.ndarray]:
        for start in range(0, len(text), _CHUNK_BYTES):
            yield (rolling_hashes(start) < np.uint64(1 << 64 - level)).nonzero()[0] + (
                start + 1
            )

    def count_chunks(level: int) -> int:
        return sum(map(len, iter_chunk_ends(level)))

    # Estimate the block size from the length, then adjust: repetitive text may yield far more or fewer chunks.
    level = max(_FINEST_LEVEL, (len(text) // _USUAL_CHUNKS).bit_length())
    num_chunks = count_chunks(level)
    while num_chunks < _FEWEST_CHUNKS and level > _FINEST_LEVEL:
        num_chunks = count_chunks(level := level - 1)
    while num_chunks >= _MOST_CHUNKS and level < _COARSEST_LEVEL:
        num_chunks = count_chunks(level := level + 1)
    return f"{1 << level}:{_compute_signature(text, iter_chunk_ends(level))}:{_compute_signature(text, iter_chunk_ends(level + 1))}"


def _parse_signatures(fingerprint: Column | str) -> list[tuple[Column, Column]]:
    """Return both (block size, signature) pairs. The block sizes are null for a malformed fingerprint."""
    parts = split(fingerprint, ":")
    coarse_size = when(
        F.size(parts) == 3, try_multiply(parts[0].try_cast("bigint"), lit(2))
    )
    return [(shiftright(coarse_size, 1), get(parts, 1)), (coarse_size, get(parts, 2))]


def _levenshtein_similarity(first: Column, second: Column) -> Column:
    return 1 - levenshtein(first, second) / greatest(
        length(first), length(second), lit(1)
    )


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(
        [fingerprint_bytes(text) for text in texts.to_pylist()], pa.string()
    )


def _compute_rolling_hashes(text: bytes, start: int) -> np.ndarray:
    """Return the rolling hash at each byte of the segment beginning at ``start``. The text is left-padded with zeros."""
    prefix = text[max(start - _ROLLING_WINDOW_BYTES, 0) : start].rjust(
        _ROLLING_WINDOW_BYTES, b"\0"
    )
    segment = text[start : start + _CHUNK_BYTES]
    windows = to_uint64_windows(prefix + segment)[: len(segment)] >> np.uint64(8)
    return (windows + np.uint64(1)) * _HASH_MULTIPLIER


def _compute_signature(text: bytes, chunk_ends: Iterable[np.ndarray]) -> str:
    boundaries = [
        0,
        *(end for batch in chunk_ends for end in batch.tolist()),
        len(text),
    ]
    content = memoryview(text)
    hashes = [
        xxh3_64_intdigest(content[start:end])
        for start, end in pairwise(boundaries)
        if start < end
    ]
    return "".join([_ALPHABET[value % len(_ALPHABET)] for value in hashes])
