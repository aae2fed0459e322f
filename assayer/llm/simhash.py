"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints within a small Hamming distance are even closer in at least one of their segments. Each
segment is therefore indexed, each fingerprint probes the small Hamming ball around its own segment,
and candidates are verified on all 64 bits. Only distinct fingerprints are compared, so exact duplicates add no work.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)
from xxhash import xxh64_intdigest

from assayer.llm.components import connected_components
from assayer.llm.frames import (
    document_key,
    join_salted,
    filter_documents,
    stored,
    text_or_empty,
)
from assayer.llm.tasks import make_arrow_udf
from assayer.runtime import spread

_BITS = 64
_SEGMENTS = 2
_SEGMENT_BITS = _BITS // _SEGMENTS
# Text is read in chunks that end on a word boundary and have too few words to overflow a 16-bit counter.
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


@dataclass(frozen=True)
class SimHash:
    """Settings for computing and matching SimHash fingerprints.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each sequence of
    ``shingle_words`` words, duplicates included, is joined with spaces and hashed with XXH64; a shorter
    text is a single shingle. A fingerprint has the bits that are set in over half of the hashes, and is
    zero for a text without words. Two fingerprints match if at most ``max_distance`` bits differ.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 8:
            raise ValueError(
                "shingle_words must be positive, and max_distance from 0 to 7"
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the text's fingerprint as a signed integer, tokenizing about 64 KiB at a time to bound memory."""
        bit_counts = np.zeros(_BITS, np.int64)
        num_hashes = 0
        for shingles in _iter_shingles(text, self.shingle_words):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(self.seed)), "<u8"
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, _BITS)
                .sum(axis=0, dtype=np.uint16)
            )
            num_hashes += len(hashes)
        return int.from_bytes(
            np.packbits(2 * bit_counts > num_hashes), "little", signed=True
        )


def find_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, signed ``fingerprint``, ``component_id`` and ``kept`` flag for each input row.

    Matching rows are grouped into connected components, each labeled with its smallest id. Exactly one
    row with that id is kept, even if rows are duplicated. A null id labels a component only if all of
    its ids are null. Texts without words are matched like any others.
    """
    return _flag_near_duplicates(docs, settings, id_column, text_column).select(
        col("document.id").alias(id_column),
        "fingerprint",
        col("keeper.id").alias("component_id"),
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHash = SimHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, unchanged: one per component."""
    flagged = _flag_near_duplicates(docs, settings, id_column, text_column)
    return filter_documents(docs, document_key(id_column, text_column), flagged)


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int | None = None
) -> DataFrame:
    """Return each pair ``left`` < ``right`` of ``fingerprint`` values within ``max_distance`` bits, at least once.

    A hot bucket, with more than ``max_bucket_size`` fingerprints, is excluded from the index. Its members
    probe their full 64-bit Hamming ball instead, which finds the same pairs at a fixed cost each. The
    default threshold is the point where that becomes cheaper than pairwise comparison.
    """
    fingerprints = fingerprints.select("fingerprint")
    if max_bucket_size is None:
        max_bucket_size = sum(comb(_BITS, bits) for bits in range(max_distance + 1))
    segment_index = _build_segment_index(fingerprints)
    hot_buckets = stored(
        segment_index.groupBy("bucket").count().filter(col("count") > max_bucket_size)
    )
    if hot_buckets.isEmpty():
        return _find_pairs_by_segment(fingerprints, max_distance)

    hot_fingerprints = stored(
        join_salted(segment_index, hot_buckets, ["bucket"], "inner")
        .select("fingerprint")
        .distinct()
    )
    flip_mask = explode(
        _to_array_literal(_hamming_ball_masks(_BITS, max_distance)[1:])
    ).alias("flips")
    probes = hot_fingerprints.select("*", flip_mask).withColumn(
        "other", col("fingerprint").bitwiseXOR(col("flips"))
    )
    matches = probes.join(fingerprints.toDF("other"), "other", "left_semi")
    return _normalize_pairs(matches).union(
        _find_pairs_by_segment(
            fingerprints.join(hot_fingerprints, "fingerprint", "left_anti"),
            max_distance,
        )
    )


def _flag_near_duplicates(
    docs: DataFrame, settings: SimHash, id_column: str, text_column: str
) -> DataFrame:
    fingerprint_udf = make_arrow_udf(
        docs.sparkSession, partial(_compute_fingerprints, settings), "bigint"
    )
    doc_id = col("document.id")
    row_key = struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("id"),
        monotonically_increasing_id().alias("row"),
    )
    text = text_or_empty(text_column).cast("binary")
    texts = spread(
        docs.select(
            document_key(id_column, text_column).alias("document"), text.alias("text")
        )
    )
    fingerprinted = stored(
        texts.select(
            "document", fingerprint_udf("text").alias("fingerprint")
        ).withColumn("own", row_key)
    )
    distinct_fingerprints = stored(
        fingerprinted.groupBy("fingerprint").agg(F.min("own").alias("first"))
    )

    labels = connected_components(
        find_hamming_pairs(distinct_fingerprints, settings.max_distance)
    ).toDF("fingerprint", "label")
    labeled = stored(distinct_fingerprints.join(labels, "fingerprint"))
    representatives = join_salted(
        labeled, labeled.groupBy("label").agg(F.min("first").alias("keeper")), ["label"]
    )
    resolved = distinct_fingerprints.join(
        representatives.select("fingerprint", "keeper"), "fingerprint", "left"
    )
    lookup = resolved.select("fingerprint", coalesce("keeper", "first").alias("keeper"))
    return join_salted(fingerprinted, stored(lookup), ["fingerprint"]).withColumn(
        "kept", col("keeper") == col("own")
    )


def _find_pairs_by_segment(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Probe the segment index and verify the candidate pairs.

    The radii, each plus one, sum to more than ``max_distance``, so every match is within at least one radius.
    For each pair of buckets, only the higher one probes the lower.
    """
    fingerprint = col("fingerprint")
    other = col("other")
    radii = [(max_distance - segment) // _SEGMENTS for segment in range(_SEGMENTS)]
    segment_masks = array(
        *(
            _to_array_literal(_hamming_ball_masks(_SEGMENT_BITS, radius))
            for radius in radii
        )
    )
    segment_index = _build_segment_index(fingerprints)
    probes = (
        segment_index.select(
            "*",
            explode(
                segment_masks[shiftright("bucket", _SEGMENT_BITS).cast("int")]
            ).alias("flips"),
        )
        .withColumn("probe", col("bucket").bitwiseXOR(col("flips")))
        .filter(col("probe") <= col("bucket"))
    )
    is_canonical_pair = (col("flips") != 0) | (fingerprint < other)
    is_within_distance = bit_count(fingerprint.bitwiseXOR(other)) <= max_distance
    return _normalize_pairs(
        probes.join(segment_index.toDF("other", "probe"), "probe").filter(
            is_canonical_pair & is_within_distance
        )
    )


def _build_segment_index(fingerprints: DataFrame) -> DataFrame:
    """Return one row per fingerprint and segment. ``bucket`` packs the segment number above the segment's bits."""
    buckets = [
        shiftright("fingerprint", segment * _SEGMENT_BITS).bitwiseAND(
            2**_SEGMENT_BITS - 1
        )
        + (segment << _SEGMENT_BITS)
        for segment in range(_SEGMENTS)
    ]
    return fingerprints.select("fingerprint", explode(array(*buckets)).alias("bucket"))


def _normalize_pairs(pairs: DataFrame) -> DataFrame:
    pair_columns = "fingerprint", "other"
    return pairs.select(
        least(*pair_columns).alias("left"), greatest(*pair_columns).alias("right")
    )


def _hamming_ball_masks(width: int, radius: int) -> list[int]:
    """Return all ``width``-bit masks with at most ``radius`` bits set, starting with zero."""
    return [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    ]


def _to_array_literal(masks: list[int]) -> Column:
    """Convert the masks to a single array literal of signed integers."""
    return from_json(
        lit(str(np.array(masks, np.uint64).view(np.int64).tolist())), "array<bigint>"
    )


def _compute_fingerprints(settings: SimHash, texts: pa.Array) -> pa.Array:
    return pa.array(
        [settings.fingerprint(text) for text in texts.to_pylist()], pa.int64()
    )


def _iter_shingles(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """For each chunk of the text, yield the shingles that end in it."""
    words, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = words[max(len(words) - width + 1, 0) :] + chunk[0].lower().split()
        if len(words) >= width:
            is_short = False
            yield map(
                b" ".join,
                zip(*(islice(words, offset, None) for offset in range(width))),
            )
    if is_short and words:
        yield [b" ".join(words)]
