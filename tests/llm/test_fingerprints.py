"""Tests for piecewise fingerprints: parity with a byte-by-byte reference, and similarity after known edits."""

from __future__ import annotations

import string
from statistics import mean

import pytest
from xxhash import xxh3_64_intdigest

from assayer.llm.fingerprints import (
    fingerprint_bytes,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    measure_peak_memory,
    prose,
    encode_utf8,
    with_conflicting_columns,
)
from tests.support import frame

BASE64_ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def reference_signature(data: bytes, block_size: int) -> str:
    window, start, characters = 0, 0, []
    for end, byte in enumerate(data, start=1):
        window = window >> 8 | byte << 48
        if (
            window + 1
        ) * 0x9E3779B97F4A7C15 % 2**64 < 2**64 // block_size or end == len(data):
            characters.append(BASE64_ALPHABET[xxh3_64_intdigest(data[start:end]) % 64])
            start = end
    return "".join(characters)


def compute_similarities(spark, pairs: list[tuple[str, str]]) -> list[float]:
    pairs_df = frame(spark, "first string, second string", pairs).coalesce(1)
    fingerprints_df = with_fingerprint(
        with_fingerprint(pairs_df, "first", "first"), "second", "second"
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity("first", "second")
        ).collect()
    ]


def test_edge_case_signatures_match_reference_and_have_bounded_length(spark):
    rows = with_fingerprint(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        block_size, fine, coarse = row.fingerprint.split(":")
        assert [fine, coarse] == [
            reference_signature(encode_utf8(row.text), int(block_size) * factor)
            for factor in (1, 2)
        ]
        assert len(fine) <= 256
    assert with_fingerprint(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "unit", [prose(20_000, seed=7), "ab "], ids=["prose", "periodic"]
)
def test_long_text_has_low_memory_overhead(unit):
    text = encode_utf8(unit) * (8_000_000 // len(unit))
    assert measure_peak_memory(lambda: fingerprint_bytes(text)) < len(text) / 2


def test_similarity_uses_normalized_edit_distance_at_common_block_size(spark):
    expected = {
        ("4:ABCD:XY", "4:ABXD:ZZ"): 0.75,
        ("4:ABCD:XY", "8:XZ:Q"): 0.5,
        ("8:XZ:Q", "4:ABCD:XY"): 0.5,
        ("4:AB:AB", "16:AB:AB"): 0.0,
        ("2::", "2::"): 1.0,
        ("2::", "2:A:A"): 0.0,
        ("2::", None): None,
        ("2::", ""): None,
        ("4:AB:A", "4:AB"): None,
        ("4:AB:A", f"{2**63 - 1}:AB:A"): None,
    }
    scored_df = frame(spark, "first string, second string", expected).select(
        "*", fingerprint_similarity("first", "second")
    )
    assert {
        (first, second): score for first, second, score in scored_df.collect()
    } == expected


@pytest.mark.parametrize(
    ("edit", "lowest", "highest"),
    [
        (lambda text, other: "A new opening. " + text, 0.9, 1),
        (
            lambda text, other: text[: len(text) * 2 // 3] + other[: len(text) // 3],
            0.55,
            0.75,
        ),
        (lambda text, other: text + other, 0.4, 0.6),
        (lambda text, other: other, 0, 0.1),
    ],
    ids=["shifted", "a third replaced", "doubled", "unrelated"],
)
def test_similarity_decreases_with_edit_size(spark, edit, lowest, highest):
    texts = [
        (prose(num_words, seed=num_words), prose(num_words, seed=num_words + 1))
        for num_words in range(50, 3000, 100)
    ]
    assert (
        lowest
        <= mean(
            compute_similarities(
                spark, [(text, edit(text, other)) for text, other in texts]
            )
        )
        <= highest
    )
