"""Tests for SimHash near-duplicate detection, using a brute-force pairwise comparison as the reference."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from assayer.llm.jobs import near_duplicates
from assayer.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    find_near_duplicates,
    find_hamming_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    measure_peak_memory,
    prose,
    encode_utf8,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame


def reference_simhash(text: str | None, width: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: list[int], max_distance: int
) -> list[set[int]]:
    """Return each fingerprint's connected component as a set of list indices."""
    components = [{index} for index in range(len(fingerprints))]
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= max_distance:
            for index in (merged := components[i] | components[j]):
                components[index] = merged
    return components


def test_job_matches_brute_force(spark, corpus_dir, corpus_rows):
    fingerprints = [reference_simhash(text) for _, text in corpus_rows]
    expected = [
        (doc_id, f"{fingerprint:016x}", corpus_rows[min(component)][0])
        for (doc_id, _), fingerprint, component in zip(
            corpus_rows, fingerprints, reference_connected_components(fingerprints, 2)
        )
    ]
    assert_same_rows(
        near_duplicates(spark, corpus_dir).drop("kept").collect(), expected
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingles_span_long_words_and_whitespace_runs(width):
    spaces, word = " " * 140_000, "W" * 140_000
    for text in (
        spaces,
        f"a{spaces}b",
        f"a b{spaces}c{spaces}",
        f"{word} a {word} b c d {word}",
        "a b c d e f g " * 12_000,
    ):
        assert SimHash(width).fingerprint(
            encode_utf8(text)
        ) % 2**64 == reference_simhash(text, width)


def test_long_text_has_low_memory_overhead():
    text = encode_utf8(prose(20_000, seed=7)) * 40
    assert measure_peak_memory(lambda: SimHash().fingerprint(text)) < len(text) / 2


@pytest.mark.parametrize(
    ("max_distance", "crowded_above"),
    [(0, None), (1, None), (2, None), (2, 8), (5, None)],
)
def test_hamming_pairs_match_brute_force_with_skewed_buckets(
    spark, max_distance, crowded_above
):
    rng, values = random.Random(max_distance), set()
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))):
        for _ in range(rng.choice([5, 120])):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 3))
            )
            values.add(int.from_bytes((centre ^ flip_mask).to_bytes(8), signed=True))
    expected = {
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }

    pairs_df = find_hamming_pairs(
        frame(spark, "fingerprint bigint", zip(values)), max_distance, crowded_above
    )
    assert set(map(tuple, pairs_df.collect())) == expected


def test_keeps_one_row_per_component_with_edge_cases_and_transitive_matches(spark):
    words = prose(1500, seed=9).split()
    rows = [
        *EDGE_CASE_ROWS,
        *((300 - step, " ".join(words[5 * step :])) for step in range(25)),
    ]
    fingerprints = [reference_simhash(text, width=2) for _, text in rows]
    components = {
        frozenset(component)
        for component in reference_connected_components(fingerprints, 3)
    }
    assert any(
        (fingerprints[min(component)] ^ fingerprints[max(component)]).bit_count() > 3
        for component in components
    )
    expected = [
        min((rows[i] for i in component), key=lambda row: (row[0] is None, row[0]))
        for component in components
    ]

    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs, SimHash(shingle_words=2, max_distance=3))
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(deduped_df.select("doc_id", "text").collect(), expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
