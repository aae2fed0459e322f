"""Tests for suffix arrays and substring deduplication, using a brute-force sliding window as the reference."""

from __future__ import annotations

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from assayer.llm import shared_passages
from assayer.llm.anchors import find_passages, get_long_anchor_size
from assayer.llm.jobs import repeated_substrings
from assayer.llm.substring_dedup import remove_repeated_substrings
from assayer.llm.suffix_arrays import (
    build_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from assayer.llm.tasks import lengths_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    nulls_first,
    prose,
    encode_utf8,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, plan_of, settings

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"a" * 40, b"\xff"]) | st.binary(max_size=2)
).map(b"".join)


def reference_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Remove repeated windows by brute force and return each row's ID, size, removed spans and retained bytes."""
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=nulls_first):
        data = encode_utf8(text)
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = b"\1" * width
            seen.add(data[start : start + width])
        retained = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", removed_mask)],
                retained,
            )
        )
    return results


def assert_dedup_matches_reference(
    spark, rows: list[tuple], width: int, **options: int
) -> None:
    actual = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows)), width, **options
    ).collect()
    assert_same_rows(
        [
            (n, size, list(map(tuple, spans)), retained)
            for n, size, spans, retained in actual
        ],
        reference_substring_dedup(rows, width),
    )


@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(data=REPETITIVE_BYTES)
def test_suffix_and_lcp_arrays_match_brute_force(data):
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert build_suffix_array(text).tolist() == expected
    expected_lcp = [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *expected], expected)
    ]
    assert build_lcp_array(text, build_suffix_array(text)).tolist() == expected_lcp


@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(REPETITIVE_BYTES, min_size=1, max_size=4), width=st.integers(1, 70)
)
def test_passages_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, width
):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets(list(map(len, texts)))
    passages = find_passages(data, offsets, width, get_long_anchor_size(width))
    covered, anchor_by_window = [], {}
    for row, start, num_windows, anchor, _ in zip(*passages):
        assert num_windows <= width - get_long_anchor_size(width) + 1
        for pos in range(start, start + num_windows):
            covered.append((row, pos))
            if (window := texts[row][pos : pos + width]) in anchor_by_window:
                assert (
                    anchor_by_window[window] == anchor
                    and np.count_nonzero(passages.anchor == anchor) > 1
                )
            anchor_by_window[window] = anchor
    assert covered == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - width + 1)
    ]


def test_merge_sorted_runs_keeps_min_value_per_key():
    runs = [{b"a": 5, b"c": 1}, {b"b": 2, b"c": 3, b"d": 4}, {b"a": 0}]
    keys, values = merge_sorted_runs(
        [(np.array(list(run)), np.array(list(run.values()))) for run in runs]
    )
    assert list(zip(keys, values)) == [(b"a", 0), (b"b", 2), (b"c", 1), (b"d", 4)]


def test_job_matches_reference_and_plan_has_single_file_scan(
    spark, corpus_dir, corpus_rows
):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_substring_dedup(corpus_rows, 100)
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = repeated_substrings(spark, corpus_dir)
        assert_same_rows(result_df.collect(), expected)
    assert plan_of(result_df).count("FileScan") == 1


def test_handles_edge_cases_and_substrings_at_length_threshold(spark):
    passage = prose(40, seed=7)[:100]
    rows = [
        (200, f"1{passage}2"),
        (201, f"3{passage[:99]}4"),
        (202, passage[:50]),
        (203, passage[50:]),
        (204, passage),
    ]
    assert_dedup_matches_reference(
        spark, [*EDGE_CASE_ROWS, *rows, (205, "é" * 80), (206, "\0" * 150)], 100
    )


@pytest.mark.parametrize("passages_per_salt", [10**6, 20])
def test_handles_boilerplate_line_across_many_shards(
    spark, monkeypatch, passages_per_salt
):
    monkeypatch.setattr(shared_passages, "_SAMPLED_SHARE", 0.5)
    monkeypatch.setattr(shared_passages, "_PASSAGES_PER_SALT", passages_per_salt)
    boilerplate = prose(20, seed=8)[:90]
    rows = [
        (n * 7919 % 401, prose(6, seed=n % 37) + boilerplate + prose(6, seed=n % 101))
        for n in range(400)
    ]
    assert_dedup_matches_reference(spark, rows, 100, shard_bytes=2000)


@pytest.mark.parametrize("width", [1, 12])
def test_handles_short_strings_over_binary_alphabet(spark, width):
    rng = random.Random(width)
    assert_dedup_matches_reference(
        spark,
        [(n, "".join(rng.choices("ab", k=n))) for n in range(60)],
        width,
        shard_bytes=500,
    )


@pytest.mark.parametrize("rows", [[], [(1, "short")]], ids=["empty", "no windows"])
def test_handles_empty_input_and_text_shorter_than_window(spark, rows):
    assert_dedup_matches_reference(spark, rows, 100)
