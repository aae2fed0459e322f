"""Tests for token files: parity with the tokenizers library, lossless round trips, and selective frame reads."""

from __future__ import annotations

import zlib
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from assayer.llm import tokenizing
from assayer.llm.jobs import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    stored_tokens,
    tokenizer_file,
)
from assayer.llm.token_files import read_token_files, write_token_files
from assayer.llm.tokenizing import BatchTokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    NO_COALESCE_CONF,
    documents,
    nulls_first,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, settings

FRAGMENTS = [*"'stAΣİ \n\t\x1c1.,!? ̸́<", "<|endoftext|>", "<|ENDOFTEXT|>", "'ll"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=20).map(
    "".join
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def by_word():
    return BatchTokenizer(tokenizer_file(WORD_TOKENIZER))


def reference_token_layout(
    rows: list[tuple], tokenizer: Tokenizer, end_ids: list[int]
) -> list[tuple]:
    """Return the expected document ID, start offset, token count and token IDs for each row."""
    offset, results = 0, []
    for doc_id, text in sorted(rows, key=nulls_first):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + end_ids
        results.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    return results


@hypothesis_settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(library, by_word, texts):
    encoded = by_word.encode(pa.array([text.encode() for text in texts], pa.binary()))
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_full_word_cache_does_not_change_token_ids(library, by_word, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMORY_BYTES", 30_000)
    for text in (prose(300, seed) for seed in range(20)):
        assert (
            by_word.encode(pa.array([text.encode()]))[0].as_py()
            == library.encode(text).ids
        )


def test_job_matches_reference_tokenizer_across_multiple_files(
    spark, corpus_dir, corpus_rows, library, workspace
):
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4")))
        for *metadata, ids in reference_token_layout(corpus_rows, library, [1])
    ]
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            stored_tokens(spark, corpus_dir, workspace).collect(), expected
        )
    assert len(list(Path(workspace.path("tokens")).glob("*.zst"))) == 8


@pytest.mark.parametrize(
    ("name", "ending"), [(WORD_TOKENIZER, []), (BYTE_TOKENIZER, [70_000])]
)
def test_edge_case_rows_round_trip_and_files_are_standard_zstd(
    spark, workspace, name, ending
):
    token_dir = workspace.path("tokens")
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    write_token_files(
        docs_df, token_dir, tokenizer_file(name), end_id=next(iter(ending), None)
    )
    expected = reference_token_layout(
        EDGE_CASE_ROWS, Tokenizer.from_file(tokenizer_file(name)), ending
    )
    assert_same_rows(read_token_files(spark, token_dir).collect(), expected)

    compressed = b"".join(
        file.read_bytes() for file in sorted(Path(token_dir).glob("*.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .decompressobj(read_across_frames=True)
        .decompress(compressed)
    )
    assert np.frombuffer(decompressed, "<u4" if ending else "<u2").tolist() == [
        token for *_, ids in expected for token in ids
    ]


def test_decompresses_only_requested_frames_and_detects_corruption(
    spark, workspace, library
):
    token_dir = workspace.path("tokens")
    rows = [(n, prose(200, seed=n)) for n in range(5)]
    write_token_files(documents(spark, rows), token_dir, tokenizer_file(WORD_TOKENIZER))
    (file,) = Path(token_dir).glob("*.zst")
    content = bytearray(file.read_bytes())
    content[100] ^= 1  # Flip a bit to simulate corruption in the first document's frame
    file.write_bytes(content)

    lookup_df = frame(spark, "id int", [(3,), (3,), (None,), (99,)])
    assert_same_rows(
        read_token_files(spark, token_dir, lookup_df).collect(),
        reference_token_layout(rows, library, [])[3:4],
    )
    with pytest.raises(PythonException, match="document 0 .* is damaged"):
        read_token_files(spark, token_dir).collect()
    file.write_bytes(content[:-1])
    with pytest.raises(PythonException, match="seek table"):
        read_token_files(spark, token_dir, lookup_df).collect()


def test_partition_is_split_into_files_at_token_threshold(spark, workspace, library):
    token_dir = workspace.path("tokens")
    tokenizer_path = tokenizer_file(WORD_TOKENIZER)
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        manifest = sorted(
            write_token_files(
                documents(spark, EDGE_CASE_ROWS),
                token_dir,
                tokenizer_path,
                file_tokens=200,
            ).collect()
        )
    expected = reference_token_layout(EDGE_CASE_ROWS, library, [])
    assert_same_rows(read_token_files(spark, token_dir).collect(), expected)

    lengths = (length for _, _, length, _ in expected)
    for entry in manifest[:-1]:
        *preceding_lengths, last_length = islice(lengths, entry.documents)
        assert (
            sum(preceding_lengths)
            < 200
            <= sum(preceding_lengths) + last_length
            == entry.tokens
        )
    assert len(manifest) > 4


def test_null_id_rows_are_distributed_across_tasks_in_order(spark, workspace, library):
    token_dir = workspace.path("tokens")
    rows = [(None if n % 2 else n, prose(30, seed=n)) for n in range(400)]
    with settings(spark, NO_COALESCE_CONF):
        manifest_df = write_token_files(
            documents(spark, rows), token_dir, tokenizer_file(WORD_TOKENIZER)
        )
    assert max(entry.documents for entry in manifest_df.collect()) < len(rows) / 4
    assert_same_rows(
        read_token_files(spark, token_dir).collect(),
        reference_token_layout(rows, library, []),
    )


def test_lookup_finds_documents_across_files(spark, workspace, library, every_scale):
    token_dir = workspace.path("tokens")
    lookup_ids = [-3, 101, 2**62]
    write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        token_dir,
        tokenizer_file(WORD_TOKENIZER),
        file_tokens=400,
    )
    result_df = read_token_files(
        spark, token_dir, frame(spark, "id bigint", list(zip([*lookup_ids, None, 50])))
    )
    assert_same_rows(
        result_df.collect(),
        [
            row
            for row in reference_token_layout(EDGE_CASE_ROWS, library, [])
            if row[0] in lookup_ids
        ],
    )
    assert read_token_files(spark, token_dir, spark.range(0)).collect() == []


def test_lookup_prunes_files_by_id_range(spark, workspace, library):
    token_dir = workspace.path("tokens")
    rows = [(n, prose(20, seed=n)) for n in range(6)]
    manifest_df = write_token_files(
        documents(spark, rows), token_dir, tokenizer_file(WORD_TOKENIZER), file_tokens=1
    )
    for entry in manifest_df.filter("first_id != 3").collect():
        Path(token_dir, entry.file).write_bytes(b"made-up damage")
    assert_same_rows(
        read_token_files(spark, token_dir, spark.range(3, 4)).collect(),
        reference_token_layout(rows, library, [])[3:4],
    )


def test_empty_table_round_trips(spark, workspace):
    assert write_token_files(
        documents(spark, []), workspace.path("tokens"), tokenizer_file(WORD_TOKENIZER)
    ).isEmpty()
    assert read_token_files(spark, workspace.path("tokens")).collect() == []
