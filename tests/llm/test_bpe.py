"""Tests for streaming BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import hashlib
import json
import random
from itertools import islice, repeat
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assayer.llm import bpe
from assayer.llm.jobs import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    bpe_round_trip,
    tokenizer_file,
)
from assayer.llm.transducer import BytePairModel, compute_required_lookahead
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_same_rows, frame

FRAGMENTS = [
    *"'lrevs \n\t1!a é",
    "<|endoftext|>",
    "<|endof",
    "text|>",
    "  ",
    "\U0001f600",
    "࢏",
]


@pytest.fixture(scope="module")
def definition():
    return json.loads(Path(tokenizer_file(BYTE_TOKENIZER)).read_bytes())


@pytest.fixture(scope="module")
def model(definition):
    return BytePairModel(definition)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))


def encode_in_chunks(model: BytePairModel, text: str, chunk_size: int) -> list[int]:
    chunks = (
        text[start : start + chunk_size] for start in range(0, len(text), chunk_size)
    )
    return np.frombuffer(b"".join(model.encode(chunks)), np.int32).tolist()


def test_job_matches_reference_tokenizer(spark, corpus_dir, corpus_rows, library):
    expected = []
    for doc_id, text in corpus_rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_same_rows(bpe_round_trip(spark, corpus_dir).collect(), expected)


@settings(max_examples=500, deadline=None, database=None)
@given(
    parts=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30),
    chunk=st.integers(1, 20),
)
def test_chunked_encoding_matches_reference(model, library, parts, chunk):
    assert (
        encode_in_chunks(model, "".join(parts), chunk)
        == library.encode("".join(parts)).ids
    )


@pytest.mark.parametrize(
    "alphabet",
    ["a", "etaoinshr", "-=", "'!", " ", " \n", "0123456789", "ÃÂ", "日本語é"],
)
def test_long_word_encoding_matches_reference(model, library, alphabet):
    text = "so " + "".join(random.Random(1).choices(alphabet, k=3000)) + "s'll end"
    for chunk_size in (1, 61, 10_000):
        assert encode_in_chunks(model, text, chunk_size) == library.encode(text).ids


def test_emits_tokens_incrementally_for_unbounded_word(model, library):
    ids = np.frombuffer(
        b"".join(islice(model.encode(repeat("the" * 10)), 400)), np.int32
    )
    assert len(library.decode(ids.tolist())) > 200 * 30 - 4 * model.lookahead


def test_lookahead_covers_merge_chain_where_last_letter_changes_first_token(definition):
    letters = "abcdefghijklmnopqrstuvwxyz"
    merges = [list(pair) for pair in zip(letters, letters[1:])][::-1]
    assert compute_required_lookahead(merges) == 25

    tokens = [
        token for token in definition["model"]["vocab"] if len(token) == 1
    ] + list(map("".join, merges))
    chain_model = {
        **definition["model"],
        "merges": merges,
        "vocab": {token: n for n, token in enumerate(tokens)},
    }
    config = {**definition, "added_tokens": [], "model": chain_model}
    text = "".join(letters[: random.Random(n).randint(24, 26)] for n in range(60))
    assert (
        encode_in_chunks(BytePairModel(config), text, 1)
        == Tokenizer.from_str(json.dumps(config)).encode(text).ids
    )


def test_rejects_non_streamable_tokenizers(spark):
    with pytest.raises(ValueError, match="a later merge"):
        compute_required_lookahead([("ab", "a"), ("a", "b")])
    with pytest.raises(ValueError, match="only byte-level"):
        bpe.encode(documents(spark, []), tokenizer_file(WORD_TOKENIZER))


@settings(max_examples=300, deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 260) | st.integers(50_200, 50_300), max_size=20))
def test_incremental_decoding_matches_reference(model, library, ids):
    assert "".join(model.decode(zip(ids))) == library.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_encode_decode_round_trip(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    tokenizer = tokenizer_file(BYTE_TOKENIZER)
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer).drop("text"), tokenizer)
    assert_same_rows(
        decoded_df.select("doc_id", "text", "id").collect(),
        [(n, text or "", "mine") for n, text in rows],
    )


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = frame(
        spark,
        "token_ids array<bigint>",
        [(None,), ([64, None, -1, 99_999, 2**32 + 66, 65],)],
    ).coalesce(1)
    assert [
        row.text for row in bpe.decode(ids_df, tokenizer_file(BYTE_TOKENIZER)).collect()
    ] == ["", "ab"]
