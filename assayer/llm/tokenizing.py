"""Encode batches of texts with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import string
from array import array
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from assayer.llm.tasks import flatten_bytes

# Pipeline steps of tokenizers that lowercase words, encode them independently and drop the whitespace between them.
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# With those steps, a word always ends before this whitespace, and between an ASCII letter and this punctuation.
_SPACES, _MARKS = " \t\n\r", ".,;:!?"
_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.list_(pa.int32())})
_MEMORY_BYTES = 64 * 1024 * 1024


class BatchTokenizer:
    """Produces the same ids as ``tokenizers`` does on full texts, without special tokens, truncation or padding."""

    def __init__(self, tokenizer_file: str) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = _encodes_words_independently(json.loads(self._definition))
        self._known = _CACHE_SCHEMA.empty_table()
        self.largest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must be a binary array of UTF-8 text with no nulls."""
        if not self._by_word:
            return self._ask_library(texts)
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = pa.Array.from_buffers(
            pa.large_string(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        raw_words = words.dictionary_encode()
        trimmed = pc.ascii_ltrim(raw_words.dictionary, _SPACES)
        normalized = pc.if_else(
            pc.ascii_is_alpha(trimmed), pc.ascii_lower(trimmed), trimmed
        ).dictionary_encode()
        ids = self._recall(normalized.dictionary.cast(pa.large_binary())).take(
            normalized.indices.take(raw_words.indices)
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, text_offsets)), ids.values
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding and caching any misses.

        A full cache evicts its newer half, since common words tend to be seen early.
        """
        hit_indices = pc.index_in(self._known["word"], words)
        cached_ids = self._known["ids"].filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = pa.record_batch(
            [words.take(miss_indices), self._ask_library(words.take(miss_indices))],
            _CACHE_SCHEMA,
        )

        batches = [*self._known.to_batches(), new_entries]
        if self._known.nbytes + new_entries.nbytes > _MEMORY_BYTES:
            batches = batches[: len(batches) // 2]
        self._known = pa.Table.from_batches(filter(len, batches), _CACHE_SCHEMA)
        return pa.concat_arrays([*cached_ids.chunks, new_entries["ids"]]).take(
            np.argsort(np.append(hit_indices, miss_indices))
        )

    def _ask_library(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts one at a time, since the library's multithreaded batch API would oversubscribe executor cores."""
        ids = array("i")
        offsets = [0]
        model = self._library.model
        for text in texts.to_numpy(zero_copy_only=False):
            if self._by_word and text.isalpha() and text.islower():
                # Normalization and pre-tokenization are no-ops for a-z words, so call the model directly.
                ids.fromlist([token.id for token in model.tokenize(text.decode())])
            else:
                ids.fromlist(
                    self._library.encode(
                        text.decode(errors="replace"), add_special_tokens=False
                    ).ids
                )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.array(ids, np.int32)
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of all text boundaries and guaranteed word boundaries."""

    def char_mask(characters: str) -> np.ndarray:
        return np.frombuffer(
            data.tobytes().translate(
                bytes(chr(byte) in characters for byte in range(256))
            ),
            bool,
        )

    is_boundary = np.append(char_mask(_SPACES), True)
    is_boundary[1:-1] |= char_mask(string.ascii_letters)[:-1] & char_mask(_MARKS)[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encodes_words_independently(config: Mapping[str, Any]) -> bool:
    normalizer = config.get("normalizer")
    pre_tokenizer = config.get("pre_tokenizer") or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    added_tokens = config.get("added_tokens") or []
    return (
        all(step in _WORD_NORMALIZERS for step in normalizers)
        and {"type": "Lowercase"} in normalizers
        and first_step == _WORD_SPLITTER
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in remaining_steps
        )
        and not config["model"].get("dropout")
        and not any(
            set(token["content"]) & set(_SPACES + _MARKS) for token in added_tokens
        )
        and not any(
            token["single_word"] or token["content"].isalpha() for token in added_tokens
        )
    )
