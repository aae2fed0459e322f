"""Streaming byte-level BPE encoder and decoder (transducers) whose memory use is independent of text length.

Future input can change only the last few tokens: its effect propagates left through a chain of
merges of increasing rank, and the merge list bounds the length of that chain
(Berglund and van der Merwe, 2023). A token is therefore emitted as soon as its word is complete
or enough lookahead has been read after it.
"""

from __future__ import annotations

import codecs
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import chain, repeat
from typing import Any

from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

# The pre-tokenization pattern that byte-level tokenizers use to split text into words. Merges never cross words.
_WORD_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
# The pattern looks at most this many characters past the end of a word.
_WORD_LOOKAHEAD = 2
_MAX_UTF8_CHAR_BYTES = 4
_MAX_BMP_CODE_POINT = 0xFFFF
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
_NO_MERGE = 2**30 - 1
_REMEMBERED_WORDS = 500_000
_LONGEST_REMEMBERED = 48


class BytePairModel:
    """The vocabulary and merges of a byte-level BPE tokenizer, loaded from its parsed JSON config."""

    def __init__(self, config: Mapping[str, Any]) -> None:
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        char_to_byte = _build_byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self.lookahead = max(
            compute_required_lookahead(merges), _WORD_LOOKAHEAD * _MAX_UTF8_CHAR_BYTES
        )
        self._window = 2 * self.lookahead + max(map(len, vocabulary))
        self._basic_words, self._any_words = _compile_word_patterns()
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocabulary[left + right] for left, right in merges]
        self._byte_ids = [
            vocabulary[character]
            for character in sorted(char_to_byte, key=char_to_byte.get)
        ]

        self._specials = {
            token["content"]: token["id"] for token in config.get("added_tokens") or []
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._special_lookahead = len(longest_first[0]) - 1 if longest_first else 0
        self._bytes = {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in {**vocabulary, **self._specials}.items()
        }
        self._words = _WordCache(self._word_ids)

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Encode a stream of arbitrarily split text chunks, yielding token ids packed as 32-bit integers."""
        buffer, emitted_bytes = "", 0
        for text, terminator in self._between_specials(chunks):
            words, buffer = self._split(buffer + text), ""
            while terminator is None and words and len(buffer) < _WORD_LOOKAHEAD:
                buffer = words.pop() + buffer
            if emitted_bytes and words:
                yield self._word_ids(words.pop(0), emitted_bytes)
                emitted_bytes = 0
            yield b"".join(map(self._words.__getitem__, words)) + (terminator or b"")

            if len(buffer) > self._window:
                stable_ids, emitted_bytes = self._stable_tokens(
                    buffer[:-_WORD_LOOKAHEAD].encode(), emitted_bytes
                )
                yield _pack_ids(stable_ids)
                # A token may end mid-character. Keep that character buffered and track its emitted bytes.
                consumed = buffer.encode()[:emitted_bytes].decode(errors="ignore")
                buffer = buffer[len(consumed) :]
                emitted_bytes = emitted_bytes - len(consumed.encode())

    def decode(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode a stream of token id chunks to text, buffering only an incomplete UTF-8 sequence.

        Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for ids in chunks:
            yield decoder.decode(b"".join(map(self._bytes.get, ids, repeat(b""))))
        yield decoder.decode(b"", final=True)

    def _between_specials(
        self, chunks: Iterable[str]
    ) -> Iterator[tuple[str, bytes | None]]:
        """Split the stream on special tokens, yielding ``(text, terminator)`` pairs.

        The terminator is a packed special token id, empty bytes at end of input, or None if the text continues.
        """
        buffer, chunk_iter = "", iter(chunks)
        chunk = next(chunk_iter, None)
        while chunk is not None:
            buffer = buffer + chunk
            chunk = next(chunk_iter, None)
            safe_end = len(buffer) - (0 if chunk is None else self._special_lookahead)
            start = 0
            for match in self._special_pattern.finditer(buffer):
                if match.start() < safe_end:
                    yield buffer[start : match.start()], _pack_ids(
                        [self._specials[match[0]]]
                    )
                    start = match.end()
            safe_end = max(safe_end, start)
            yield buffer[start:safe_end], b"" if chunk is None else None
            buffer = buffer[safe_end:]

    def _split(self, text: str) -> list[str]:
        is_bmp = text.isascii() or not _NON_BMP_PATTERN.search(text)
        return (self._basic_words if is_bmp else self._any_words).findall(text)

    def _word_ids(self, word: str, start: int = 0) -> bytes:
        """Encode a complete word from byte offset ``start``, which must be a token boundary."""
        data = word.encode()
        stable_ids, start = self._stable_tokens(data, start)
        return _pack_ids(stable_ids + self._merge(data[start:]))

    def _stable_tokens(self, data: bytes, start: int) -> tuple[list[int], int]:
        """Encode each full sliding window of a word, and return the finalized tokens and their end offset."""
        tokens = []
        while (end := start + self._window) < len(data):
            tokens += self._merge(data[start:end])
            start = end
            while end - start < self.lookahead:
                start -= len(self._bytes[tokens.pop()])
        return tokens, start

    def _merge(self, word: bytes) -> list[int]:
        """Repeatedly apply the lowest-rank merge, leftmost first, until no merge applies."""
        tokens = [self._byte_ids[byte] for byte in word]
        get_rank = self._ranks.get
        ranks = list(map(get_rank, zip(tokens, tokens[1:]), repeat(_NO_MERGE)))
        while ranks and (rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(rank)
            tokens[index] = token = self._merged[rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], token), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((token, tokens[index + 1]), _NO_MERGE)
        return tokens


def compute_required_lookahead(merges: Sequence[Sequence[str]]) -> int:
    """Return the number of symbols that must follow a token to guarantee that further input cannot change it.

    Consider applying the merges in rank order while tracking a frontier, left of which all tokens are final.
    The frontier starts at the end of the input read so far. A merge whose right token starts at the frontier
    moves it back over the left token. ``max_distance`` is how far back it can be when a given token starts there.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    max_distance: dict[str, int] = {}
    for rank, (left, right) in enumerate(merges):
        if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) > rank:
            raise ValueError(
                f"merge {rank} uses a token that a later merge makes, so no lookahead is sure to suffice"
            )
        max_distance[left] = max(
            max_distance.get(left, 0), len(left) + max_distance.get(right, 0)
        )
        max_distance[left + right] = max(
            max_distance.get(left + right, 0), max_distance[left]
        )
    return max(max_distance.values(), default=0)


class _WordCache(dict):
    """Bounded cache of token ids for short words. It is cleared when full, as common words are quickly cached again."""

    def __init__(self, encode_word: Callable[[str], bytes]) -> None:
        super().__init__()
        self._compute = encode_word

    def __missing__(self, word: str) -> bytes:
        ids = self._compute(word)
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = ids
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


@cache
def _compile_word_patterns() -> list[re.Pattern]:
    """Compile two word patterns: a much faster one for Basic Multilingual Plane (BMP) text, and one for any text.

    Character classes vary by Unicode version, so they are derived from the ``tokenizers`` library.
    """
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    runs = {
        name: [
            run
            for run, _ in Split(
                Regex(f"{pattern}+"), "removed", invert=True
            ).pre_tokenize_str(all_chars)
        ]
        for name, pattern in _CHARACTER_CLASSES.items()
    }

    def format_ranges(name: str, max_code_point: int) -> str:
        return "".join(
            f"{run[0]}-{run[-1]}" for run in runs[name] if ord(run[0]) <= max_code_point
        )

    return [
        re.compile(
            _WORD_PATTERN_TEMPLATE.format_map(
                {
                    name: format_ranges(name, max_code_point)
                    for name in _CHARACTER_CLASSES
                }
            )
        )
        for max_code_point in (_MAX_BMP_CODE_POINT, sys.maxunicode)
    ]


def _build_byte_alphabet() -> dict[str, int]:
    """Map alphabet characters to bytes. Visible Latin-1 bytes represent themselves; the rest count up from U+0100."""
    non_printable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {
        chr(256 + non_printable.index(byte) if byte in non_printable else byte): byte
        for byte in range(256)
    }


def _require_plain_byte_level(config: Mapping[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in config.get("added_tokens") or []:
        options += map(token.get, ("single_word", "lstrip", "rstrip"))
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(options)
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer, affixes or other options can be streamed"
        )
