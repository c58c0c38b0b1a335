"""Word-by-word text encoding with a cache, so that a repeated word is tokenized only once.

Token ids are serialized as little-endian unsigned 32-bit integers, the format that training jobs memory-map.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from footfall.llm.batches import (
    DictionaryEncodedWords,
    binary_array,
    byte_class,
    flatten_bytes,
    to_python_list,
)

TOKEN_ID = np.dtype("<u4")

# The pre-tokenizer that tokenizers with end-of-word markers use to split text and drop whitespace.
_WORD_END_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]

_LETTER = byte_class(string.ascii_letters.encode())
_AFTER_WORD = byte_class(b".,;:!?\n")
# ASCII letters and digits, plus the lead bytes of UTF-8 ranges that contain no whitespace.
_WORD_START = byte_class(
    [
        *(string.ascii_letters + string.digits).encode(),
        *range(0xC3, 0xE1),
        *range(0xE4, 0xF5),
    ]
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON from `folder` (default: $TOKENIZER_DIR). Executors do not need a copy of the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def splits_at_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer is known to have a token boundary wherever `WordwiseEncoder` splits."""
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first, *rest = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    is_byte_level = (
        first.get("type") == "ByteLevel"
        and first.get("use_regex", True)
        and not first["add_prefix_space"]
    )
    added_tokens = config["added_tokens"]
    return (
        (is_byte_level or first == _WORD_END_SPLIT)
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(
            step in _LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and all(re.fullmatch(r"<[\w|/]+>", token["content"]) for token in added_tokens)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )


class WordwiseEncoder:
    """Splits texts before a word's leading space and after its last letter, and concatenates the words' token ids.

    `encode_word` is called on a cache miss to get a word's token ids. The cache holds at most `capacity` short words.
    """

    capacity = 600_000
    longest_remembered = 32

    def __init__(self, encode_word: Callable[[str], list[int]]):
        self._encode_word = encode_word
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Null text yields no ids."""
        words = _split_words(texts)
        get_cached = self._known.get
        ids = [
            get_cached(word) or self._learn(word)
            for word in to_python_list(words.distinct)
        ]
        flat_ids, word_offsets = flatten_bytes(
            pa.array(ids, pa.large_binary()).take(words.codes)
        )
        return binary_array(flat_ids, word_offsets[words.bounds])

    def _learn(self, word: bytes) -> bytes:
        if len(self._known) >= self.capacity:
            # Frequent words tend to be cached early, so evict the most recently added entries.
            for _ in range(self.capacity // 4):
                self._known.popitem()
        ids = ids_to_bytes(self._encode_word(word.decode()))
        if len(word) <= self.longest_remembered:
            self._known[word] = ids
        return ids


def ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_words(texts: pa.Array) -> DictionaryEncodedWords:
    data, offsets = flatten_bytes(texts)
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == ord(" ")) & _WORD_START(data[1:])
    is_word_start[1:-1] |= _LETTER(data[:-1]) & _AFTER_WORD(data[1:])
    is_word_start[offsets] = True
    starts = np.flatnonzero(is_word_start[:-1])
    return DictionaryEncodedWords.cut(data, starts, np.searchsorted(starts, offsets))
