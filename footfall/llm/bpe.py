"""Byte-level BPE encoding and decoding of whole corpora, using a compiled tokenization automaton.

The merges are compiled once and broadcast; the size of the lookup tables depends only on the vocabulary. Rows are
encoded within their input partitions, without a shuffle.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from footfall.llm.batches import (
    binary_array,
    flatten_bytes,
    to_python_list,
    struct_array,
)
from footfall.llm.cluster import slice_udf
from footfall.llm.columns import with_struct_fields
from footfall.llm.token_automaton import TokenAutomaton
from footfall.llm.wordwise import TOKEN_ID, WordwiseEncoder, splits_at_word_boundaries

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest, in order, to code points from U+0100.
_VISIBLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_LEVEL_TO_LATIN_1 = dict(
    enumerate(sorted(set(range(0x100)) - set(_VISIBLE)), start=0x100)
)


def encode_texts(
    docs: DataFrame, tokenizer_json: str, output_col: str = "ids"
) -> DataFrame:
    """Add `output_col` with the token ids of the full `text`, packed as little-endian unsigned 32-bit integers.

    No special tokens are added, but any that appear literally in the text map to their ids. Null or empty text
    yields no ids. Rows are encoded independently, so document ids and duplicate rows have no effect. An existing
    `output_col` is overwritten.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(ByteEncoder(tokenizer_json))

    def encode(texts: pa.Array) -> pa.Array:
        return encoder.value.encode(texts)

    return docs.withColumn(
        output_col, slice_udf(docs.sparkSession, "binary", encode)("text")
    )


def decode_ids(
    df: DataFrame, tokenizer_json: str, output_col: str = "text"
) -> DataFrame:
    """Add `output_col` with the text decoded from the binary `ids` column, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = df.sparkSession.sparkContext.broadcast(ByteDecoder(tokenizer_json))

    def decode(ids: pa.Array) -> pa.Array:
        return decoder.value.decode(ids)

    return df.withColumn(
        output_col, slice_udf(df.sparkSession, "string", decode)("ids")
    )


def encode_and_decode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add the token `ids` and the round-tripped `decoded` text in a single pass.

    Equivalent to chaining `encode_texts` and `decode_ids`, including edge cases, but uses one Python worker per
    task instead of two.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        (ByteEncoder(tokenizer_json), ByteDecoder(tokenizer_json))
    )

    def round_trip(texts: pa.Array) -> pa.Array:
        encoder, decoder = codec.value
        ids = encoder.encode(texts)
        return struct_array(ids=ids, decoded=decoder.decode(ids))

    return with_struct_fields(
        docs,
        slice_udf(docs.sparkSession, "ids binary, decoded string", round_trip)("text"),
    )


class ByteEncoder:
    """Pre-tokenizes texts into words and encodes each word with the automaton."""

    def __init__(self, tokenizer_json: str):
        config = _parse_byte_level_config(tokenizer_json)
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._automaton = TokenAutomaton(config["model"]["vocab"], merges)
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, self._special)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._wordwise.encode(texts)

    @cached_property
    def _wordwise(self) -> WordwiseEncoder:
        return WordwiseEncoder(self._encode_piece)

    def _encode_piece(self, piece: str) -> list[int]:
        ids = []
        for part in self._around_special.split(piece):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for word, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._automaton.encode(word)
        return ids


class ByteDecoder:
    """Decodes token ids to text by looking up and concatenating each token's bytes."""

    def __init__(self, tokenizer_json: str):
        config = _parse_byte_level_config(tokenizer_json)
        bytes_by_id = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        for token, token_id in config["model"]["vocab"].items():
            if token_id not in bytes_by_id:
                bytes_by_id[token_id] = token.translate(_BYTE_LEVEL_TO_LATIN_1).encode(
                    "latin-1"
                )
        # The extra trailing entry is an empty sentinel for out-of-range ids.
        self._labels = pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 2)
            ],
            pa.large_binary(),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(ids)
        token_bytes, token_offsets = flatten_bytes(
            self._labels.take(data.view(TOKEN_ID).clip(max=len(self._labels) - 1))
        )
        texts = binary_array(token_bytes, token_offsets[offsets // TOKEN_ID.itemsize])
        return pa.array(
            [text.decode(errors="replace") for text in to_python_list(texts)],
            pa.string(),
        )


def _parse_byte_level_config(tokenizer_json: str) -> dict:
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config["normalizer"]
    )
    if not (
        is_plain_bpe
        and pre_tokenizer.get("type") == "ByteLevel"
        and splits_at_word_boundaries(config)
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
    return config
