"""Pack documents into fixed-capacity training sequences, splitting only those that exceed the capacity.

The result matches a single best-fit-decreasing pass over the entire corpus, regardless of partitioning: Spark sorts
and numbers the pieces, `best_fit` plans from their length histogram, and each task looks up its pieces' placements.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    length,
    lit,
    posexplode_outer,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from footfall.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    to_python_list,
    struct_array,
)
from footfall.llm.best_fit import PlacementRun, plan_runs
from footfall.llm.cluster import ship_package, slice_udf
from footfall.llm.columns import with_struct_fields
from footfall.llm.wordwise import (
    TOKEN_ID,
    WordwiseEncoder,
    ids_to_bytes,
    splits_at_word_boundaries,
)
from footfall.operators.skew import with_row_number
from footfall.runtime import materialize

CAPACITY = 2048

# Latin-1 letters are normalised independently and never split, so words made of them can skip the two most
# expensive steps: normalisation and pre-tokenization.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def split_into_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and split the ids into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece` (from 0), `start` (the token offset in the document), `length`, and `ids` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only `end_id`. Every row
    yields its own pieces, even if its `doc_id` is null or duplicated; other columns are not read.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(_LibraryEncoder(tokenizer_json))

    def tokenize(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(encoder.value.encode(texts))
        offsets = offsets // TOKEN_ID.itemsize
        ids = np.insert(data.view(TOKEN_ID), offsets[1:], end_id)
        piece_counts = np.diff(offsets) // capacity + 1
        lengths = np.full(piece_counts.sum(), capacity)
        lengths[np.cumsum(piece_counts) - 1] = np.diff(offsets) % capacity + 1
        return list_array(
            binary_array(ids, lengths_to_offsets(lengths)),
            lengths_to_offsets(piece_counts),
        )

    pieces = posexplode_outer(
        slice_udf(docs.sparkSession, "array<binary>", tokenize)("text")
    )
    return docs.select("doc_id", pieces.alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (length("ids") / TOKEN_ID.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add each piece's `sequence_id` and its `offset` in that sequence. Both start at 0 and leave no gaps.

    Pieces of equal `length` are placed in order of `doc_id` (nulls first) and `piece`. Other columns are
    preserved, but existing `sequence_id` and `offset` columns are overwritten.
    """
    pieces = materialize(pieces, "pieces")
    plan = plan_runs(dict(pieces.groupBy("length").count().collect()), capacity)
    runs = np.array(plan, np.int64).reshape(-1, len(PlacementRun._fields))
    ship_package(pieces.sparkSession)

    @arrow_udf("sequence_id long, offset long")
    def look_up_placement(row_numbers: pa.Array, lengths: pa.Array) -> pa.Array:
        row_numbers = row_numbers.to_numpy()
        run = PlacementRun(
            *runs[np.searchsorted(runs[:, 0], row_numbers, side="right") - 1].T
        )
        bins_before, pieces_before = np.divmod(
            row_numbers - run.first_piece, run.per_bin
        )
        offset = run.offset + pieces_before * lengths.to_numpy()
        return struct_array(sequence_id=run.first_bin + bins_before, offset=offset)

    numbered = with_row_number(
        pieces, [desc("length"), "doc_id", "piece"], "offset", first=0
    )
    return with_struct_fields(numbered, look_up_placement("offset", "length"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, concatenated `ids`, and its pieces' ordered `doc_ids` and `lengths`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


class _LibraryEncoder:
    """Wrapper for any `tokenizers` tokenizer. If it splits at word boundaries, encodings are cached per word."""

    def __init__(self, tokenizer_json: str):
        self._json = tokenizer_json
        self._splits_at_words = splits_at_word_boundaries(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._splits_at_words:
            return self._wordwise.encode(texts)
        return pa.array(
            [
                ids_to_bytes(self._encode_text(text or ""))
                for text in to_python_list(texts)
            ],
            pa.large_binary(),
        )

    @cached_property
    def _wordwise(self) -> WordwiseEncoder:
        tokenize = self._tokenizer.model.tokenize
        translation_table = {code: self._spell(chr(code)) for code in range(0x100)}

        def encode_word(word: str) -> list[int]:
            if _PLAIN_WORD.fullmatch(word):
                return [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
            return self._encode_text(word)

        return WordwiseEncoder(encode_word)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spell(self, char: str) -> str:
        """Return `char` after normalisation and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        parts = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(char) if normalizer else char
        )
        return "".join(part for part, _ in parts)
