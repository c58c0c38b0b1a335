"""Compute shingle sets and MinHash LSH bands for a batch of texts at a time.

Signatures use one-permutation hashing with optimal densification (Shrivastava, "Optimal Densification for Fast
and Accurate Minwise Hashing", 2017), so each shingle is hashed once regardless of signature length.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from footfall.llm.batches import (
    DictionaryEncodedWords,
    lengths_to_offsets,
    byte_class,
    to_python_list,
    segment_sums,
    splitmix64_mix,
)

_NOT_SPACE = byte_class(set(range(256)) - set(b" \t\n\v\f\r"))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than `width` words has one shingle, or none if it has no words.
    """
    words = DictionaryEncodedWords.split(pc.ascii_lower(texts), _NOT_SPACE)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(words.distinct)), np.uint64
    )
    lengths = np.diff(words.bounds)

    # Zero-pad each text so that the single window of a short text does not overlap the next text.
    padded = np.insert(word_hashes[words.codes], np.repeat(words.bounds[1:], width), 0)
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        window_hashes = (
            window_hashes * _MULTIPLIER + padded[shift : shift + len(window_hashes)]
        )
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    offsets = lengths_to_offsets(counts)
    text_starts = words.bounds[:-1] + width * np.arange(len(lengths))
    hashes = splitmix64_mix(
        window_hashes[
            np.repeat(text_starts - offsets[:-1], counts) + np.arange(offsets[-1])
        ]
    )

    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    unique_indices = _run_start_indices(hashes, offsets)
    return hashes[unique_indices], np.searchsorted(unique_indices, offsets)


def fingerprints(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a fingerprint of each set as two 64-bit integers."""
    return np.column_stack(
        [segment_sums(hashes, offsets), segment_sums(splitmix64_mix(hashes), offsets)]
    )


def signatures(hashes: np.ndarray, offsets: np.ndarray, bins: int) -> np.ndarray:
    """Return the MinHash signature of each sorted set: the minimum hash in each of `bins` equal hash ranges.

    An empty bin copies the first non-empty bin in its own random probe order, which is the same for all sets.
    The probability that two sets agree in any given bin then equals their Jaccard similarity.
    """
    sizes = np.diff(offsets)
    bin_ids = (((hashes >> 32) * np.uint64(bins)) >> 32).astype(np.intp)
    min_indices = _run_start_indices(bin_ids, offsets)
    cells = (
        np.searchsorted(offsets, min_indices, side="right") - 1,
        bin_ids[min_indices],
    )
    signature = np.zeros((len(sizes), bins), np.uint64)
    filled = np.zeros((len(sizes), bins), bool)
    signature[cells], filled[cells] = hashes[min_indices], True

    rows, empty_bins = np.nonzero(~filled & (sizes > 0)[:, None])
    for probe_bins in (
        splitmix64_mix(np.arange(1, bins * bins + 1, dtype=np.uint64))
        .reshape(bins, bins)
        .argsort(axis=0)
    ):
        found = filled[rows, probe_bins[empty_bins]]
        signature[rows[found], empty_bins[found]] = signature[
            rows[found], probe_bins[empty_bins[found]]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return signature


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """Return one LSH bucket key per set and band, hashed from the band's index and values."""
    keys = np.tile(
        splitmix64_mix(np.arange(bands, dtype=np.uint64)), (len(signature), 1)
    )
    for values in np.split(signature, signature.shape[1] // bands, axis=1):
        keys = splitmix64_mix(keys + values)
    return keys


def _run_start_indices(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices at which a segment starts or the value changes."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[offsets] = True
    return np.flatnonzero(is_start[:-1])
