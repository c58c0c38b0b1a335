"""Exact set similarity between two bounded batches of sets, without materializing every pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from footfall.llm.batches import lengths_to_offsets

# An element is common if it occurs in more than 1 / _COMMON_ELEMENT_THRESHOLD of the sets.
_COMMON_ELEMENT_THRESHOLD = 32
_CHUNK_ELEMENTS = 1 << 16
_CHUNK_SETS = 256


def iter_intersection_sizes(
    left: pa.ListArray, right: pa.ListArray
) -> Iterator[tuple[slice, np.ndarray]]:
    """For each chunk of `left`, yield its slice and its matrix of intersection sizes with every set in `right`.

    Common elements are counted with a matrix product, and rare ones with an inverted index.
    """
    right_indices, right_values = _flatten_sets(right)
    elements, codes, counts = np.unique(
        right_values, return_inverse=True, return_counts=True
    )
    postings = right_indices[np.argsort(codes)]
    posting_offsets = lengths_to_offsets(counts)
    is_common = _COMMON_ELEMENT_THRESHOLD * counts > len(right)
    code_to_row = np.cumsum(is_common) - 1
    max_set_size = int(left.value_lengths().to_numpy().max())
    # float32 represents every integer up to 2**24 exactly.
    incidence = np.zeros(
        (is_common.sum(), len(right)),
        np.float32 if max_set_size <= 2**24 else np.float64,
    )
    incidence[code_to_row[codes[is_common[codes]]], right_indices[is_common[codes]]] = 1

    chunk_size = min(max(_CHUNK_ELEMENTS // max_set_size, 1), _CHUNK_SETS)
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        left_indices, left_values = _flatten_sets(chunk)
        positions = np.minimum(
            np.searchsorted(elements, left_values), len(elements) - 1
        )
        is_match = elements[positions] == left_values
        common_mask = is_match & is_common[positions]
        rare_mask = is_match & ~is_common[positions]

        used_rows, columns = np.unique(
            code_to_row[positions[common_mask]], return_inverse=True
        )
        left_incidence = np.zeros((len(chunk), len(used_rows)), incidence.dtype)
        left_incidence[left_indices[common_mask], columns] = 1
        overlaps = (left_incidence @ incidence[used_rows]).astype(np.int64)

        lengths = counts[positions[rare_mask]]
        offsets = lengths_to_offsets(lengths)
        matched_sets = postings[
            np.repeat(posting_offsets[positions[rare_mask]] - offsets[:-1], lengths)
            + np.arange(offsets[-1])
        ]
        flat_indices = (
            np.repeat(left_indices[rare_mask] * len(right), lengths) + matched_sets
        )
        yield slice(start, start + chunk_size), overlaps + np.bincount(
            flat_indices, minlength=overlaps.size
        ).reshape(overlaps.shape)


def find_spanning_links(left: pa.Table, right: pa.Table, percent: int) -> pa.Table:
    """Return the fewest (`node`, `other`) edges that connect the labels of all similar sets in `left` and `right`.

    Both tables must be non-empty, and every row must have a `label` and a non-empty set of `shingles`.
    """
    labels, codes = np.unique(
        np.append(left["label"].to_numpy(), right["label"].to_numpy()),
        return_inverse=True,
    )
    left_codes, right_codes = np.split(codes, [len(left)])
    left_sets = left["shingles"].combine_chunks()
    right_sets = right["shingles"].combine_chunks()
    left_sizes, right_sizes = (
        sets.value_lengths().to_numpy().astype(np.int64)
        for sets in (left_sets, right_sets)
    )
    roots = np.arange(len(labels))
    for chunk_slice, overlaps in iter_intersection_sizes(left_sets, right_sets):
        is_similar = (100 + percent) * overlaps >= percent * (
            left_sizes[chunk_slice, None] + right_sizes
        )
        rows, columns = np.nonzero(
            is_similar & (roots[left_codes[chunk_slice], None] != roots[right_codes])
        )
        roots = _union_roots(roots, left_codes[chunk_slice][rows], right_codes[columns])
    is_merged = labels[roots] != labels
    return pa.table({"node": labels[is_merged], "other": labels[roots[is_merged]]})


def _flatten_sets(sets: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten `sets` into two parallel arrays: each element's set index and its value."""
    return (
        np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy()),
        sets.flatten().to_numpy(),
    )


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Apply union-find to the edges from `src` to `dst`, and return the root of every item."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
