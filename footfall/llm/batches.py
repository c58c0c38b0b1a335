"""Arrow and NumPy helpers for executor-side code that processes text in size-bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

ByteClass = Callable[[np.ndarray], np.ndarray]


def iter_text_slices(
    batches: Iterable[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split string or binary batches into slices of about `max_bytes`. Individual values are never split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch).fill_null(0).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            stop = int(
                np.searchsorted(
                    end_offsets, end_offsets[start] + max_bytes, side="right"
                )
            )
            yield batch[start:stop]
            start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `values` and their `len(values) + 1` offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list. Going through NumPy is many times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array with one element per range of `values` between consecutive `offsets`."""
    offsets_buffer = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values)],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` between consecutive `offsets`, which must span the whole array."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """The words of a batch of texts, dictionary-encoded so that expensive work runs once per distinct word.

    Text `i` consists of the entries of `distinct` indexed by `codes[bounds[i]:bounds[i + 1]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, word_starts: np.ndarray, bounds: np.ndarray
    ) -> DictionaryEncodedWords:
        """Dictionary-encode words that are stored contiguously in `data` and begin at `word_starts`."""
        encoded = binary_array(
            data, np.append(word_starts, len(data))
        ).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), bounds)

    @classmethod
    def split(cls, texts: pa.Array, is_word_byte: ByteClass) -> DictionaryEncodedWords:
        """Split `texts` into words, defined as maximal runs of bytes matching `is_word_byte`."""
        data, text_offsets = flatten_bytes(texts)
        in_word = is_word_byte(data)
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[text_offsets] = False
        is_word_start = in_word & ~prev_in_word[:-1]
        bounds = np.searchsorted(np.flatnonzero(is_word_start), text_offsets)
        return cls.cut(data[in_word], np.flatnonzero(is_word_start[in_word]), bounds)


def byte_class(members: Container[int]) -> ByteClass:
    """Return a vectorized predicate for bytes in `members`. `translate` is 4x faster than NumPy indexing."""
    lookup_table = bytes(byte in members for byte in range(256))
    return lambda data: np.frombuffer(data.tobytes().translate(lookup_table), bool)
