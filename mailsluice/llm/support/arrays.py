"""Tokenization, rolling hash and ragged array helpers for vectorised processing inside tasks.

A ragged array is a flat array together with ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 * 2**20

# Any odd number works as the base of a polynomial hash modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in batches of about ``target_bytes`` of ``text``, without splitting any text."""
    for batch in batches:
        byte_offsets = lengths_to_bounds(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, end in itertools.pairwise(
            find_run_bounds(byte_offsets // target_bytes)
        ):
            yield batch.slice(start, end - start)


def lengths_to_bounds(lengths: Iterable[int]) -> np.ndarray:
    """Convert row lengths to ragged array bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_bounds(sorted_values)[:-1]]


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` that occur in ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges that begin at ``starts[i]`` and have ``counts[i]`` elements."""
    bounds = lengths_to_bounds(counts)
    return np.repeat(starts - step * bounds[:-1], counts) + np.arange(
        0, step * bounds[-1], step
    )


def pack_ragged(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack a ragged array into one binary value per row, which Spark transfers much faster than numeric arrays."""
    element_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(np.asarray(bounds, np.int64) * element_bytes),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack_ragged(
    column: pa.Array | pa.ChunkedArray, dtype: object
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into the values and bounds of a ragged array."""
    values = np.frombuffer(b"".join(column.cast(pa.large_binary()).to_pylist()), dtype)
    return (
        values,
        lengths_to_bounds(pc.binary_length(column).to_numpy())
        // np.dtype(dtype).itemsize,
    )


def strip_punctuation(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace anything but letters, marks, digits, spaces and newlines with a space."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN \n]+", " ")


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string. Different seeds give independent hashes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded, itertools.repeat(seed)),
        np.uint64,
        len(encoded),
    )


class Words:
    """Texts split on ASCII whitespace, stored as a ragged array of dictionary-encoded words."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        tokens = pc.ascii_split_whitespace(
            texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        )
        encoded = pc.dictionary_encode(tokens.flatten())
        codes = encoded.indices.to_numpy()
        bounds = lengths_to_bounds(tokens.value_lengths().to_numpy())
        # Leading or trailing whitespace produces an empty token.
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        self.vocabulary = encoded.dictionary
        self.codes = np.delete(codes, empty_indices)
        self.bounds = bounds - np.searchsorted(empty_indices, bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return the hash of every word."""
        return hash_strings(self.vocabulary, seed)[self.codes]

    def window_starts(self, width: int, step: int = 1) -> np.ndarray:
        """Return the start offsets of the ``width``-word windows that fit within a single text."""
        return ranges(
            self.bounds[:-1], np.maximum((self.counts - width) // step + 1, 0), step
        )


class RollingHash:
    """Computes the Karp-Rabin hash of any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.full(len(values), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(
            len(values), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, widths: int | np.ndarray) -> np.ndarray:
        hashes = (self._sums[starts + widths] - self._sums[starts]) * self._shifts[
            starts
        ]
        return hashes ^ (hashes >> np.uint64(32))
