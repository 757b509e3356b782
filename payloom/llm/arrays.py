"""NumPy utilities for vectorized operations on batches of texts or lists."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray

# Odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in one flat array. Row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_owners(
        cls, values: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> Self:
        """Build from values and their row indices. Values must be sorted by row index."""
        return cls.of_lengths(values, np.bincount(row_indices, minlength=num_rows))

    @classmethod
    def of_bytes(cls, column: ArrowColumn) -> Self:
        """Build from the bytes of a string or binary column. Nulls become empty rows."""
        column = _combine_chunks(column.cast(pa.large_binary()).fill_null(b""))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: ArrowColumn) -> Self:
        """Build from the elements of a list column. Null lists become empty rows."""
        column = _combine_chunks(column)
        values = column.flatten().to_numpy(zero_copy_only=False)
        return cls.of_lengths(values, column.value_lengths().fill_null(0).to_numpy())

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.bounds.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def take(self, row_indices: np.ndarray) -> Self:
        lengths = self.lengths[row_indices]
        return self.of_lengths(
            self.values[concat_ranges(self.bounds[row_indices], lengths)], lengths
        )

    def joined(self, row_offsets: np.ndarray) -> Self:
        """Concatenate the rows between each pair of consecutive `row_offsets` into a single row."""
        return type(self)(self.values, self.bounds[row_offsets])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return a binary array containing the raw bytes of each row."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


class UnionFind:
    """Disjoint sets over 0..size-1. `roots` always maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while (disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[disjoint]]
            right = self.roots[right[disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    """Look up each query key's value by binary search in ascending `keys`, using `default` if missing."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def sliding_byte_windows(data: np.ndarray, dtype: str, beyond: int = 0) -> np.ndarray:
    """Read one `dtype` value at each byte offset, plus `beyond` offsets past the end, with zero padding."""
    padded = np.concatenate(
        [data, np.zeros(beyond + np.dtype(dtype).itemsize, np.uint8)]
    )
    return np.ndarray(len(data) + beyond, dtype, padded, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def build_span_lists(
    starts: np.ndarray, stops: np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Build an `array<struct<start, stop>>` column from spans sorted by row index."""
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int64), stops.astype(np.int64)], ["start", "stop"]
    )
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=num_rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
