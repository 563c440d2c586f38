"""NumPy helpers for processing many short, contiguously stored sequences within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

WORD_BYTES = 8
_PREFIX_MASKS = np.array([256**count - 1 for count in range(WORD_BYTES + 1)], np.uint64)


class RaggedArray(NamedTuple):
    """Variable-length sequences, where sequence i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> RaggedArray:
        """Build from the bytes of a string or binary array, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_code_points(cls, texts: pa.Array) -> RaggedArray:
        """Build from the Unicode code points of a string array, treating nulls as empty."""
        joined = cls.of_bytes(texts).values.tobytes().decode()
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        return cls.of_lengths(np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths)

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an array of numeric lists, treating null lists as empty."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls.of_lengths(pc.list_flatten(lists).to_numpy(), lengths)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values within each sequence by a boolean mask."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def split(self) -> list[np.ndarray]:
        """Return a view of each sequence."""
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binaries(self) -> pa.BinaryArray:
        """Return the raw bytes of each sequence as a single binary value."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.binary(), len(self.offsets) - 1, [None, offsets, data]
        )


class Uint64Reader:
    """Reader for 64-bit words at arbitrary byte offsets in a buffer."""

    def __init__(self, data: np.ndarray) -> None:
        padded = np.concatenate([data, np.zeros(WORD_BYTES, np.uint8)])
        self.at_each_byte = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def read(self, positions: np.ndarray, valid_bytes: np.ndarray) -> np.ndarray:
        """Read little-endian words at ``positions``, zeroing everything past ``valid_bytes``."""
        clamped = np.minimum(positions, len(self.at_each_byte) - 1)
        return self.at_each_byte[clamped] & _PREFIX_MASKS.take(valid_bytes, mode="clip")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row of each run of equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight up to ``limit``, or a single oversized item."""
    totals, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_size(texts: pa.Array, limit: int = 2**18) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes. The default keeps their arrays in the CPU cache."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 32, limit)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed
