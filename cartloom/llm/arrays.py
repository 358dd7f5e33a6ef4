"""Helpers for ragged arrays, stored as a flat array of values plus the length of each list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    range_offsets = offsets(lengths)
    return np.repeat(starts - range_offsets[:-1], lengths) + np.arange(
        range_offsets[-1]
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs. Requires ``0 <= major < 2**31`` and ``0 <= minor < 2**32``."""
    packed = major.astype(np.int64) << 32
    packed |= minor
    packed.sort()
    packed = packed[run_starts(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def to_binaries(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array backed by the bytes of ``data``."""
    offsets_buffer = pa.array(offsets(lengths), pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets_buffer, pa.py_buffer(data)]
    )


def from_binaries(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and each value's length, treating nulls as empty."""
    values = values.cast(pa.binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, np.uint8), np.empty(0, np.int32)
    _, value_offsets, data = values.buffers()
    value_offsets = np.frombuffer(
        value_offsets, np.int32, len(values) + 1, 4 * values.offset
    )
    return np.frombuffer(data or b"", np.uint8)[
        value_offsets[0] : value_offsets[-1]
    ], np.diff(value_offsets)
