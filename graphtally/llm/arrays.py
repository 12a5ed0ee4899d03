"""Utilities for ragged NumPy arrays, including vectorized conversion to and from Arrow.

A ragged array is a pair of flat ``values`` and ``offsets``; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RaggedArray = tuple[np.ndarray, np.ndarray]

MAX_GROUP_ROWS = 4095

# Odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def distinct_per_row(values: np.ndarray, offsets: np.ndarray) -> RaggedArray:
    """Return each row's distinct values in ascending order. Sorts each row of ``values`` in place."""
    bounds = offsets.tolist()
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()
    keep_mask = run_start_mask(values)
    keep_mask[offsets[offsets < len(values)]] = True
    return values[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def lookup(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up ``query_keys`` in the sorted ``keys`` and return their values, or ``default`` for missing keys."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def row_groups(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``MAX_GROUP_ROWS`` rows and ``max_values`` values.

    A row with more than ``max_values`` values gets its own slice.
    """
    start, num_rows = 0, len(offsets) - 1
    while start < num_rows:
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + MAX_GROUP_ROWS)
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit values. It is bijective, so distinct inputs never collide."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64_view(data: np.ndarray, overhang: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded, with ``overhang`` extra offsets at the end."""
    padded = np.concatenate([data, np.zeros(overhang + 8, np.uint8)])
    return np.ndarray(len(data) + overhang, "<u8", padded, strides=(1,))


def hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span of ``data``."""
    chunks = sliding_uint64_view(data)
    salt = mix64(np.array([seed + 1], np.uint64))
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + (lengths.astype(np.uint64) + salt) * GOLDEN_RATIO_64
    )
    if len(long_spans := np.flatnonzero(lengths > 8)):
        tail_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = (
            chunks[starts[span_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
        )
        tail_hashes = mix64(
            tail_chunks + (byte_offsets.astype(np.uint64) + salt) * _MIX_MULTIPLIER_1
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
    return hashes


def from_binary(column: pa.Array, dtype: type | str = np.uint8) -> RaggedArray:
    """Convert a string or binary column to a ragged array, viewing its bytes as ``dtype``. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column containing the raw bytes of each row."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_lists(column: pa.Array) -> RaggedArray:
    """Convert a list column to a ragged array. Null lists become empty rows."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
