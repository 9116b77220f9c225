"""NumPy helpers for ragged arrays: many short lists stored contiguously and delimited by ``offsets``."""

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. For hashes, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset of ``data`` as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of the buffer slices between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of every span in a column of span lists."""
    starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    return (
        sizes_to_parent_indices(spans.value_lengths().fill_null(0).to_numpy()),
        starts,
        stops,
    )


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, stops: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Sort each row's half-open spans and merge those that overlap or are adjacent."""
    stride = stops.max(initial=0) + 1
    start_keys = np.sort(rows * stride + starts)
    stop_keys = np.sort(rows * stride + stops)
    is_new_span = np.ones(len(start_keys), bool)
    is_new_span[1:] = start_keys[1:] > stop_keys[:-1]
    start_keys = start_keys[is_new_span]
    stop_keys = stop_keys[np.roll(is_new_span, -1)]
    merged = pa.StructArray.from_arrays(
        [start_keys % stride, stop_keys % stride], ["start", "stop"]
    )
    return to_list_array(
        merged, np.searchsorted(start_keys, np.arange(n_rows + 1) * stride)
    )
