"""Helpers for converting between Arrow and NumPy inside tasks, in slices of bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
SLICE_ROWS = 512


def iter_batch_slices(texts: pa.Array, scale: int = 1) -> Iterator[slice]:
    """Yield consecutive row slices of up to ``scale * SLICE_BYTES`` bytes. A longer text gets its own slice, unsplit."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(
                np.searchsorted(
                    offsets, offsets[start] + scale * SLICE_BYTES, side="right"
                )
            )
            - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + scale * SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def concat_bytes(texts: pa.Array) -> pa.Buffer:
    """Return the concatenated bytes of all texts. The array must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    return data.slice(
        np.frombuffer(offsets, np.int64)[texts.offset], texts.total_values_length
    )


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_lengths(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list, treating null as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def list_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten the lists into one NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def to_list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return list_values(lists).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
