"""Utilities for ragged arrays, stored as a flat array of values plus the length of each sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that a chunk's per-byte temporary arrays fit in a CPU core's cache.
CHUNK_BYTES = 1 << 18
# Fixed overhead added to each row's size, which also caps the number of rows per chunk.
ROW_BYTES = 512


def reuse_freed_memory() -> None:
    """Allocate and free a large array so that glibc reuses freed memory instead of returning it to the OS.

    This works because glibc's dynamic mmap threshold grows to the largest size freed so far.
    """
    np.empty(31 << 20, np.uint8)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element and wherever any key differs from its previous value."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and each value's length. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)


def binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary array from consecutive slices of ``data``. ``lengths`` is in elements, not bytes."""
    offsets = np.append(0, np.cumsum(lengths, dtype=np.int64)) * data.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def list_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), data
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of about ``chunk_bytes`` each.

    Values are never split, so a slice can exceed that size by at most its last value.
    """
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    boundaries = [
        *np.flatnonzero(run_start_mask(start_offsets(sizes) // chunk_bytes)).tolist(),
        len(values),
    ]
    return [slice(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks that each hold about ``chunk_bytes`` of ``column``."""
    for batch in batches:
        for row_slice in chunk_slices(batch[column], chunk_bytes):
            yield batch[row_slice]
