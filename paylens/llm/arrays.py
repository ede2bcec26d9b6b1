"""NumPy views of Arrow columns and vectorized operations on ragged arrays.

Rows are stored as one flat array plus ``offsets``: row i is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def element_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def chunk_rows(
    lengths: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split rows into chunks of at most ``size``; return their rows, in-row starts and lengths."""
    counts = -(-lengths // size)
    row_idx = element_row_indices(counts)
    starts = concat_ranges(0, counts) * size
    return row_idx, starts, np.minimum(lengths[row_idx] - starts, size)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def slices(offsets: np.ndarray, max_size: int, max_rows: int = 4096) -> Iterator[slice]:
    """Yield consecutive row batches of bounded total size. An oversized row gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def flatten_values(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's bytes as ``dtype``, with offsets. Nulls are empty rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets_buf, data_buf = column.buffers()
    offsets = np.frombuffer(offsets_buf, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    flat = np.frombuffer(data_buf or b"", np.uint8)[offsets[0] : offsets[-1]]
    return flat.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def to_bytes_list(column: pa.Array) -> list[bytes]:
    """Convert a binary column to a Python list, about 20x faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def to_binary_column(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row."""
    flat = np.ascontiguousarray(flat)
    buffers = [None, pa.py_buffer(offsets * flat.itemsize), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a binary column with one value per row."""
    return to_binary_column(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def to_list_column(flat, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values >> 30
    mixed ^= values
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def hash_rows(matrix: np.ndarray, seed=1) -> np.ndarray:
    """Return a 64-bit hash of each integer vector along the last axis."""
    hashes = mix64(np.full(matrix.shape[:-1], seed, np.uint64))
    for column in np.moveaxis(matrix, -1, 0):
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes
