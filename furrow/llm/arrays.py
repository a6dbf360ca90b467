"""Small NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES_PER_SLICE = 4 << 20


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BYTES_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `max_bytes` of `text`, exceeding the limit by at most one row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in iter_run_bounds((np.cumsum(sizes) - sizes) // max_bytes):
            yield batch.slice(start, end - start)


def iter_run_bounds(*columns: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the (start, end) indices of each run of consecutive rows that are equal in all columns."""
    starts = np.flatnonzero(
        np.logical_or.reduce([is_run_start(column) for column in columns])
    )
    return pairwise([*starts.tolist(), len(columns[0])])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive slices to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `values` between consecutive `offsets`, without copying data."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    column = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )
    return column.cast(pa.binary())


def splitmix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. Each salt gives a different bijection."""
    hashes = values.astype(np.uint64) + np.uint64(
        0x9E3779B97F4A7C15 * (salt + 1) % 2**64
    )
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes
