"""NumPy helpers for tasks that process many rows as one flat array.

Row boundaries are stored in ``offsets``: row ``i`` is the slice from ``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that mixes every input bit into all 64 output bits."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a binary or string column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat values and row offsets. The inverse of ``from_binary``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def iter_row_slices(offsets: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of whole rows that contain about ``target_size`` values each."""
    starts = np.flatnonzero(is_group_start(offsets[:-1] // target_size))
    return (
        slice(start, end)
        for start, end in pairwise([*starts.tolist(), len(offsets) - 1])
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def sum_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def is_group_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from the previous element in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def index_within_group(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group of equal keys. ``keys`` must be sorted."""
    group_starts = np.zeros(len(keys), np.int64)
    boundaries = (keys[1:] != keys[:-1]).nonzero()[0] + 1
    group_starts[boundaries] = boundaries
    return np.arange(len(keys)) - np.maximum.accumulate(group_starts)


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the intervals. Intervals may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def get_key_offsets(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys of a sorted array and the offsets of their groups."""
    group_starts = np.flatnonzero(is_group_start(keys))
    return keys[group_starts], np.append(group_starts, len(keys))


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Assign each 64-bit hash to one of ``shards`` equal-width ranges."""
    return ((hashes >> 32) * np.uint64(shards) >> 32).astype(np.int32)


def get_shard_offsets(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition sorted 64-bit hashes and return the non-empty shards with their offsets."""
    return get_key_offsets(assign_shards(hashes, shards))
