"""Per-task cache from words to token ids, backed by fixed-size arrays."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from termlake.llm.arrays import from_binary, lengths_to_offsets, mix64, to_binary

# A slot holds a word and its packed ids. Each field is zero-padded and stores its length in the last byte.
_WORD_BYTES = 24
_IDS_BYTES = 40


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0)


def _to_fixed_width(values: pa.Array, width: int) -> np.ndarray:
    """Encode each value as a row of ``width`` bytes. A last byte equal to ``width`` marks a value that is too long."""
    content, offsets = from_binary(values)
    lengths = np.minimum(np.diff(offsets), width)
    rows = sliding_window_view(np.append(content, np.zeros(width, np.uint8)), width)[
        offsets[:-1]
    ]
    rows *= _length_mask(lengths, width)
    rows[:, -1] = lengths
    return rows


class WordCache:
    """Direct-mapped cache: each word hashes to one slot and evicts the previous entry. Long words are not cached."""

    def __init__(self, num_slots: int):
        self._table = np.zeros((num_slots, _WORD_BYTES + _IDS_BYTES), np.uint8)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(keys), np.uint64)
        for chunk in keys.view(np.uint64).T:
            hashes = mix64(hashes ^ chunk)
        return (hashes % len(self._table)).astype(np.int64)

    def get(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Look up non-empty words and return a cache hit mask and the token ids of the hits."""
        keys = _to_fixed_width(words, _WORD_BYTES)
        rows = self._table.take(self._slots(keys), axis=0)
        is_hit = (rows[:, :_WORD_BYTES].view(np.uint64) == keys.view(np.uint64)).all(
            axis=1
        )
        ids = rows[is_hit, _WORD_BYTES:]
        return is_hit, to_binary(
            ids[_length_mask(ids[:, -1], _IDS_BYTES)], lengths_to_offsets(ids[:, -1])
        )

    def put(self, words: pa.Array, ids: pa.Array) -> None:
        keys = _to_fixed_width(words, _WORD_BYTES)
        packed_ids = _to_fixed_width(ids, _IDS_BYTES)
        cacheable = np.flatnonzero(
            (keys[:, -1] < _WORD_BYTES) & (packed_ids[:, -1] < _IDS_BYTES)
        )
        slots, first_idx = np.unique(self._slots(keys)[cacheable], return_index=True)
        self._table[slots] = np.hstack([keys, packed_ids])[cacheable[first_idx]]
