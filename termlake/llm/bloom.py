"""A Bloom filter for arrays of 64-bit hashes."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from termlake.llm.arrays import mix64

_BITS_PER_ITEM = 16
_BITS_SET_PER_ITEM = 6

# At this fill ratio, the false positive rate is a few per thousand.
_MAX_FILL_RATIO = 0.35


@dataclass
class BloomFilter:
    """A blocked Bloom filter: each hash sets bits in a single word. The length of ``words`` is a power of two."""

    words: np.ndarray

    @classmethod
    def with_capacity(cls, capacity: int) -> Self:
        return cls(
            np.zeros(1 << (capacity * _BITS_PER_ITEM // 64).bit_length(), np.uint64)
        )

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix64(hashes)
        bits = [
            np.uint64(1) << (mixed >> 6 * i & 63) for i in range(_BITS_SET_PER_ITEM)
        ]
        return (hashes & len(self.words) - 1).astype(np.int64), np.bitwise_or.reduce(
            bits
        )

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.words, *self._locate(hashes))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible, but false negatives are not."""
        word_indices, masks = self._locate(hashes)
        return self.words[word_indices] & masks == masks

    def shrink(self) -> None:
        """Repeatedly OR the filter's halves together while it stays sparse. This adds no false negatives."""
        while len(self.words) > 1:
            folded = np.bitwise_or(*np.split(self.words, 2))
            if np.bitwise_count(folded).mean() > 64 * _MAX_FILL_RATIO:
                return
            self.words = folded
