"""Vectorised word tokenisation and n-gram hashing for batches of texts."""

import numpy as np
from xxhash import xxh3_128_digest

from termlake.llm.arrays import (
    lengths_to_offsets,
    runs,
    mix64,
    expand_ranges,
    to_binary,
)

# A word and its separator take about this many bytes in most languages.
TYPICAL_WORD_BYTES = 6

# Bases of two independent polynomial hashes. Both are odd, so they are invertible modulo 2 ** 64.
_BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)

# Polynomial hashes modulo a power of two collide on certain long sequences for every base. N-grams longer than this
# are therefore hashed in chunks, with a mixing step in between.
_WORDS_PER_POLYNOMIAL = 32

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """The words of a batch of texts, read from a single byte array and split on ASCII whitespace.

    Attributes:
        starts, ends: the byte offsets of each word.
        offsets: the word offset of each text.
    """

    def __init__(
        self, content: np.ndarray, offsets: np.ndarray, lower_case: bool = False
    ):
        in_word = (content != 0x20) & (content - 0x09 >= 5)
        self.starts, self.ends = runs(in_word, offsets)
        self.offsets = np.searchsorted(self.starts, offsets)
        word_bytes = _LOWER_CASE[content[in_word]] if lower_case else content[in_word]
        encoded = to_binary(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        digests = b"".join(
            map(xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
        )
        self._codes = encoded.indices.to_numpy()
        self._digests = np.frombuffer(digests, "<u8").reshape(-1, 2)

    def __len__(self) -> int:
        return len(self.starts)

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that lies within a single text."""
        return expand_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - length + 1, 0)
        )

    def run_hashes(
        self, ngram_starts: np.ndarray, lengths: np.ndarray | int, lane: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of each word n-gram. Lanes 0 and 1 give independent hashes."""
        base = _BASES[lane]
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self._digests[:, lane][self._codes] * _powers(base, len(self)),
            out=prefix_sums[1:],
        )
        inverse_powers = _powers(pow(base, -1, 2**64), len(self) + 1)

        def hash_chunk(offset: int) -> np.ndarray:
            starts, ends = (
                ngram_starts + np.minimum(lengths, offset + delta)
                for delta in (0, _WORDS_PER_POLYNOMIAL)
            )
            return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]

        hashes = mix64(hash_chunk(0))
        for offset in range(
            _WORDS_PER_POLYNOMIAL, np.max(lengths, initial=0), _WORDS_PER_POLYNOMIAL
        ):
            hashes = np.where(
                lengths > offset, mix64(hashes + hash_chunk(offset)), hashes
            )
        return hashes
