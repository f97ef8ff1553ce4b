"""MinHash sketches of character trigrams.

Computing hundreds of hashes per trigram is too slow in SQL expressions, so this step runs as a
vectorized NumPy UDF over batches of rows.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which spreads every input bit over all 64 output bits."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _hash_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of trigram hashes for all texts, and each text's start offset in that array."""
    lengths = np.array([len(text) for text in texts])
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.uint64
    ) + np.uint64(1)
    packed = (
        code_points[:-2] << np.uint64(42)
        | code_points[1:-1] << np.uint64(21)
        | code_points[2:]
    )
    boundaries = np.cumsum(lengths)[:-1]
    valid_trigrams = np.delete(packed, np.concatenate([boundaries - 2, boundaries - 1]))
    return _mix64(valid_trigrams), np.cumsum(lengths - 2) - (lengths - 2)


def trigram_sketch(text: Column | str, num_bands: int, hashes_per_band: int) -> Column:
    """Return a struct with the MinHash sketch of a text's trigrams. The text must have at least three characters.

    ``bands`` is an array of LSH band signatures. Two texts with Jaccard similarity ``s`` match in each band
    with probability ``s ** hashes_per_band``. ``low`` and ``high`` form a 128-bit fingerprint in which
    each trigram sets one bit.
    """

    @F.arrow_udf("bands array<bigint>, low bigint, high bigint")
    def sketch(texts: pa.Array) -> pa.Array:
        hashes, offsets = _hash_trigrams(texts.to_pylist())
        multipliers = _mix64(
            np.arange(1, num_bands * hashes_per_band + 1, dtype=np.uint64)
        ) | np.uint64(1)
        signatures = np.zeros((num_bands, len(texts)), np.uint64)
        for hash_index, multiplier in enumerate(multipliers):
            band = hash_index // hashes_per_band
            signatures[band] = _mix64(
                signatures[band] ^ np.minimum.reduceat(hashes * multiplier, offsets)
            )
        band_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * num_bands, signatures.T.ravel().view(np.int64)
        )

        bit = np.uint64(1) << (hashes & np.uint64(63))
        in_high_half = (hashes & np.uint64(64)) > 0
        halves = (
            np.bitwise_or.reduceat(bit * mask, offsets).view(np.int64)
            for mask in (~in_high_half, in_high_half)
        )
        return pa.StructArray.from_arrays(
            [band_lists, *map(pa.array, halves)], ["bands", "low", "high"]
        )

    return sketch(text)
