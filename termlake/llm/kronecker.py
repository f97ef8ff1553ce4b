"""Exact inner products of integer vectors, computed several per multiplication using Kronecker substitution.

For each dimension, the values of several candidates are offset by a bias and packed into the bit fields of one
wide integer. Multiplying it by an anchor's component multiplies every field, and summing over the dimensions
leaves one candidate's inner product in each field. Fields are sized for the largest possible product. Partial
sums may overflow into adjacent fields, but integer addition is order-independent, so the final fields are exact.

Packed integers are machine words if a field fits in one, and arbitrary-precision Python integers otherwise.
"""

from collections.abc import Iterator
from fractions import Fraction
from math import floor, isqrt

import numpy as np
import pyarrow as pa

from termlake.llm.arrays import lengths_to_offsets, sum_by_row
from termlake.llm.vectors import to_padded_matrices

_WORD_BITS = 64
_LONG_INTEGER_BITS = 4096

# The inner product of two vectors with squared norms below this limit fits in a machine word.
_MAX_REGULAR_SQUARED_NORM = 2.0**60


class IntegerVectors:
    """Vectors with each component ``x`` quantized to ``floor(scale * x)``, grouped by dimension and magnitude.

    Vectors with very many or very large components are grouped separately so they add no overhead to the rest.

    Attributes:
        groups: (row indices, matrix) pairs. Shorter vectors in each matrix are zero-padded.
    """

    def __init__(self, vectors: pa.ChunkedArray, scale: int):
        vectors = vectors.combine_chunks()
        dims = vectors.value_lengths().to_numpy()
        squares = (
            scale * np.abs(vectors.flatten().to_numpy(), dtype=float).clip(max=2**32)
            + 1
        ) ** 2
        may_overflow = (
            sum_by_row(
                squares * np.repeat(dims, dims) >= _MAX_REGULAR_SQUARED_NORM,
                lengths_to_offsets(dims),
            )
            > 0
        )
        group_keys = 2 * np.frexp(dims)[1] + may_overflow
        quantize_exact = np.frompyfunc(
            lambda value: floor(Fraction(value) * scale), 1, 1
        )
        self.count, self.groups = len(vectors), []
        for group_key in np.unique(group_keys):
            rows = np.flatnonzero(group_keys == group_key)
            values = to_padded_matrices(vectors.take(rows))[0].astype(float)
            self.groups.append(
                (
                    rows,
                    (
                        quantize_exact(values)
                        if may_overflow[rows[0]]
                        else np.floor(scale * values).astype(np.int64)
                    ),
                )
            )


def _max_squared_norm(vectors: np.ndarray) -> int:
    return int((vectors * vectors).sum(axis=1).max())


class PackedCandidates:
    """Candidate vectors packed into bit fields wide enough for inner products with any of the given anchors.

    Attributes:
        fields: the number of candidates per packed integer, and therefore per multiplication.
    """

    def __init__(self, candidates: np.ndarray, anchors: np.ndarray):
        self._count = len(candidates)
        self._components = min(candidates.shape[1], anchors.shape[1])
        candidates = candidates[:, : self._components]
        self._bias = int(np.abs(candidates).max())
        # Cauchy-Schwarz bound on the absolute value of any inner product.
        self._reach = max(
            isqrt(_max_squared_norm(candidates) * _max_squared_norm(anchors)),
            self._bias,
            1,
        )
        self._width = (2 * self._reach).bit_length()
        fits_in_word = object not in (candidates.dtype, anchors.dtype)
        self._type = np.int64 if fits_in_word else object
        self.fields = max(
            1, (_WORD_BITS if fits_in_word else _LONG_INTEGER_BITS) // self._width
        )

        biased = np.zeros(
            (-(-self._count // self.fields) * self.fields, self._components), self._type
        )
        biased[: self._count] = candidates + self._bias
        self._shifts = (self._width * np.arange(self.fields)).astype(self._type)
        self._packed = (
            biased.reshape(self.fields, -1, self._components)
            << self._shifts[:, None, None]
        ).sum(axis=0)

    def products(self, anchors: np.ndarray) -> np.ndarray:
        """Return the inner product matrix, with one row per anchor and one column per candidate."""
        anchors = anchors[:, : self._components].astype(self._type)
        # Remove the bias term from each field and add an offset to keep it non-negative.
        correction = (self._reach - self._bias * anchors.sum(axis=1)) * (
            1 << self._shifts
        ).sum()
        sums = anchors @ self._packed.T + correction[:, None]
        fields = sums[:, None, :] >> self._shifts[:, None] & (1 << self._width) - 1
        return fields.reshape(len(anchors), -1)[:, : self._count] - self._reach


def iter_inner_products(
    anchors: IntegerVectors, candidates: IntegerVectors
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each anchor's row index and inner products with all candidates, computing about a million per batch."""
    batch_size = max(1, (1 << 20) // candidates.count)
    for anchor_rows, matrix in anchors.groups:
        packed = [
            PackedCandidates(candidate_matrix, matrix)
            for _, candidate_matrix in candidates.groups
        ]
        input_order = np.argsort(
            np.concatenate([rows for rows, _ in candidates.groups])
        )
        for start in range(0, len(matrix), batch_size):
            blocks = [
                group.products(matrix[start : start + batch_size]) for group in packed
            ]
            yield from zip(
                anchor_rows[start:],
                blocks[0] if len(blocks) == 1 else np.hstack(blocks)[:, input_order],
            )
