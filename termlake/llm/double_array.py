"""A word-level double-array trie with state transitions vectorized in NumPy.

Each state is a slot index. Its child for a symbol is at ``base[state] + symbol`` if ``check`` at that slot equals the
state. A transition therefore takes two array reads regardless of the number of phrases, and the whole trie is stored
in a few flat arrays.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termlake.llm.arrays import get_key_offsets, lengths_to_offsets, sum_by_row

# Every failed transition goes to the dead state in slot 0, which has no outgoing transitions.
DEAD, ROOT = 0, 1

# Number of candidate bases tested at once for a state with multiple children.
_TRIES = 512


class _SlotAllocator:
    """Assigns each state a base that maps all of its children to free slots."""

    def __init__(self):
        self.free = np.arange(2 * _TRIES) > ROOT
        self._start, self._children = 0, 0

    def _reach(self, size: int) -> None:
        if size > len(self.free):
            self.free = np.append(
                self.free, np.ones(max(size - len(self.free), len(self.free)), bool)
            )

    def fit(self, symbols: np.ndarray) -> int:
        """Allocate a base by first fit. Expects states by descending child count, and rescans when that count halves."""
        if not len(symbols) > self._children // 2 > 0:
            self._start, self._children = 0, max(len(symbols), 2)
        offsets = symbols - symbols[0]
        while True:
            self._reach(self._start + _TRIES + offsets[-1])
            candidates = self._start + np.flatnonzero(
                self.free[self._start : self._start + _TRIES]
            )
            num_tested = 1
            while len(candidates) and num_tested < len(offsets):
                candidates = candidates[
                    self.free[
                        candidates + offsets[num_tested : 8 * num_tested, None]
                    ].all(axis=0)
                ]
                num_tested *= 8
            if len(candidates):
                self.free[candidates[0] + offsets] = False
                return candidates[0] - symbols[0]
            self._start += _TRIES

    def fill_holes(self, symbols: np.ndarray) -> np.ndarray:
        """Return bases for single-child states, which can use any free slot."""
        self._reach(np.count_nonzero(~self.free) + len(symbols))
        return np.flatnonzero(self.free)[: len(symbols)] - symbols


def _build_tree(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parent and symbol of each non-root node, sorted by both, and the terminal node of each path."""
    lengths = np.diff(offsets)
    nodes = np.zeros(len(offsets) - 1, np.int64)
    edges = np.zeros(0, np.int64)
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > depth)
        level_edges, inverse = np.unique(
            nodes[active] << 32 | symbols[offsets[active] + depth], return_inverse=True
        )
        nodes[active], edges = 1 + len(edges) + inverse, np.append(edges, level_edges)
    return edges >> 32, edges & 0xFFFFFFFF, nodes


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie of word sequences. Symbols are indices into ``alphabet``; ``accepting`` holds each path's final state."""

    alphabet: pa.Array
    base: np.ndarray
    check: np.ndarray
    accepting: np.ndarray

    @classmethod
    def of(cls, paths: pa.ListArray) -> Self:
        words = paths.flatten().dictionary_encode()
        # Assign the lowest symbols to frequent words so that most states have their children close together.
        by_frequency = np.argsort(-np.bincount(words.indices.to_numpy()), kind="stable")
        symbols = np.argsort(by_frequency)[words.indices.to_numpy()]
        parents, symbols, terminal_nodes = _build_tree(
            symbols, lengths_to_offsets(paths.value_lengths().to_numpy())
        )

        internal_nodes, offsets = get_key_offsets(parents)
        child_counts = np.diff(offsets)
        bases = np.zeros(len(parents) + 1, np.int64)
        allocator = _SlotAllocator()
        for i in np.argsort(-child_counts, kind="stable")[
            : np.count_nonzero(child_counts > 1)
        ]:
            bases[internal_nodes[i]] = allocator.fit(
                symbols[offsets[i] : offsets[i + 1]]
            )
        bases[internal_nodes[child_counts == 1]] = allocator.fill_holes(
            sum_by_row(symbols, offsets)[child_counts == 1]
        )

        states = np.append(ROOT, bases[parents] + symbols).astype(np.int32)
        base = np.zeros(states.max() + 2, np.int32)
        check = np.full(states.max() + 2, -1, np.int32)
        base[states], check[states[1:]] = bases, states[parents]
        return cls(
            words.dictionary.take(by_frequency), base, check, states[terminal_nodes]
        )

    @property
    def nbytes(self) -> int:
        return sum(array.nbytes for array in vars(self).values())

    def symbols(self, distinct_words: pa.Array) -> np.ndarray:
        """Map words to symbols. Out-of-vocabulary words get a sentinel that points past the last slot."""
        indices = (
            pc.index_in(self.alphabet, distinct_words)
            .fill_null(len(distinct_words))
            .to_numpy()
        )
        symbols = np.full(
            len(distinct_words) + 1, len(self.check) + len(self.alphabet), np.int32
        )
        symbols[indices] = np.arange(len(indices))
        return symbols[:-1]

    def advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by its symbol. Clipping is safe because the first and last slots never hold a child."""
        slots = self.base.take(states) + symbols
        return np.where(self.check.take(slots, mode="clip") == states, slots, DEAD)
