"""Plan how to pack pieces into as few sequences as possible, using only a histogram of their lengths.

A configuration is a list of lengths that fit into one sequence. The linear program (LP) minimizes the total
amount of configurations needed to cover every length. There are too many to enumerate, so it is solved with
multiplicative weights: a length's weight decays as it is covered, a knapsack over the weights prices the
configurations, and the highest-value ones are added incrementally. The fractional solution is then rounded
to whole sequences, and the remaining pieces are packed with best-fit decreasing.

Time and memory depend only on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from math import ceil, exp

import numpy as np

Configuration = tuple[int, ...]

# Maximum fraction of a length's pieces covered in one step.
STEP_SIZE = 1 / 4

# Fully covering a length multiplies its weight by exp(-decay). A low rate finds the tightest packings, while a high
# rate handles lengths that are hard to pack. The rates are tried in order until the slack is small enough.
DECAYS = (0.02, 0.25, 2)
MIN_SLACK = 0.0001

# A configuration is accepted if its value is at least this fraction of the best value.
NEAR_BEST_RATIO = 0.98

# Initial weights are the length to this power. An exponent above 1 saves short pieces, which fill any gap, for last.
INITIAL_EXPONENT = 1.02

# Rounding is tried once per tolerance, using only configurations that leave at most that fraction of capacity unused.
GAP_TOLERANCES = (1, 1 / 16, 1 / 128, 1 / 1024, 0)


@dataclass(frozen=True)
class PackingPlan:
    """The number of ``sequences`` per configuration, and how many of them came from the LP solution."""

    sequences: Counter[Configuration]
    from_program: int

    def __len__(self) -> int:
        return self.sequences.total()


class _Knapsack:
    """Unbounded knapsack, solved for every capacity by dynamic programming. A weight of 0 represents unused space."""

    def __init__(self, weights: np.ndarray):
        self.values = np.zeros(len(weights))
        self._usable = (weights > 0).tolist()
        self._last = [0] * len(weights)
        reversed_weights = weights[:0:-1].copy()
        for capacity in range(1, len(weights)):
            candidate_values = self.values[:capacity] + reversed_weights[-capacity:]
            remainder = int(candidate_values.argmax())
            self.values[capacity], self._last[capacity] = (
                candidate_values[remainder],
                capacity - remainder,
            )

    def filling(self, capacity: int) -> Iterator[int]:
        while capacity:
            if self._usable[self._last[capacity]]:
                yield self._last[capacity]
            capacity -= self._last[capacity]


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int, decay: float
) -> dict[Configuration, float]:
    """Approximately solve the LP, returning fractional configuration amounts that cover each length exactly."""
    uncovered = dict.fromkeys(histogram, 1.0)
    weights = [0.0] * (capacity + 1)
    amounts = defaultdict(float)
    for length in histogram:
        weights[length] = length**INITIAL_EXPONENT

    def add_configuration(configuration: Configuration) -> None:
        coverage = {
            length: copies / histogram[length]
            for length, copies in Counter(configuration).items()
        }
        max_amount = min(
            uncovered[length] / fraction for length, fraction in coverage.items()
        )
        amount = min(max_amount, max(STEP_SIZE / max(coverage.values()), 1))
        amounts[configuration] += amount
        for length, fraction in coverage.items():
            uncovered[length] -= amount * fraction
            weights[length] *= (
                exp(-decay * amount * fraction) if uncovered[length] > 1e-12 else 0
            )

    while any(weights):
        prices = np.array(weights)
        knapsack = _Knapsack(prices)
        min_value = NEAR_BEST_RATIO * knapsack.values[-1]
        # A single DP table gives the value of the best configuration containing each length.
        best_values = np.where(prices > 0, prices + knapsack.values[::-1], 0)
        for length in np.argsort(-best_values, kind="stable")[
            : np.count_nonzero(best_values >= min_value)
        ].tolist():
            configuration = tuple(
                sorted([length, *knapsack.filling(capacity - length)], reverse=True)
            )
            current_weights = [weights[item] for item in configuration]
            if all(current_weights) and sum(current_weights) >= min_value:
                add_configuration(configuration)
    return amounts


def _round_solution(
    amounts: Iterable[tuple[Configuration, float]], remaining: Counter[int]
) -> Counter[Configuration]:
    """Round the amounts down, then up by largest remainder while pieces are available. Mutates ``remaining``."""
    by_fraction = sorted(amounts, key=lambda item: -(item[1] % 1))
    sequences = Counter()
    for round_fn in (int, ceil):
        for configuration, amount in by_fraction:
            demand = Counter(configuration).items()
            count = min(
                round_fn(amount) - sequences[configuration],
                *(remaining[length] // n for length, n in demand)
            )
            sequences[configuration] += count
            for length, copies in demand:
                remaining[length] -= count * copies
    return +sequences


def best_fit(
    histogram: Mapping[int, int], capacity: int, initial: Mapping[Configuration, int]
) -> Counter[Configuration]:
    """Extend the ``initial`` packing using best-fit decreasing. Pieces of equal length are placed in bulk."""
    by_free_space: dict[int, Counter[Configuration]] = {}
    free_spaces: list[int] = []

    def add_sequences(configuration: Configuration, count: int) -> None:
        free_space = capacity - sum(configuration)
        if count and configuration:
            if free_space not in by_free_space:
                insort(free_spaces, free_space)
            by_free_space.setdefault(free_space, Counter())[configuration] += count

    def pop_best_fit(length: int) -> tuple[Configuration, int] | None:
        index = bisect_left(free_spaces, length)
        if index == len(free_spaces):
            return None
        entry = by_free_space[free_spaces[index]].popitem()
        if not by_free_space[free_spaces[index]]:
            del by_free_space[free_spaces.pop(index)]
        return entry

    for configuration, count in initial.items():
        add_sequences(configuration, count)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            configuration, count = pop_best_fit(length) or ((), remaining)
            copies = min((capacity - sum(configuration)) // length, remaining)
            num_filled = min(count, remaining // copies)
            add_sequences(configuration + (length,) * copies, num_filled)
            add_sequences(configuration, count - num_filled)
            remaining -= num_filled * copies
    return Counter(
        {
            configuration: n
            for bucket in by_free_space.values()
            for configuration, n in bucket.items()
        }
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> PackingPlan:
    """Build a packing plan for exactly the pieces in a histogram. Lengths must be between 1 and ``capacity``.

    The plan is deterministic for a given histogram, and never uses more sequences than best-fit decreasing alone.
    """
    histogram = {length: count for length, count in sorted(histogram.items()) if count}
    lower_bound = ceil(
        sum(length * count for length, count in histogram.items()) / capacity
    )
    plans = []
    for decay in DECAYS:
        amounts = solve_relaxation(histogram, capacity, decay).items()
        for gap in GAP_TOLERANCES:
            remaining = Counter(histogram)
            rounded = _round_solution(
                (item for item in amounts if sum(item[0]) >= (1 - gap) * capacity),
                remaining,
            )
            plans.append(
                PackingPlan(best_fit(remaining, capacity, rounded), rounded.total())
            )
        if min(map(len, plans)) <= lower_bound * (1 + MIN_SLACK):
            break
    return min(*plans, PackingPlan(best_fit(histogram, capacity, {}), 0), key=len)
