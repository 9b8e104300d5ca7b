"""Build a sequence packing plan from a histogram of piece lengths.

A *pattern* lists the piece lengths in one sequence. Planning cost depends on the sequence length,
not on the number of documents.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

_TOLERANCE = 1e-9
_STEPS_PER_LENGTH = 6


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return a repeat count per pattern that gives every piece in the histogram exactly one slot.

    Repeat counts for all patterns of up to three pieces that fill a sequence are fitted to the
    histogram, rounded down and capped by the available pieces. The remainder is packed with
    best-fit decreasing. Rounding up would spend short pieces on marginal patterns when they are
    needed to fill the last gaps.
    """
    if not all(1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    supply = np.zeros(capacity + 1)
    supply[list(histogram)] = list(histogram.values())
    patterns = enumerate_full_patterns(np.flatnonzero(supply), capacity)
    selected, repeat_counts = fit_repeat_counts(patterns, supply)

    plan, remaining = Counter(), Counter(histogram)
    for index in np.argsort(-repeat_counts, kind="stable"):
        pattern = tuple(
            length for length in patterns[selected[index]].tolist() if length
        )
        required = Counter(pattern)
        target_count = math.floor(round(repeat_counts[index], 4))
        n_sequences = min(
            target_count, *(remaining[length] // n for length, n in required.items())
        )
        plan[pattern] += n_sequences
        remaining.subtract({length: n * n_sequences for length, n in required.items()})
    return plan + pack_best_fit_decreasing(+remaining, capacity)


def enumerate_full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return all patterns of up to three lengths that sum to ``capacity``, as zero-padded rows."""
    lengths = np.append(0, lengths)
    is_present = np.zeros(capacity + 1, bool)
    is_present[lengths] = True
    patterns = []
    for shortest in lengths[3 * lengths <= capacity]:
        middle = lengths[(lengths >= shortest) & (2 * lengths <= capacity - shortest)]
        longest = capacity - shortest - middle
        patterns.append(
            np.stack(np.broadcast_arrays(longest, middle, shortest), 1)[
                is_present[longest]
            ]
        )
    return np.concatenate(patterns)


def fit_repeat_counts(
    patterns: np.ndarray, supply: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit repeat counts by non-negative least squares (NNLS), using the active-set method.

    Returns the indices of the selected patterns and their repeat counts. At most as many patterns
    are selected as there are lengths, so the rounding loss is small.
    """
    active = _ActiveSet(patterns, supply)
    repeat_counts = np.zeros(0)
    columns = np.ascontiguousarray(patterns.T)
    for _ in range(_STEPS_PER_LENGTH * len(supply) if len(patterns) else 0):
        residual = supply - active.demand(repeat_counts)
        gains = sum(residual.take(column) for column in columns)
        best = int(gains.argmax())
        if gains[best] <= _TOLERANCE * supply.max() or not active.add(best):
            break
        repeat_counts = np.append(repeat_counts, 0)
        # Step towards the unconstrained optimum, dropping each pattern whose count reaches zero.
        while len(infeasible := np.flatnonzero(active.optimum < 0)):
            step_sizes = repeat_counts[infeasible] / (
                repeat_counts[infeasible] - active.optimum[infeasible]
            )
            repeat_counts += step_sizes.min() * (active.optimum - repeat_counts)
            drop_index = infeasible[step_sizes.argmin()]
            active.drop(drop_index)
            repeat_counts[drop_index] = repeat_counts[-1]
            repeat_counts = np.maximum(repeat_counts[:-1], 0)
        repeat_counts = active.optimum.copy()
    return active.members, repeat_counts


def pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Run best-fit decreasing bin packing, updating identical bins (sequences) as a batch."""
    bins: list[tuple[int, Pattern, int]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(bins, (length,))
            has_fit = index < len(bins)
            free_space, pattern, n_bins = (
                bins.pop(index) if has_fit else (capacity, (), count)
            )
            per_bin = min(free_space // length, count)
            n_filled = min(n_bins, count // per_bin)
            insort(
                bins,
                (
                    free_space - per_bin * length,
                    pattern + (length,) * per_bin,
                    n_filled,
                ),
            )
            if has_fit and n_filled < n_bins:
                insort(bins, (free_space, pattern, n_bins - n_filled))
            count -= per_bin * n_filled
    plan = Counter()
    for _, pattern, n_bins in bins:
        plan[pattern] += n_bins
    return plan


class _ActiveSet:
    """The active patterns and their least-squares ``optimum``, updated incrementally."""

    def __init__(self, patterns: np.ndarray, supply: np.ndarray):
        self._patterns, self._supply = patterns, supply
        self._inverse_gram = np.zeros((len(supply), len(supply)))
        self.members = np.zeros(0, int)
        self.optimum = np.zeros(0)

    def demand(self, repeat_counts: np.ndarray) -> np.ndarray:
        """Count the pieces of each length that the active patterns use at these repeat counts."""
        return self._lengths_used(self.members, repeat_counts)

    def add(self, pattern_index: int) -> bool:
        """Add a pattern, or return False if it is linearly dependent on the active patterns."""
        size = len(self.members)
        column = self._lengths_used([pattern_index], np.ones(1))
        dot_products = column[self._patterns[self.members]].sum(axis=1)
        coefficients = self._inverse_gram[:size, :size] @ dot_products
        schur_complement = column @ column - dot_products @ coefficients
        if schur_complement <= _TOLERANCE:
            return False
        direction = np.append(-coefficients, 1)
        self._inverse_gram[size, :] = self._inverse_gram[:, size] = 0
        self._inverse_gram[: size + 1, : size + 1] += np.outer(
            direction, direction / schur_complement
        )
        step = (column @ self._supply - dot_products @ self.optimum) / schur_complement
        self.optimum = np.append(self.optimum, 0) + step * direction
        self.members = np.append(self.members, pattern_index)
        return True

    def drop(self, index: int) -> None:
        """Remove the member at ``index`` and move the last member into its position."""
        inverse = self._inverse_gram[: len(self.members), : len(self.members)]
        direction = inverse[index] / inverse[index, index]
        inverse -= np.outer(direction, inverse[index])
        self.optimum -= self.optimum[index] * direction
        for values in (inverse, inverse.T, self.optimum, self.members):
            values[index] = values[-1]
        self.optimum, self.members = self.optimum[:-1], self.members[:-1]

    def _lengths_used(
        self, pattern_indices: np.ndarray, repeat_counts: np.ndarray
    ) -> np.ndarray:
        lengths = self._patterns[pattern_indices].ravel()
        length_counts = np.bincount(
            lengths, np.repeat(repeat_counts, 3), len(self._supply)
        )
        length_counts[0] = 0
        return length_counts
