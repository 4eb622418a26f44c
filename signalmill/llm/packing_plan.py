"""Plan sequence packing from a length histogram using non-negative least squares (after Krell et al., 2021).

A *pattern* lists the piece lengths packed into one sequence. Planning cost depends on the capacity rather than
the corpus size: there are about ``capacity ** 2 / 12`` patterns of up to three pieces.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

PackingPlan = Counter[tuple[int, ...]]

_ITERATIONS = 100


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Return a repeat count for each pattern such that every length has exactly ``histogram[length]`` slots.

    The last index of ``histogram`` is the capacity.
    """
    capacity = len(histogram) - 1
    patterns = _full_patterns(histogram)
    # Round the cumulative sum to carry fractions forward; rounding counts individually would zero out most of them.
    repeats = np.diff(
        np.rint(np.cumsum(_fit_repeats(patterns, histogram))), prepend=0
    ).astype(np.int64)

    plan = PackingPlan()
    remaining = histogram.tolist()
    for lengths, target_repeats in zip(
        patterns.T[repeats > 0].tolist(), repeats[repeats > 0].tolist(), strict=True
    ):
        pattern = tuple(filter(None, lengths))
        plan[pattern] = min(
            target_repeats,
            *(remaining[length] // pattern.count(length) for length in pattern)
        )
        for length in pattern:
            remaining[length] -= plan[pattern]
    return plan + _best_fit_decreasing(remaining, capacity)


def _full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return one column per pattern of up to three observed lengths that exactly fills a sequence; 0 means no piece."""
    capacity = len(histogram) - 1
    is_usable = (histogram > 0) | (np.arange(capacity + 1) == 0)
    lengths = np.flatnonzero(is_usable).astype(np.int32)[::-1]
    first, second = np.meshgrid(
        lengths[3 * lengths >= capacity],
        lengths[2 * lengths <= capacity],
        indexing="ij",
    )
    third = capacity - first - second
    is_descending = (first >= second) & (second >= third) & (third >= 0)
    patterns = np.stack(
        [first[is_descending], second[is_descending], third[is_descending]]
    ).astype(np.int64)
    return patterns[:, is_usable[patterns[2]]]


def _fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts by least squares, weighting each length's squared error by the inverse of its count.

    The multiplicative updates of Daube-Witherspoon and Muehllehner keep the solution non-negative.
    """
    weights = 1 / np.maximum(histogram, 1)
    weights[0] = 0
    demand = (weights * histogram)[patterns].sum(axis=0)
    repeats = np.ones(patterns.shape[1])
    for _ in range(_ITERATIONS):
        slot_counts = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
        )
        repeats *= demand / (weights * slot_counts)[patterns].sum(axis=0)
    return repeats


def _best_fit_decreasing(counts: list[int], capacity: int) -> PackingPlan:
    """Apply best-fit decreasing bin packing, filling sequences with identical patterns in bulk."""
    open_sequences: list[tuple[int, tuple[int, ...], int]] = []
    for length in range(capacity, 0, -1):
        remaining = counts[length]
        while remaining:
            best_fit_idx = bisect_left(open_sequences, (length,))
            free_space, pattern, num_sequences = (
                open_sequences.pop(best_fit_idx)
                if best_fit_idx < len(open_sequences)
                else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            remaining -= num_filled * per_sequence
            insort(
                open_sequences,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if pattern and num_sequences > num_filled:
                insort(
                    open_sequences, (free_space, pattern, num_sequences - num_filled)
                )
    plan = PackingPlan()
    for _, pattern, num_sequences in open_sequences:
        plan[pattern] += num_sequences
    return plan
