"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

Runtime depends on the sequence capacity, not on the number of documents.
"""

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

_FIT_STEPS = 200


class Pattern(NamedTuple):
    """The piece lengths packed into one sequence, and the number of sequences with this layout."""

    lengths: tuple[int, ...]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[Pattern]:
    """Return patterns that pack exactly ``histogram[length]`` pieces of each length. The last index is the capacity."""
    candidates = enumerate_full_patterns(histogram)
    fitted, residuals = _round_repeats(
        candidates, fit_repeats(candidates, histogram), histogram
    )
    return fitted + pack_residuals(residuals)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that sum to the capacity, as zero-padded columns."""
    capacity = len(histogram) - 1
    is_present = np.concatenate(([True], histogram[1:] > 0))
    patterns = []
    for shortest in np.flatnonzero(is_present[: capacity // 3 + 1]):
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1)
        middle = middle[is_present[middle] & is_present[capacity - shortest - middle]]
        patterns.append(
            np.stack(
                (np.full_like(middle, shortest), middle, capacity - shortest - middle)
            )
        )
    return np.concatenate(patterns, axis=1)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to ``histogram`` using weighted non-negative least squares.

    Errors are measured in tokens, since short residual pieces are easier to pack than long ones.
    Multiplicative updates (Daube-Witherspoon and Muehllehner, 1986) keep the counts non-negative, reduce the error
    on every iteration and avoid materializing the length-by-pattern matrix.
    """
    weights = np.arange(len(histogram)) ** 2 / np.maximum(histogram, 1)
    target = (weights * histogram)[patterns].sum(axis=0)
    # A length appears in one pair but hundreds of triples, so initialize the pair to match their combined weight.
    repeats = (
        np.concatenate(([histogram.sum()], histogram[1:]))
        .astype(float)[patterns]
        .prod(axis=0)
    )
    for _ in range(_FIT_STEPS):
        weighted_counts = weights * sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
        )
        repeats *= target / sum(weighted_counts[lengths] for lengths in patterns)
    return repeats


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Pattern], list[int]]:
    """Round repeats by largest remainder, capped by available pieces. Return the patterns and the residual histogram."""
    residuals, pattern_counts = histogram.tolist(), {}
    floored = np.floor(repeats).astype(np.int64)
    nonzero_idx = np.flatnonzero(floored)
    remainder_order = np.argsort(floored - repeats, kind="stable")
    for order, increments in (
        (nonzero_idx, floored[nonzero_idx]),
        (remainder_order, np.ones_like(remainder_order)),
    ):
        for increment, *lengths in zip(
            *map(memoryview, (increments, *patterns[:, order]))
        ):
            lengths = tuple(length for length in reversed(lengths) if length)
            if count := min(
                increment,
                *(residuals[length] // lengths.count(length) for length in lengths),
            ):
                pattern_counts[lengths] = pattern_counts.get(lengths, 0) + count
                for length in lengths:
                    residuals[length] -= count
    return [Pattern(*pattern) for pattern in pattern_counts.items()], residuals


def pack_residuals(histogram: list[int]) -> list[Pattern]:
    """Pack with best-fit decreasing. Identical sequences are filled in bulk, so runtime does not grow with the counts."""
    capacity = len(histogram) - 1
    bins = [(capacity, Pattern((), sum(histogram)))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, (lengths, repeats) = bins.pop(bisect_left(bins, (length,)))
            pieces_per_bin = min(free_space // length, remaining)
            n_bins = min(repeats, remaining // pieces_per_bin)
            remaining -= n_bins * pieces_per_bin
            insort(
                bins,
                (
                    free_space - pieces_per_bin * length,
                    Pattern(lengths + (length,) * pieces_per_bin, n_bins),
                ),
            )
            if n_bins < repeats:
                insort(bins, (free_space, Pattern(lengths, repeats - n_bins)))
    return [pattern for _, pattern in bins if pattern.lengths]
