"""Plan sequence packing from a histogram of piece lengths (Krell et al., 2021).

Runtime and plan size depend on the window length, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

from lexweave.llm.arrays import list_parent_indices, concat_ranges


class Slot(NamedTuple):
    """Space for ``repeats`` pieces of one ``length`` at ``offset`` in each sequence of a range."""

    length: int
    first_sequence: int
    n_sequences: int
    repeats: int
    offset: int


def plan_slots(histogram: np.ndarray, n_classes: int, depth: int) -> list[Slot]:
    """Allocate slots for exactly ``histogram[length]`` pieces of each length.

    The histogram's last index is the window length. Lengths are rounded up into at most
    ``n_classes`` size classes. Non-negative least squares determines how often to repeat each
    combination of up to ``depth`` classes that fills a window. Pieces left over after rounding
    those counts are packed with best-fit decreasing.
    """
    window = len(histogram) - 1
    class_width = -(-window // n_classes)
    classes = np.minimum(
        -(-np.arange(window + 1) // class_width), window // class_width
    )
    demand = np.bincount(classes, histogram)
    combinations = exact_fit_combinations(demand > 0, depth)
    # Weight residuals by token count, since short leftover pieces are easy to place.
    counts = nonnegative_least_squares(
        combinations, demand, np.linspace(0, 1, len(demand))
    )

    builder = _SlotPlanBuilder(histogram)
    lengths_by_class = [
        np.flatnonzero(classes == class_id)[::-1].tolist()
        for class_id in range(len(demand))
    ]
    for index in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]:
        builder.repeat(
            [
                lengths_by_class[class_id]
                for class_id in combinations[index]
                if class_id
            ],
            round(counts[index]),
        )
    for length in range(window, 0, -1):
        builder.fit_tightly(length)
    return builder.slots


def exact_fit_combinations(is_present: np.ndarray, depth: int) -> np.ndarray:
    """Enumerate combinations of up to ``depth`` present classes that sum to the largest class.

    Each row is in descending order and padded with zeros.
    """
    capacity = len(is_present) - 1
    rows = np.empty((1, 0), int)
    remaining = np.array([capacity])
    previous = np.array([capacity])
    for depth_left in range(depth, 0, -1):
        min_class = -(-remaining // depth_left)
        n_choices = np.maximum(np.minimum(previous, remaining) - min_class + 1, 0)
        parents = list_parent_indices(n_choices)
        choices = concat_ranges(min_class, n_choices)
        is_valid = is_present[choices] | (choices == 0)
        parents = parents[is_valid]
        previous = choices[is_valid]
        rows = np.column_stack([rows[parents], previous])
        remaining = remaining[parents] - previous
    return rows


def nonnegative_least_squares(
    combinations: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve for the non-negative combination counts that best approximate the demand.

    Uses the Lawson-Hanson active-set method. The solution has no more nonzero counts than there
    are classes, so rounding introduces little error. Class 0 must have weight 0.
    """
    target = demand * weights
    selected, counts = np.empty(0, int), np.empty(0)
    columns = np.empty((0, len(demand)))
    gram_inv = np.empty((0, 0))
    for _ in range(10 * len(demand) if len(combinations) else 0):
        neg_gradient = ((target - counts @ columns) * weights)[combinations].sum(axis=1)
        entering = neg_gradient.argmax()
        column = np.bincount(combinations[entering], minlength=len(demand)) * weights
        # Update the inverse Gram matrix incrementally as columns are added and removed.
        projection_coeffs = np.append(gram_inv @ (columns @ column), -1)
        schur_complement = np.sum((column - projection_coeffs[:-1] @ columns) ** 2)
        if neg_gradient[entering] <= 1e-7 * target.max() or schur_complement <= 1e-12:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            projection_coeffs, projection_coeffs / schur_complement
        )
        selected = np.append(selected, entering)
        counts = np.append(counts, 0)
        columns = np.vstack([columns, column])
        while (unconstrained := gram_inv @ (columns @ target)).min() < 0:
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = counts[negative] / (counts[negative] - unconstrained[negative])
            leaving = negative[step_sizes.argmin()]
            keep_mask = np.arange(len(selected)) != leaving
            counts = (counts + step_sizes.min() * (unconstrained - counts))[keep_mask]
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            selected = selected[keep_mask]
            columns = columns[keep_mask]
            gram_inv = gram_inv[keep_mask][:, keep_mask]
        counts = unconstrained
    return np.bincount(selected, counts, minlength=len(combinations))


class _SlotPlanBuilder:
    """Builds a slot plan, tracking consecutive sequences with the same layout as one range."""

    def __init__(self, histogram: np.ndarray):
        self.slots: list[Slot] = []
        self._window = len(histogram) - 1
        self._left = histogram.tolist()
        self._n_sequences = 0
        # (free space, first sequence, number of sequences), sorted by ascending free space.
        self._unfilled: list[tuple[int, int, int]] = []

    def repeat(self, classes: list[list[int]], count: int) -> None:
        """Allocate up to ``count`` sequences with one piece per class, until pieces run out."""
        while count:
            length_counts = Counter()
            for class_lengths in classes:
                available = [
                    candidate
                    for candidate in class_lengths
                    if self._left[candidate] > length_counts[candidate]
                ]
                if not available:
                    return
                length_counts[available[0]] += 1
            n_sequences = min(
                count,
                *(
                    self._left[length] // repeats
                    for length, repeats in length_counts.items()
                ),
            )
            first_sequence = self._open(n_sequences)
            free_space = self._window
            for length, repeats in length_counts.items():
                free_space = self._fill(
                    length, repeats, free_space, first_sequence, n_sequences
                )
            self._offer(free_space, first_sequence, n_sequences)
            count -= n_sequences

    def fit_tightly(self, length: int) -> None:
        """Place the remaining pieces of ``length`` in the fullest sequences they fit (best fit)."""
        while n_remaining := self._left[length]:
            best_fit_index = bisect_left(self._unfilled, (length,))
            if best_fit_index < len(self._unfilled):
                free_space, first_sequence, n_sequences = self._unfilled.pop(
                    best_fit_index
                )
            else:
                n_sequences = max(1, n_remaining // (self._window // length))
                free_space = self._window
                first_sequence = self._open(n_sequences)
            repeats = min(n_remaining, free_space // length)
            n_used = min(n_sequences, n_remaining // repeats)
            self._offer(
                self._fill(length, repeats, free_space, first_sequence, n_used),
                first_sequence,
                n_used,
            )
            self._offer(free_space, first_sequence + n_used, n_sequences - n_used)

    def _open(self, n_sequences: int) -> int:
        self._n_sequences += n_sequences
        return self._n_sequences - n_sequences

    def _fill(
        self,
        length: int,
        repeats: int,
        free_space: int,
        first_sequence: int,
        n_sequences: int,
    ) -> int:
        self.slots.append(
            Slot(
                length, first_sequence, n_sequences, repeats, self._window - free_space
            )
        )
        self._left[length] -= n_sequences * repeats
        return free_space - repeats * length

    def _offer(self, free_space: int, first_sequence: int, n_sequences: int) -> None:
        if free_space and n_sequences:
            insort(self._unfilled, (free_space, first_sequence, n_sequences))
