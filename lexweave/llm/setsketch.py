"""SetSketch (Ertl, 2021): a mergeable, locality-sensitive sketch with two bytes per register.

Each element generates an exponentially distributed value per register, and each register stores
the quantized logarithm of its minimum. Similar sets have many equal registers.
"""

import math

import numpy as np

from lexweave.llm.arrays import GOLDEN_RATIO_64, mix64, list_parent_indices

N_REGISTERS = 128
# With quantization this fine, registers of unrelated sets collide only once in 4,000 times, which
# avoids spurious LSH band collisions even across many billions of sets.
BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")


def sketch(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set yields all zeros.

    Each element generates its values in ascending order using exponential spacings, and assigns
    each to a random register. It stops early once its value exceeds every register minimum of its
    set, which happens almost immediately for large sets.
    """
    minima = np.full((len(offsets) - 1, N_REGISTERS), np.inf)
    set_indices = list_parent_indices(np.diff(offsets))
    last_arrivals = np.zeros(len(elements))
    n_drawn = 0
    while len(elements):
        draw_indices = np.arange(n_drawn, n_drawn + n_drawn // 2 + 1, dtype=np.uint64)[
            :, None
        ]
        hashes = mix64(elements + draw_indices * GOLDEN_RATIO_64)
        uniform = ((hashes >> 11).view(np.int64) + 0.5) / 2**53
        arrivals = last_arrivals - np.cumsum(np.log(uniform), axis=0) / (
            RATE * N_REGISTERS
        )
        register_indices = set_indices * N_REGISTERS + (
            hashes & (N_REGISTERS - 1)
        ).view(np.int64)
        np.minimum.at(minima.ravel(), register_indices.ravel(), arrivals.ravel())
        active = np.flatnonzero(arrivals[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_arrivals = arrivals[-1, active]
        n_drawn += len(draw_indices)
    levels = np.floor(1 - np.log(minima) / math.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_width(similarity: float, max_miss_rate: float) -> int:
    """Return the widest LSH band with a false negative rate <= ``max_miss_rate``.

    The rate is for pairs with the given ``similarity``. Falls back to 1 if no width qualifies.
    """
    widths = range(1, N_REGISTERS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - similarity**width) ** (N_REGISTERS // width) <= max_miss_rate
    ]
    return max(valid_widths, default=1)


class JointLikelihood:
    """Maximum likelihood estimator of Jaccard similarity from sketch pairs and exact set sizes.

    It uses the number of registers that are higher on each side, not just the number that match.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        n_left: np.ndarray,
        n_right: np.ndarray,
    ):
        self._higher = np.stack(
            [(left > right).sum(axis=1), (right > left).sum(axis=1)]
        )
        self._equal = N_REGISTERS - self._higher.sum(axis=0)
        self._shares = np.stack([n_left, n_right]) / (n_left + n_right)
        self._highest = np.minimum(n_left, n_right) / np.maximum(n_left, n_right)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        exclusive_fractions = np.maximum(
            self._shares - self._shares[::-1] * similarity, 1e-12
        )
        p_higher = -np.log1p(-exclusive_fractions * (BASE - 1) / BASE) / math.log(BASE)
        return (self._higher * np.log(p_higher)).sum(axis=0) + self._equal * np.log1p(
            -p_higher.sum(axis=0)
        )

    def estimate(self) -> np.ndarray:
        """Estimate similarity to about three decimals by bisection on the log-likelihood slope."""
        low = np.zeros(len(self._highest))
        width = self._highest
        for _ in range(10):
            width = width / 2
            mid, epsilon = low + width, width / 100
            is_increasing = self.log_likelihood(mid + epsilon) > self.log_likelihood(
                mid - epsilon
            )
            low = np.where(is_increasing, mid, low)
        return low + width / 2

    def may_reach(self, threshold: float, max_miss_rate: float) -> np.ndarray:
        """Return a mask of pairs that may reach ``threshold``, using a likelihood-ratio test.

        A pair passes if its estimate reaches the threshold or is at most ``1 / max_miss_rate``
        times as likely. Pairs whose set sizes rule out the threshold never pass.
        """
        capped_estimate = np.minimum(self.estimate(), threshold)
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(
            capped_estimate
        )
        return (log_ratio >= math.log(max_miss_rate)) & (
            self._highest >= threshold - 1e-9
        )
