"""Dense clusters of near-duplicate vectors, whose links can be counted without pairwise comparison.

Angular distance satisfies the triangle inequality. All vectors within half the threshold angle of
a centroid (the cluster's core) are therefore linked to each other, and their remaining neighbours
lie within 1.5 times that angle of the centroid (the cluster's border).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Minimum number of seeds per core, which bounds the number of clusters.
MIN_SEEDS = 8
# Tolerance well above the floating-point error of a cosine similarity.
MARGIN = 1e-9


@dataclass(frozen=True)
class DenseClusters:
    """Unit centroids (``centres``) and their blocking keys (``kinds``). No link spans two cores."""

    centres: np.ndarray
    kinds: np.ndarray
    cosine: float

    @classmethod
    def find(
        cls, sample: np.ndarray, kinds: np.ndarray, cosine: float, n_seeds: int
    ) -> DenseClusters:
        """Detect dense clusters among the first ``n_seeds`` of a shuffled sample of unit vectors.

        The sample only affects performance, never which vectors are linked.
        """
        clusters = cls(sample[:0], kinds[:0], cosine)
        seeds = sample[:n_seeds]
        is_link = (seeds @ seeds.T >= cosine) & (
            kinds[:n_seeds, None] == kinds[:n_seeds]
        )
        degrees = is_link.sum(axis=1)
        while degrees.max(initial=0) >= MIN_SEEDS:
            seed = degrees.argmax()
            degrees[is_link[seed]] = degrees[seed] = 0
            same_key = kinds == kinds[seed]
            centroid = sample[same_key & (sample @ seeds[seed] >= cosine - MARGIN)].sum(
                axis=0
            )
            centroid /= np.linalg.norm(centroid)
            in_core = same_key[:n_seeds] & (
                seeds @ centroid >= clusters._cosine_at(0.5) + MARGIN
            )
            other_centroids = clusters.centres[clusters.kinds == kinds[seed]]
            is_separated = (
                other_centroids @ centroid < clusters._cosine_at(2) - MARGIN
            ).all()
            if is_separated and in_core.sum() >= MIN_SEEDS:
                centroids = np.vstack([clusters.centres, centroid])
                clusters = cls(
                    centroids, np.append(clusters.kinds, kinds[seed]), cosine
                )
        return clusters

    def __len__(self) -> int:
        return len(self.centres)

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def place(
        self, unit_vectors: np.ndarray, kinds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an in-core flag and a cluster membership mask for each vector.

        The mask marks the cluster whose core contains the vector or, if there is none, every
        cluster whose border contains it.
        """
        similarities = np.where(
            kinds[:, None] == self.kinds, unit_vectors @ self.centres.T, -np.inf
        )
        core_mask = similarities >= self._cosine_at(0.5) + MARGIN
        in_core = core_mask.any(axis=1)
        return in_core, np.where(
            in_core[:, None], core_mask, similarities >= self._cosine_at(1.5) - MARGIN
        )

    def _cosine_at(self, angle_factor: float) -> float:
        return math.cos(min(math.pi, angle_factor * math.acos(self.cosine)))
