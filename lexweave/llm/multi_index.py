"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector has its own codebook. A pair of codewords defines a cell, so ``k`` codewords
per half partition the space into ``k * k`` cells.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lexweave.llm.arrays import lengths_to_offsets, list_parent_indices, concat_ranges

KMEANS_ROUNDS = 10
DISTANCES_PER_BATCH = 2**21


def to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``width`` and return them as L2-normalized float64 rows.

    All values must be finite. Zero vectors remain zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    clipped_lengths = np.minimum(lengths, width)
    matrix = np.zeros((len(vectors), width))
    matrix[list_parent_indices(clipped_lengths), concat_ranges(0, clipped_lengths)] = (
        values[concat_ranges(lengths_to_offsets(lengths)[:-1], clipped_lengths)]
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks of ``side`` codewords each. Cell ``i * side + j`` pairs codewords i and j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_codewords: int) -> MultiIndex:
        """Run k-means on each half of the vectors. Requires at least ``n_codewords`` rows."""
        return cls(
            *(_kmeans(half, n_codewords) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def side(self) -> int:
        return len(self.first)

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def nearest_cells(self, unit_vectors: np.ndarray, n_cells: int) -> np.ndarray:
        """Return each vector's ``n_cells`` nearest cells by distance, starting with its own."""
        return np.vstack(
            [
                self._traverse(batch, n_cells)
                for batch in _parts(unit_vectors, self.side)
            ]
        )

    def visit_ranks(self, unit_vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return an upper bound on the number of cells each vector probes before its given cell."""
        ranks = []
        for vector, cell in zip(unit_vectors, cells):
            (row_dists,), (col_dists,) = self._distances(vector[None])
            distance = row_dists[cell // self.side] + col_dists[cell % self.side]
            ranks.append(
                np.searchsorted(np.sort(col_dists), distance + 1e-12 - row_dists).sum()
                - 1
            )
        return np.array(ranks, np.int64)

    def _distances(self, unit_vectors: np.ndarray) -> list[np.ndarray]:
        halves = np.array_split(unit_vectors, 2, axis=1)
        return [
            _shifted_squared_distances(half, codebook)
            for half, codebook in zip(halves, (self.first, self.second))
        ]

    def _traverse(self, unit_vectors: np.ndarray, n_cells: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorized over all inputs.

        Both codebooks are sorted by distance. The frontier tracks the nearest unvisited cell in
        each grid row, and each step visits the closest of those cells.
        """
        distances = self._distances(unit_vectors)
        rows, columns = (
            np.argsort(half_dists, axis=1)[:, :n_cells] for half_dists in distances
        )
        row_dists, col_dists = map(
            np.take_along_axis, distances, (rows, columns), (1, 1)
        )
        col_dists = np.pad(col_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = row_dists + col_dists[:, :1]
        n_visited = np.zeros(rows.shape, int)
        cells = np.empty((len(unit_vectors), n_cells), np.int32)
        vector_idx = np.arange(len(unit_vectors))
        for step in range(n_cells):
            row = frontier.argmin(axis=1)
            column = n_visited[vector_idx, row]
            cells[:, step] = (
                rows[vector_idx, row] * self.side + columns[vector_idx, column]
            )
            n_visited[vector_idx, row] += 1
            frontier[vector_idx, row] = (
                row_dists[vector_idx, row] + col_dists[vector_idx, column + 1]
            )
        return cells


def random_vectors_at_cosine(unit_vectors: np.ndarray, cosine: float) -> np.ndarray:
    """For each input vector, generate a random vector with the given cosine similarity to it."""
    orthogonal = np.random.default_rng(0).standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def _shifted_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _parts(points: np.ndarray, n_centroids: int) -> list[np.ndarray]:
    return np.array_split(points, len(points) * n_centroids // DISTANCES_PER_BATCH + 1)


def _kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    # Add jitter to separate centroids that are initialized from identical points.
    centroids = rng.choice(points, n_centroids, replace=False)
    centroids += rng.normal(scale=1e-3, size=centroids.shape)
    for _ in range(KMEANS_ROUNDS):
        batches = _parts(points, n_centroids)
        labels = np.concatenate(
            [
                _shifted_squared_distances(batch, centroids).argmin(axis=1)
                for batch in batches
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=n_centroids)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids
