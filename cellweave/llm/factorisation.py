"""A second-order factorisation machine for binary classification (Rendle 2010).

Each feature has a linear weight and a low-dimensional latent vector, and pairwise interactions are
dot products of those vectors. The sum over all pairs equals 0.5 * (square of sum - sum of squares),
so scoring a row is linear in its number of features.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from cellweave.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    expand_ranges,
    sum_segments,
)
from cellweave.llm.training import sigmoid

BATCH_ROWS = 32
EPOCHS = 3
MIN_STEPS = 200
INITIAL_STDDEV = 0.02
LEARNING_RATE = 0.2
WEIGHT_DECAY = 1e-3
# A nonzero initial Adagrad accumulator prevents a full-size update for a feature seen only once.
INITIAL_ACCUMULATOR = 1.0


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        """Return the rows at ``indices``, in the given order."""
        positions, offsets = expand_ranges(
            self.offsets[indices], self.offsets[indices + 1] - self.offsets[indices]
        )
        return SparseRows(offsets, self.features[positions], self.values[positions])


@dataclass(frozen=True)
class FactorisationMachine:
    """A model with one row of ``parameters`` per feature: linear weight, then latent factors."""

    parameters: np.ndarray

    @classmethod
    def fit(
        cls, rows: SparseRows, labels: np.ndarray, n_features: int, rank: int, seed: int
    ) -> Self:
        """Minimise logistic loss with Adagrad. Parameters of unseen features remain zero."""
        rng = np.random.default_rng(seed)
        model = cls(np.zeros((n_features, 1 + rank), np.float32))
        seen_features = np.flatnonzero(np.bincount(rows.features))
        model.parameters[seen_features, 1:] = rng.normal(
            0, INITIAL_STDDEV, (len(seen_features), rank)
        )
        accumulator = np.full_like(model.parameters, INITIAL_ACCUMULATOR)
        n_batches = -(-len(labels) // BATCH_ROWS)
        for _ in range(max(EPOCHS, MIN_STEPS // n_batches) if n_batches else 0):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), n_batches
            ):
                features, gradient = model.gradient(
                    rows.take(batch_indices), labels[batch_indices]
                )
                gradient += WEIGHT_DECAY * model.parameters[features]
                accumulator[features] += gradient**2
                model.parameters[features] -= (
                    LEARNING_RATE * gradient / np.sqrt(accumulator[features])
                )
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features in ``rows`` and the gradient of the summed loss for each."""
        logits, terms, sums = self._forward(rows)
        row_ids = offsets_to_segment_ids(rows.offsets)
        grads = sums[row_ids] - terms
        grads[:, 0] = 1
        grads *= ((sigmoid(logits) - labels)[row_ids] * rows.values)[:, None].astype(
            grads.dtype
        )
        features, counts = np.unique(rows.features, return_counts=True)
        return features, sum_segments(
            grads[np.argsort(rows.features)], lengths_to_offsets(counts)
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=0) * rows.values[:, None]
        sums = sum_segments(terms, rows.offsets)
        sum_of_squares = sum_segments(
            np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.offsets
        )
        interactions = 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares)
        return (sums[:, 0] + interactions).astype(np.float64), terms, sums
