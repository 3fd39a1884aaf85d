"""A generative label model that turns labeling function (LF) votes into probabilistic labels.

Each LF votes or abstains conditional on a latent class and at most one other LF. Modelling these
dependencies prevents LFs that share words or rules from being counted as independent evidence
(data programming, Ratner et al. 2016; tree-augmented naive Bayes, Friedman et al. 1997).

Fitting needs only the count of each distinct vote mask, so one aggregation of the corpus is enough.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from cellweave.llm.training import sigmoid

# Bounds the number of distinct vote masks collected to the driver.
MAX_LABELING_FUNCTIONS = 20
EM_STEPS = 30
# Pseudocount that shrinks each conditional vote rate towards the LF's overall rate.
SMOOTHING = 0.5


@dataclass(frozen=True)
class LabelModel:
    """A fitted model with the ``prior`` probability of class 1 and each LF's parent (-1 for none).

    ``rates[y, p, j]`` is the probability that LF ``j`` votes given class ``y`` and parent vote
    ``p``. ``accuracies`` holds the fraction of each LF's votes that are correct, and
    ``correlations`` holds the pairwise within-class correlations between LFs.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        vote_masks: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        is_positive: Sequence[bool],
    ) -> Self:
        """Fit by expectation maximisation to the ``counts`` of distinct ``vote_masks``.

        ``labels`` holds each entry's ground-truth label, or NaN if unknown; all may be NaN. EM is
        initialised from a majority vote and relearns the dependency structure at every step.
        """
        is_positive = np.array(is_positive)
        votes = _unpack_votes(vote_masks, len(is_positive))
        probs = sigmoid(4 * (votes @ np.where(is_positive, 1, -1) - 1.25))
        for _ in range(EM_STEPS):
            probs = np.where(np.isnan(labels), probs, labels)
            model = cls._most_likely(
                votes, counts * np.stack([1 - probs, probs]), is_positive
            )
            probs = model.posterior(vote_masks)
        return model

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote mask."""
        votes = _unpack_votes(vote_masks, len(self.parents))
        rates = self.rates[
            :, _parent_votes(votes, self.parents), np.arange(len(self.parents))
        ]
        log_lik = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_lik[1] - log_lik[0])

    @classmethod
    def _most_likely(
        cls, votes: np.ndarray, weights: np.ndarray, is_positive: np.ndarray
    ) -> Self:
        """Run the M-step; ``weights[y, b]`` is the expected count for class ``y``, mask ``b``."""
        states = np.stack([1 - votes, votes]).astype(np.float64)
        # joint[y, a, b, i, j]: document count for class y with LF i in state a and LF j in state b.
        joint = np.einsum("yn,ani,bnj->yabij", weights, states, states, optimize=True)
        totals = weights.sum(axis=1)
        parents = _learn_dependency_forest(joint, totals)

        lf_ids = np.arange(votes.shape[1])
        n_votes = weights @ votes
        parent_states = np.stack(
            [1 - _parent_votes(votes, parents), _parent_votes(votes, parents)]
        )
        base_rates = (n_votes.sum(axis=0) + 1) / (totals.sum() + 2)
        pseudocounts = SMOOTHING * (totals + 1)[:, None, None] / (totals.sum() + 2)
        rates = (
            np.einsum("yn,pnj->ypj", weights, parent_states * votes)
            + pseudocounts * base_rates
        ) / (np.einsum("yn,pnj->ypj", weights, parent_states) + pseudocounts)

        expected = (
            n_votes[:, :, None]
            * n_votes[:, None, :]
            / np.maximum(totals, 1e-9)[:, None, None]
        )
        covariance = (joint[:, 1, 1] - expected).sum(axis=0)
        stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
        return cls(
            prior=(totals[1] + 1) / (totals.sum() + 2),
            parents=parents,
            rates=np.clip(rates, 1e-12, 1 - 1e-12),
            accuracies=(n_votes[is_positive.astype(int), lf_ids] + 0.5)
            / (n_votes.sum(axis=0) + 1),
            correlations=covariance / np.outer(stddev, stddev),
        )


def _unpack_votes(vote_masks: np.ndarray, n_lfs: int) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(n_lfs) & 1


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _learn_dependency_forest(joint: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum-likelihood forest, using Prim's algorithm.

    An edge's gain is the mutual information of its LFs given the class, minus the Bayesian
    information criterion (BIC) penalty for its two parameters.
    """
    marginal_product = joint.sum(axis=2, keepdims=True) * joint.sum(
        axis=1, keepdims=True
    )
    lift = (joint * totals[:, None, None, None, None] + 1e-12) / (
        marginal_product + 1e-12
    )
    gains = (joint * np.log(lift)).sum(axis=(0, 1, 2)) - np.log(totals.sum() + 2)
    parents = np.full(len(gains), -1)
    visited = np.arange(len(gains)) == 0
    while not visited.all():
        frontier_gains = np.where(np.outer(visited, ~visited), gains, -np.inf)
        parent, child = np.unravel_index(frontier_gains.argmax(), frontier_gains.shape)
        parents[child], visited[child] = (
            parent if frontier_gains[parent, child] > 0 else -1
        ), True
    return parents
