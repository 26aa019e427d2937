"""A generative model that combines noisy, correlated votes into probabilistic labels (Ratner et al., 2016).

The true label is latent. Whether a labelling function (LF) fires depends on that label, which determines its accuracy,
and on at most one other LF, which avoids double-counting correlated LFs. The dependency structure is the tree with
maximum mutual information given the label (Chow and Liu, 1968). Expectation-maximisation learns the tree and the
firing rates jointly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Additive smoothing for each cell of a pairwise contingency table, to keep rates away from 0 and 1.
PSEUDO_COUNT = 0.25
# LFs with mutual information below this threshold, in nats, are treated as independent.
MIN_MUTUAL_INFORMATION = 1e-3


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured label model, where `rates[label, parent vote, lf]` is the probability that an LF fires.

    An LF with no dependency is its own parent and has the same rate for either vote. `accuracies` holds the
    probability of label 1 when each LF fires, and `correlations` the pairwise correlations given the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        iterations: int = 30,
        trust: float = 0.5,
    ) -> LabelModel:
        """Fit the model to distinct vote patterns, their counts and their labels (NaN if unlabelled).

        Firing is initially treated as evidence for label 1, but an LF may learn the opposite polarity. Unlabelled
        rows are reweighted to the same total as labelled rows, so labels have equal influence at any corpus size.
        With no labels, each iteration blends in the initial estimate with weight `trust`, which stops the model from
        explaining agreement between LFs as correlation alone.
        """
        labelled = ~np.isnan(labels)
        if labelled.any() and not labelled.all():
            counts = np.where(
                labelled,
                counts,
                counts * counts[labelled].sum() / counts[~labelled].sum(),
            )
        probs = initial_probs = 1 - 0.99 * 0.5 ** votes.sum(axis=1)
        for _ in range(iterations):
            probs = (
                np.where(labelled, labels, probs)
                if labelled.any()
                else trust * initial_probs + (1 - trust) * probs
            )
            model = cls._likeliest(votes, counts * np.stack([1 - probs, probs]))
            probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        rates = self.rates[:, votes[:, self.parents], np.arange(len(self.parents))]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        return np.exp(
            -np.logaddexp(
                0,
                log_likelihood_0
                - log_likelihood_1
                + np.log((1 - self.prior) / self.prior),
            )
        )

    @classmethod
    def _likeliest(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        states = (1 - votes, votes)
        lf_idx = np.arange(votes.shape[1])
        # Pairwise contingency tables, indexed by [label, vote of LF i, vote of LF j, i, j].
        counts = (
            np.array(
                [
                    [[(a.T * weight) @ b for b in states] for a in states]
                    for weight in weights
                ]
            )
            + PSEUDO_COUNT
        )
        conditional = counts / counts.sum(axis=(1, 2), keepdims=True)
        prob_i = conditional.sum(axis=2, keepdims=True)
        prob_j = conditional.sum(axis=1, keepdims=True)
        joint = counts / counts.sum(axis=(0, 1, 2))
        parents = _build_max_spanning_forest(
            (joint * np.log(conditional / (prob_i * prob_j))).sum(axis=(0, 1, 2))
        )

        marginal_rates = prob_j[:, :, 1, lf_idx, lf_idx]
        rates = np.where(
            parents == lf_idx,
            marginal_rates,
            (conditional / prob_i)[:, :, 1, parents, lf_idx],
        )
        firing_probs = joint[:, :, 1, lf_idx, lf_idx].sum(axis=1)
        prior = (weights[1].sum() + 1) / (weights.sum() + 2)
        std_product = np.sqrt(prob_i.prod(axis=1) * prob_j.prod(axis=2))[:, 0]
        corr_by_label = (conditional - prob_i * prob_j)[:, 1, 1] / std_product
        correlations = (1 - prior) * corr_by_label[0] + prior * corr_by_label[1]
        return cls(
            prior,
            parents,
            rates,
            firing_probs[1] / firing_probs.sum(axis=0),
            correlations,
        )


def _build_max_spanning_forest(mutual_info: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree (Prim's algorithm), with negligible edges pruned."""
    parents = np.arange(len(mutual_info))
    visited = np.arange(len(mutual_info)) == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        visited[child] = True
        if mutual_info[parent, child] >= MIN_MUTUAL_INFORMATION:
            parents[child] = parent
    return parents
