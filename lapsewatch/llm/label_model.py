"""A generative label model that learns the accuracies and correlations of binary labelling functions (LFs).

Given the latent class, each LF depends on at most one other (a Chow-Liu tree). Two LFs that fire
together for the same reason then count roughly once, whereas an independent model double-counts them.
"""

from dataclasses import dataclass

import numpy as np

from lapsewatch.llm.arrays import sigmoid

# Prior LF firing rates on negatives and positives, and the strength of the prior as a pseudo-count of rows.
_PRIOR_RATES = np.array([0.001, 0.2])
_PRIOR_ROWS = 2.0
_ITERATIONS = 30

# Minimum class-conditional mutual information for a dependency, as a fraction of the smaller conditional entropy.
_MIN_MUTUAL_INFORMATION = 0.05


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    `rates[c, j, v]` is the probability that LF j fires in class c, given that LF `parents[j]` voted v.
    An LF with no dependency is its own parent and has equal rates for both values of v. `precisions`
    holds the fraction of positives among the rows on which each LF fires.
    """

    positive_share: float
    parents: np.ndarray
    rates: np.ndarray
    precisions: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of votes."""
        fire_probs = self.rates[
            :, np.arange(votes.shape[1]), votes[:, self.parents].astype(int)
        ]
        log_lik_neg, log_lik_pos = np.log(
            np.where(votes, fire_probs, 1 - fire_probs)
        ).sum(axis=2)
        return sigmoid(
            log_lik_pos
            - log_lik_neg
            + np.log(self.positive_share / (1 - self.positive_share))
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model by expectation-maximisation on rows of boolean votes and their counts.

    `labels` holds each row's label, or NaN if unlabelled. The first phase assumes independent LFs. The
    dependency tree is then learned from the resulting posteriors and used in the second phase.
    """
    posterior = np.where(np.isnan(labels), votes.any(axis=1), labels)
    parents = np.arange(votes.shape[1])
    for iteration in range(2 * _ITERATIONS):
        weights = np.stack([counts * (1 - posterior), counts * posterior])
        joint_counts = _joint_counts(votes, weights)
        if iteration == _ITERATIONS:
            parents = _dependency_tree(joint_counts)
        model = _maximisation_step(joint_counts, parents)
        posterior = np.where(np.isnan(labels), model.posterior(votes), labels)
    return model


def _joint_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted counts, where `[c, i, j, u, v]` covers rows of class c in which LF i votes u and LF j votes v."""
    num_lfs = votes.shape[1]
    one_hot = (
        np.stack([~votes, votes], axis=2).reshape(len(votes), 2 * num_lfs).astype(float)
    )
    products = np.stack(
        [(one_hot.T * class_weights) @ one_hot for class_weights in weights]
    )
    return products.reshape(2, num_lfs, 2, num_lfs, 2).transpose(0, 1, 3, 2, 4)


def _maximisation_step(joint_counts: np.ndarray, parents: np.ndarray) -> LabelModel:
    lf_ids = np.arange(len(parents))
    class_counts = joint_counts[:, 0, 0].sum(axis=(1, 2))
    fire_counts = joint_counts[:, lf_ids, lf_ids, 1, 1]
    marginal = (
        (fire_counts + _PRIOR_ROWS * _PRIOR_RATES[:, None])
        / (class_counts[:, None] + _PRIOR_ROWS)
    )[:, :, None]
    parent_counts = joint_counts[:, lf_ids, parents]
    conditional = (parent_counts[:, :, 1] + _PRIOR_ROWS * marginal) / (
        parent_counts.sum(axis=2) + _PRIOR_ROWS
    )
    return LabelModel(
        positive_share=float((class_counts[1] + 0.1) / (class_counts.sum() + 1)),
        parents=parents,
        rates=np.where((parents == lf_ids)[:, None], marginal, conditional),
        precisions=(fire_counts[1] + 0.5) / (fire_counts.sum(axis=0) + 1),
    )


def _dependency_tree(joint_counts: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of class-conditional mutual information."""
    joint = joint_counts + 1e-9
    joint /= joint[:, 0, 0].sum()
    indep = (
        joint.sum(axis=4, keepdims=True)
        * joint.sum(axis=3, keepdims=True)
        / joint.sum(axis=(3, 4), keepdims=True)
    )
    mi = (joint * np.log(joint / indep)).sum(axis=(0, 3, 4))
    entropy = np.diag(mi)
    mi = np.where(
        mi > _MIN_MUTUAL_INFORMATION * np.minimum.outer(entropy, entropy) + 1e-7, mi, 0
    )

    parents = np.arange(len(entropy))
    best_mi = np.zeros(len(entropy))
    unvisited = np.ones(len(entropy), bool)
    while unvisited.any():
        node = np.where(unvisited, best_mi, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (mi[node] > best_mi)
        parents[improved], best_mi[improved] = node, mi[node, improved]
    return parents
