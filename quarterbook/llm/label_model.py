"""A generative label model that combines noisy votes into probabilistic labels (based on Ratner et al., 2016).

Each labelling function (LF) fires or abstains with a probability conditioned on the latent label and on at most one
other LF's vote. These dependencies form a maximum mutual information tree (Chow and Liu, 1968), which avoids double
counting correlated LFs. The tree and the probabilities are fitted by expectation maximisation (EM), which needs only
the frequency of each vote pattern, aggregated over all documents in Spark.
"""

from dataclasses import dataclass, replace

import numpy as np

# Strength of the prior firing rates as a pseudo-count of documents per label, and the positive class prior.
_PRIOR_DOCUMENTS, _PRIOR_SHARE = 10, 0.1
_ITERATIONS = 60

# Weaker dependencies are pruned. Without labels, they could explain away the LF agreement that identifies the label.
_MIN_CORRELATION = 0.25


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    shares: the marginal probability of each label.
    parents: each LF's parent in the dependency tree, or its own index if it has none.
    conditionals: the probability that an LF fires, indexed by (label, LF, parent vote).
    pairs: pairwise joint vote probabilities, indexed by (label, LF, vote, LF, vote).
    """

    shares: np.ndarray
    parents: np.ndarray
    conditionals: np.ndarray
    pairs: np.ndarray

    @property
    def firing_rates(self) -> np.ndarray:
        """Firing probabilities, indexed by (label, LF)."""
        return np.einsum("cii->ci", self.pairs[:, :, 1, :, 1])

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability that the label is 1 given that it fires."""
        joint_probs = self.shares[:, None] * self.firing_rates
        return joint_probs[1] / joint_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The within-class vote correlation matrix, indexed by (LF, LF)."""
        rates = self.firing_rates
        covariances = np.tensordot(
            self.shares,
            self.pairs[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None],
            1,
        )
        std_devs = np.sqrt(np.diag(covariances))
        return covariances / np.outer(std_devs, std_devs)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return each document's probability of label 1, given boolean `votes` indexed by (document, LF)."""
        firing_probs = self.conditionals[
            :, np.arange(len(self.parents)), votes[:, self.parents].astype(np.intp)
        ]
        log_neg, log_pos = (
            np.log(np.where(votes, firing_probs, 1 - firing_probs)).sum(axis=2)
            + np.log(self.shares)[:, None]
        )
        return sigmoid(log_pos - log_neg)


def fit_label_model(
    patterns: np.ndarray,
    unlabelled_counts: np.ndarray,
    labelled_counts: np.ndarray,
    priors: np.ndarray,
) -> LabelModel:
    """Fit a label model to boolean vote `patterns`, indexed by (pattern, LF), and their unlabelled document counts.

    `labelled_counts` holds labelled document counts by (label, pattern) and may be all zeros. Labelled documents get
    at least as much total weight as unlabelled ones, which aligns the latent label with the known labels. `priors`
    holds the prior firing rates by (label, LF).
    """
    one_hot = (
        np.stack([~patterns, patterns], axis=-1)
        .reshape(len(patterns), 2 * priors.shape[1])
        .astype(float)
    )
    prior_marginals = np.stack([1 - priors, priors], axis=-1)
    prior_pairs = np.einsum("cia,cjb->ciajb", prior_marginals, prior_marginals)
    for lf in range(priors.shape[1]):
        prior_pairs[:, lf, :, lf] = prior_marginals[:, lf, :, None] * np.eye(2)
    if labelled_counts.any():
        unlabelled_counts = unlabelled_counts * min(
            1, labelled_counts.sum() / max(unlabelled_counts.sum(), 1)
        )

    class_priors = np.array([1 - _PRIOR_SHARE, _PRIOR_SHARE])
    lf_indices = np.arange(priors.shape[1])
    model = LabelModel(
        class_priors, lf_indices, priors[..., None].repeat(2, axis=2), prior_pairs
    )
    for _ in range(_ITERATIONS):
        positive_probs = model.posterior(patterns)
        expected_counts = labelled_counts + unlabelled_counts * np.stack(
            [1 - positive_probs, positive_probs]
        )
        class_totals = expected_counts.sum(axis=1)
        pair_counts = np.stack(
            [one_hot.T * weights @ one_hot for weights in expected_counts]
        ).reshape(prior_pairs.shape)
        pairs = (pair_counts + _PRIOR_DOCUMENTS * prior_pairs) / (
            class_totals + _PRIOR_DOCUMENTS
        ).reshape(2, 1, 1, 1, 1)
        class_probs = (class_totals + _PRIOR_DOCUMENTS * class_priors) / (
            class_totals.sum() + _PRIOR_DOCUMENTS
        )
        model = replace(model, shares=class_probs, pairs=pairs)

        parents = _build_dependency_tree(class_probs, pairs)
        parents = np.where(
            model.correlations[lf_indices, parents] >= _MIN_CORRELATION,
            parents,
            lf_indices,
        )
        counts = pair_counts[:, lf_indices, :, parents].swapaxes(0, 1)
        counts[:, parents == lf_indices] = counts[:, parents == lf_indices].sum(
            axis=3, keepdims=True
        )
        firing_counts = counts[:, :, 1] + _PRIOR_DOCUMENTS * priors[..., None]
        model = replace(
            model,
            parents=parents,
            conditionals=firing_counts / (counts.sum(axis=2) + _PRIOR_DOCUMENTS),
        )
    return model


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _build_dependency_tree(class_probs: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning tree of conditional mutual information. LF 0 maps to itself."""
    marginals = np.einsum("ciaia->cia", pairs)
    lift = np.where(
        pairs > 0, pairs / np.einsum("cia,cjb->ciajb", marginals, marginals), 1
    )
    mutual_info = np.einsum("c,ciajb->ij", class_probs, pairs * np.log(lift))
    parents = np.zeros(len(mutual_info), int)
    in_tree = np.arange(len(mutual_info)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
