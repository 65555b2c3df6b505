"""Estimate the reliability of noisy labelers from their agreement alone.

Implements the Dawid and Skene (1979) model, fitted by expectation-maximisation. Abstention is
modelled as a regular outcome, since a labeler may abstain more often on one class.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

AGAINST, ABSTAIN, FOR = -1, 0, 1

# Prior probabilities of AGAINST, ABSTAIN and FOR for a negative and a positive candidate. The
# priors have a pseudo-count of _PRIOR_CANDIDATES and dominate where the votes are uninformative.
_PRIOR_RELIABILITY = np.array([[0.45, 0.50, 0.05], [0.03, 0.50, 0.47]])
_PRIOR_CLASSES = np.array([0.7, 0.3])
_PRIOR_CANDIDATES = 20


@dataclass(frozen=True, eq=False)
class LabelModel:
    """Class proportions and vote probabilities, as ``reliability[labeler, class, vote + 1]``."""

    classes: np.ndarray
    reliability: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the candidate is positive for each row of votes.

        Candidates with no ``FOR`` vote get probability 0. Otherwise, on all-negative data, the
        positive class would end up modelling a subgroup of the negatives.
        """
        labelers = np.arange(votes.shape[1])
        joint = self.classes * self.reliability[labelers, :, votes + 1].prod(axis=1)
        return np.where(
            (votes == FOR).any(axis=1), joint[:, 1] / joint.sum(axis=1), 0.0
        )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int],
    max_steps: int = 200,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Fit the model to the number of occurrences of each vote pattern."""
    votes = np.array(list(pattern_counts))
    counts = np.array(list(pattern_counts.values()), float)
    # A labeler that always abstains keeps its prior, under which abstention is uninformative.
    one_hot_votes = np.eye(3)[votes + 1] * votes.any(axis=0)[:, None]
    model = LabelModel(
        _PRIOR_CLASSES, np.tile(_PRIOR_RELIABILITY, (votes.shape[1], 1, 1))
    )
    posterior = model.posterior(votes)
    for _ in range(max_steps):
        expected_counts = np.column_stack((1 - posterior, posterior)) * counts[:, None]
        class_counts = expected_counts.sum(axis=0) + _PRIOR_CANDIDATES * _PRIOR_CLASSES
        vote_counts = (
            np.einsum("pc,plv->lcv", expected_counts, one_hot_votes)
            + _PRIOR_CANDIDATES * _PRIOR_RELIABILITY
        )
        model = LabelModel(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        previous_posterior = posterior
        posterior = model.posterior(votes)
        if np.abs(posterior - previous_posterior).max() < tolerance:
            break
    return model
