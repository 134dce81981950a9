"""Weak supervision label model that estimates the accuracy of heuristic labellers from their agreement alone.

Each labeller votes good, votes bad or abstains. Votes are assumed conditionally independent given the true class,
and each labeller's confusion matrix is fitted by expectation-maximisation (Dawid and Skene, 1979).
"""

from dataclasses import dataclass

import numpy as np

BAD, ABSTAIN, GOOD = range(3)

_MAX_STEPS, _TOLERANCE = 500, 1e-9
# Each (class, vote) pair gets a pseudocount of one plus this fraction of the rows, to avoid zero probabilities.
_SMOOTHING = 1e-4


@dataclass(frozen=True)
class LabelModel:
    """Class priors for bad and good (``share``), and vote probabilities (``voting[class, labeller, vote]``)."""

    share: np.ndarray
    voting: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model to distinct rows of ``votes``, one column per labeller, weighted by their ``counts``."""
        one_hot_votes = votes[:, :, None] == np.arange(3)
        # Initialising from the fraction of good votes also determines which latent class is the good one.
        p_good = ((votes == GOOD).sum(axis=1) + 0.5) / (
            (votes != ABSTAIN).sum(axis=1) + 1
        )
        pseudocount = 1 + _SMOOTHING * counts.sum()
        for _ in range(_MAX_STEPS):
            class_weights = np.stack([1 - p_good, p_good]) * counts
            class_totals = class_weights.sum(axis=1) + 3 * pseudocount
            vote_counts = (
                np.einsum("cr,rlv->clv", class_weights, one_hot_votes) + pseudocount
            )
            model = cls(
                class_totals / class_totals.sum(),
                vote_counts / class_totals[:, None, None],
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        log_bad, log_good = np.log(self.share)[:, None] + np.log(
            self.voting[:, np.arange(votes.shape[1]), votes]
        ).sum(axis=2)
        return 1 / (1 + np.exp(log_bad - log_good))

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.share[:, None, None] * self.voting
        return (joint[0, :, BAD] + joint[1, :, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(0, 2)
        )
