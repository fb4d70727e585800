"""Estimate the accuracy of labelling rules from unlabelled rows, using a two-class Dawid-Skene model fitted by EM."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from peerlens.functions.expressions import literal

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors and their strength as a pseudo-count of rows. Each rule detects a single defect, so it is expected to pass
# nearly every good row and to catch fewer than half of the bad ones. The priors also break the label symmetry,
# determining which of the two classes is the good one.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.98
PRIOR_ACCURACY_ON_BAD = 0.4
PRIOR_ROWS = 20.0
# Floor the error rate so that no vote is treated as certain, however many rows agree.
MIN_ERROR_RATE = 1e-3


@dataclass(frozen=True)
class LabelModel:
    """The proportion of good rows and each rule's accuracy on good and bad rows."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good row and each rule's log-likelihood ratios for good and bad votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each row is good, given a vote matrix with one column per rule."""
        prior, good_weights, bad_weights = self._log_odds()
        return 1 / (
            1
            + np.exp(
                -(prior + (votes == GOOD) @ good_weights + (votes == BAD) @ bad_weights)
            )
        )

    def posterior_sql(self, votes: str) -> str:
        """Return a SQL expression that computes `posterior` from an array of votes."""
        prior, good_weights, bad_weights = self._log_odds()
        terms = (
            f"CASE {votes}[{rule}] WHEN {GOOD} THEN {literal(good)} WHEN {BAD} THEN {literal(bad)} ELSE 0D END"
            for rule, (good, bad) in enumerate(zip(good_weights, bad_weights))
        )
        return f"1 / (1 + exp(-({' + '.join([literal(prior), *terms])})))"


def fit_label_model(
    patterns: Sequence[tuple[Sequence[int], int]],
    n_rules: int,
    max_iterations: int = 500,
    tolerance: float = 1e-9,
) -> LabelModel:
    """Fit the model to (votes, row count) pairs. An abstention is evidence for neither class."""
    votes = np.array([pattern for pattern, _ in patterns], np.int8).reshape(
        len(patterns), n_rules
    )
    counts = np.array([count for _, count in patterns], float)

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return np.clip(
            (successes + PRIOR_ROWS * prior) / (trials + PRIOR_ROWS),
            MIN_ERROR_RATE,
            1 - MIN_ERROR_RATE,
        )

    model = LabelModel(
        PRIOR_GOOD_SHARE,
        np.full(n_rules, PRIOR_ACCURACY_ON_GOOD),
        np.full(n_rules, PRIOR_ACCURACY_ON_BAD),
    )
    posterior = model.posterior(votes)
    for _ in range(max_iterations):
        n_good = counts * posterior
        n_bad = counts * (1 - posterior)
        acc_on_good = estimate_rate(
            n_good @ (votes == GOOD),
            n_good @ (votes != ABSTAIN),
            PRIOR_ACCURACY_ON_GOOD,
        )
        acc_on_bad = estimate_rate(
            n_bad @ (votes == BAD), n_bad @ (votes != ABSTAIN), PRIOR_ACCURACY_ON_BAD
        )
        # Give a worse-than-chance rule zero weight instead of inverting its votes.
        acc_on_bad = np.maximum(acc_on_bad, 1 - acc_on_good)
        model = LabelModel(
            float(estimate_rate(n_good.sum(), counts.sum(), PRIOR_GOOD_SHARE)),
            acc_on_good,
            acc_on_bad,
        )
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.all(np.abs(posterior - prev_posterior) < tolerance):
            break
    return model
