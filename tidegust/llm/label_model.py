"""Weak-supervision label model that estimates rule accuracies from agreement, without labels.

Rules are assumed to be conditionally independent given a document's class (good or bad). Each rule
has a separate accuracy per class, so a rule that detects one kind of low-quality text can provide
strong evidence with a negative vote and weak evidence with a positive one. Abstentions are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

APPROVE, ABSTAIN, OBJECT = 1, 0, -1

# Priors: a rule rarely rejects good text and misses most bad text. This keeps the classes separate
# on a corpus with no bad documents. The prior weight is a fraction of the corpus size, so its
# effect is the same at any scale, plus a fixed pseudocount for very small corpora.
_ASSUMED_ON_GOOD = 0.98
_ASSUMED_ON_BAD = 0.3
_ASSUMED_GOOD_SHARE = 0.8
_ASSUMED_SHARE, _ASSUMED_DOCUMENTS = 0.01, 20

# Maximum number of distinct vote patterns collected for a fit. Thirteen rules cannot exceed it. In
# practice rules are correlated and produce a few thousand patterns, however many rules there are.
MAX_PATTERNS = 3**13

_MAX_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters: the fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of the good class and each rule's vote weights.

        The weights are the log-likelihood ratios of a positive and a negative vote, in that order.
        """
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        prior, pos_weights, neg_weights = self.evidence()
        log_odds = F.lit(prior)
        for vote, pos_weight, neg_weight in zip(
            votes, pos_weights, neg_weights, strict=True
        ):
            log_odds += F.lit([float(neg_weight), 0.0, float(pos_weight)])[
                vote - OBJECT
            ]
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(df: DataFrame, votes: Sequence[Column]) -> LabelModel:
    """Fit the model on all rows, using Spark to count vote patterns (the sufficient statistics)."""
    if not votes:
        raise ValueError("the label model needs at least one rule")
    vote_cols = [vote.cast("byte").alias(f"vote_{i}") for i, vote in enumerate(votes)]
    patterns = df.groupBy(*vote_cols).count().limit(MAX_PATTERNS + 1).toArrow()
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(
            f"the rules vote in over {MAX_PATTERNS} ways; merge or drop noisy ones"
        )
    *columns, counts = (column.to_numpy() for column in patterns)
    order = np.lexsort(columns)
    return expectation_maximisation(np.column_stack(columns)[order], counts[order])


def expectation_maximisation(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model with EM on distinct vote patterns, weighted by their document counts."""
    is_positive = patterns == APPROVE
    is_negative = patterns == OBJECT
    voted = is_positive | is_negative
    pseudocount = _ASSUMED_DOCUMENTS + _ASSUMED_SHARE * counts.sum()

    def m_step(good: np.ndarray, bad: np.ndarray) -> LabelModel:
        return LabelModel(
            (good.sum() + pseudocount * _ASSUMED_GOOD_SHARE)
            / (good.sum() + bad.sum() + pseudocount),
            (good @ is_positive + pseudocount * _ASSUMED_ON_GOOD)
            / (good @ voted + pseudocount),
            (bad @ is_negative + pseudocount * _ASSUMED_ON_BAD)
            / (bad @ voted + pseudocount),
        )

    # Initially label any document with a negative vote as bad, so rare defects can be learned.
    posterior = 1.0 - is_negative.any(axis=1)
    model = m_step(counts * posterior, counts * (1 - posterior))
    for _ in range(_MAX_STEPS):
        prior, pos_weights, neg_weights = model.evidence()
        log_odds = prior + is_positive @ pos_weights + is_negative @ neg_weights
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        model = m_step(counts * posterior, counts * (1 - posterior))
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            break
    return model
