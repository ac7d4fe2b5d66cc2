"""Learning without labels how far to trust rules that vote good, vote bad or abstain.

This is the model of Dawid and Skene (1979) for two classes. A rule has one accuracy on good
documents and one on bad ones, since a rule that looks for one fault passes those with another.
Documents with equal votes are interchangeable, so expectation-maximisation needs only the number
of documents for each pattern of votes.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# What is believed before any vote is seen, and the share of the corpus that this belief weighs.
# It keeps the classes from drifting to some other split, such as one by language.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.99
PRIOR_ACCURACY_ON_BAD = 0.5
PRIOR_WEIGHT = 0.05

MAX_STEPS = 500
TOLERANCE = 1e-9

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and each rule's accuracy on the votes that it casts."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self, rule: int, vote: int) -> float:
        """What a vote adds to the log-odds that a document is good."""
        on_good = self.accuracy_on_good[rule]
        on_bad = self.accuracy_on_bad[rule]
        odds = {GOOD: on_good / (1 - on_bad), ABSTAIN: 1, BAD: (1 - on_good) / on_bad}
        return math.log(odds[vote])

    def posterior(self, votes: Votes) -> float:
        """The probability that a document with these votes is good."""
        log_odds = self._prior_log_odds + sum(
            self.evidence(*cast) for cast in enumerate(votes)
        )
        return (1 + math.tanh(log_odds / 2)) / 2

    def posterior_column(self, votes: Sequence[Column]) -> Column:
        """:meth:`posterior` as an expression over one column of votes for each rule."""
        log_odds = F.lit(self._prior_log_odds)
        for rule, vote in enumerate(votes):
            cast = F.when(vote == GOOD, self.evidence(rule, GOOD))
            log_odds += cast.when(vote == BAD, self.evidence(rule, BAD)).otherwise(0.0)
        return (1 + F.tanh(log_odds / 2)) / 2

    @property
    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))


def fit_label_model(
    counts: Mapping[Votes, int], n_rules: int, prior_weight: float = PRIOR_WEIGHT
) -> LabelModel:
    """Estimate the model from documents per pattern of votes; with none, it is the prior."""

    def smoothed(part: float, whole: float, prior: float) -> float:
        return (part + prior_weight * prior) / (whole + prior_weight)

    def accuracy(
        members: Mapping[Votes, float], rule: int, right_vote: int, prior: float
    ) -> float:
        right = sum(
            share for votes, share in members.items() if votes[rule] == right_vote
        )
        cast = sum(share for votes, share in members.items() if votes[rule] != ABSTAIN)
        return smoothed(right, cast, prior)

    model = LabelModel(
        PRIOR_GOOD_SHARE,
        (PRIOR_ACCURACY_ON_GOOD,) * n_rules,
        (PRIOR_ACCURACY_ON_BAD,) * n_rules,
    )
    total = sum(counts.values())
    shares = {votes: counts[votes] / total for votes in sorted(counts)}
    for _ in range(MAX_STEPS):
        good = {
            votes: share * model.posterior(votes) for votes, share in shares.items()
        }
        bad = {votes: share - good[votes] for votes, share in shares.items()}
        before = _parameters(model)
        model = LabelModel(
            smoothed(sum(good.values()), sum(shares.values()), PRIOR_GOOD_SHARE),
            tuple(
                accuracy(good, rule, GOOD, PRIOR_ACCURACY_ON_GOOD)
                for rule in range(n_rules)
            ),
            tuple(
                accuracy(bad, rule, BAD, PRIOR_ACCURACY_ON_BAD)
                for rule in range(n_rules)
            ),
        )
        if math.dist(before, _parameters(model)) < TOLERANCE:
            break
    return model


def _parameters(model: LabelModel) -> tuple[float, ...]:
    return model.good_share, *model.accuracy_on_good, *model.accuracy_on_bad
