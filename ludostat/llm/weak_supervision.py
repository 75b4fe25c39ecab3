"""Combine rules that vote yes, no or abstain, without labelled data.

Expectation-maximisation over the counts of vote patterns estimates how often
each rule casts each vote for good and for bad items.  Spark counts the
patterns over all rows; there are at most three to the power of the number of
rules, so the fit itself runs on a small table.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOTES = (1, 0, -1)

#: How often a rule is believed to vote good, nothing and bad, before seeing data:
#: it seldom accuses a good item, and sees only some of what makes items bad.
BELIEF_GOOD = {1: 0.5, 0: 0.495, -1: 0.005}
BELIEF_BAD = {1: 0.4, 0: 0.4, -1: 0.2}


def logistic(odds: float) -> float:
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


@dataclass(frozen=True)
class VoteModel:
    """``prior``: log-odds of a good item; ``weights``: per rule, log-odds added by each vote."""

    prior: float
    weights: tuple[dict[int, float], ...]

    def odds(self, votes: tuple[int, ...]) -> float:
        return self.prior + sum(w[v] for w, v in zip(self.weights, votes))

    def chance(self, votes: tuple[int, ...]) -> float:
        return logistic(self.odds(votes))

    def probability(self, votes: list[Column]) -> Column:
        """The posterior probability that an item with these votes is good."""
        odds = F.lit(self.prior)
        for vote, weight in zip(votes, self.weights):
            odds += F.when(vote == 1, weight[1]).when(vote == -1, weight[-1]).otherwise(weight[0])
        return 1 / (1 + F.exp(-odds))


def count_patterns(votes: DataFrame) -> list[tuple[tuple[int, ...], int]]:
    """Each pattern of the columns of ``votes`` with its number of rows."""
    rows = votes.groupBy(*votes.columns).agg(F.count(F.lit(1)).alias("_n")).collect()
    return [(tuple(r[:-1]), r[-1]) for r in sorted(rows)]


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], n_rules: int, share_good: float,
              strength: float = 0.05, rounds: int = 100) -> VoteModel:
    """Estimate from counted patterns how often each rule casts each vote, by class.

    ``share_good`` and the beliefs above are what is assumed before seeing data.
    They weigh as much as ``strength`` times the rows, at every size of table,
    and settle which of the two classes is the good one.  Without rows the
    beliefs alone remain.
    """
    total = sum(n for _, n in patterns) or 1
    belief, model = strength * total, None
    votes = [[{v: b[v] * belief for v in VOTES} for b in (BELIEF_GOOD, BELIEF_BAD)]
             for _ in range(n_rules)]
    good = share_good * belief
    for _ in range(rounds):
        of_all = [[sum(counts.values()) for counts in rule] for rule in votes]
        model = VoteModel(
            math.log(good / ((1 + strength) * total - good)) if model else
            math.log(share_good / (1 - share_good)),
            tuple({v: math.log(g[v] / sums[0]) - math.log(b[v] / sums[1]) for v in VOTES}
                  for (g, b), sums in zip(votes, of_all)))
        votes = [[{v: b[v] * belief for v in VOTES} for b in (BELIEF_GOOD, BELIEF_BAD)]
                 for _ in range(n_rules)]
        good = share_good * belief
        for pattern, n in patterns:
            p = model.chance(pattern)
            good += n * p
            for counts, vote in zip(votes, pattern):
                counts[0][vote] += n * p
                counts[1][vote] += n * (1 - p)
    return model


@dataclass(frozen=True)
class SpanClassifier:
    """Log-odds that each value of each feature adds; unseen values add nothing."""

    bias: float
    weights: tuple[dict[int, float], ...]

    def probability(self, features: list[Column]) -> Column:
        odds = F.lit(self.bias)
        for feature, weight in zip(features, self.weights):
            for value, w in weight.items():
                odds += F.when(feature == value, w).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_classifier(patterns: list[tuple[tuple[int, ...], int, float]], penalty: float = 0.01,
                   rounds: int = 300, rate: float = 1.0) -> SpanClassifier:
    """Logistic regression on categories, from (features, rows, chance of a good item)."""
    total = sum(n for _, n, _ in patterns) or 1
    bias, weights = 0.0, [{v: 0.0 for v in sorted(set(column))}
                          for column in zip(*(f for f, _, _ in patterns))]
    for _ in range(rounds):
        slope, slopes = 0.0, [{v: penalty * w for v, w in weight.items()} for weight in weights]
        for features, n, chance in patterns:
            guess = logistic(bias + sum(w[v] for w, v in zip(weights, features)))
            error = (guess - chance) * n / total
            slope += error
            for s, v in zip(slopes, features):
                s[v] += error
        bias -= rate * slope
        weights = [{v: w - rate * s[v] for v, w in weight.items()}
                   for weight, s in zip(weights, slopes)]
    return SpanClassifier(bias, tuple(weights))
