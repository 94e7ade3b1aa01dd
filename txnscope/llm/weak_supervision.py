"""A label model for rules that vote or abstain.

Each rule votes +1 (good), -1 (bad) or 0 (abstains) on a row. The true label is unseen;
expectation-maximisation finds, from the agreements between rules alone, how often each rule
votes "good" on good and on bad rows. Rows with the same votes are alike to the model, so it is
fitted on the counts of distinct vote patterns: at most 3 to the power of the number of rules,
whatever the size of the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.sources.sinks import checkpointed


@dataclass(frozen=True)
class VotingRule:
    """SQL conditions over measured columns; where neither holds, or both are null, the rule abstains."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


@dataclass(frozen=True)
class LabelModel:
    """Share of good rows, and per rule the chance of a "good" vote on good and on bad rows."""

    good_share: float
    vote_good_if_good: tuple[float, ...]
    vote_good_if_bad: tuple[float, ...]

    def probability(self, votes: Column) -> Column:
        """Posterior probability that a row with these votes is good; abstentions carry no evidence."""
        odds = F.log(F.lit(self.good_share / (1 - self.good_share)))
        for k, (g, b) in enumerate(zip(self.vote_good_if_good, self.vote_good_if_bad, strict=True)):
            vote = F.get(votes, F.lit(k))
            odds += F.when(vote == 1, F.log(F.lit(g / b))).when(vote == -1, F.log(F.lit((1 - g) / (1 - b)))).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def votes_of(rules: list[VotingRule]) -> Column:
    """The votes of all rules as one array, in the order of ``rules``."""
    return F.array(*[rule.vote() for rule in rules])


def fit_label_model(voted: DataFrame, rules: int, votes: str = "votes", steps: int = 50, tolerance: float = 1e-4) -> LabelModel:
    """Fit by expectation-maximisation on the vote patterns of every row of ``voted``.

    The first labels are those of a strict filter, any bad vote making a row bad; each step then weighs
    the rules anew. An empty table gives rules that are right in nine votes of ten.
    """
    patterns = checkpointed(voted.groupBy(F.col(votes).alias("votes")).agg(F.count("*").alias("n")).coalesce(1))
    model = LabelModel(0.8, (0.9,) * rules, (0.1,) * rules)
    for step in range(steps):
        strict = F.when(F.array_contains("votes", -1), 0.1).otherwise(0.95)
        good = F.col("n") * (model.probability(F.col("votes")) if step else strict)
        bad = F.col("n") - good
        sums = [F.sum("n"), F.sum(good)]
        for k in range(rules):
            vote = F.get("votes", F.lit(k))
            sums += [F.sum(F.when(c, w)) for w in (good, bad) for c in (vote == 1, vote != 0)]
        total, all_good, *by_rule = [x or 0.0 for x in patterns.agg(*sums).first()]
        # One imagined vote each way keeps every chance inside (0, 1).
        share = [(yes + 1) / (cast + 2) for yes, cast in zip(by_rule[::2], by_rule[1::2], strict=True)]
        fitted = LabelModel((all_good + 8) / (total + 10), tuple(share[::2]), tuple(share[1::2])) if total else model
        moved = max(abs(a - b) for a, b in zip(_numbers(fitted), _numbers(model), strict=True))
        model = fitted
        if moved < tolerance:
            break
    return model


def _numbers(model: LabelModel) -> tuple[float, ...]:
    return (model.good_share, *model.vote_good_if_good, *model.vote_good_if_bad)
