"""Quality rules learned from labelled text statistics.

Sequential covering builds an ordered list of rules.  Each rule is a conjunction of
thresholds that grows on two thirds of the labelled rows, one condition at a time, while
it gets purer, and is then pruned on the other third.  The rows it covers are set aside
and the next rule is learned from the rest.  The list becomes one Spark expression, so
applying it needs no Python and anyone can read why a document was refused.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weiscope.llm.labelled import MAX_LABELLED, cut_points, training_rows
from weiscope.llm.text_stats import FEATURES, feature

MAX_RULES = 12
MAX_CONDITIONS = 4
MIN_COVERED = 10
MIN_PRECISION = 0.8
CANDIDATES = 40  # thresholds tried per feature


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        values = rows[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, counts: Column) -> Column:
        value = feature(counts, self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = list[Condition]


def _covered(rule: Rule, rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule], initial=True) & np.ones(n, bool)


def _precision(covered: np.ndarray, bad: np.ndarray) -> float:
    """Share of bad rows among the covered ones, pulled towards one half when they are few."""
    return ((covered & bad).sum() + 1) / (covered.sum() + 2)


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition that gains most information until the rule covers bad rows only."""
    rule, covered = [], np.ones(len(bad), bool)
    while len(rule) < MAX_CONDITIONS and (covered & ~bad).any():
        now, best, gain = np.log2(_precision(covered, bad)), None, 1e-9
        for name, values in rows.items():
            for threshold in cut_points(values[covered], CANDIDATES):
                for above in (True, False):
                    own = covered & Condition(name, above, threshold).holds(rows)
                    if own.sum() >= MIN_COVERED:
                        gained = (own & bad).sum() * (np.log2(_precision(own, bad)) - now)
                        if gained > gain:
                            best, gain = (Condition(name, above, float(threshold)), own), gained
        if best is None:
            break
        rule.append(best[0])
        covered = best[1]
    return rule


def _prune(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The shortest beginning of the rule that is purest on rows it did not grow on."""
    return max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: _precision(_covered(r, rows, len(bad)), bad), default=[])


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Ordered rules that each cover mostly `bad` rows.  Without bad rows there are none."""
    rules: list[Rule] = []
    third = np.arange(len(bad)) % 3 == 2
    while len(rules) < MAX_RULES and bad.sum() >= MIN_COVERED:
        pick = lambda mask: {n: v[mask] for n, v in rows.items()}
        rule = _prune(_grow(pick(~third), bad[~third]), pick(third), bad[third])
        covered = _covered(rule, rows, len(bad))
        if not rule or covered.sum() < MIN_COVERED or _precision(covered, bad) < MIN_PRECISION:
            break
        rules.append(rule)
        rows, bad, third = pick(~covered), bad[~covered], third[~covered]
    return rules


def fit_rules(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> list[Rule]:
    """Learn when `labels.quality` is 0 from at most `max_rows` labelled documents."""
    sample = training_rows(documents, labels, max_rows).toPandas().sort_values([*FEATURES, "quality"])
    return learn_rules({n: sample[n].to_numpy(dtype=float) for n in FEATURES}, sample["quality"].to_numpy() == 0)


def matched_rule(rules: list[Rule], counts: Column) -> Column:
    """Number of the first rule that a text's counts match, from 1; null if none does."""
    matched = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(counts)
        matched = F.when(holds, F.lit(number)).otherwise(matched)
    return matched
