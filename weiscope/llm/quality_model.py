"""A quality score for documents: gradient-boosted trees over text statistics.

The trees grow on histograms: each feature is cut into bins once, and every split is
chosen from sums per bin.  Fitting uses a bounded labelled sample on one machine; the
fitted trees are then flat arrays, and tasks score whole batches by walking all rows
through each tree level at once.
"""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weiscope.llm.labelled import MAX_LABELLED, cut_points, training_rows
from weiscope.llm.text_stats import FEATURES, count_rows, feature_rows

BINS = 64
DEPTH = 4
TREES = 60
LEARNING_RATE = 0.15
SMOOTHING = 5.0
MIN_ROWS = 15


@dataclass
class BoostedTrees:
    """Complete binary trees of a fixed depth as arrays: the children of node n are 2n + 1
    and 2n + 2, and a row goes right where its feature exceeds the node's threshold."""

    base: float = 0.0
    feature: list[np.ndarray] = field(default_factory=list)
    threshold: list[np.ndarray] = field(default_factory=list)
    leaf: list[np.ndarray] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    def is_constant(self) -> bool:
        """True when no node splits, so that all rows get the same score."""
        return all(np.isinf(t).all() for t in self.threshold)


def _best_splits(binned: np.ndarray, node: np.ndarray, nodes: int, gradient: np.ndarray, weight: np.ndarray):
    """For each node the feature and bin with the largest gain; bin BINS where none gains."""
    best = np.full(nodes, 1e-6)
    feature, cut = np.zeros(nodes, dtype=np.int64), np.full(nodes, BINS)
    for f in range(binned.shape[1]):
        slot = node * BINS + binned[:, f]
        g, w, n = (
            np.bincount(slot, v, nodes * BINS).reshape(nodes, BINS).cumsum(1) for v in (gradient, weight, np.ones(len(slot)))
        )
        value = lambda g, w: g**2 / (w + SMOOTHING)
        gain = value(g, w) + value(g[:, -1:] - g, w[:, -1:] - w) - value(g[:, -1:], w[:, -1:])
        gain[(n < MIN_ROWS) | (n[:, -1:] - n < MIN_ROWS)] = 0
        at = gain.argmax(1)
        better = gain[np.arange(nodes), at] > best
        best[better], feature[better], cut[better] = gain[np.arange(nodes), at][better], f, at[better]
    return feature, cut


def fit_trees(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Fit trees to labels 0 and 1.  No rows or a single label give a constant score."""
    positive = (y.sum() + 1) / (len(y) + 2)
    model = BoostedTrees(base=float(np.log(positive / (1 - positive))))
    if len(np.unique(y)) < 2:
        return model
    edges = [cut_points(c, BINS - 1) for c in x.T]
    binned = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
    total = np.full(len(y), model.base)
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node, features_, thresholds = np.zeros(len(y), dtype=np.int64), [], []
        for depth in range(DEPTH):
            feature, cut = _best_splits(binned, node, 2**depth, gradient, weight)
            features_.append(feature)
            thresholds.append([edges[f][c] if c < len(edges[f]) else np.inf for f, c in zip(feature, cut)])
            node = 2 * node + (binned[np.arange(len(y)), feature[node]] > cut[node])
        sums = [np.bincount(node, v, 2**DEPTH) for v in (gradient, weight)]
        leaf = LEARNING_RATE * sums[0] / (sums[1] + SMOOTHING)
        total += leaf[node]
        model.feature.append(np.concatenate(features_))
        model.threshold.append(np.concatenate(thresholds))
        model.leaf.append(leaf)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> BoostedTrees:
    """Learn `labels.quality` from the statistics of at most `max_rows` labelled documents."""
    rows = training_rows(documents, labels, max_rows).toPandas()
    return fit_trees(rows[list(FEATURES)].to_numpy(dtype=float), rows["quality"].to_numpy(dtype=float))


def with_score(documents: DataFrame, model: BoostedTrees, name: str = "score") -> DataFrame:
    """Add the column `name`, from 0 to 1 and higher for better quality, to every row.

    `documents` needs `text`; an existing column of that name is replaced.  Null and empty texts
    get the score of a text without words.  Repeated rows are scored alike.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(feature_rows(count_rows(texts))))

    return documents.withColumn(name, score("text"))
