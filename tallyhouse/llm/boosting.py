"""Gradient-boosted trees for binary classification, trained with aggregations and scored as a single expression.

Features are binned on a fixed logarithmic scale, and rows with identical bins are pre-aggregated. Each
tree level then takes one Spark job, which sums gradients by node, feature and bin. Only these
histograms, whose size is independent of the row count, are collected to the driver to choose splits.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, exp, expr, floor, log2

from tallyhouse.sources.scratch import materialize, scratch_scope

BINS_PER_DOUBLING = 32
L2_PENALTY = 1.0
MIN_GAIN = 0.1

Histogram = list[tuple[int, float, float]]
"""The (bin, gradient sum, Hessian sum) entries for one node and feature."""


@dataclass
class Tree:
    """Decision tree rooted at node 1. Node n sends rows with bin <= threshold to node 2n and the rest to 2n + 1."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_exprs: Mapping[int, str], node: int = 1) -> str:
        if node not in self.splits:
            return leaf_exprs[node]
        feature, threshold = self.splits[node]
        return f"IF(bins[{feature}] <= {threshold}, {self.sql(leaf_exprs, 2 * node)}, {self.sql(leaf_exprs, 2 * node + 1)})"


@dataclass(frozen=True)
class BoostedTrees:
    prior: float
    trees: tuple[Tree, ...] = ()

    @staticmethod
    @scratch_scope()
    def fit(
        train_df: DataFrame, *, rounds: int, depth: int, learning_rate: float
    ) -> "BoostedTrees":
        """Fit on all rows of ``bins`` and a boolean ``label``, minimising logistic loss with Newton steps."""
        counts_df = train_df.groupBy("bins").agg(
            count("*").alias("rows"), count_if("label").alias("positives")
        )
        counts_df = materialize(counts_df)
        n_rows, n_positives = (
            total or 0
            for total in counts_df.agg(F.sum("rows"), F.sum("positives")).first()
        )
        model = BoostedTrees(log((n_positives + 1) / (n_rows - n_positives + 1)))
        for _ in range(rounds):
            tree = _grow_tree(counts_df, model.probability(), depth, learning_rate)
            if not tree.splits:
                break
            model = BoostedTrees(model.prior, (*model.trees, tree))
        return model

    def probability(self) -> Column:
        """Return the predicted probability of the positive class, computed from the ``bins`` column."""
        tree_exprs = (
            tree.sql({node: f"{value!r}D" for node, value in tree.values.items()})
            for tree in self.trees
        )
        return 1 / (1 + exp(-expr(" + ".join([f"{self.prior!r}D", *tree_exprs]))))


def bin_features(features: Sequence[Column]) -> Column:
    """Build the ``bins`` column. Features must be non-null and non-negative."""
    bins = (
        floor(BINS_PER_DOUBLING * log2(1 + feature)).cast("int") for feature in features
    )
    return array(*bins).alias("bins")


def _grow_tree(
    counts_df: DataFrame, probability: Column, depth: int, learning_rate: float
) -> Tree:
    def compute_leaf_value(gradient: float, hessian: float) -> float:
        # Clip the Newton step, which can overshoot without bound when the model is confidently wrong.
        return round(
            learning_rate * max(-4.0, min(4.0, gradient / (hessian + L2_PENALTY))), 6
        )

    tree = Tree()
    scored_df = counts_df.withColumn("chance", probability)
    for level in range(depth):
        candidates = defaultdict(list)
        for (node, feature), histogram in sorted(
            _build_histograms(scored_df, tree, level).items()
        ):
            candidates[node] += (
                (gain, feature, threshold, sums)
                for gain, threshold, sums in _find_candidate_splits(histogram)
            )
        best_splits = {
            node: max(splits, key=lambda split: split[0])
            for node, splits in candidates.items()
            if splits
        }
        for node, (_, feature, threshold, (left, right)) in best_splits.items():
            tree.splits[node] = (feature, threshold)
            tree.values |= {
                2 * node: compute_leaf_value(*left),
                2 * node + 1: compute_leaf_value(*right),
            }
        if not best_splits:
            break
    return tree


def _build_histograms(
    scored_df: DataFrame, tree: Tree, level: int
) -> dict[tuple[int, int], Histogram]:
    # Decimal sums are order-independent, so the trees don't depend on how the rows are partitioned.
    sums_df = (
        scored_df.selectExpr(
            f"{tree.sql({node: str(node) for node in (1, *tree.values)})} AS node",
            "CAST(positives - rows * chance AS DECIMAL(24, 8)) AS gradient",
            "CAST(rows * chance * (1 - chance) AS DECIMAL(24, 8)) AS curvature",
            "bins",
        )
        .filter(f"node >= {2**level}")
        .selectExpr(
            "node", "gradient", "curvature", "posexplode(bins) AS (feature, bin)"
        )
        .groupBy("node", "feature", "bin")
        .sum("gradient", "curvature")
    )
    histograms = defaultdict(list)
    for node, feature, bin_index, gradient, hessian in sorted(sums_df.collect()):
        histograms[node, feature].append((bin_index, float(gradient), float(hessian)))
    return histograms


def _find_candidate_splits(histogram: Histogram) -> list[tuple]:
    """Return the gain, threshold bin and left/right (gradient, Hessian) sums of each split that meets ``MIN_GAIN``."""

    def score_node(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + L2_PENALTY)

    parent = (
        sum(gradient for _, gradient, _ in histogram),
        sum(hessian for _, _, hessian in histogram),
    )
    left, candidates = (0.0, 0.0), []
    for (bin_index, gradient, hessian), (next_bin_index, _, _) in zip(
        histogram, histogram[1:]
    ):
        left = (left[0] + gradient, left[1] + hessian)
        right = (parent[0] - left[0], parent[1] - left[1])
        if (
            gain := score_node(*left) + score_node(*right) - score_node(*parent)
        ) >= MIN_GAIN:
            candidates.append((gain, (bin_index + next_bin_index) // 2, (left, right)))
    return candidates
