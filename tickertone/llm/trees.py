"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tickertone.llm.scratch import ScratchSpace

L2_PENALTY = 1.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node `n` routes bins up to its threshold to `2n` and the rest to `2n + 1`."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(self, leaf_template: str = "{value!r}D", node: int = 1) -> str:
        """Render the tree as a SQL expression over `bins`, formatting `leaf_template` with `node` and `value`."""
        if node not in self.splits:
            return leaf_template.format(node=node, value=self.values[node])
        feature, threshold = self.splits[node]
        return f"if(bins[{feature}] <= {threshold}, {self.sql(leaf_template, 2 * node)}, {self.sql(leaf_template, 2 * node + 1)})"


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model that predicts the probability that `label` is true."""

    features: Sequence[str]
    trees: Sequence[Tree]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        features: Sequence[str],
        *,
        n_trees: int = 12,
        depth: int = 3,
        learning_rate: float = 0.5,
    ) -> BoostedTrees:
        """Fit on all rows using Newton steps on the logistic loss. Features must be non-negative; nulls count as 0.

        Rows with identical bins are pre-aggregated. Each tree level then takes one aggregation, which returns at
        most nodes * features * bins rows. With no training data, the model always predicts 0.5.
        """
        binned = labelled.groupBy(F.expr(f"{_bins_sql(features)} AS bins"))
        trees: list[Tree] = []
        with ScratchSpace(labelled.sparkSession) as scratch:
            bin_counts = scratch.store(
                binned.agg(
                    F.expr("count(label) AS n"), F.expr("count_if(label) AS n_true")
                )
            )
            for _ in range(n_trees):
                predictions = bin_counts.selectExpr(
                    "*", f"{_probability_sql(trees)} AS p"
                )
                gradients = predictions.selectExpr(
                    "bins", "n_true - n * p AS gradient", "n * p * (1 - p) AS hessian"
                )
                trees.append(_grow_tree(gradients, depth, learning_rate))
        return cls(features, trees)

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability to `df` as `output_col`."""
        binned = df.selectExpr(
            "struct(*) AS row", f"{_bins_sql(self.features)} AS bins"
        )
        return binned.selectExpr(
            "row.*", f"{_probability_sql(self.trees)} AS {output_col}"
        )


def _bins_sql(features: Sequence[str]) -> str:
    """Build SQL that bins features on a fixed log scale (about 2% steps, under 2,200 bins), avoiding a data scan."""
    return f"array({', '.join(f'int(32 * log2(1 + 8D * coalesce({feature}, 0)))' for feature in features)})"


def _probability_sql(trees: Sequence[Tree]) -> str:
    return f"1 / (1 + exp(-({' + '.join(['0D', *(tree.sql() for tree in trees)])})))"


def _grow_tree(gradients: DataFrame, depth: int, learning_rate: float) -> Tree:
    tree = Tree()
    for level in range(depth):
        # Decimal sums are order-independent, so tied gains stay tied and training is deterministic.
        sums = (
            F.expr(f"double(sum(CAST({name} AS decimal(28, 9)))) AS {name}")
            for name in ("gradient", "hessian")
        )
        histogram = (
            gradients.selectExpr("*", f"{tree.sql('{node}')} AS node")
            .selectExpr("*", "posexplode(bins) AS (feature, bin)")
            .groupBy("node", "feature", "bin")
            .agg(*sums)
        )
        level_rows = (
            row for row in sorted(histogram.collect()) if row.node >= 2**level
        )
        was_split = [
            _split_node(tree, node, list(rows), learning_rate)
            for node, rows in groupby(level_rows, lambda row: row.node)
        ]
        if not any(was_split):
            break
    return tree


def _split_node(
    tree: Tree, node: int, histogram: list[Row], learning_rate: float
) -> bool:
    """Set the node's value and apply its best split if that reduces the loss. Return whether it was split."""
    by_feature = [list(rows) for _, rows in groupby(histogram, lambda row: row.feature)]
    gradient = sum(row.gradient for row in by_feature[0])
    hessian = sum(row.hessian for row in by_feature[0])
    tree.values[node] = learning_rate * gradient / (hessian + L2_PENALTY)
    best_gain = gradient**2 / (hessian + L2_PENALTY)
    for rows in by_feature:
        left_gradient = left_hessian = 0.0
        for row in rows[:-1]:
            left_gradient = left_gradient + row.gradient
            left_hessian = left_hessian + row.hessian
            left_weight = left_gradient / (left_hessian + L2_PENALTY)
            right_weight = (gradient - left_gradient) / (
                hessian - left_hessian + L2_PENALTY
            )
            gain = left_weight * left_gradient + right_weight * (
                gradient - left_gradient
            )
            if gain > best_gain:
                best_gain, tree.splits[node] = gain, (row.feature, row.bin)
                tree.values |= {
                    2 * node: learning_rate * left_weight,
                    2 * node + 1: learning_rate * right_weight,
                }
    return node in tree.splits
