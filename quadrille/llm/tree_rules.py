"""Convert fitted MLlib trees to SQL expressions that can score array elements without exploding the array."""

from collections.abc import Iterator, Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
)
from pyspark.ml.regression import DecisionTreeRegressionModel

from quadrille.models.trees import LEAF, parse_debug_string


def tree_sql(
    tree: DecisionTreeClassificationModel | DecisionTreeRegressionModel,
    feature_exprs: Sequence[str],
) -> str:
    """Build the SQL expression for the tree's prediction from the SQL expressions of its numeric features."""

    def build_subtree_sql(nodes: Iterator[tuple[int, float]]) -> str:
        feature, value = next(nodes)
        if feature == LEAF:
            return f"{value}D"
        return f"if({feature_exprs[feature]} <= {value}D, {build_subtree_sql(nodes)}, {build_subtree_sql(nodes)})"

    return build_subtree_sql(parse_debug_string(tree.toDebugString))


def ensemble_sql(model: GBTClassificationModel, feature_exprs: Sequence[str]) -> str:
    """Build the SQL expression for the weighted sum of the trees' predictions."""
    weighted_trees = zip(model.treeWeights, model.trees, strict=True)
    return " + ".join(
        f"{weight}D * {tree_sql(tree, feature_exprs)}"
        for weight, tree in weighted_trees
    )
