"""Brute-force reference implementations used to verify the library's results."""

import math
from collections import defaultdict

import numpy as np

from tests.support import read_arrow_table


def auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not len(positives) or not len(negatives):
        return None
    return float(
        np.mean(
            [
                np.mean((score > negatives) + 0.5 * (score == negatives))
                for score in positives
            ]
        )
    )


def traverse_trees(trees, vector):
    """Yield the index and depth of the leaf that the feature vector reaches in each tree."""
    node_index = {
        key: index
        for index, key in enumerate(zip(trees.tree_no, trees.node_no, strict=True))
    }
    for tree_no in np.unique(trees.tree_no):
        node, depth = node_index[tree_no, 0], 0
        while trees.left_no[node] >= 0:
            children = (
                trees.left_no
                if vector[trees.feature[node]] <= trees.threshold[node]
                else trees.right_no
            )
            node = node_index[tree_no, children[node]]
            depth = depth + 1
        yield node, depth


def lstm(tensors, values):
    sequence, layer = [np.array([value]) for value in values], 1
    while f"wh{layer}" in tensors:
        wx, wh, [bias] = (tensors[f"{name}{layer}"] for name in ("wx", "wh", "b"))
        state = cell = np.zeros(wh.shape[1])
        outputs = []
        for x in sequence:
            i, f, g, o = np.split(wx @ x + wh @ state + bias, 4)
            cell = cell / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
            state = np.tanh(cell) / (1 + np.exp(-o))
            outputs.append(state)
        sequence, layer = outputs, layer + 1
    hidden = np.maximum(
        tensors[f"w{layer}"] @ sequence[-1] + tensors[f"b{layer}"][0], 0
    )
    return tensors[f"w{layer + 1}"] @ hidden + tensors[f"b{layer + 1}"][0]


class ReferenceForecaster:
    """NumPy demand forecaster that loads its LSTM weights and demand reports from a folder of tables."""

    def __init__(self, folder):
        tensor_rows = defaultdict(list)
        for row in (
            read_arrow_table(folder, "checkpoint_tensors").sort_by("row_no").to_pylist()
        ):
            if row["problem"] == "demand_forecasting":
                tensor_rows[row["tensor_name"]].append(row["weights"])
        self.tensors = {name: np.array(matrix) for name, matrix in tensor_rows.items()}
        self.reports = defaultdict(list)
        for row in sorted(
            read_arrow_table(folder, "daily_demand").to_pylist(),
            key=lambda r: (r["reported_at"], r["report_id"]),
        ):
            if None not in (row["product_category"], row["demand_date"], row["demand"]):
                self.reports[row["product_category"]].append(row)

    def series(self, product, as_of=None):
        reports = [
            row
            for row in self.reports.get(product, [])
            if as_of is None or row["reported_at"] <= as_of
        ]
        return dict(
            sorted({row["demand_date"]: row["demand"] for row in reports}.items())
        )

    def forecast(self, product, history):
        full_series = self.series(product).values()
        min_value = min(full_series)
        value_range = max(full_series) - min(full_series) or 1
        context = ([history[0]] * 30 + list(history))[-30:]
        return (
            lstm(self.tensors, (np.array(context) - min_value) / value_range)
            * value_range
            + min_value
        ).tolist()


def rank_bounds(values, quantile, relative_error):
    """Return the lower and upper bounds for an approximate quantile with the given relative rank error."""
    sorted_values, count = sorted(values), len(values)
    ranks = (
        math.floor((quantile - relative_error) * count),
        math.ceil((quantile + relative_error) * count) + 1,
    )
    return [sorted_values[min(max(rank, 1), count) - 1] for rank in ranks]
