"""Staged AUC: an ensemble's ranking quality after each of its trees.

Every row has one score per tree, so the scores are many times larger than the input. Trees are therefore processed a
few per pass: their scores are shuffled as packed, sorted runs, aggregated to counts per score range, and discarded.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from quadrille.models.trees import LeafMasks, Trees
from quadrille.models.vectors import apply_in_blocks
from quadrille.session import broadcast_model, get_parallelism

# Each pass processes TREES_PER_PASS trees, or more if their scores fit within SCORES_PER_PASS.
TREES_PER_PASS, SCORES_PER_PASS = 8, 1 << 23
ROWS_PER_RANGE = 1 << 20
_SAMPLES_PER_RANGE = 32
_RUNS = "data_split string, tree_no long, score long, label long, scores array<double>, counts array<int>"
_TALLIES = "data_split string, tree_no long, score long, positives long, negatives long, wins double"


def staged_auc_counts(
    rows: DataFrame, row_count: int, label: str, trees: Trees
) -> DataFrame:
    """Compute exact ``positives``, ``negatives`` and ``wins`` per ``data_split``, ``tree_no`` and score range.

    ``score`` is the range index, in ascending order. ``rows`` is scanned once per pass, so it should be cached.
    """
    tree_numbers = np.unique(trees.tree_no)
    boundaries = _score_range_boundaries(rows, row_count, trees)
    step = max(TREES_PER_PASS, SCORES_PER_PASS // row_count)
    auc_counts = []
    for first in range(0, len(tree_numbers), step):
        auc_counts += _compute_auc_counts_pass(
            rows,
            label,
            trees.select(tree_numbers[: first + step]),
            first,
            boundaries[first : first + step],
        )
    return rows.sparkSession.createDataFrame(auc_counts, _TALLIES)


def _score_range_boundaries(
    rows: DataFrame, row_count: int, trees: Trees
) -> np.ndarray:
    """Estimate each tree's score range boundaries. They affect only load balancing, never the result."""
    num_ranges = math.ceil(row_count / ROWS_PER_RANGE)
    sample_fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / row_count)
    if num_ranges == 1 or not (
        sample := rows.select("features").sample(sample_fraction, seed=0).collect()
    ):
        return np.empty((len(np.unique(trees.tree_no)), 0))
    scores = apply_in_blocks(
        LeafMasks(trees).staged_leaf_sums, np.array([row.features for row in sample])
    )
    return np.quantile(
        scores, np.arange(1, num_ranges) / num_ranges, axis=0, method="lower"
    ).T


def _compute_auc_counts_pass(
    rows: DataFrame, label: str, trees: Trees, first: int, boundaries: np.ndarray
) -> list[Row]:
    """Compute the AUC counts after each tree, starting at index ``first``."""
    masks = broadcast_model(LeafMasks(trees))
    tree_numbers = np.unique(trees.tree_no)[first:]

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data_split in batch["data_split"].unique():
                split_rows = batch.filter(pc.equal(batch["data_split"], data_split))
                features, labels = (
                    split_rows["features"]
                    .flatten()
                    .to_numpy()
                    .reshape(len(split_rows), -1),
                    split_rows[label].to_numpy(),
                )
                scores = apply_in_blocks(
                    lambda block: masks.value.staged_leaf_sums(block)[:, first:].copy(),
                    features,
                )
                runs = [
                    _sorted_runs(
                        data_split.as_py(),
                        tree_numbers[stage],
                        label_value,
                        stage_scores,
                        boundaries[stage],
                    )
                    for label_value in (0, 1)
                    for stage, stage_scores in enumerate(
                        scores[labels == label_value].T
                    )
                ]
                yield from pa.concat_tables(runs).combine_chunks().to_batches()

    keys = ["data_split", "tree_no", "score"]
    partitioned_runs = rows.mapInArrow(build_sorted_runs, _RUNS).repartition(
        get_parallelism(rows.sparkSession), *keys
    )
    counts_rdd = (
        partitioned_runs.groupBy(*keys)
        .applyInArrow(_aggregate_score_range, _TALLIES)
        .rdd
    )
    auc_counts = counts_rdd.collect()
    # Clean up explicitly; otherwise Spark keeps shuffle files until the driver runs garbage collection.
    counts_rdd.cleanShuffleDependencies(blocking=True)
    masks.destroy()
    return auc_counts


def _sorted_runs(
    data_split: str,
    tree_no: int,
    label: int,
    scores: np.ndarray,
    boundaries: np.ndarray,
) -> pa.Table:
    """Return one row per non-empty score range, with its sorted distinct scores and their counts."""
    distinct_scores, counts = np.unique(scores, return_counts=True)
    range_offsets = np.concatenate(
        [[0], distinct_scores.searchsorted(boundaries), [len(distinct_scores)]]
    )
    range_ids = np.flatnonzero(np.diff(range_offsets))
    offsets = np.append(range_offsets[range_ids], len(distinct_scores)).astype(np.int32)
    columns = {
        "data_split": pa.repeat(data_split, len(range_ids)),
        "tree_no": np.full(len(range_ids), tree_no),
        "score": range_ids,
        "label": np.full(len(range_ids), label),
        "scores": pa.ListArray.from_arrays(offsets, distinct_scores),
        "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    }
    return pa.table(columns)


def _aggregate_score_range(runs: pa.Table) -> pa.Table:
    def flatten_runs(label: int) -> list[np.ndarray]:
        class_runs = runs.filter(pc.equal(runs["label"], label))
        return [
            pc.list_flatten(class_runs[name]).to_numpy().astype(np.float64)
            for name in ("scores", "counts")
        ]

    (negative_scores, negatives), (positive_scores, positives) = map(
        flatten_runs, (0, 1)
    )
    order = positive_scores.argsort()
    sorted_scores = positive_scores[order]
    positives_at_or_above = positives.sum() - np.append(0, positives[order].cumsum())
    # Mann-Whitney U: each positive scored above a negative counts as one win, and each tie as half.
    wins = (
        sum(
            negatives
            @ positives_at_or_above[sorted_scores.searchsorted(negative_scores, side)]
            for side in ("left", "right")
        )
        / 2
    )
    keys = runs.select(["data_split", "tree_no", "score"]).slice(0, 1).to_pydict()
    return pa.table(
        {
            **keys,
            "positives": [int(positives.sum())],
            "negatives": [int(negatives.sum())],
            "wins": [wins],
        }
    )
