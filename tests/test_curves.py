"""Test staged AUC (the AUC after each tree), computed a few trees per pass."""

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql.functions import col, expr

from quadrille.models import curves
from quadrille.models.trees import LeafMasks
from quadrille.operators.metrics import auc_from_counts
from tests import brute_force
from tests.test_models import random_trees, vectors


def test_staged_auc_cleans_up_shuffle_per_pass_and_handles_ties_across_ranges(
    spark, monkeypatch
):
    for name, value in {
        "TREES_PER_PASS": 2,
        "SCORES_PER_PASS": 1,
        "ROWS_PER_RANGE": 50,
    }.items():
        monkeypatch.setattr(curves, name, value)
    cleanup_calls = []
    original_clean = RDD.cleanShuffleDependencies
    monkeypatch.setattr(
        RDD,
        "cleanShuffleDependencies",
        lambda rdd, blocking: cleanup_calls.append(original_clean(rdd, blocking)),
    )
    rng = np.random.default_rng(0)
    trees = random_trees(rng, 3, 1)
    inputs = rng.integers(0, 9, (301, 4)) * 1.0
    labels = rng.integers(0, 2, 301) * 1.0
    split_col = expr(
        "CASE WHEN id < 200 THEN 'train' WHEN id < 300 THEN 'test' ELSE 'alone' END"
    )
    df = (
        vectors(spark, inputs, labels)
        .withColumn("data_split", split_col)
        .repartition(3)
    )

    counts_df = curves.staged_auc_counts(df, 301, "label", trees)
    auc_rows = auc_from_counts(
        counts_df, ["tree_no", "data_split"], col("score")
    ).collect()
    actual = {(row.tree_no, row.data_split): row.auc_roc for row in auc_rows}
    assert (
        len(cleanup_calls) == 2 and len(actual) == 9 and 9 < counts_df.count() <= 9 * 7
    )
    for tree_no, scores in zip(
        (3, 4, 9), LeafMasks(trees).staged_leaf_sums(inputs).T, strict=True
    ):
        assert actual[tree_no, "train"] == pytest.approx(
            brute_force.auc(labels[:200], scores[:200]), rel=1e-12
        )
        assert actual[tree_no, "test"] == pytest.approx(
            brute_force.auc(labels[200:300], scores[200:300]), rel=1e-12
        )
        assert actual[tree_no, "alone"] is None
