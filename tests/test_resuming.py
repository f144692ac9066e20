"""Interrupted fits and runs resume from saved state and produce the same result without repeating completed work."""

from dataclasses import replace

import numpy as np
import pytest

from quadrille.config import GradientDescentParams
from quadrille.models import autoencoder
from quadrille.models.dense import init_layers
from quadrille.models.descent import descend
from quadrille.training import suite
from quadrille.training.run import compute_fingerprint
from tests.support import make_df, stop

PARAMS = GradientDescentParams(
    batch_size=16,
    batches_per_shard=4,
    epochs=8,
    patience=3,
    dropout=0.1,
    learning_rate=0.01,
)


class LocalShards:
    """In-memory test double with three shards that counts the epochs run. Requires no cluster."""

    count = 3

    def __init__(self):
        self.epochs = 0

    def total(self, step):
        self.epochs += 1
        shard_matrices = np.random.default_rng(0).normal(size=(self.count, 50, 4))
        return sum(
            step(shard_no, matrix).astype(float)
            for shard_no, matrix in enumerate(shard_matrices)
        )

    def fit(self, progress=None, params=PARAMS, on_epoch=None):
        initial_weights = init_layers(np.random.default_rng(0), [4, 3, 4])
        weights, history = descend(
            self,
            initial_weights,
            autoencoder.backpropagate,
            params,
            7,
            on_epoch,
            progress,
        )
        return {
            name: tensor.tolist() for name, tensor in weights.items()
        }, history.losses


def test_fingerprint_depends_only_on_content_and_parameters(spark):
    rows = [(1, None), (2, 3), (2, 3)]
    tables = [rows, rows[:2], [(None, 1), *rows[1:]], [(1, None), (5, 5), (5, 5)], []]
    fingerprints = [
        compute_fingerprint(make_df(spark, table, "a bigint, b bigint"), 42)
        for table in tables
    ]
    shuffled_df = make_df(spark, rows[::-1], "a bigint, b bigint").repartition(3)
    assert len(set(fingerprints)) == len(tables) and compute_fingerprint(
        shuffled_df, 42
    ) == fingerprints[0] != compute_fingerprint(shuffled_df, 43)


def test_dataset_is_reused_only_when_resuming_with_same_parameters(spark, tmp_path):
    def generate_files(size, resume):
        return set(
            suite.generate_dataset(
                spark, str(tmp_path), "price_prediction", size, 1, resume
            ).inputFiles()
        )

    initial_files = generate_files(20, resume=True)
    assert (
        generate_files(20, resume=True)
        == initial_files
        != generate_files(20, resume=False)
        != generate_files(21, resume=True)
    )
