"""Test the autoencoder's backpropagation against a reference pass through its dense layers."""

import numpy as np
import pytest

from quadrille.models.autoencoder import AutoencoderBackprop
from quadrille.models.dense import DensePass, init_layers


def seeded_dropout():
    rng = np.random.default_rng(1)
    return lambda shape: (rng.random(shape) > 0.1) / 0.9


def test_gradients_match_reference_when_batches_reuse_buffers():
    rng = np.random.default_rng(0)
    network = AutoencoderBackprop()
    tensors = init_layers(rng, [12, 64, 32, 16, 32, 64, 12])
    batches = [
        rng.normal(size=(batch_size, 12)) for batch_size in (256, 256, 1, 77, 256)
    ]
    results = [
        network.backpropagate(tensors, batch, seeded_dropout()) for batch in batches
    ]
    for batch, (loss, gradients) in zip(batches, results, strict=True):
        expected_loss, expected_gradients, _ = DensePass(
            tensors, batch.T, seeded_dropout()
        ).squared_error(batch.T)
        assert (
            loss == pytest.approx(expected_loss, rel=1e-12)
            and gradients.keys() == expected_gradients.keys()
        )
        for name, gradient in gradients.items():
            np.testing.assert_allclose(
                gradient, expected_gradients[name], rtol=1e-12, atol=1e-15
            )
