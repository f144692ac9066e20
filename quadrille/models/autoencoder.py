"""Autoencoder for anomaly detection: rows unlike the training data have a high reconstruction error."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from quadrille.config import AutoencoderParams
from quadrille.models.dense import DensePass, aligned_zeros, init_layers, layer_numbers
from quadrille.models.descent import (
    Dropout,
    EpochListener,
    LossHistory,
    Tensors,
    descend,
)
from quadrille.models.progress import Progress
from quadrille.models.shards import TRAINING_VECTOR_TYPE, Shards, shard_count
from quadrille.models.vectors import map_vectors


@dataclass(frozen=True)
class Autoencoder:
    tensors: Tensors

    def reconstruction_error(self, vectors: Column | str) -> Column:
        """Compute the mean squared error between each vector and its reconstruction."""
        return map_vectors(self._errors, vectors)

    def _errors(self, matrix: np.ndarray) -> np.ndarray:
        errors = np.square(DensePass(self.tensors, matrix.T).outputs - matrix.T).mean(
            axis=0
        )
        # Treat inputs large enough to cause overflow as maximally anomalous.
        return np.where(np.isnan(errors), np.inf, errors)


def fit_autoencoder(
    rows: DataFrame,
    row_count: int,
    *,
    key: str,
    width: int,
    params: AutoencoderParams,
    seed: int,
    on_epoch: EpochListener | None = None,
    progress: Progress | None = None,
) -> tuple[Autoencoder, LossHistory]:
    """Fit on the standardised ``features`` vectors of ``rows``. The decoder mirrors the encoder."""
    encoder_widths = [width, *params.hidden_widths]
    initial_tensors = init_layers(
        np.random.default_rng(seed), encoder_widths + encoder_widths[-2::-1]
    )
    with Shards(
        rows,
        [key],
        col("features").cast(TRAINING_VECTOR_TYPE),
        shard_count(row_count, params),
    ) as shards:
        tensors, history = descend(
            shards,
            initial_tensors,
            AutoencoderBackprop().backpropagate,
            params,
            seed,
            on_epoch,
            progress,
        )
    return Autoencoder(tensors), history


def backpropagate(
    tensors: Tensors, batch: np.ndarray, dropout: Dropout
) -> tuple[float, Tensors]:
    """Compute the loss and gradients for a single batch."""
    return AutoencoderBackprop().backpropagate(tensors, batch, dropout)


class AutoencoderBackprop:
    """Runs backpropagation for one network, reusing buffers across batches so they stay in the CPU cache."""

    def __init__(self) -> None:
        self._layout = None

    def backpropagate(
        self, tensors: Tensors, batch: np.ndarray, dropout: Dropout
    ) -> tuple[float, Tensors]:
        """Compute the loss and gradients as in :meth:`DensePass.squared_error`, skipping the unneeded input gradient."""
        if self._layout != (batch.shape, batch.dtype):
            self._lay_out(tensors, batch)
        activations = self._values
        last_layer = len(self._names)
        derivatives = {}
        gradients = {}
        activations[0][:] = batch.T
        for layer, (weight_key, bias_key) in self._names.items():
            outputs = tensors[weight_key].dot(
                activations[layer - 1], activations[layer]
            )
            outputs += tensors[bias_key].T
            if layer < last_layer:
                derivatives[layer] = dropout(outputs.shape)
                derivatives[layer] *= (outputs > 0).astype(batch.dtype)
                outputs *= derivatives[layer]
        # The backward pass overwrites each layer's activations with their gradient.
        upstream_grad = np.subtract(
            activations[last_layer], activations[0], out=activations[last_layer]
        )
        loss = float(np.square(upstream_grad).sum() / upstream_grad.size)
        upstream_grad *= 2 / upstream_grad.size
        for layer, (weight_key, bias_key) in reversed(self._names.items()):
            inputs = activations[layer - 1]
            # Matrix multiplication is faster with the taller matrix on the left.
            gradients[weight_key] = (
                upstream_grad.dot(inputs.T)
                if len(upstream_grad) >= len(inputs)
                else inputs.dot(upstream_grad.T).T
            )
            gradients[bias_key] = np.add.reduce(upstream_grad, axis=1)
            if layer > 1:
                upstream_grad = tensors[weight_key].T.dot(upstream_grad, inputs)
                upstream_grad *= derivatives[layer - 1]
        return loss, gradients

    def _lay_out(self, tensors: Tensors, batch: np.ndarray) -> None:
        self._layout = (batch.shape, batch.dtype)
        self._names = {
            layer: (f"w{layer}", f"b{layer}") for layer in layer_numbers(tensors)
        }
        widths = [
            batch.shape[1],
            *(len(tensors[weight_key]) for weight_key, _ in self._names.values()),
        ]
        self._values = [
            aligned_zeros(batch.dtype, width, len(batch)) for width in widths
        ]
