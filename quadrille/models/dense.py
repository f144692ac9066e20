"""Fully connected layers with ReLU between them. Layer N maps the column vector x to ``wN x + bN``."""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from quadrille.models.descent import Dropout, Tensors, uniform_weights

CACHE_LINE = 64


def init_layers(
    rng: np.random.Generator, widths: Sequence[int], first_layer: int = 1
) -> Tensors:
    tensors = {}
    for layer, (fan_in, fan_out) in enumerate(pairwise(widths), first_layer):
        tensors[f"w{layer}"] = uniform_weights(rng, fan_in, fan_out, fan_in)
        tensors[f"b{layer}"] = uniform_weights(rng, fan_in, 1, fan_out)
    return tensors


def layer_numbers(tensors: Tensors) -> list[int]:
    return sorted(
        int(name[1:]) for name in tensors if name[0] == "w" and name[1:].isdigit()
    )


def aligned_zeros(dtype: np.dtype, *shape: int) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so SIMD instructions do not straddle cache lines."""
    buffer = np.zeros(math.prod(shape) + CACHE_LINE, dtype)
    return buffer[-buffer.ctypes.data % CACHE_LINE // buffer.itemsize :][
        : math.prod(shape)
    ].reshape(shape)


class DensePass:
    """A forward pass that caches the intermediate values needed for backpropagation."""

    def __init__(
        self, tensors: Tensors, inputs: np.ndarray, dropout: Dropout | None = None
    ):
        self._tensors = tensors
        self._steps = []
        layers = layer_numbers(tensors)
        activations = inputs
        for layer in layers:
            outputs = tensors[f"w{layer}"] @ activations + tensors[f"b{layer}"].T
            derivative = 1
            if layer != layers[-1]:
                derivative = (
                    (outputs > 0) * dropout(outputs.shape) if dropout else outputs > 0
                )
                outputs *= derivative
            self._steps.append((layer, activations, derivative))
            activations = outputs
        self.outputs = activations

    def squared_error(self, targets: np.ndarray) -> tuple[float, Tensors, np.ndarray]:
        """Return the mean squared error and its gradients with respect to each tensor and to the inputs."""
        error = self.outputs - targets
        upstream_grad = error * (2 / error.size)
        gradients = {}
        for layer, inputs, derivative in reversed(self._steps):
            upstream_grad *= derivative
            gradients[f"w{layer}"] = upstream_grad @ inputs.T
            gradients[f"b{layer}"] = upstream_grad.sum(axis=1)
            upstream_grad = self._tensors[f"w{layer}"].T @ upstream_grad
        return float(np.mean(error * error)), gradients, upstream_grad
