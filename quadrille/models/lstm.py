"""A stacked LSTM (Hochreiter and Schmidhuber, 1997) that forecasts all steps of a horizon at once.

Recurrent layer N has the tensors ``wxN``, ``whN`` and ``bN``, whose rows are the input, forget,
candidate and output blocks. The top layer's final hidden state feeds two dense layers.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat

from quadrille.config import LstmParams, WindowParams
from quadrille.models.dense import DensePass, aligned_zeros, init_layers, layer_numbers
from quadrille.models.descent import (
    Dropout,
    EpochListener,
    LossHistory,
    Tensors,
    descend,
    uniform_weights,
)
from quadrille.models.progress import Progress
from quadrille.models.shards import TRAINING_VECTOR_TYPE, Shards, shard_count
from quadrille.models.vectors import map_vectors

# Swaps the candidate and output blocks. The permutation is its own inverse.
_GATE_ORDER = [0, 1, 3, 2]
# Up to this many multiplications, OpenBLAS skips operand packing, which makes a matmul almost twice as fast.
_SMALL_MATMUL_LIMIT = 1_000_000
# A small matmul reads its right operand repeatedly, so each tile should fit in the L1 cache.
_TILE_BYTES = 40 << 10


@dataclass(frozen=True)
class Lstm:
    tensors: Tensors

    def forecast(self, contexts: Column | str) -> Column:
        """Predict the next scaled values for each scaled input sequence, ordered oldest first."""
        return map_vectors(
            partial(UnrolledLstm().forecast, self.tensors),
            contexts,
            returns_vector=True,
        )


def fit_lstm(
    windows: DataFrame,
    window_count: int,
    *,
    keys: list[str],
    shape: WindowParams,
    params: LstmParams,
    seed: int,
    on_epoch: EpochListener | None = None,
    progress: Progress | None = None,
) -> tuple[Lstm, LossHistory]:
    """Fit an LSTM on rows of scaled ``input_values`` and ``target_values``."""
    weights = init_tensors(np.random.default_rng(seed), params, shape.horizon)
    count = shard_count(window_count, params)
    with Shards(
        windows,
        keys,
        concat("input_values", "target_values").cast(TRAINING_VECTOR_TYPE),
        count,
    ) as shards:
        tensors, history = descend(
            shards,
            weights,
            UnrolledLstm().backpropagate,
            params,
            seed,
            on_epoch,
            progress,
        )
    return Lstm(tensors), history


def init_tensors(rng: np.random.Generator, params: LstmParams, horizon: int) -> Tensors:
    size, tensors = params.hidden_size, {}
    for layer_no in range(1, params.layers + 1):
        tensors[f"wx{layer_no}"] = uniform_weights(
            rng, size, 4 * size, 1 if layer_no == 1 else size
        )
        tensors[f"wh{layer_no}"] = uniform_weights(rng, size, 4 * size, size)
        tensors[f"b{layer_no}"] = uniform_weights(rng, size, 1, 4 * size)
    return tensors | init_layers(
        rng, [size, params.head_size, horizon], params.layers + 1
    )


class UnrolledLstm:
    """Runs the forward and backward passes, reusing the time-step buffers across batches."""

    def __init__(self) -> None:
        self._layers: dict[tuple[int, bool], _RecurrentLayer] = {}
        self._most_rows = 0

    def forecast(self, tensors: Tensors, contexts: np.ndarray) -> np.ndarray:
        states = contexts.T[:, None, :]
        for layer_no in range(1, layer_numbers(tensors)[0]):
            states = self._layer(tensors, layer_no, states, for_training=False).forward(
                tensors, states
            )
        return DensePass(tensors, states[-1]).outputs.T

    def backpropagate(
        self, tensors: Tensors, batch: np.ndarray, dropout: Dropout
    ) -> tuple[float, Tensors]:
        """Compute the loss and gradients for rows of inputs followed by targets, with dropout between layers."""
        first_dense, *_, last_dense = layer_numbers(tensors)
        inputs, targets = np.split(batch.T, [-len(tensors[f"w{last_dense}"])])
        states, layers = inputs[:, None, :], []
        for layer_no in range(1, first_dense):
            layers.append(self._layer(tensors, layer_no, states, for_training=True))
            states = layers[-1].forward(
                tensors, states, dropout(states.shape) if layer_no > 1 else 1
            )
        loss, gradients, d_last_hidden = DensePass(tensors, states[-1]).squared_error(
            targets
        )
        d_outputs = d_last_hidden[None]
        for layer in reversed(layers):
            layer_gradients, d_outputs = layer.backward(d_outputs)
            gradients |= layer_gradients
        return loss, gradients

    def _layer(
        self, tensors: Tensors, layer_no: int, inputs: np.ndarray, for_training: bool
    ) -> "_RecurrentLayer":
        # A shard's final partial batch gets separate buffers so that it does not evict the full-batch ones.
        self._most_rows = max(self._most_rows, inputs.shape[-1])
        key = (layer_no, inputs.shape[-1] == self._most_rows)
        layout = (inputs.shape, inputs.dtype, for_training)
        if key not in self._layers or self._layers[key].layout != layout:
            self._layers[key] = _RecurrentLayer(
                layer_no, tensors[f"wh{layer_no}"].shape[1], *layout
            )
        return self._layers[key]


class _RecurrentLayer:
    """A single LSTM layer with zero initial state, for inputs shaped (time step, feature, batch).

    The batch axis comes last so that each gate is contiguous in memory. The time-step loop allocates nothing
    and works in a few small buffers that stay in the CPU cache.
    """

    def __init__(
        self,
        layer_no: int,
        size: int,
        shape: tuple[int, int, int],
        dtype: np.dtype,
        for_training: bool,
    ):
        steps, input_size, batch_size = shape
        self.layout = (shape, dtype, for_training)
        self._size = size
        self._zeros = partial(aligned_zeros, dtype)
        self._names = [f"wh{layer_no}", f"wx{layer_no}", f"b{layer_no}"]
        # Matmul operand for each step: the previous hidden state, the input, and a constant 1 for the bias.
        self._operands = self._zeros(steps + 1, size + input_size + 1, batch_size)
        self._operands[:, -1] = 1
        # Activations: the four gates, the cell's input and forget terms, and tanh(cell). Only training keeps all steps.
        self._traces = [
            (trace, *trace)
            for trace in self._zeros(steps if for_training else 1, 7, size, batch_size)
        ]
        # Input gradients. The first layer's inputs are data, so it needs none.
        self._for_inputs = self._zeros(
            len(self._traces), input_size if layer_no > 1 else 0, batch_size
        )

    def forward(
        self, tensors: Tensors, inputs: np.ndarray, mask: np.ndarray | int = 1
    ) -> np.ndarray:
        size = self._size
        operands = self._operands
        batch_size = inputs.shape[-1]
        self._weights = np.dstack(
            [tensors[name].reshape(4, size, -1) for name in self._names]
        )[_GATE_ORDER]
        self._mask = mask
        np.multiply(inputs, mask, out=operands[:-1, size:-1])
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, so a single tanh call covers all four blocks.
        half = np.array(0.5, inputs.dtype)
        scaled_weights = self._weights.copy()
        scaled_weights[:3] *= half
        preactivations = self._zeros(4, size, batch_size)
        cell = self._zeros(size, batch_size)
        compute_preactivations = _make_blocked_matmul(preactivations, scaled_weights)
        for step in range(len(inputs)):
            trace, i_gate, f_gate, o_gate, candidate, i_term, f_term, cell_tanh = (
                self._traces[step % len(self._traces)]
            )
            compute_preactivations(operands[step])
            sigmoids = np.tanh(preactivations, out=trace[:4])[:3]
            sigmoids *= half
            sigmoids += half
            np.multiply(f_gate, cell, out=f_term)
            np.multiply(i_gate, candidate, out=i_term)
            np.add(f_term, i_term, out=cell)
            np.tanh(cell, out=cell_tanh)
            np.multiply(o_gate, cell_tanh, out=operands[step + 1, :size])
        return operands[1:, :size]

    def backward(self, d_outputs: np.ndarray) -> tuple[Tensors, np.ndarray]:
        """Backpropagate the gradient of the trailing outputs through time. Return the weight and input gradients."""
        size = self._size
        operands = self._operands
        d_inputs = self._for_inputs
        steps, (_, operand_size, batch_size), one = (
            len(self._traces),
            operands.shape,
            np.array(1, d_outputs.dtype),
        )
        d_gates, (d_cell, scratch) = self._zeros(4, size, batch_size), self._zeros(
            2, size, batch_size
        )
        d_operands = self._zeros(size + d_inputs.shape[1], batch_size)
        d_hidden = d_operands[:size]
        d_step_input = d_operands[size:]
        d_i_gate, d_f_gate, d_o_gate, d_candidate = d_gates
        d_gates_flat = d_gates.reshape(4 * size, batch_size)
        weights_t = (
            self._weights.reshape(4 * size, operand_size).T[: len(d_operands)].copy()
        )
        d_weights, d_step_weights = self._zeros(2, 4, operand_size, size)
        d_gates_t = d_gates.swapaxes(1, 2)
        compute_d_operands = _make_tiled_matmul(d_operands, weights_t, d_gates_flat)
        for step in reversed(range(steps)):
            trace, i_gate, f_gate, o_gate, _, i_term, _, cell_tanh = self._traces[step]
            hidden = operands[step + 1, :size]
            if steps - step <= len(d_outputs):
                d_hidden += d_outputs[step - steps]
            np.subtract(
                o_gate, np.multiply(hidden, cell_tanh, out=scratch), out=scratch
            )
            d_cell += np.multiply(scratch, d_hidden, out=scratch)
            np.subtract(one, trace[:4], out=d_gates)
            d_gates[:2] *= trace[4:6]
            d_i_gate *= d_cell
            d_f_gate *= d_cell
            d_o_gate *= np.multiply(hidden, d_hidden, out=scratch)
            d_candidate *= np.add(i_gate, i_term, out=scratch)
            d_candidate *= d_cell
            d_cell *= f_gate
            d_weights += np.matmul(operands[step], d_gates_t, out=d_step_weights)
            compute_d_operands()
            d_inputs[step] = d_step_input
        d_inputs *= self._mask
        d_stacked = (
            d_weights[_GATE_ORDER].swapaxes(1, 2).reshape(4 * size, operand_size)
        )
        return (
            dict(
                zip(self._names, np.split(d_stacked, [size, -1], axis=1), strict=True)
            ),
            d_inputs,
        )


def _make_blocked_matmul(
    out: np.ndarray, left: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function of ``x`` that writes ``left @ x`` to ``out``, in row blocks sized for small matmuls."""
    left = _split_row_blocks(left, out.shape[-1])
    return partial(np.matmul, left, out=out.reshape(*left.shape[:2], -1))


def _make_tiled_matmul(
    out: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Callable[[], np.ndarray]:
    """Like :func:`_make_blocked_matmul`, but also split a fixed ``right`` into cache-sized column tiles.

    The reduction axis is never split, so the summation order matches that of a single matmul.
    """
    columns = right.shape[1]
    while len(right) * columns * right.itemsize > _TILE_BYTES and columns % 2 == 0:
        columns //= 2
    left = _split_row_blocks(left, columns)
    right = right.reshape(1, len(right), -1, columns).transpose(2, 0, 1, 3)
    return partial(
        np.matmul,
        left,
        right,
        out=out.reshape(*left.shape[:2], -1, columns).transpose(2, 0, 1, 3),
    )


def _split_row_blocks(left: np.ndarray, columns: int) -> np.ndarray:
    """Split ``left`` into equal row blocks that target the small-matmul limit for an operand ``columns`` wide."""
    num_rows = math.prod(left.shape[:-1])
    num_blocks = 1
    while (
        left.size * columns > num_blocks * _SMALL_MATMUL_LIMIT
        and num_rows % (2 * num_blocks) == 0
    ):
        num_blocks *= 2
    return left.reshape(num_blocks, num_rows // num_blocks, left.shape[-1])
