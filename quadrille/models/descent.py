"""Data-parallel training of small networks by model averaging (McMahan et al., 2017).

An epoch is one Spark job. Every shard starts from the same weights and runs mini-batch Adam
(Kingma and Ba, 2015) once over its reshuffled rows. The weights and Adam moments are then averaged,
weighted by row count. Only model state is transferred; the training data stays cached on the executors.

The average of n shard updates is no larger than a single update, so more data alone would not speed up convergence.
The next epoch therefore starts from the average plus a fraction of its last update: epoch-level Nesterov momentum
(Chen and Huo, 2016). The coefficient warms up from zero on Nesterov's schedule, since the large early updates would
overshoot. It is capped at 1 - 1/n, so with one shard this is plain Adam.
"""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from quadrille.config import GradientDescentParams
from quadrille.models.progress import FitState, FitStoppedError, Progress
from quadrille.models.shards import Shards
from quadrille.session import broadcast_model

log = logging.getLogger(__name__)

Tensors = dict[str, np.ndarray]
Dropout = Callable[[tuple[int, ...]], np.ndarray]
# (weights, batch, dropout mask generator) -> (mean squared error, gradient per tensor)
Backpropagation = Callable[[Tensors, np.ndarray, Dropout], tuple[float, Tensors]]
# Callback invoked with the training loss at the end of each epoch.
EpochListener = Callable[[float], None]

# Standard Adam decay rates and numerical stability term.
_BETA_1, _BETA_2, _EPSILON = 0.9, 0.999, 1e-8


@dataclass(frozen=True)
class LossHistory:
    """The mean training loss, row count and attempt number of each epoch."""

    losses: list[float]
    rows_seen: int
    attempts: list[int]

    @property
    def best_epoch(self) -> int:
        return self.losses.index(min(self.losses))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        epoch_no = np.arange(len(self.losses))
        columns = {
            "epoch_no": epoch_no,
            "attempt_no": self.attempts,
            "rows_seen": np.full_like(epoch_no, self.rows_seen),
            "train_loss": self.losses,
            "is_best": epoch_no == self.best_epoch,
        }
        return spark.createDataFrame(pa.table(columns))


def uniform_weights(rng: np.random.Generator, fan_in: int, *shape: int) -> np.ndarray:
    """Sample initial weights uniformly between ``-1 / sqrt(fan_in)`` and ``1 / sqrt(fan_in)``."""
    return rng.uniform(-1, 1, shape) / math.sqrt(fan_in)


def descend(
    shards: Shards,
    initial_weights: Tensors,
    backpropagate: Backpropagation,
    params: GradientDescentParams,
    seed: int,
    on_epoch: EpochListener | None = None,
    progress: Progress | None = None,
) -> tuple[Tensors, LossHistory]:
    """Train with early stopping, and return the best epoch's weights and the loss history.

    With ``progress``, every epoch is checkpointed, and an interrupted fit resumes from its last checkpoint with
    bit-identical results. On resume, the checkpointed losses are first replayed to ``on_epoch``.
    """
    shapes = {name: tensor.shape for name, tensor in initial_weights.items()}
    epoch = _LocalEpoch(
        shapes,
        backpropagate,
        params.batch_size,
        params.learning_rate,
        params.dropout,
        seed,
    )
    state = (progress and progress.load()) or FitState.initial(
        _flatten(initial_weights, shapes)
    )
    attempt_no = int(state.attempts.max(initial=0)) + 1
    first_epoch = len(state.losses)
    for loss in state.losses.tolist() if on_epoch else ():
        on_epoch(loss)

    for epoch_no in range(first_epoch, params.epochs):
        if state.epochs_since_best >= max(params.patience, 1):
            break
        if progress and epoch_no - first_epoch == progress.epochs_per_attempt:
            raise FitStoppedError(
                f"stopped after {epoch_no} epochs, which are saved in {progress.folder}"
            )
        bc_state = broadcast_model(
            np.stack([state.start, state.momentum, state.energy])
        )
        sums = shards.total(
            partial(epoch.run, bc_state, float(state.steps.sum()), epoch_no)
        )
        bc_state.destroy()
        outer_momentum = min(
            params.outer_momentum, 1 - 1 / shards.count, epoch_no / (epoch_no + 3)
        )
        state = _update_fit_state(state, sums, outer_momentum, attempt_no)
        log.info("epoch %d: train_loss %.6f", epoch_no, state.losses[-1])
        if progress:
            progress.save(state)
        if on_epoch:
            on_epoch(float(state.losses[-1]))
    history = LossHistory(
        state.losses.tolist(), int(state.rows.max(initial=0)), state.attempts.tolist()
    )
    return _unflatten(state.best.astype(np.float64), shapes), history


def _update_fit_state(
    state: FitState, sums: np.ndarray, outer_momentum: float, attempt_no: int
) -> FitState:
    """Compute the next training state from an epoch's aggregated shard results."""
    loss, steps = sums[1:3] / sums[0]
    if not math.isfinite(loss):
        raise ArithmeticError(
            f"the training loss of epoch {len(state.losses)} is {loss}"
        )
    avg_weights, first_moment, second_moment = (
        (sums[3:] / sums[0]).astype(np.float32).reshape(3, -1)
    )
    return FitState(
        start=avg_weights + np.float32(outer_momentum) * (avg_weights - state.average),
        momentum=first_moment,
        energy=second_moment,
        average=avg_weights,
        best=avg_weights if loss < state.losses.min(initial=math.inf) else state.best,
        losses=np.append(state.losses, loss),
        steps=np.append(state.steps, steps),
        rows=np.append(state.rows, round(sums[0])),
        attempts=np.append(state.attempts, attempt_no),
    )


@dataclass(frozen=True)
class _LocalEpoch:
    shapes: dict[str, tuple[int, ...]]
    backpropagate: Backpropagation
    batch_size: int
    learning_rate: float
    dropout: float
    seed: int

    def run(
        self,
        bc_state: Broadcast,
        start_step: float,
        epoch_no: int,
        shard_no: int,
        rows: np.ndarray,
    ) -> np.ndarray:
        """Train on one shard. Return its row count, then its loss, steps, weights and moments times that count."""
        rng = np.random.default_rng((self.seed, epoch_no + 1, shard_no))
        state = bc_state.value.copy()
        weights, first_moment, second_moment = state
        tensors = _unflatten(weights, self.shapes)
        keep_threshold = round(self.dropout * 2**16)
        scale = np.float32(1 / (1 - self.dropout))

        def sample_dropout_mask(shape: tuple[int, ...]) -> np.ndarray:
            # Use 16 random bits per unit, which is several times cheaper than sampling a float.
            random_bits = np.ndarray(
                shape,
                np.uint16,
                rng.bit_generator.random_raw(-(-math.prod(shape) // 4)),
            )
            mask = (random_bits >= keep_threshold).astype(np.float32)
            return np.multiply(mask, scale, out=mask)

        shuffled = rows.astype(np.float32, copy=False).take(
            rng.permutation(len(rows)), axis=0
        )
        mean_loss, step = 0.0, start_step
        for offset in range(0, len(rows), self.batch_size):
            batch = shuffled[offset : offset + self.batch_size]
            loss, gradients = self.backpropagate(tensors, batch, sample_dropout_mask)
            gradient = _flatten(gradients, self.shapes)
            mean_loss += loss * len(batch) / len(rows)
            step += 1
            first_moment += (1 - _BETA_1) * (gradient - first_moment)
            second_moment += (1 - _BETA_2) * (gradient * gradient - second_moment)
            step_size = self.learning_rate / (1 - _BETA_1**step)
            weights -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - _BETA_2**step)) + _EPSILON)
            )
        return len(rows) * np.concatenate(
            [[1, mean_loss, step - start_step], state.ravel()], dtype=np.float32
        )


def _flatten(tensors: Tensors, shapes: dict[str, tuple[int, ...]]) -> np.ndarray:
    return np.concatenate([tensors[name].ravel() for name in shapes])


def _unflatten(flat: np.ndarray, shapes: dict[str, tuple[int, ...]]) -> Tensors:
    """Split ``flat`` into named tensors. These are views, so they reflect in-place updates to ``flat``."""
    parts = np.split(
        flat, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
    )
    return {
        name: part.reshape(shape)
        for (name, shape), part in zip(shapes.items(), parts, strict=True)
    }
