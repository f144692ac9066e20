"""Training parameters for the four problems, with optional overrides from a TOML file."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import TypeVar

Params = TypeVar("Params")


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees.

    Each level of each tree runs as one Spark job. Input larger than ``task_bytes`` is packed.
    """

    loss: str
    trees: int
    learning_rate: float
    max_depth: int = 6
    row_share: float = 1.0
    column_share: float = 0.8
    positive_weight: float = 1.0
    min_leaf_rows: int = 20
    bins: int = 64
    task_bytes: int = 32 << 20


@dataclass(frozen=True)
class GradientDescentParams:
    """Hyperparameters for mini-batch Adam, stopping early after ``patience`` epochs without a strictly lower loss.

    Rows are partitioned into shards of up to ``batches_per_shard`` batches on average, and shard weights are averaged
    after each epoch. More rows add shards and tasks, never more steps between averaging rounds. Outer momentum
    extrapolates the next epoch's starting weights past the average by at most ``outer_momentum`` times its last update.
    """

    batch_size: int
    batches_per_shard: int
    epochs: int
    patience: int
    dropout: float
    learning_rate: float = 0.001
    outer_momentum: float = 0.9


@dataclass(frozen=True)
class AutoencoderParams(GradientDescentParams):
    batch_size: int = 256
    batches_per_shard: int = 64
    epochs: int = 50
    patience: int = 5
    dropout: float = 0.1
    hidden_widths: tuple[int, ...] = (64, 32, 16)
    threshold_percentile: float = 95


@dataclass(frozen=True)
class ForestParams:
    trees: int = 100
    rows_per_tree: int = 256
    cutoff_percentile: float = 98


@dataclass(frozen=True)
class LstmParams(GradientDescentParams):
    batch_size: int = 64
    batches_per_shard: int = 32
    epochs: int = 100
    patience: int = 10
    dropout: float = 0.2
    layers: int = 2
    hidden_size: int = 64
    head_size: int = 32


@dataclass(frozen=True)
class WindowParams:
    """Time series windowing and split settings. ``scale_on_train`` fits the min-max scalers without test points."""

    window: int = 30
    horizon: int = 7
    test_points: int = 90
    scale_on_train: bool = False


@dataclass(frozen=True)
class Config:
    """Configuration for a training run.

    ``track`` enables appending to the metric log. ``resume`` skips datasets and models that already exist in the
    output folder for the same input and parameters. ``epochs_per_attempt`` caps the epochs a neural network trains
    per attempt; the next attempt resumes from there. ``source`` is the file the settings were loaded from.
    """

    seed: int = 42
    test_share: float = 0.2
    track: bool = True
    resume: bool = False
    epochs_per_attempt: int | None = None
    credit: BoostingParams = BoostingParams(
        loss="logistic",
        trees=200,
        learning_rate=0.1,
        row_share=0.8,
        positive_weight=11.5,
    )
    price: BoostingParams = BoostingParams(
        loss="squared", trees=500, learning_rate=0.05
    )
    autoencoder: AutoencoderParams = AutoencoderParams()
    forest: ForestParams = ForestParams()
    lstm: LstmParams = LstmParams()
    windows: WindowParams = WindowParams()
    source: str = "defaults"


DEFAULTS = Config()


def load_config(path: str) -> Config:
    """Return the defaults with overrides from a TOML file whose tables and keys mirror :class:`Config`."""
    with open(path, "rb") as file:
        return apply_overrides(DEFAULTS, {**tomllib.load(file), "source": path})


def apply_overrides(params: Params, overrides: Mapping[str, object]) -> Params:
    """Return a copy of ``params`` with overrides applied recursively. Raise ``ValueError`` for unknown keys."""
    unknown_keys = overrides.keys() - {field.name for field in fields(params)}
    if unknown_keys:
        raise ValueError(
            f"{type(params).__name__} has no parameter {', '.join(sorted(unknown_keys))}"
        )
    updates = {}
    for name, value in overrides.items():
        current = getattr(params, name)
        updates[name] = (
            apply_overrides(current, value) if is_dataclass(current) else value
        )
    return replace(params, **updates)
