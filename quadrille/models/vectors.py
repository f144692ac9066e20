"""Apply a matrix function to a vector column in Arrow batches."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quadrille.session import broadcast_model

# Small enough for a model's intermediate arrays to fit in the CPU cache.
BLOCK_ROWS = 192

MatrixFunction = Callable[[np.ndarray], np.ndarray]


def apply_in_blocks(func: MatrixFunction, matrix: np.ndarray) -> np.ndarray:
    """Apply ``func`` to ``matrix`` in fixed-size blocks of rows.

    Every block is padded to the same shape, because BLAS rounds differently for different shapes
    and a row's result must not depend on the batch size.
    """
    padded = np.pad(matrix, ((0, -len(matrix) % BLOCK_ROWS), (0, 0)))
    with np.errstate(over="ignore", invalid="ignore"):
        results = [func(block) for block in np.split(padded, len(padded) // BLOCK_ROWS)]
    return np.concatenate(results)[: len(matrix)]


def map_vectors(
    func: MatrixFunction, vectors: Column | str, *, returns_vector: bool = False
) -> Column:
    """One number, or one vector, per ``array<double>`` value. A null vector gives null."""
    model = broadcast_model(func)

    def apply_model(batch: pa.Array) -> pa.Array:
        is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
        if not is_valid.any():
            return pa.nulls(
                len(batch), pa.list_(pa.float64()) if returns_vector else pa.float64()
            )
        matrix = (
            batch.flatten().to_numpy(zero_copy_only=False).reshape(is_valid.sum(), -1)
        )
        results = apply_in_blocks(model.value, matrix)
        values = pa.array(results.ravel())
        if returns_vector:
            values = pa.ListArray.from_arrays(
                np.arange(len(results) + 1) * results.shape[1], values
            )
        return values.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    return arrow_udf(apply_model, "array<double>" if returns_vector else "double")(
        vectors
    )
