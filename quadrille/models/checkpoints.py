"""Model checkpoints, stored as Parquet tables of tree nodes and matrix rows; nothing is pickled.

A training run publishes its model as a versioned release of ``checkpoints/PROBLEM`` in its output directory.
A directory that directly contains ``checkpoint_trees`` or ``checkpoint_tensors`` is read as imported models.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from quadrille.models.descent import Tensors
from quadrille.models.trees import Trees
from quadrille.sources.releases import ReleaseStore
from quadrille.sources.schemas import TABLE_SCHEMAS
from quadrille.sources.storage import HadoopPath
from quadrille.sources.tables import read_table, table_path, write_table

TREES_TABLE = "checkpoint_trees"
TENSORS_TABLE = "checkpoint_tensors"
# Models are sent to every task, so their size is checked on load.
MAX_MODEL_ROWS = {TREES_TABLE: 500_000, TENSORS_TABLE: 50_000}


class MissingCheckpointError(FileNotFoundError):
    """No model has been saved for a problem."""


@dataclass(frozen=True)
class Checkpoint:
    """A directory containing the model tables for one problem."""

    spark: SparkSession
    problem: str
    folder: str
    version: int | None = None

    @classmethod
    def current(
        cls,
        spark: SparkSession,
        model_dir: str,
        problem: str,
        version: int | None = None,
    ) -> Self:
        """Return the requested or latest release in ``model_dir``, falling back to the model imported there."""
        release = ReleaseStore(spark, model_dir, problem).get(version)
        return (
            cls(spark, problem, release.folder, release.version)
            if release
            else cls(spark, problem, model_dir)
        )

    def has(self, table: str) -> bool:
        return HadoopPath(self.spark, table_path(self.folder, table)).exists()

    def read_trees(self, feature_names: Sequence[str]) -> Trees:
        return Trees.from_table(self._read(TREES_TABLE), feature_names)

    def write_trees(self, trees: Trees, feature_names: Sequence[str]) -> None:
        self._write(TREES_TABLE, trees.to_table(feature_names))

    def read_tensors(self) -> Tensors:
        """Read every tensor as a matrix. Vectors and scalars are returned as single-row matrices."""
        rows = (
            self._read(TENSORS_TABLE)
            .sort_by([("tensor_name", "ascending"), ("row_no", "ascending")])
            .to_pylist()
        )
        rows_by_name = groupby(rows, key=lambda row: row["tensor_name"])
        return {
            name: np.array([row["weights"] for row in tensor_rows])
            for name, tensor_rows in rows_by_name
        }

    def write_tensors(self, tensors: Mapping[str, object]) -> None:
        rows = [
            {"tensor_name": name, "row_no": row_no, "weights": weights}
            for name, tensor in tensors.items()
            for row_no, weights in enumerate(np.atleast_2d(tensor).astype(np.float64))
        ]
        self._write(TENSORS_TABLE, pa.Table.from_pylist(rows))

    def _read(self, table: str) -> pa.Table:
        missing_error = MissingCheckpointError(
            f"{self.folder} has no {table} for {self.problem}; train the model first"
        )
        if not self.has(table):
            raise missing_error
        model_df = read_table(self.spark, self.folder, table).filter(
            col("problem") == self.problem
        )
        rows = model_df.limit(MAX_MODEL_ROWS[table] + 1).toArrow()
        if not rows.num_rows:
            raise missing_error
        if rows.num_rows > MAX_MODEL_ROWS[table]:
            raise ValueError(
                f"{table} has over {MAX_MODEL_ROWS[table]} rows for {self.problem}, too many for a model"
            )
        return rows

    def _write(self, table: str, rows: pa.Table) -> None:
        rows_with_problem = rows.add_column(
            0, "problem", pa.repeat(self.problem, rows.num_rows)
        )
        write_table(
            self.spark.createDataFrame(
                rows_with_problem, TABLE_SCHEMAS[table]
            ).coalesce(1),
            self.folder,
            table,
        )
