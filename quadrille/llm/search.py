"""Exact top-k inner product search on an impact-ordered index (Anh and Moffat, 2006).

The index is a table of shards. Within a shard, each dimension's postings are grouped into segments by
quantised value. A query visits segments by descending absolute impact (the segment's value times the query
weight) and adds each impact to the accumulators of the segment's vectors. It terminates early once upper bounds
on the unvisited segments leave only a few top-k candidates, which are then rescored exactly.
"""

import math
import sys
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from quadrille.functions.numeric import clip, is_finite
from quadrille.llm.query_blocks import BLOCK_BYTES, TopKHits, search_in_blocks
from quadrille.session import get_parallelism
from quadrille.sources.storage import materialize

LEVELS = 32
_SEGMENTS_PER_BOUND_CHECK = 256
_VECTORS_PER_RESCORED = 16
# Doubles represent every integer below this limit exactly; at or above it, every double is an integer.
_EXACT_INTEGER_LIMIT = 2.0**52
# Accumulators are doubles. Widening the bounds by this fraction of the maximum score safely covers rounding error.
_ROUNDING_MARGIN = 1e-9
_INDEX_SCHEMA = (
    "ids array<long>, vectors array<double>, step double, dimensions array<int>, levels array<int>, "
    "ends array<int>, postings array<int>"
)


@dataclass(frozen=True)
class Shard:
    """An index shard. ``postings[s]`` lists the rows whose value in ``dimensions[s]`` rounds to ``values[s]``."""

    ids: np.ndarray
    vectors: np.ndarray
    step: float
    dimensions: np.ndarray
    values: np.ndarray
    postings: list[np.ndarray]

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> Self:
        ids, dimensions, levels, ends, postings = (
            row[name].values.to_numpy().astype(np.int64)
            for name in ("ids", "dimensions", "levels", "ends", "postings")
        )
        step = row["step"].as_py()
        vectors = row["vectors"].values.to_numpy().reshape(len(ids), -1)
        return cls(
            ids, vectors, step, dimensions, levels * step, np.split(postings, ends)[:-1]
        )

    def search(
        self, query: np.ndarray, top_k: TopKHits, excluded_id: int | None = None
    ) -> None:
        """Update ``top_k`` with the exact scores of this shard's candidate vectors."""
        candidates = self.possible_members(
            query, top_k.k + (excluded_id is not None), top_k.threshold
        )
        candidates = candidates[self.ids[candidates] != excluded_id]
        top_k.offer(self.ids[candidates], self.scores(candidates, query))

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute exact inner products, falling back to Python integers if doubles could lose precision."""
        if self._score_limit(query) < _EXACT_INTEGER_LIMIT:
            return (self.vectors[rows] @ query).astype(np.int64)
        to_int = np.frompyfunc(int, 1, 1)
        return to_int(self.vectors[rows]) @ to_int(query)

    def possible_members(
        self, query: np.ndarray, k: int, threshold: float = -math.inf
    ) -> np.ndarray:
        """Return candidate row indices, pruning rows that are provably outside the top ``k`` or below ``threshold``."""
        accumulators = np.zeros(len(self.ids))
        candidates = np.arange(len(self.ids))
        score_limit = self._score_limit(query)
        if not math.isfinite(4 * score_limit):
            return candidates
        impacts = query[self.dimensions] * self.values
        remaining = np.argsort(-abs(impacts))[: np.count_nonzero(impacts)]
        while len(remaining) and len(candidates) > max(
            k, len(self.ids) // _VECTORS_PER_RESCORED
        ):
            visited, remaining = np.split(
                remaining, [max(_SEGMENTS_PER_BOUND_CHECK, len(remaining) // 2)]
            )
            segments = [self.postings[segment] for segment in visited.tolist()]
            np.add.at(
                accumulators,
                np.concatenate(segments),
                impacts[visited].repeat(list(map(len, segments))),
            )

            # Per dimension, a vector's score error is its quantisation error plus at most one unvisited segment.
            max_remaining_impacts = np.zeros(len(query))
            np.maximum.at(
                max_remaining_impacts, self.dimensions[remaining], impacts[remaining]
            )
            error_bound = (
                max_remaining_impacts.sum()
                + abs(query).sum() * (self.step // 2)
                + score_limit * _ROUNDING_MARGIN
            )
            cutoff = max(
                threshold,
                int(self.scores(np.argpartition(accumulators, -k)[-k:], query).min()),
            )
            candidates = np.flatnonzero(
                accumulators + error_bound >= float(min(cutoff, score_limit))
            )
        return candidates

    def _score_limit(self, query: np.ndarray) -> float:
        return sum(map(abs, query.tolist())) * (self.step * (LEVELS + 1))


def quantise(
    df: DataFrame, *, scale: float = 256, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return ``id`` and ``vector``, with each component ``x`` quantised to the integer ``floor(scale * x)``.

    The integers are stored exactly as doubles, clipped to the finite double range. Rows are dropped if the key or
    vector is null, or if any component is null or non-finite. Rows are deduplicated by key, keeping the smallest
    vector. Vectors may be empty or very long. Other columns are ignored.
    """

    def quantise_component(component: Column) -> Column:
        scaled = clip(
            component.cast("double") * scale, -sys.float_info.max, sys.float_info.max
        )
        return when(
            F.abs(scaled) < _EXACT_INTEGER_LIMIT, floor(scaled).cast("double")
        ).otherwise(scaled)

    valid_rows = df.filter(
        isnotnull(key) & forall(vector, lambda component: is_finite(component))
    )
    return valid_rows.groupBy(col(key).cast("long").alias("id")).agg(
        F.min(transform(vector, quantise_component)).alias("vector")
    )


def build_index(vectors: DataFrame, *, shard_values: int = 500_000) -> DataFrame:
    """Index the output of :func:`quantise`, producing one row per shard of about ``shard_values`` components.

    The result is a regular DataFrame that can be saved and reloaded. Empty input produces an empty index.
    """

    def build_shard(table: pa.Table) -> pa.Table:
        fields = _index_shard(table["id"].to_numpy(), table["vector"].combine_chunks())
        return pa.table({name: [value] for name, value in fields.items()})

    [[total_values]] = vectors.agg(zeroifnull(F.sum(size("vector") + 1))).collect()
    shard_count = max(1, math.ceil(total_values / shard_values))
    sharded = vectors.withColumn(
        "shard_no", pmod(xxhash64("id"), lit(shard_count)).cast("int")
    )
    shards = sharded.repartitionById(
        min(shard_count, get_parallelism(vectors.sparkSession)), "shard_no"
    ).groupBy("shard_no")
    return materialize(shards.applyInArrow(build_shard, _INDEX_SCHEMA))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return up to ``k`` vectors with the highest inner product for each query, breaking ties by ascending id.

    ``queries`` is the output of :func:`quantise`. With ``skip_own``, the vector with the query's own id is
    excluded. Vectors of different lengths are zero-padded. Returns ``query_id``, 1-based ``rank``, ``vec_id``
    and ``score``, or no rows if ``index`` or ``queries`` is empty. Raises an error if a returned score would
    overflow 64 bits. The index is never shuffled (see ``query_blocks``).
    """

    def search_shard(
        row: pa.StructScalar, block: pa.Table, query_hits: list[TopKHits]
    ) -> None:
        shard = Shard.from_row(row)
        for query_id, vector, top_k in zip(
            block["id"].to_pylist(), block["vector"], query_hits, strict=True
        ):
            query = np.zeros(shard.vectors.shape[1])
            components = vector.values.to_numpy()[: shard.vectors.shape[1]]
            query[: len(components)] = components
            shard.search(query, top_k, query_id if skip_own else None)

    hits = search_in_blocks(
        index,
        queries,
        search_shard,
        k,
        query_bytes=8 * size("vector"),
        block_bytes=block_bytes,
    )
    return hits.withColumnRenamed("id", "vec_id")


def _index_shard(ids: np.ndarray, vectors: pa.ListArray) -> dict:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    step = max(1.0, float(np.ceil(abs(matrix).max() / LEVELS)))
    levels = np.rint(matrix / step).astype(np.int64)
    rows, dimensions = np.nonzero(levels)
    segment_ids = dimensions * (2 * LEVELS + 1) + levels[rows, dimensions] + LEVELS
    segments, sizes = np.unique(segment_ids, return_counts=True)
    return {
        "ids": ids,
        "vectors": matrix.ravel(),
        "step": step,
        "dimensions": (segments // (2 * LEVELS + 1)).astype(np.int32),
        "levels": (segments % (2 * LEVELS + 1) - LEVELS).astype(np.int32),
        "ends": sizes.cumsum().astype(np.int32),
        "postings": rows[segment_ids.argsort(kind="stable")].astype(np.int32),
    }
