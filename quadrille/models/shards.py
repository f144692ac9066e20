"""Hash-partition training data into shards, so that each training step is a single map-reduce."""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from quadrille.config import GradientDescentParams
from quadrille.session import limit_to_unreserved_slots

FAN_IN = 32
# Networks are trained in single precision, so caching doubles would use twice the space for no benefit.
TRAINING_VECTOR_TYPE = "array<float>"
# Shards share a partition only if at least this many partitions remain, to preserve parallelism.
_FEWEST_PARTITIONS = 256
_SCHEMA = "slot long, payload binary"


def shard_count(rows: int, params: GradientDescentParams) -> int:
    """Return the number of shards. It is independent of cluster size, so every cluster fits the same model."""
    return math.ceil(rows / (params.batches_per_shard * params.batch_size))


class Shards:
    """A cached DataFrame with one matrix per shard. Use it as a context manager.

    A hash of the keys determines a row's shard and sort order, so each shard is a random sample and can be
    recomputed exactly if lost. With many shards, up to ``FAN_IN`` consecutive shards share a partition, and
    their results are summed map-side. The number of shards per partition depends only on ``count``.
    """

    def __init__(self, rows: DataFrame, keys: list[str], vector: Column, count: int):
        def serialize_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            parts = [batch for batch in batches if batch.num_rows]
            if parts:
                blocks = [
                    part["vector"].flatten().to_numpy().reshape(part.num_rows, -1)
                    for part in parts
                ]
                matrix = np.concatenate(blocks)
                shard_ids = np.concatenate([part["slot"].to_numpy() for part in parts])
                for shard_no in np.unique(shard_ids).tolist():
                    yield _to_record_batch(
                        shard_no, matrix.compress(shard_ids == shard_no, axis=0)
                    )

        key_hash = xxhash64(lit("shard"), *keys)
        self.count = count
        self._neighbours = min(max(count // _FEWEST_PARTITIONS, 1), FAN_IN)
        self._partitions = math.ceil(count / self._neighbours)
        self._packed = (
            rows.select(key_hash.alias("place"), vector.alias("vector"))
            .withColumn("slot", pmod("place", lit(count)).cast("int"))
            .repartitionById(
                self._partitions, expr(f"int(slot div {self._neighbours})")
            )
            .sortWithinPartitions("place")
            .mapInArrow(serialize_shards, _SCHEMA)
            .persist()
        )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._packed.unpersist()

    def total(self, step: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
        """Return the sum of ``step(shard_no, matrix)`` over all shards.

        Uses a fixed-order tree aggregation, so the sum is bitwise reproducible and no
        reducer receives more than ``FAN_IN`` results.
        """
        shards_per_partition = self._neighbours

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = (
                pair
                for batch in batches
                for pair in zip(batch["slot"].tolist(), batch["payload"], strict=True)
            )
            for slot, group in groupby(
                shards, lambda shard: shard[0] // shards_per_partition
            ):
                results = (
                    step(shard_no, _deserialize_array(payload.as_py()))
                    for shard_no, payload in group
                )
                yield _to_record_batch(
                    slot,
                    (
                        sum(results, np.float64(0))
                        if shards_per_partition > 1
                        else next(results)
                    ),
                )

        def sum_group(group: pa.Table) -> pa.Table:
            results = group.to_pylist()
            return pa.Table.from_batches(
                [_to_record_batch(results[0]["parent"], _sum_results(results))]
            )

        sums_df, num_sums = (
            limit_to_unreserved_slots(self._packed).mapInArrow(map_partition, _SCHEMA),
            self._partitions,
        )
        while num_sums > FAN_IN:
            grouped = sums_df.withColumn("parent", expr(f"slot div {FAN_IN}")).groupBy(
                "parent"
            )
            sums_df, num_sums = grouped.applyInArrow(sum_group, _SCHEMA), math.ceil(
                num_sums / FAN_IN
            )
        total = _sum_results(row.asDict() for row in sums_df.collect())
        if self._partitions > FAN_IN:
            # Without explicit cleanup, Spark retains each step's shuffle files until the driver runs GC.
            sums_df.rdd.cleanShuffleDependencies(blocking=True)
        return total


def _to_record_batch(slot: int, values: np.ndarray) -> pa.RecordBatch:
    payload = io.BytesIO()
    np.save(payload, values)
    return pa.record_batch({"slot": [slot], "payload": [payload.getvalue()]})


def _deserialize_array(payload: bytes) -> np.ndarray:
    return np.load(io.BytesIO(payload))


def _sum_results(results: Iterable[dict]) -> np.ndarray:
    sorted_results = sorted(results, key=lambda result: result["slot"])
    return sum(
        (_deserialize_array(result["payload"]) for result in sorted_results),
        np.float64(0),
    )
