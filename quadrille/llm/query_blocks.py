"""Batch top-k search over a sharded index, without shuffling the index.

Queries are hash-partitioned into blocks of bounded size, which are broadcast one at a time. Each task searches its
shards in sequence and keeps a running top-k per query, so later shards can prune against a score threshold
from their first posting. Only those hits, ``k`` per query and task, are shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    format_string,
    lit,
    pmod,
    raise_error,
    row_number,
    xxhash64,
    zeroifnull,
)

from quadrille.session import get_parallelism
from quadrille.sources.storage import cached, resolve_output_folder

BLOCK_BYTES = 16 << 20
_BYTES_PER_HIT = 16


@dataclass
class TopKHits:
    """Running top ``k`` hits for one query, sorted by descending score with ties broken by ascending id."""

    k: int
    ids: np.ndarray = field(default_factory=partial(np.empty, 0, np.int64))
    scores: np.ndarray = field(default_factory=partial(np.empty, 0, np.int64))

    @property
    def threshold(self) -> float:
        """Minimum score needed to enter the top ``k``. The bound is inclusive because a smaller id wins a tie."""
        return int(self.scores[-1]) if len(self.scores) == self.k else -math.inf

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        meets_threshold = scores >= self.threshold
        if meets_threshold.any():
            ids = np.concatenate([self.ids, ids[meets_threshold]])
            scores = np.concatenate([self.scores, scores[meets_threshold]])
            top_indices = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[top_indices], scores[top_indices]


# Callback that searches one shard (a row of the index) and updates the top-k hits of each query in a block.
ShardSearch = Callable[[pa.StructScalar, pa.Table, list[TopKHits]], None]


def search_in_blocks(
    index: DataFrame,
    queries: DataFrame,
    search: ShardSearch,
    k: int,
    *,
    query_bytes: Column,
    block_bytes: int
) -> DataFrame:
    """Return the top ``k`` hits per query ``id`` as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Each block uses about ``block_bytes``, counting ``query_bytes`` plus the hit buffer for each query. A score
    that overflows 64 bits raises an error if and only if it is in the top ``k``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index.sparkSession
    folder = resolve_output_folder(index.sparkSession, None)
    schema = "query_id long, id long, overflow int, score long"
    shards = index.coalesce(get_parallelism(spark))
    with cached(queries) as cached_queries:
        [[total_bytes]] = cached_queries.agg(
            zeroifnull(F.sum(query_bytes + k * _BYTES_PER_HIT))
        ).collect()
        block_count = max(1, math.ceil(total_bytes / block_bytes))
        for block_id in range(block_count):
            block_queries = cached_queries.filter(
                pmod(xxhash64("id"), lit(block_count)) == block_id
            )
            block = spark.sparkContext.broadcast(
                block_queries.toArrow().combine_chunks()
            )
            shards.mapInArrow(
                partial(_search_shards, block, search, k), schema
            ).write.mode("append").parquet(folder)
            block.destroy()

    rank_window = Window.partitionBy("query_id").orderBy(
        desc("overflow"), desc("score"), "id"
    )
    ranked = (
        spark.read.schema(schema)
        .parquet(folder)
        .withColumn("rank", row_number().over(rank_window))
    )
    error = raise_error(
        format_string(
            "the score of %d for query %d does not fit 64 bits", "id", "query_id"
        )
    )
    return ranked.filter(col("rank") <= k).select(
        "query_id", "rank", "id", coalesce("score", error).alias("score")
    )


def _search_shards(
    block: Broadcast, search: ShardSearch, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries = block.value
    query_hits = [TopKHits(k) for _ in range(len(queries))]
    for batch in batches:
        for shard in batch.to_struct_array() if query_hits else ():
            search(shard, queries, query_hits)
    if query_hits:
        scores = np.concatenate([top_k.scores for top_k in query_hits])
        overflow = (scores >= 2**63).astype(np.int32) - (scores < -(2**63))
        hits = {
            "query_id": queries["id"]
            .to_numpy()
            .repeat([len(top_k.ids) for top_k in query_hits]),
            "id": np.concatenate([top_k.ids for top_k in query_hits]),
            "overflow": overflow,
            "score": pa.array(
                np.where(overflow, 0, scores).astype(np.int64), mask=overflow != 0
            ),
        }
        yield pa.record_batch(hits)
