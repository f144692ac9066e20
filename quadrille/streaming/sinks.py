"""Streaming sinks backed by versioned tables.

Each micro-batch atomically commits one table version, so readers never see a partial batch. Writes are
idempotent: replaying a batch after a restart leaves the table unchanged.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession

from quadrille.sources.versions import Load, Manifest, Segment, VersionedTable

BatchWriter = Callable[[DataFrame, Load], None]
MergeFunction = Callable[[DataFrame], DataFrame]

SEGMENTS_PER_MERGE = 8
TARGET_FILE_BYTES = 256 << 20
BATCHES_PER_EXPIRY = 16
SMALL_PARTITION_COUNT = 4
# Streaming state retains every ID seen, so store it on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and retention settings. A stream stops once caught up unless ``interval`` is set, e.g. "30 seconds".

    Table versions expire ``retention`` after being superseded. ``None`` retains all versions.
    """

    files_per_batch: int = 1_000
    interval: str | None = None
    retention: timedelta | None = timedelta(hours=6)


AVAILABLE_NOW = Pace()


class StreamTable(VersionedTable):
    """A versioned table stored alongside the checkpoint of the streaming query that writes to it."""

    def fill(
        self,
        df: DataFrame,
        write_batch: BatchWriter,
        policy: Pace,
        side_tables: Sequence[VersionedTable] = (),
    ) -> DataFrame:
        """Run a stateless streaming query from its last checkpoint and return the table."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stable for the lifetime of the checkpoint, so batch IDs increase within each query ID.
            write_batch(
                batch_df,
                Load(
                    self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )
            if (
                policy.retention is not None
                and (batch_id + 1) % BATCHES_PER_EXPIRY == 0
            ):
                for table in (self, *side_tables):
                    table.versions.expire(policy.retention)

        trigger = (
            {"processingTime": policy.interval}
            if policy.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _use_rocksdb_state_store(self.spark):
            query = writer.option(
                "checkpointLocation", f"{self.folder}/{self.name}.progress"
            ).start()
        query.awaitTermination()
        return self.read()

    def fill_from_state(
        self, df: DataFrame, write_batch: BatchWriter, policy: Pace
    ) -> DataFrame:
        """Like :meth:`fill`, but for a stateful stream: stage each batch as Parquet before calling ``write_batch``.

        Staging runs the stateful operators only once even if the batch is reused, and gives downstream
        queries the table statistics and adaptive query execution that a stateful stream lacks.
        """

        def stage_and_write(batch_df: DataFrame, load: Load) -> None:
            staging_path = f"{self.folder}/{self.name}.batch"
            batch_df.write.mode("overwrite").parquet(staging_path)
            write_batch(
                self.spark.read.schema(batch_df.schema).parquet(staging_path), load
            )

        return self.fill(df, stage_and_write, policy)


class AppendTable(StreamTable):
    """An append-only table whose file count scales with data size rather than batch count.

    Each batch writes a segment. Tiered compaction merges eight small segments of one level into one segment of the
    next, until segments approach the target file size. This keeps write amplification low.
    """

    def append(self, df: DataFrame, load: Load, sort_by: Sequence[str] = ()) -> None:
        """Append the rows unless the load is already committed. Compacted files are sorted by ``sort_by``."""
        if not self.has_loaded(load):
            self.commit(self.write_segments(self._reduce(df)), load=load)
        for level in count():
            sizes = {
                path: segment.size
                for path, segment in self._unsettled().items()
                if segment.level == level
            }
            if len(sizes) < SEGMENTS_PER_MERGE:
                return
            self._rewrite(sizes, level + 1, sort_by)

    def compact(self, sort_by: Sequence[str] = ()) -> None:
        """Compact all small segments and untracked files. Safe to interrupt or to run concurrently with appends."""
        manifest = self.versions.manifest()
        candidates = self._unsettled(manifest)
        sizes = {path: self.size_of(path) for path in self.loose_files(manifest)}
        sizes |= {path: segment.size for path, segment in candidates.items()}
        if len(sizes) > 1:
            self._rewrite(
                sizes,
                1 + max((segment.level for segment in candidates.values()), default=0),
                sort_by,
            )

    def _rewrite(
        self, sizes: dict[str, int], level: int, sort_by: Sequence[str]
    ) -> None:
        df = self._reduce(self.read_paths(sizes))
        num_files = max(1, math.ceil(sum(sizes.values()) / TARGET_FILE_BYTES))
        df = (
            df.repartitionByRange(num_files, *sort_by).sortWithinPartitions(*sort_by)
            if sort_by
            else df.repartition(num_files)
        )
        self.commit(self.write_segments(df, level=level), list(sizes))

    def _reduce(self, df: DataFrame) -> DataFrame:
        return df

    def _unsettled(self, manifest: Manifest | None = None) -> dict[str, Segment]:
        """Return the segments eligible for compaction."""
        return {
            path: segment
            for path, segment in self.segments(manifest).items()
            if segment.size < TARGET_FILE_BYTES // 2
        }


@dataclass(frozen=True)
class MergeOnReadTable(AppendTable):
    """A merge-on-read table with one row per key, suited to updates spread across the key space.

    Each batch is appended as a delta. Readers apply ``merge``, which reduces rows to one per key and ignores
    duplicates. Segments of any size are compacted, because only compaction removes superseded rows.
    """

    merge: MergeFunction

    def read(self, version: int | None = None) -> DataFrame:
        return self.merge(self.deltas(version))

    def deltas(self, version: int | None = None) -> DataFrame:
        """Return the stored rows without merging them."""
        return super().read(version)

    def _reduce(self, df: DataFrame) -> DataFrame:
        return self.merge(df)

    def _unsettled(self, manifest: Manifest | None = None) -> dict[str, Segment]:
        return self.segments(manifest)


@dataclass(frozen=True)
class UpsertTable(StreamTable):
    """A copy-on-write table with one row per key, where each batch rewrites only the affected partitions.

    ``merge`` reduces existing and incoming rows to one per key. ``partition`` is an integer expression derived from
    the key, with bounded cardinality. Versions share the files of unchanged partitions.
    """

    merge: MergeFunction
    partition: Column

    def upsert(
        self,
        updates_df: DataFrame,
        load: Load,
        partition_ids: Sequence[int] | None = None,
    ) -> None:
        """Upsert the rows unless the load is already committed. Pass ``partition_ids`` to avoid scanning for them."""
        if self.has_loaded(load):
            return
        existing_segments = self.segments()
        if existing_segments and partition_ids is None:
            partition_ids = [
                partition_id
                for [partition_id] in updates_df.select(self.partition)
                .distinct()
                .collect()
            ]
        replaced_paths = [
            path
            for path, segment in existing_segments.items()
            if segment.part in partition_ids
        ]
        merged_df = self.merge(self.read_paths(replaced_paths).unionByName(updates_df))
        # Repartitioning by only a few partition values would limit parallelism for this write and the next load's read.
        should_repartition = (
            partition_ids is None or len(partition_ids) > SMALL_PARTITION_COUNT
        )
        self.commit(
            self.write_segments(merged_df, self.partition, gather=should_repartition),
            replaced_paths,
            load,
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this block, without overriding explicit session settings."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
