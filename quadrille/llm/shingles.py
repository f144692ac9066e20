"""Convert texts to sorted arrays of hashed word shingles, and find the most frequent shingles."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log2

from quadrille.llm.frames import releasing_memory
from quadrille.sources.storage import cached

CHUNK_SHINGLES = 1 << 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Fixed memory overhead per set, measured in shingles.
_SET_OVERHEAD = 32


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Return the distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
    )
    shingle_count = max(1, len(word_hashes) - width + 1)
    hashes = word_hashes[:shingle_count]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + shingle_count
        ]
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def hash_slots(shingles: np.ndarray, slot_count: int) -> np.ndarray:
    """Return each shingle's hash table slot. ``slot_count`` must be a power of two."""
    return shingles.view(np.int64) & (slot_count - 1)


def frequent_shingles(
    texts: DataFrame, width: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``limit`` of the most frequent shingles, sorted by hash, and their approximate counts.

    Tasks process texts in chunks and emit only shingles shared by multiple distinct sets in a chunk. Most
    shingles occur once and are never shuffled, and each count is underestimated by at most one per chunk. A
    histogram of the counts then determines the lowest cutoff that keeps the result within ``limit``.
    """

    @releasing_memory
    def count_shared_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sets = (
            shingle_set(text.as_py(), width)
            for batch in batches
            for text in batch["text"]
        )
        for chunk in _iter_chunks(sets, CHUNK_SHINGLES):
            chunk.sort()
            shared, duplicate_counts = np.unique(
                chunk[1:][chunk[1:] == chunk[:-1]], return_counts=True
            )
            yield pa.record_batch(
                {"shingle": shared.view(np.int64), "sets": duplicate_counts + 1}
            )

    totals = (
        texts.mapInArrow(count_shared_shingles, "shingle long, sets long")
        .groupBy("shingle")
        .agg(F.sum("sets").alias("sets"))
    )
    with cached(totals):
        histogram = (
            totals.groupBy(floor(8 * log2("sets")))
            .agg(F.max("sets"), count("*"))
            .collect()
        )
        cutoff, remaining_capacity = 0, limit
        for _, max_count, bucket_size in sorted(histogram, reverse=True):
            if (remaining_capacity := remaining_capacity - bucket_size) < 0:
                cutoff = max_count
                break
        table = totals.filter(col("sets") > cutoff).toArrow()
    shingles = table["shingle"].to_numpy().view(np.uint64)
    order = shingles.argsort()
    return shingles[order], table["sets"].to_numpy()[order]


def lookup_shingle_counts(
    shingles: np.ndarray, frequent: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Look up each shingle's count in the output of :func:`frequent_shingles`, defaulting to 0."""
    if not len(frequent):
        return np.zeros(len(shingles), np.int64)
    indices = frequent.searchsorted(shingles)
    return counts.take(indices, mode="clip") * (
        frequent.take(indices, mode="clip") == shingles
    )


def _iter_chunks(sets: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate consecutive sets into chunks of about ``size`` shingles, deduplicating sets within each chunk."""
    unique_sets, remaining_capacity = {}, size
    for shingles in sets:
        if (
            unique_sets.setdefault(xxhash.xxh3_128_digest(shingles), shingles)
            is shingles
        ):
            remaining_capacity -= len(shingles) + _SET_OVERHEAD
        if remaining_capacity <= 0:
            yield np.concatenate(list(unique_sets.values()))
            unique_sets, remaining_capacity = {}, size
    if unique_sets:
        yield np.concatenate(list(unique_sets.values()))
