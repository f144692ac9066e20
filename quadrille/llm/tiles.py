"""Pairwise Jaccard comparison of the shingle sets in each group, partitioned into tiles by size band.

Sets that can reach the threshold fall in the same or adjacent size bands, so each set is assigned to its own
band and replicated to the one below (``is_guest``). Large bands are split into blocks, and each pair of blocks
forms a tile. Each pair of sets is compared in exactly one tile, and a tile returns a row per set, not per pair.

A set's signature is a bitmap in which each shingle flips one bit (Sandes et al., 2020). Shared shingles cancel,
so the Hamming distance between two signatures is a lower bound on the size of the sets' symmetric difference.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from quadrille.llm.components import connected_components
from quadrille.llm.frames import releasing_memory
from quadrille.llm.shingles import hash_slots
from quadrille.session import get_parallelism
from quadrille.sources.storage import materialize

BLOCK_SETS = 512
CHAIN_BLOCK_SETS = 64
BLOCK_SHINGLES = 2_000_000
_BAND_KEYS = ["group", "band"]


def signature(shingles: np.ndarray) -> bytes:
    """Build a bitmap of one to two bits per shingle. Its length is a power of two, so it can be XOR-folded."""
    num_bits = max(64, 1 << len(shingles).bit_length())
    return np.packbits(
        np.bincount(hash_slots(shingles, num_bits), minlength=num_bits) & 1
    ).tobytes()


def link_in_tiles(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Link similar sets within each group. ``members`` has ``group``, ``doc_id`` and ``size``.

    ``sets`` has ``doc_id`` and ``signature``. With only these columns, pairs that pass the signature filter are linked.
    If it also has ``shingles`` and ``copies``, candidate pairs are verified against their exact overlap.

    Returns a row per tile and linked set: ``doc_id``, ``root`` (the smallest id in its connected component within
    the tile) and ``links`` (its number of matches in the tile, weighted by their ``copies``).
    """
    return _compare(
        _assign_blocks(_assign_size_bands(members, threshold), BLOCK_SETS),
        sets,
        threshold,
    )


def connect_in_tiles(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute the :func:`connected_components` of the :func:`link_in_tiles` graph while skipping most tiles.

    The first pass compares each block with itself and its two neighbours, which connects large near-duplicate clusters.
    Pairs within a band's largest component are then redundant, so the second pass compares only the remaining sets
    against the whole band.
    """
    assignments = materialize(
        _assign_blocks(_assign_size_bands(members, threshold), CHAIN_BLOCK_SETS)
    )
    neighbours = {
        "first_other": expr("greatest(block - 1, 0)"),
        "last_other": expr("least(block + 1, last_other)"),
    }
    components = connected_components(
        _compare(assignments.withColumns(neighbours), sets, threshold).drop("links")
    )

    large_bands = assignments.filter("last_other > 1").join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    large_bands = large_bands.withColumn("component", coalesce("component", "doc_id"))
    component_sizes = (
        large_bands.groupBy(*_BAND_KEYS, "component").count().groupBy(*_BAND_KEYS)
    )
    largest = when(count("*") > 1, F.max(struct("count", "component")).component)
    disconnected_bands = materialize(
        component_sizes.agg(largest.alias("largest")).dropna()
    )
    if disconnected_bands.isEmpty():
        return components
    pending = materialize(
        large_bands.join(disconnected_bands, _BAND_KEYS).withColumn(
            "is_settled", col("component") == col("largest")
        )
    )
    return connected_components(
        components.union(
            _compare(_assign_blocks(pending, BLOCK_SETS), sets, threshold).drop("links")
        )
    )


def _assign_size_bands(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to its size band and replicate it to the band below.

    Bands are slightly wider than the maximum size ratio of a matching pair, so rounding cannot skip a band.
    """
    band = floor(log("size") / math.log(1.01 / threshold)) - col("is_guest").cast("int")
    replicated = members.withColumn("is_guest", explode(lit([False, True])))
    return replicated.withColumns({"band": band, "is_settled": lit(False)})


def _assign_blocks(seats: DataFrame, sets_per_block: int) -> DataFrame:
    """Add a ``block`` and the range of blocks to compare it with to each band assignment in ``seats``.

    Bands without candidate pairs are dropped. Sets marked ``is_settled`` are already connected and need not be
    compared with each other, so they go in separate blocks, numbered after the others.
    """
    is_settled = col("is_settled")
    doc_hash = xxhash64("doc_id")

    def count_blocks(condition: Column) -> Column:
        shingle_count = F.sum(when(condition, col("size")))
        return ceil(
            greatest(
                count_if(condition) / sets_per_block, shingle_count / BLOCK_SHINGLES
            )
        )

    has_pairs = (count("*") > 1) & ~bool_and("is_guest")
    bands = seats.groupBy(*_BAND_KEYS).agg(
        when(has_pairs, count_blocks(~is_settled)), count_blocks(is_settled)
    )
    # Materializing forces a new shuffle for the join, which lets adaptive query execution split skewed bands.
    bands = materialize(bands.toDF(*_BAND_KEYS, "open", "settled").dropna())
    block_columns = {
        "block": when(is_settled, col("open") + pmod(doc_hash, "settled")).otherwise(
            pmod(doc_hash, "open")
        ),
        "first_other": lit(0),
        "last_other": expr("open + if(is_settled, 0, settled) - 1"),
    }
    return (
        seats.join(bands, _BAND_KEYS).withColumns(block_columns).drop("open", "settled")
    )


def _compare(seats: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    @releasing_memory
    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (record for batch in batches for record in batch.to_pylist())
        linked_rows = (
            row
            for _, tile in groupby(records, itemgetter("tile"))
            for row in _link_tile(list(tile), threshold)
        )
        return (
            pa.RecordBatch.from_pylist(list(rows))
            for rows in batched(linked_rows, 10_000)
        )

    tile = struct(
        *_BAND_KEYS,
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
    )
    return (
        seats.join(sets, "doc_id")
        .withColumn("other", explode(sequence("first_other", "last_other")))
        .select(tile.alias("tile"), "block", "is_guest", "size", *sets.columns)
        .repartition(get_parallelism(seats.sparkSession), "tile")
        .sortWithinPartitions("tile", "doc_id")
        .mapInArrow(compare_partition, "doc_id long, root long, links long")
    )


def _link_tile(seats: list[dict], threshold: Fraction) -> Iterator[dict]:
    sizes, blocks, is_replica = (
        np.array([row[name] for row in seats]) for name in ("size", "block", "is_guest")
    )
    copies = np.array([row.get("copies", 1) for row in seats])
    bitmaps = _fold_signatures([row["signature"] for row in seats])
    is_diagonal_tile = seats[0]["tile"]["low"] == seats[0]["tile"]["high"]

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return threshold.denominator * overlap >= threshold.numerator * (
            size_sum - overlap
        )

    roots = np.arange(len(seats))
    link_counts = np.zeros(len(seats), np.int64)
    for i in range(1, len(seats)):
        size_sum = sizes[:i] + sizes[i]
        hamming_distances = np.bitwise_count(bitmaps[:i] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        is_tile_pair = (is_diagonal_tile | (blocks[:i] != blocks[i])) & ~(
            is_replica[:i] & is_replica[i]
        )
        matches = np.flatnonzero(
            is_tile_pair
            & meets_threshold((size_sum - hamming_distances) // 2, size_sum)
        )
        if len(matches) and "shingles" in seats[i]:
            overlaps = _intersection_sizes(
                seats[i]["shingles"], [seats[j]["shingles"] for j in matches]
            )
            matches = matches[meets_threshold(overlaps, size_sum[matches])]
        if len(matches):
            link_counts[i] += copies[matches].sum()
            link_counts[matches] += copies[i]
            is_matched_root = np.bincount(roots[matches], minlength=len(seats)) > 0
            roots[i] = roots[is_matched_root[roots]] = is_matched_root.argmax()
    for i in np.flatnonzero(link_counts):
        yield {
            "doc_id": seats[i]["doc_id"],
            "root": seats[roots[i]]["doc_id"],
            "links": int(link_counts[i]),
        }


def _fold_signatures(signatures: list[bytes]) -> np.ndarray:
    """XOR-fold the signatures to the length of the shortest and return them as rows of 64-bit words."""
    num_words = min(map(len, signatures)) // 8
    return np.array(
        [
            np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, num_words))
            for bits in signatures
        ]
    )


def _intersection_sizes(shingles: bytes, candidates: list[bytes]) -> np.ndarray:
    """Return the size of the intersection of the sorted ``shingles`` array with each candidate."""
    left = np.frombuffer(shingles, np.uint64)
    right = np.frombuffer(b"".join(candidates), np.uint64)
    sizes = np.array([len(candidate) // left.itemsize for candidate in candidates])
    return np.add.reduceat(
        left.take(left.searchsorted(right), mode="clip") == right,
        sizes.cumsum() - sizes,
    )
