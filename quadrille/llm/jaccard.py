"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal built on it.

Sets are compared in size-banded tiles, first by their bitmap signatures and then by intersecting their
sorted arrays (see ``tiles``). Tiling a whole corpus would be quadratic, so three lossless pruning steps
determine which sets share tiles:

1. Exact deduplication: documents with identical sets are represented by the one with the smallest id.
2. Prefix filtering (Xiao et al., 2008): under a global shingle order, two sets that meet the threshold must
   share a prefix shingle, or *anchor*. Rare shingles sort first, so most anchors occur in only one set.
3. Signature filtering: sets that share an anchor are tiled using only their signatures. Each resulting
   connected component is a *candidate cluster*.

Only members of candidate clusters are shingled again, and only their arrays are shuffled.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count,
    isnotnull,
    lead,
    lit,
    posexplode,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from quadrille.llm.components import connected_components
from quadrille.llm.frames import (
    broadcast_if_small,
    releasing_memory,
    with_struct_fields,
)
from quadrille.llm.shingles import frequent_shingles, lookup_shingle_counts, shingle_set
from quadrille.llm.tiles import BLOCK_SETS, connect_in_tiles, link_in_tiles, signature
from quadrille.operators.records import latest_by_key
from quadrille.sources.storage import materialize


def jaccard_join(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    max_frequent: int = 500_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link all documents whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per integer ``key`` with ``n_shingles``, ``component_id`` (the smallest key in the document's
    connected component) and, with ``count_links``, ``n_links`` (the number of directly linked documents).
    Counting links requires comparing every pair in a cluster of distinct near duplicates; computing only the
    components is linear in the cluster size. Shingles are compared by 64-bit hash. ``max_frequent`` limits the
    broadcast table of frequent shingles, at 16 bytes each. The table is only used to sort those shingles last,
    so it never changes the result.

    Text that is null or has no words has no shingles and no links. Text is never truncated. Rows with a null key
    are ignored. Rows with the same key are treated as one document; if their texts differ, one is chosen by hash.
    Empty input returns no rows. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle needs at least one word"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        col(key).cast("long").alias("doc_id"), col(text).cast("binary").alias("text")
    )
    texts = texts.dropna(subset="doc_id")

    frequencies = frequent_shingles(texts.select("text"), shingle_words, max_frequent)
    profiles = materialize(
        latest_by_key(
            _build_set_profiles(texts, shingle_words, ratio, frequencies),
            ["doc_id"],
            ["digest"],
        )
    )
    members = materialize(_with_representatives(profiles))
    duplicate_ids = members.where("doc_id != set_id").select("doc_id")
    unique_profiles = profiles.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )

    clusters = connect_in_tiles(
        _anchor_groups(unique_profiles, ratio),
        unique_profiles.select("doc_id", "signature"),
        ratio,
    )
    candidates = materialize(_component_members(clusters).join(members, "doc_id"))
    groups = candidates.select("group", "doc_id", "size")
    shingle_sets = materialize(_full_shingle_sets(texts, candidates, shingle_words))
    output_cols = {
        key: col("doc_id"),
        "n_shingles": col("size"),
        "component_id": coalesce("component", "set_id"),
    }
    if count_links:
        components = _components_and_links(
            materialize(link_in_tiles(groups, shingle_sets, ratio))
        )
        output_cols["n_links"] = zeroifnull("links") + col("copies") - 1
    else:
        components = connect_in_tiles(groups, shingle_sets, ratio)
    return (
        members.join(components, col("set_id") == col("node"), "left")
        .select(*output_cols.values())
        .toDF(*output_cols)
    )


def drop_near_duplicates(
    docs: DataFrame, *, key: str = "doc_id", **join_options: object
) -> DataFrame:
    """Keep the document with the smallest key in each :func:`jaccard_join` component, preserving all columns.

    Rows with a null key are kept. Rows with the same key are deduplicated to one row.
    """
    components = jaccard_join(docs, key=key, count_links=False, **join_options)
    dropped_keys = materialize(
        components.where(col(key) != col("component_id")).select(key)
    )
    duplicate_keys = (
        docs.groupBy(key)
        .agg((count(key) > 1).alias("is_repeated"))
        .where("is_repeated")
        .select(key)
    )
    duplicate_keys = materialize(duplicate_keys.join(dropped_keys, key, "left_anti"))
    unique_docs = docs.join(
        broadcast_if_small(dropped_keys.union(duplicate_keys)), key, "left_anti"
    )
    deduplicated_docs = docs.join(
        broadcast_if_small(duplicate_keys), key, "left_semi"
    ).dropDuplicates([key])
    return unique_docs.union(deduplicated_docs).select(*docs.columns)


def _build_set_profiles(
    texts: DataFrame,
    width: int,
    threshold: Fraction,
    frequencies: tuple[np.ndarray, np.ndarray],
) -> DataFrame:
    """Summarize each shingle set. Its first ``calm_anchors`` anchors were not seen often enough to be hot keys."""
    schema = StructType.fromDDL(
        "size long, digest binary, signature binary, anchors array<long>, calm_anchors long"
    )
    broadcast_frequencies = texts.sparkSession.sparkContext.broadcast(frequencies)

    def build_profile(shingles: np.ndarray) -> dict:
        counts = lookup_shingle_counts(shingles, *broadcast_frequencies.value)
        prefix_indices = counts.argsort(kind="stable")[
            : len(shingles) - math.ceil(threshold * len(shingles)) + 1
        ]
        return {
            "size": len(shingles),
            "digest": xxhash.xxh3_128_digest(shingles),
            "signature": signature(shingles),
            "anchors": shingles[prefix_indices].view(np.int64),
            "calm_anchors": np.count_nonzero(counts[prefix_indices] <= BLOCK_SETS),
        }

    return with_struct_fields(texts, _map_shingles(build_profile, width, schema)).drop(
        "text"
    )


def _full_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Recompute the full shingle sets of the candidate documents."""
    schema = StructType.fromDDL("digest binary, signature binary, shingles binary")

    def serialize_set(shingles: np.ndarray) -> tuple:
        return xxhash.xxh3_128_digest(shingles), signature(shingles), shingles.tobytes()

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    sets = (
        with_struct_fields(candidate_texts, _map_shingles(serialize_set, width, schema))
        .drop("text")
        .dropDuplicates(["doc_id", "digest"])
    )
    return sets.join(candidates, ["doc_id", "digest"]).select(
        "doc_id", "signature", "shingles", "copies"
    )


def _map_shingles(
    func: Callable[[np.ndarray], object], width: int, schema: StructType
) -> Column:
    """Apply ``func`` to the shingle set of each ``text`` value and return the results as a struct column."""

    @releasing_memory
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                [func(shingle_set(text.as_py(), width)) for text in texts],
                to_arrow_type(schema),
            )

    return arrow_udf(process_batches, schema)("text")


def _with_representatives(profiles: DataFrame) -> DataFrame:
    """Return each document with the minimum id (``set_id``) and count (``copies``) of documents sharing its set."""
    digest_stats = (
        profiles.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), count("*").alias("n"))
    )
    members = profiles.select("doc_id", "size", "digest").join(
        materialize(digest_stats.where("n > 1")), "digest", "left"
    )
    return members.selectExpr(
        "doc_id",
        "size",
        "digest",
        "nvl(first, doc_id) AS set_id",
        "nvl(n, 1) AS copies",
    )


def _anchor_groups(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Group candidate sets by anchor, deduplicating groups with identical members."""
    anchors = profiles.select(
        "doc_id", "size", "calm_anchors", posexplode("anchors").alias("place", "group")
    )
    # Positional filter: if this is the first shingle two sets share, only shingles from here on can overlap, so a
    # match's size is at most `reach`. Potential hot keys are salted and skip the filter to avoid skewing one task.
    numerator = threshold.numerator
    denominator = threshold.denominator
    anchors = anchors.selectExpr(
        "group",
        "doc_id",
        "size",
        f"(size - place) * {numerator + denominator} div {numerator} - size AS reach",
        "if(place >= calm_anchors, doc_id, NULL) AS hot_salt",
    )
    size_window = Window.partitionBy("group", "hot_salt").orderBy("size")
    may_match_smaller = F.max("reach").over(
        size_window.rowsBetween(Window.unboundedPreceding, -1)
    ) >= col("size")
    may_match_larger = lead("size").over(size_window) <= col("reach")
    anchors = anchors.withColumn(
        "may_link", isnotnull("hot_salt") | may_match_smaller | may_match_larger
    )
    candidates = materialize(
        anchors.where("may_link").select("group", "doc_id", "size")
    )

    members_hash = struct(
        *(bit_xor(xxhash64(lit(seed), "doc_id")) for seed in range(2))
    )
    groups = (
        candidates.groupBy("group")
        .agg(members_hash.alias("roster"), count("*").alias("sets"))
        .where("sets > 1")
    )
    return materialize(
        candidates.join(
            groups.groupBy("roster").agg(F.min("group").alias("group")),
            "group",
            "left_semi",
        )
    )


def _component_members(components: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``group`` for every linked set, including each component's root (its smallest id)."""
    non_roots = components.toDF("doc_id", "group")
    return non_roots.union(
        non_roots.select("group").distinct().select("group", "group")
    )


def _components_and_links(tile_rows: DataFrame) -> DataFrame:
    link_counts = tile_rows.groupBy("doc_id").agg(F.sum("links")).toDF("node", "links")
    return materialize(
        link_counts.join(connected_components(tile_rows.drop("links")), "node", "left")
    )
